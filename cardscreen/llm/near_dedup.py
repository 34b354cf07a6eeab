"""Near-duplicate detection using LSH banding on DartMinHash signatures of weighted word shingles.

Documents whose signatures match in a band share a bucket, and any two of them are linked into one class if their
exact similarity meets the threshold. A bucket can hold a third of the corpus, so its pairs are never enumerated:

1. Every member is compared with the bucket's *pivot*, the member with the largest total bucket size. In a group of
   edited copies this is the original, so most of the group is resolved here.
2. Where the other members still span several classes, an upper bound prunes those that share too few shingles with
   other classes to meet the threshold. This resolves buckets whose members share only a common passage.
3. The remaining candidates for each pivot are compared exhaustively, in tiles of bounded size that emit only
   cross-class links. Only this step is quadratic, in the number of distinct texts in a group that narrowly miss
   the threshold.

Bucket sizes are never capped, so recall is the same as comparing all pairs in every bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cardscreen.llm.arrays import (
    TextBuffer,
    mix64,
    lengths_to_offsets,
    rebatch_by_bytes,
    concat_ranges,
    run_offsets,
    split_lists,
    window_hashes,
    window_starts,
)
from cardscreen.llm.corpus import (
    block_bytes,
    get_document_texts,
    get_shuffle_partitions,
)
from cardscreen.llm.dart_minhash import WeightedSets, compute_signatures
from cardscreen.llm.workspace import Workspace, workspace
from cardscreen.operators.components import connected_components
from cardscreen.operators.joins import lookup_join
from cardscreen.store.scratch import materialize

Weights = TypeVar("Weights", np.ndarray, Column)

_LINKS_SCHEMA = "a BIGINT, b BIGINT"
_BATCH_BYTES = 1 << 20
_BLOCK_BYTES_PER_SHINGLE = 8
_MIN_SLAB_WEIGHT = 16_384
_ROW_OVERHEAD_WEIGHT = 64
_FREQUENT_ELEMENT_DIVISOR = 32
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Similarity:
    """Weighted Jaccard similarity of word shingles, each weighted by its frequency in the document.

    With the default bands, a pair with similarity exactly 0.8 shares no bucket with a probability of 3 in a million.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5

    def reached(self, overlap: Weights, total: Weights) -> Weights:
        """Check whether two sets meet the threshold, given intersection weight ``overlap`` and summed weight ``total``."""
        return overlap >= (self.threshold - _ROUNDING_TOLERANCE) * (total - overlap)

    def shingles(self, texts: pa.Array | pa.ChunkedArray) -> WeightedSets:
        """Return each text's hashed shingles with their counts. Short texts are padded to one shingle."""
        words, word_offsets = TextBuffer.of(texts).words()
        n_words = np.diff(word_offsets)
        padded_offsets = lengths_to_offsets(np.maximum(n_words, self.shingle_words))
        hashes = np.zeros(padded_offsets[-1], np.uint64)
        hashes[concat_ranges(padded_offsets[:-1], n_words)] = TextBuffer.of(
            words
        ).hashes()
        shingles = window_hashes(hashes, self.shingle_words)[
            window_starts(padded_offsets, self.shingle_words)
        ]
        offsets = lengths_to_offsets(np.diff(padded_offsets) - self.shingle_words + 1)
        for start, end in pairwise(offsets):
            shingles[start:end].sort()
        runs = run_offsets(shingles, np.repeat(offsets[:-1], np.diff(offsets)))
        return WeightedSets(
            shingles[runs[:-1]], np.diff(runs), np.searchsorted(runs, offsets)
        )

    def sign(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each document's total ``weight`` and its LSH ``buckets``, one per band."""
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            sets = self.shingles(batch["text"])
            bands = compute_signatures(sets, self.bands * self.band_size).reshape(
                -1, self.band_size
            )
            buckets = split_lists(
                mix64(bands).sum(axis=1).view(np.int64),
                np.arange(len(batch) + 1) * self.bands,
            )
            weights = np.add.reduceat(sets.weights, sets.offsets[:-1])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "weight": weights, "buckets": buckets}
            )

    def list_units(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the ``text`` column with ``units``, a list with one hash per shingle occurrence."""
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            units = self.shingles(batch["text"]).units()
            unit_lists = split_lists(units.elements.view(np.int64), units.offsets)
            yield batch.drop_columns("text").append_column("units", unit_lists)

    def confirm(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the candidate pairs ``a``, ``b`` whose ``text`` and ``other_text`` meet the similarity threshold."""
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            sides = [
                self.shingles(batch[name]).units() for name in ("text", "other_text")
            ]
            pairs = zip(
                *(np.split(side.elements, side.offsets[1:-1]) for side in sides)
            )
            overlaps = np.array(
                [
                    len(np.intersect1d(left, right, assume_unique=True))
                    for left, right in pairs
                ]
            )
            yield batch.select(["a", "b"]).filter(
                self.reached(overlaps, np.diff(sides[0].offsets + sides[1].offsets))
            )

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return a spanning set of links between a tile's similar documents, bounded in size by the document count."""
        units = self.shingles(tile["text"]).units()
        ids = tile["doc_id"].to_numpy()
        classes = tile["class_id"].to_numpy().copy()
        weights = np.diff(units.offsets)
        links = []
        for doc_idx, overlaps in _count_overlaps(
            units, np.flatnonzero(tile["probes"].to_numpy())
        ):
            matches = np.flatnonzero(
                self.reached(overlaps, weights + weights[doc_idx])
                & (classes != classes[doc_idx])
            )
            if len(matches):
                matched_classes, first_idx = np.unique(
                    classes[matches], return_index=True
                )
                links += [
                    (ids[doc_idx], other_id) for other_id in ids[matches[first_idx]]
                ]
                classes[np.isin(classes, matched_classes)] = classes[doc_idx]
        return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["a", "b"])


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each document with its near-duplicate ``class_id``, ``class_size`` and a ``kept`` flag.

    A class is a connected component of similar pairs. Its smallest document id is the class id and is the one kept.

    A text with fewer words than a shingle is similar only to texts with the same words, so null, empty and blank
    texts form one class. Texts of any length are shingled in full. Null and duplicate ids are handled as in
    ``deduplicate_by_doc_id``.
    """
    corpus = get_document_texts(docs)
    with workspace(docs.sparkSession) as scratch:
        doc_buckets = scratch.store(
            corpus.mapInArrow(
                similarity.sign, "doc_id BIGINT, weight BIGINT, buckets ARRAY<BIGINT>"
            )
        )
        shared_buckets = scratch.store(_find_shared_buckets(doc_buckets))
        texts = scratch.store(
            corpus.join(shared_buckets.select("doc_id").distinct(), "doc_id", "semi")
        )
        members = scratch.store(_with_pivots(shared_buckets))

        classes = connected_components(_link_to_pivots(members, texts, similarity))
        candidates = _find_cross_class_candidates(
            _with_class(members, classes), texts, similarity, scratch
        )
        if not candidates.isEmpty():
            classes = connected_components(
                classes.toDF("a", "b").union(
                    _links_in_tiles(candidates, texts, similarity)
                )
            )

        class_stats = classes.groupBy("component").agg(
            F.min("node").alias("class_id"), count("*").alias("class_size")
        )
        assignments = materialize(
            lookup_join(classes, class_stats, "component").withColumnRenamed(
                "node", "doc_id"
            )
        )

    class_id = coalesce("class_id", "doc_id")
    return lookup_join(corpus.select("doc_id"), assignments, "doc_id").select(
        "doc_id",
        class_id.alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (class_id == col("doc_id")).alias("kept"),
    )


def _find_shared_buckets(doc_buckets: DataFrame) -> DataFrame:
    """Return the members of buckets containing more than one document, each with the bucket's ``size``."""
    members = doc_buckets.select("doc_id", "weight", explode("buckets").alias("bucket"))
    sizes = members.groupBy("bucket").agg(count("*").alias("size"))
    return lookup_join(members, sizes.filter("size > 1"), "bucket", how="inner")


def _with_pivots(members: DataFrame) -> DataFrame:
    """Return the non-pivot members, each with its bucket's ``pivot``, ``pivot_weight`` and ``least_weight``."""
    with_support = members.withColumn(
        "support", F.sum("size").over(Window.partitionBy("doc_id"))
    )
    sort_key = struct(
        -col("support"),
        col("weight").alias("pivot_weight"),
        col("doc_id").alias("pivot"),
    )
    buckets = with_support.groupBy("bucket").agg(
        F.min(sort_key).alias("best"), F.min("weight").alias("least_weight")
    )
    pivots = buckets.select("bucket", "best.pivot", "best.pivot_weight", "least_weight")
    return lookup_join(members, pivots, "bucket", how="inner").filter("doc_id != pivot")


def _link_to_pivots(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    weight_filter = similarity.reached(
        least("pivot_weight", "weight"), col("pivot_weight") + col("weight")
    )
    pairs = (
        members.filter(weight_filter)
        .select(col("doc_id").alias("a"), col("pivot").alias("b"))
        .distinct()
    )
    text_pairs = lookup_join(
        lookup_join(pairs, texts.toDF("b", "other_text"), "b"),
        texts.toDF("a", "text"),
        "a",
    )
    return text_pairs.mapInArrow(similarity.confirm, _LINKS_SCHEMA)


def _with_class(rows: DataFrame, classes: DataFrame) -> DataFrame:
    labelled = lookup_join(rows, classes.toDF("doc_id", "class_id"), "doc_id")
    return labelled.withColumn("class_id", coalesce("class_id", "doc_id"))


def _filter_multi_class_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` occurs in more than one class."""
    key_flags = rows.groupBy(key).agg(
        (F.min("class_id") != F.max("class_id")).alias("mixed")
    )
    return lookup_join(rows, key_flags.filter("mixed").select(key), key, how="semi")


def _find_cross_class_candidates(
    members: DataFrame, texts: DataFrame, similarity: Similarity, scratch: Workspace
) -> DataFrame:
    """Return the members that may match another class in their bucket, deduplicated by text within each class.

    A document's overlap with such a match is at most the number of its units that occur in any other class. The
    match's weight is at least the overlap, and at least the minimum weight in the bucket.
    """
    unresolved = scratch.store(_filter_multi_class_keys(members, "bucket"))
    duplicate_groups = texts.join(
        unresolved.select("doc_id", "class_id").distinct(), "doc_id"
    ).groupBy("text", "class_id")
    deduplicated = duplicate_groups.agg(F.min("doc_id").alias("doc_id"))
    unit_lists = scratch.store(
        deduplicated.mapInArrow(
            similarity.list_units, "class_id LONG, doc_id LONG, units ARRAY<LONG>"
        )
    )
    units = unit_lists.select("doc_id", "class_id", explode("units").alias("unit"))
    overlap_bounds = (
        _filter_multi_class_keys(units, "unit")
        .groupBy("doc_id")
        .agg(count("*").alias("shared"))
    )
    can_meet_threshold = similarity.reached(
        col("shared"), col("weight") + greatest("shared", "least_weight")
    )
    candidates = unresolved.join(overlap_bounds, "doc_id").filter(can_meet_threshold)
    return scratch.store(
        candidates.select("pivot", "doc_id", "class_id", "weight").distinct()
    )


def _links_in_tiles(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Hash-partition each pivot's members into slabs, and find links within each pair of slabs (a tile).

    The class with the largest total weight is isolated in the last slabs, which are never compared with each other.
    A large pivot group gets about as many tiles as there are tasks, or more if needed to bound the tile size.
    """
    max_weight = max(1, block_bytes(members.sparkSession) // _BLOCK_BYTES_PER_SHINGLE)
    load = least(col("weight") + _ROW_OVERHEAD_WEIGHT, lit(max_weight))
    target_weight = F.sum("load") / math.sqrt(
        get_shuffle_partitions(members.sparkSession)
    )
    slab_weight = least(greatest(target_weight, lit(_MIN_SLAB_WEIGHT)), lit(max_weight))
    class_loads = members.groupBy("pivot", "class_id").agg(F.sum(load).alias("load"))
    slab_counts = class_loads.groupBy("pivot").agg(
        F.max(struct("load", "class_id"))["class_id"].alias("majority"),
        ceil(F.max("load") / slab_weight).alias("majority_slabs"),
        ceil((F.sum("load") - F.max("load")) / slab_weight).alias("other_slabs"),
    )
    in_majority = col("class_id") == col("majority")
    doc_hash = xxhash64("doc_id")
    slab = when(in_majority, col("other_slabs") + pmod(doc_hash, "majority_slabs"))
    n_partner_slabs = col("other_slabs") + when(in_majority, 0).otherwise(
        col("majority_slabs")
    )
    member_texts = lookup_join(
        members, slab_counts.filter("other_slabs > 0"), "pivot", how="inner"
    ).join(texts, "doc_id")
    replicated = member_texts.select(
        *("pivot", "doc_id", "class_id", "text"),
        slab.otherwise(pmod(doc_hash, "other_slabs")).alias("slab"),
        explode(sequence(lit(0), n_partner_slabs - 1)).alias("partner"),
    )
    tile_keys = {"low": least("slab", "partner"), "high": greatest("slab", "partner")}
    tiles = replicated.withColumns(
        {**tile_keys, "probes": col("slab") <= col("partner")}
    ).groupBy("pivot", *tile_keys)
    return tiles.applyInArrow(lambda tile: similarity.link_tile(tile), _LINKS_SCHEMA)


def _count_overlaps(
    sets: WeightedSets, probe_indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe set's index and the size of its intersection with every set.

    Frequent elements are compared as bitsets, 64 at a time. Rare elements are looked up in an inverted index.
    """
    n_sets = len(sets.offsets) - 1
    set_idx = np.repeat(np.arange(n_sets), np.diff(sets.offsets))
    element_ids = pa.array(sets.elements).dictionary_encode().indices.to_numpy()
    frequencies = np.bincount(element_ids)
    is_frequent = frequencies > 1 + n_sets // _FREQUENT_ELEMENT_DIVISOR

    membership = np.zeros((n_sets, (is_frequent.sum() // 64 + 1) * 64), bool)
    membership[
        set_idx[is_frequent[element_ids]],
        (np.cumsum(is_frequent) - 1)[element_ids[is_frequent[element_ids]]],
    ] = True
    bitsets = np.ascontiguousarray(np.packbits(membership, axis=1).view(np.uint64).T)
    rare_idx = np.flatnonzero(~is_frequent[element_ids])
    postings = set_idx[rare_idx[np.argsort(element_ids[rare_idx])]]
    posting_sizes = frequencies * ~is_frequent
    posting_offsets = lengths_to_offsets(posting_sizes)
    for probe_idx in probe_indices:
        probe_elements = element_ids[
            sets.offsets[probe_idx] : sets.offsets[probe_idx + 1]
        ]
        rare_overlaps = np.bincount(
            postings[
                concat_ranges(
                    posting_offsets[probe_elements], posting_sizes[probe_elements]
                )
            ],
            minlength=n_sets,
        )
        yield probe_idx, rare_overlaps + np.bitwise_count(
            bitsets & bitsets[:, probe_idx, None]
        ).sum(axis=0, dtype=np.int64)
