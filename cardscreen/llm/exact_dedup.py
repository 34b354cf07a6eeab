"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

The deduplication key is the text with whitespace removed. The directory maps the leading bits of a key's hash to a
bucket, so each bucket covers a hash range. A bucket over capacity is split on one more bit, and the directory
doubles whenever a bucket's depth exceeds the global depth. Each bucket is processed by one task, which resolves
hash collisions by chaining and comparing key bytes, so results never depend on the hash.

Duplicates of one text have the same hash and cannot be split. Their bucket gets overflow pages, which are processed
independently, and only the chain heads are then merged across pages.

The index is versioned in *generations*. Each is a folder with a full directory and the entries of the buckets that
received new documents; for other buckets, the directory points to earlier generations. Files are immutable, and a
generation becomes visible only once it is complete. This module uses only built-in DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    desc,
    explode,
    first,
    length,
    lit,
    min_by,
    octet_length,
    pmod,
    replace,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from cardscreen.llm.corpus import (
    WHITE_SPACE,
    block_bytes,
    get_document_texts,
    count_chunks,
    get_shuffle_partitions,
    total,
)
from cardscreen.llm.workspace import workspace
from cardscreen.operators.joins import lookup_join
from cardscreen.store import files
from cardscreen.store.scratch import materialize

HASH_BITS = 63
_ENTRY_BYTES = 128
_EXTRA_DEPTH_BITS = 3
_BUCKETS_PER_TASK = 4
_BUCKET_COLUMNS = ("bucket", "depth", "load", "pages", "generation")
_COMPLETE_MARKER = "complete"


def find_exact_duplicates(docs: DataFrame, index_path: str | None = None) -> DataFrame:
    """Group documents whose texts are identical, ignoring ASCII whitespace.

    Returns one row per document: ``doc_id``, the ``keep_id`` of its group, ``group_size``, a ``kept`` flag, and
    the ``text_sha256`` of its key. The longest original text is kept, with ties broken by smallest id. The index
    is persisted at ``index_path``, if given.

    Null, empty and blank texts form one group, and texts of any length are compared in full. Null and duplicate
    ids are handled as in ``deduplicate_by_doc_id``.
    """
    with workspace(docs.sparkSession) as scratch:
        return materialize(
            HashIndex.build(docs, index_path or scratch.path("index")).groups()
        )


@dataclass(frozen=True)
class HashIndex:
    """A hash index stored as generations under ``path``. Reducing ``hash_bits`` only lengthens collision chains."""

    spark: SparkSession
    path: str
    hash_bits: int = HASH_BITS

    @classmethod
    def build(cls, docs: DataFrame, path: str, hash_bits: int = HASH_BITS) -> HashIndex:
        """Build an index of the documents at ``path``, which must not already contain one."""
        index = cls(docs.sparkSession, path, hash_bits)
        texts = get_document_texts(docs)
        if index._generations(_COMPLETE_MARKER):
            raise FileExistsError(f"{path} already holds an index; extend it instead")
        index._write_generation(
            index._keyed(texts).withColumn("least_depth", lit(0)),
            _estimate_index_bytes(texts),
        )
        return index

    def extend(self, docs: DataFrame) -> HashIndex:
        """Add documents, rewriting only the affected buckets. Concurrent writers are not supported.

        Ids already in the index keep their existing text, so rerunning a failed or completed call is safe.
        """
        directory = self.directory()
        entries = self.entries()
        buckets = directory.select(*_BUCKET_COLUMNS).distinct()
        with workspace(self.spark) as scratch:
            texts = scratch.store(
                get_document_texts(docs).join(
                    entries.select("doc_id"), "doc_id", "anti"
                )
            )
            new_entries = _assign_buckets(self._keyed(texts), directory)
            affected_buckets = scratch.store(
                new_entries.select("bucket", "depth").distinct()
            )
            existing_entries = _with_keys(
                lookup_join(entries, affected_buckets, "bucket", how="inner")
            )
            # A previously empty slot has no bucket, so it gets its own at the global depth.
            least_depth = coalesce("depth", lit(_global_depth(directory))).alias(
                "least_depth"
            )
            columns = ("doc_id", "n_chars", "key", "hash", least_depth)
            keyed = scratch.store(
                existing_entries.select(*columns).union(new_entries.select(*columns))
            )
            index_bytes = total(buckets, col("load")) + _estimate_index_bytes(texts)
            self._write_generation(
                keyed,
                index_bytes,
                buckets.join(affected_buckets, "bucket", "anti"),
                _global_depth(directory),
            )
        return self

    def directory(self) -> DataFrame:
        """Read the latest directory, which maps each ``slot`` of ``global_depth`` bits to its ``bucket``.

        A bucket is identified by its lowest hash. It has a ``depth``, a ``load`` in bytes, a number of ``pages``,
        and the ``generation`` that stores them.
        """
        complete_generations = self._generations(_COMPLETE_MARKER)
        if not complete_generations:
            raise FileNotFoundError(f"{self.path} holds no index")
        return self.spark.read.parquet(
            self._file(max(complete_generations), "directory")
        )

    def entries(self) -> DataFrame:
        """Read each document's ``bucket``, ``page``, ``hash`` and chain ``link``. Only a link's head stores its key."""
        current = self.directory().select("bucket", "generation")
        active_generations = current.agg(collect_set("generation")).first()[
            0
        ] or self._generations(_COMPLETE_MARKER)
        stored = self.spark.read.parquet(
            *(self._file(generation, "entries") for generation in active_generations)
        )
        return (
            stored
            if len(active_generations) == 1
            else lookup_join(stored, current, "bucket", "generation", how="semi")
        )

    def groups(self) -> DataFrame:
        """Return each document's duplicate group, as described in ``find_exact_duplicates``."""
        heads = (
            self._heads().filter("pages > 1").select("bucket", "hash", "key", "head_id")
        )
        merged_heads = lookup_join(
            heads, self._overflow_groups(), "bucket", "hash", "key"
        )
        rows = lookup_join(
            self.entries(),
            merged_heads.select("head_id", "keep_id", "group_size"),
            "head_id",
        )
        keep_id = coalesce("keep_id", "head_id")
        return rows.select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("group_size", "copies").alias("group_size"),
            (keep_id == col("doc_id")).alias("kept"),
            "text_sha256",
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Look up documents in the index, returning each ``doc_id`` with its ``keep_id``, or null if unmatched."""
        single_page = (
            self._heads()
            .filter("pages = 1")
            .select("bucket", "hash", "key", col("head_id").alias("keep_id"))
        )
        indexed_keys = single_page.union(self._overflow_groups().drop("group_size"))
        query_keys = _assign_buckets(
            self._keyed(get_document_texts(docs)), self.directory()
        )
        return lookup_join(query_keys, indexed_keys, "bucket", "hash", "key").select(
            "doc_id", "keep_id"
        )

    def _keyed(self, texts: DataFrame) -> DataFrame:
        key = reduce(
            lambda text, char: replace(text, lit(char)), WHITE_SPACE, col("text")
        )
        truncated_hash = shiftrightunsigned(xxhash64("key"), 64 - self.hash_bits)
        keyed = texts.select(
            "doc_id", length("text").alias("n_chars"), key.cast("binary").alias("key")
        )
        return keyed.withColumn(
            "hash", shiftleft(truncated_hash, HASH_BITS - self.hash_bits)
        )

    def _write_generation(
        self,
        keyed: DataFrame,
        index_bytes: int,
        unchanged_buckets: DataFrame | None = None,
        global_depth: int = 0,
    ) -> None:
        """Bucket the rows and write them as a new generation of an index totalling ``index_bytes``.

        Bucket capacity is one block, or less if that would leave tasks idle.
        """
        generation = max(self._generations("directory"), default=-1) + 1
        capacity = min(
            block_bytes(self.spark),
            count_chunks(
                index_bytes, _BUCKETS_PER_TASK * get_shuffle_partitions(self.spark)
            ),
        )
        max_depth = max(
            global_depth,
            min(
                count_chunks(index_bytes, capacity).bit_length() + _EXTRA_DEPTH_BITS,
                self.hash_bits,
            ),
        )
        new_buckets = _split_buckets(keyed, capacity, max_depth).withColumn(
            "generation", lit(generation)
        )
        buckets = materialize(
            new_buckets
            if unchanged_buckets is None
            else new_buckets.unionByName(unchanged_buckets)
        )
        _build_directory(buckets).write.parquet(self._file(generation, "directory"))
        directory = self.spark.read.parquet(self._file(generation, "directory"))
        _chains(_assign_buckets(keyed, directory)).write.parquet(
            self._file(generation, "entries")
        )
        files.write_text(self.spark, self._file(generation, _COMPLETE_MARKER), "")

    def _generations(self, required_file: str) -> list[int]:
        return [
            int(name.split("/")[0])
            for name in files.glob(self.spark, self.path, f"[0-9]*/{required_file}")
        ]

    def _file(self, generation: int, name: str) -> str:
        return f"{self.path}/{generation:06d}/{name}"

    def _heads(self) -> DataFrame:
        return self.entries().filter("doc_id = head_id")

    def _overflow_groups(self) -> DataFrame:
        keep_id = min_by("doc_id", struct(-col("n_chars"), "doc_id"))
        heads = self._heads().filter("pages > 1")
        return heads.groupBy("bucket", "hash", "key").agg(
            keep_id.alias("keep_id"), F.sum("copies").alias("group_size")
        )


def _estimate_index_bytes(texts: DataFrame) -> int:
    return total(texts, octet_length("text") + _ENTRY_BYTES)


def _split_buckets(keyed: DataFrame, capacity: int, max_depth: int) -> DataFrame:
    """Return the buckets that result from recursively splitting those over capacity, up to ``max_depth`` bits.

    All splits are computed at once from the load of every hash prefix: a prefix is a bucket if its parent is split
    and it is not. Earlier splits are never undone, so no row's bucket is shallower than its ``least_depth``.
    """
    depth = col("depth")
    aggs = (F.sum("load").alias("load"), F.max("least_depth").alias("least_depth"))
    cell = shiftright("hash", HASH_BITS - max_depth).alias("cell")
    cells = (
        keyed.withColumn("load", length("key") + _ENTRY_BYTES).groupBy(cell).agg(*aggs)
    )
    levels = cells.withColumn("depth", explode(sequence(lit(0), lit(max_depth))))
    loads = levels.groupBy(
        "depth",
        _shift_bits("shiftright", col("cell"), max_depth - depth).alias("prefix"),
    ).agg(*aggs)

    sibling_window = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_is_split = (F.sum("load").over(sibling_window) > capacity) | (
        F.max("least_depth").over(sibling_window) >= depth
    )
    is_split = ((col("load") > capacity) | (col("least_depth") > depth)) & (
        depth < max_depth
    )
    leaves = loads.withColumn("reached", (depth == 0) | parent_is_split).filter(
        col("reached") & ~is_split
    )
    lowest_hash = _shift_bits("shiftleft", col("prefix"), HASH_BITS - depth)
    return leaves.select(
        lowest_hash.alias("bucket"),
        "depth",
        "load",
        ceil(col("load") / capacity).alias("pages"),
    )


def _build_directory(buckets: DataFrame) -> DataFrame:
    """Build the directory at the maximum bucket depth. Shallower buckets span multiple slots."""
    global_depth = _global_depth(buckets)
    first_slot = shiftright("bucket", HASH_BITS - global_depth)
    n_slots = _shift_bits("shiftleft", lit(1).cast("long"), global_depth - col("depth"))
    slot = explode(sequence(first_slot, first_slot + n_slots - 1)).alias("slot")
    return buckets.select(
        slot, *_BUCKET_COLUMNS, lit(global_depth).alias("global_depth")
    )


def _global_depth(buckets: DataFrame) -> int:
    return buckets.agg(F.max("depth")).first()[0] or 0


def _assign_buckets(keyed: DataFrame, directory: DataFrame) -> DataFrame:
    slot = shiftright("hash", HASH_BITS - _global_depth(directory))
    return lookup_join(
        keyed.withColumn("slot", slot), directory.drop("load", "global_depth"), "slot"
    )


def _with_keys(entries: DataFrame) -> DataFrame:
    """Fill in each entry's key, which is stored only on its head. A head has at most one page of duplicates."""
    return lookup_join(
        entries.drop("key"),
        entries.filter("doc_id = head_id").select("head_id", "key"),
        "head_id",
    )


def _chains(bucketed: DataFrame) -> DataFrame:
    """Build the collision chains for each bucket page. This is the only shuffle of all texts."""
    partitioned = bucketed.withColumn(
        "page", pmod(xxhash64("doc_id"), "pages")
    ).repartition("bucket", "page")
    key_window = Window.partitionBy("bucket", "page", "hash", "key").orderBy(
        desc("n_chars"), "doc_id"
    )
    link_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    grouped = partitioned.withColumns(
        {
            "head_id": first("doc_id").over(link_window),
            "copies": count("*").over(link_window),
        }
    )
    chain_window = Window.partitionBy("bucket", "page", "hash").orderBy("key")
    return grouped.withColumn("link", dense_rank().over(chain_window)).select(
        *(
            "generation",
            "bucket",
            "page",
            "pages",
            "hash",
            "link",
            "doc_id",
            "n_chars",
            "head_id",
            "copies",
        ),
        sha2("key", 256).alias("text_sha256"),
        when(col("doc_id") == col("head_id"), col("key")).alias("key"),
    )


def _shift_bits(function_name: str, value: Column, n_bits: Column) -> Column:
    return call_function(function_name, value, n_bits)
