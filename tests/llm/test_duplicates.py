from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cardscreen.llm import exact_dedup, near_dedup
from cardscreen.llm.__main__ import main
from cardscreen.llm.dart_minhash import WeightedSets, compute_signatures
from cardscreen.llm.exact_dedup import HashIndex, find_exact_duplicates
from cardscreen.llm.near_dedup import find_near_duplicates
from tests.llm.corpora import (
    make_documents,
    edge_case_corpus,
    random_text,
    replace_random_words,
    sha256,
    near_duplicate_clusters,
    make_dirty_documents,
    split_words,
)
from tests.support import assert_rows, records


def expected_exact_dedup_rows(corpus):
    groups = defaultdict(list)
    for doc_id, text in corpus.items():
        groups["".join(split_words(text))].append((-len(text or ""), doc_id))
    for key, members in groups.items():
        keep_id = min(members)[1]
        yield from (
            (doc_id, keep_id, len(members), doc_id == keep_id, sha256(key))
            for _, doc_id in members
        )


def expected_near_dedup_rows(corpus):
    clusters = near_duplicate_clusters(corpus)
    sizes = Counter(clusters.values())
    return [
        (doc_id, cluster_id, sizes[cluster_id], doc_id == cluster_id)
        for doc_id, cluster_id in clusters.items()
    ]


def test_hash_index_splits_buckets_pages_duplicates_and_supports_lookup(
    cramped, tmp_path
):
    corpus = edge_case_corpus()
    path = str(tmp_path / "index")
    assert_rows(
        find_exact_duplicates(make_dirty_documents(cramped, corpus), path),
        expected_exact_dedup_rows(corpus),
    )

    index = HashIndex(cramped, path)
    slots = records(index.directory())
    slots_per_bucket = Counter(slot["bucket"] for slot in slots)
    assert all(
        slots_per_bucket[slot["bucket"]] == 2 ** (slot["global_depth"] - slot["depth"])
        for slot in slots
    )
    assert len({slot["depth"] for slot in slots}) > 2 and len(
        {slot["slot"] for slot in slots}
    ) == len(slots)
    assert (
        max(entry["copies"] for entry in records(index.entries())) < 15
    ), "27 copies must be spread over pages"

    spaced_doc_id = next(doc_id for doc_id, text in corpus.items() if text == "o n e")
    assert_rows(
        index.find(make_documents(cramped, {1: "\none", 2: "none"})),
        [(1, spaced_doc_id), (2, None)],
    )


def test_hash_collisions_are_chained_and_resolved_by_byte_comparison(spark, tmp_path):
    corpus = edge_case_corpus()
    index = HashIndex.build(make_documents(spark, corpus), str(tmp_path), hash_bits=2)
    assert_rows(index.groups(), expected_exact_dedup_rows(corpus))
    assert max(entry["link"] for entry in records(index.entries())) > 3


def test_incremental_index_groups_match_full_build(cramped, tmp_path):
    corpus = edge_case_corpus()
    initial = {
        doc_id: text
        for doc_id, text in corpus.items()
        if doc_id % 7 == 0 and len(text or "") < 2000
    }
    index = HashIndex.build(make_documents(cramped, initial), str(tmp_path))
    initial_depth = index.directory().first()["global_depth"]
    index.extend(
        make_dirty_documents(
            cramped, {**corpus, **dict.fromkeys(initial, "a known id keeps its text")}
        )
    )
    index.extend(make_documents(cramped, {1000: "o  n  e"}))
    assert_rows(index.groups(), expected_exact_dedup_rows({**corpus, 1000: "o  n  e"}))

    slots = records(index.directory())
    assert slots[0]["global_depth"] > initial_depth and len(
        {slot["slot"] for slot in slots}
    ) == len(slots)
    assert (
        4 <= index.entries().filter("generation = 2").count() < len(corpus) / 3
    ), "one bucket must be rewritten"


def test_failed_index_extension_is_not_committed_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    corpus, (source, target, index_path) = {1: "a b", 2: "ab", 3: None}, (
        str(tmp_path / name) for name in "abc"
    )
    make_documents(spark, corpus).write.parquet(source)
    index = HashIndex.build(make_documents(spark, {}), index_path)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(exact_dedup, "_chains", None)
        index.extend(make_documents(spark, corpus))
    assert index.entries().isEmpty()

    main(["extend-index", source, target, "--index", index_path])
    assert_rows(spark.read.parquet(target), expected_exact_dedup_rows(corpus))
    with pytest.raises(FileExistsError):
        HashIndex.build(make_documents(spark, corpus), index_path)


@pytest.mark.parametrize("scale", [0.05, 1, 20])
def test_signature_match_rate_approximates_weighted_jaccard(scale):
    rng = np.random.default_rng(1)
    weights_a = rng.uniform(0.1, 3, 40) * scale
    weights_b = weights_a * rng.uniform(0.3, 2, 40)
    sets = WeightedSets(
        np.tile(np.arange(40, dtype=np.uint64), 2),
        np.r_[weights_a, weights_b],
        np.array([0, 40, 80]),
    )
    signatures = compute_signatures(sets, 4000)
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert signatures.all() and (
        signatures[0] == signatures[1]
    ).mean() == pytest.approx(similarity, abs=0.03)
    assert (compute_signatures(sets.take(np.array([1])), 4000) == signatures[1]).all()


def test_near_duplicate_clusters_match_all_pairs_comparison(cramped):
    corpus = edge_case_corpus()
    assert_rows(
        find_near_duplicates(make_dirty_documents(cramped, corpus)),
        expected_near_dedup_rows(corpus),
    )


def test_tiled_comparison_finds_edges_missed_by_pivots(cramped, monkeypatch):
    rng = random.Random(4)
    tile_edges = []
    original_links_in_tiles = near_dedup._links_in_tiles
    variants = [random_text(rng, 300)]
    for _ in range(60):
        variants.append(
            replace_random_words(rng, rng.choice(variants[:12]), rng.randint(2, 7))
        )
    corpus = dict(enumerate(variants + variants[:1] * 9))

    def spy_links_in_tiles(*args):
        edges_df = original_links_in_tiles(*args)
        tile_edges.extend(edges_df.collect())
        return edges_df

    monkeypatch.setattr(near_dedup, "_links_in_tiles", spy_links_in_tiles)
    coarse_lsh = near_dedup.Similarity(bands=8, band_size=1)
    assert_rows(
        find_near_duplicates(make_documents(cramped, corpus), coarse_lsh),
        expected_near_dedup_rows(corpus),
    )
    assert tile_edges


def test_similarity_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = random_text(random.Random(1), 200).split()
    corpus = {
        n_shingles: " ".join(words[: n_shingles + 4])
        for n_shingles in (50, 64, 80, 100, 126)
    }
    clusters_df = find_near_duplicates(make_documents(spark, corpus)).select(
        "doc_id", "class_id"
    )
    assert_rows(clusters_df, [(50, 50), (64, 64), (80, 64), (100, 64), (126, 126)])


def test_shared_passage_does_not_trigger_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_links_in_tiles", None)
    rng = random.Random(2)
    passage = random_text(rng, 100)
    corpus = {
        doc_id: f"{passage} own{doc_id} {random_text(rng, 15 + doc_id % 20)}"
        for doc_id in range(200)
    }
    assert (
        find_near_duplicates(make_documents(spark, corpus)).filter("kept").count()
        == 200
    )
