from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardscreen.llm import sorted_runs, suffix_dedup
from cardscreen.llm.corpus import BlockedCorpus, plan_shuffle_hops
from cardscreen.llm.count_min import estimate_counts, with_repeat_estimates
from cardscreen.llm.sorted_runs import (
    to_sort_keys,
    common_prefix_lengths,
    front_code,
    front_decode,
    merge_runs,
)
from cardscreen.llm.substring_dedup import _assign_buckets, remove_repeated_windows
from cardscreen.llm.suffix_dedup import remove_repeated_passages
from cardscreen.llm.workspace import workspace
from tests.llm.corpora import (
    covered_by_repeats,
    make_documents,
    edge_case_corpus,
    mask_to_spans,
    make_dirty_documents,
    split_words,
)
from tests.support import assert_rows, frame, records


def lcp_array(strings: np.ndarray) -> np.ndarray:
    return np.r_[0, common_prefix_lengths(strings[:-1], strings[1:])]


def remove_repeated_bytes(corpus, width):
    texts = {doc_id: (text or "").encode() for doc_id, text in corpus.items()}
    for doc_id, mask in covered_by_repeats(texts, width, within_document=False).items():
        deduped = bytes(compress(texts[doc_id], (not is_repeat for is_repeat in mask)))
        yield doc_id, len(mask), mask_to_spans(mask), deduped


@settings(max_examples=40, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 300),
    st.sampled_from([1, 2, 256]),
    st.integers(1, 12),
)
def test_front_coding_round_trips_and_merge_returns_sorted_order_with_lcp(
    seed, n_runs, alphabet_size, width
):
    rng = np.random.default_rng(seed)
    runs = [
        rng.integers(0, alphabet_size, (rng.integers(1, 20), width), np.uint8)
        for _ in range(n_runs)
    ]
    runs = [run[np.argsort(to_sort_keys(run))] for run in runs]
    strings = np.vstack(runs)
    lcp = np.concatenate([lcp_array(run) for run in runs])
    suffixes = front_code(strings, lcp)
    assert (
        len(suffixes) == strings.size - lcp.sum()
        and (front_decode(suffixes, lcp, width) == strings).all()
    )

    order, merged_lcp = merge_runs(
        strings, lcp, np.repeat(np.arange(n_runs), [len(run) for run in runs])
    )
    assert sorted(order) == list(range(len(strings)))
    assert list(map(bytes, strings[order])) == sorted(map(bytes, strings))
    assert (merged_lcp == lcp_array(strings[order])).all()


def test_loser_tree_skips_known_common_prefix():
    class ReadSpy:
        def __init__(self, windows):
            self.windows = windows
            self.shape = windows.shape
            self.offsets = []

        def __getitem__(self, indices):
            self.offsets += list(indices % self.shape[1])
            return self.windows[indices]

    strings = np.c_[np.full((200, 30), 7), np.r_[0:200:2, 1:200:2]].astype(np.uint8)
    spy = ReadSpy(
        np.lib.stride_tricks.sliding_window_view(np.pad(strings.ravel(), (0, 31)), 31)
    )
    trees = sorted_runs._LoserTrees(spy, np.arange(200))
    order, _ = trees.merge(np.full(200, 30), np.array([0, 100, 200]), np.arange(2))
    assert list(strings[order, -1]) == list(range(200))
    assert spy.offsets[:2] == [0, 0] and set(spy.offsets[2:]) == {30}


def test_count_min_sketch_never_underestimates_and_rarely_overestimates():
    hashes = np.random.default_rng(0).integers(0, 2**32, 60_000, np.uint32)
    estimates = estimate_counts(
        np.r_[hashes, hashes[:1000]], np.r_[np.ones(60_000), np.full(1000, 2)]
    )
    assert (estimates[:1000] >= 3).all() and (estimates >= 1).all()
    assert (estimates[1000:60_000] > 1).mean() < 1 / 300


def test_multi_hop_sketch_merge_finds_all_repeats_with_few_false_positives(cramped):
    blocks = BlockedCorpus(
        BlockedCorpus.of(make_documents(cramped, dict.fromkeys(range(3000)))).docs,
        count=100,
    )
    assert plan_shuffle_hops(cramped, blocks.count) == [125, 25, 5, 1]
    candidates_df = with_repeat_estimates(
        blocks,
        lambda block: (None, block.doc_ids.astype(np.uint64) % np.uint64(2500)),
        lambda block, _, is_repeat: pa.table({"doc_id": block.doc_ids[is_repeat]}),
        "doc_id BIGINT",
    )
    candidate_ids = {row["doc_id"] for row in records(candidates_df)}
    assert (
        candidate_ids >= {*range(500), *range(2500, 3000)} and len(candidate_ids) < 1020
    )


@pytest.mark.parametrize("width", [50, 7])
def test_repeated_passage_removal_matches_brute_force(cramped, width):
    corpus = (
        edge_case_corpus()
        if width == 50
        else {key: (text or "")[:150] for key, text in edge_case_corpus().items()}
    )
    deduped_df = remove_repeated_passages(make_dirty_documents(cramped, corpus), width)
    assert_rows(deduped_df, remove_repeated_bytes(corpus, width))


def test_ranges_are_sliced_without_data_loss_when_splitters_are_capped(
    cramped, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "_MAX_SPLITTERS", 2)
    corpus = edge_case_corpus()
    assert_rows(
        remove_repeated_passages(make_documents(cramped, corpus)),
        remove_repeated_bytes(corpus, 50),
    )


def test_whole_characters_option_preserves_utf8_boundaries(spark):
    docs_df = make_documents(
        spark, {1: "é" + "x" * 50 + "😀", 2: "©" + "x" * 50 + "😁"}
    )
    deduped = (
        remove_repeated_passages(docs_df, whole_characters=True)
        .filter("doc_id = 2")
        .first()
        .kept
    )
    assert deduped.decode() == "©😁"


@pytest.mark.parametrize("width", [20, 1])
def test_repeated_window_removal_matches_brute_force(cramped, width):
    corpus = edge_case_corpus()
    words = {doc_id: tuple(split_words(text)) for doc_id, text in corpus.items()}
    expected = [
        (
            doc_id,
            len(mask),
            mask_to_spans(mask),
            " ".join(compress(words[doc_id], (not is_repeat for is_repeat in mask))),
        )
        for doc_id, mask in covered_by_repeats(
            words, width, within_document=True
        ).items()
    ]
    assert_rows(
        remove_repeated_windows(make_dirty_documents(cramped, corpus), width), expected
    )


def test_bucketing_spreads_skewed_key_and_colocates_identical_windows(cramped):
    rows = [
        (doc_id, 5, 4, 99, f"{doc_id % 400} common phrase {doc_id}")
        for doc_id in range(800)
    ]
    pieces_df = frame(
        cramped,
        "doc_id BIGINT, start BIGINT, length BIGINT, route BIGINT, text STRING",
        rows,
    )
    with workspace(cramped) as scratch:
        bucketed_rows = records(_assign_buckets(pieces_df, 3, scratch))
    assert {
        (row["start"], row["text"]) for row in bucketed_rows if row["doc_id"] == 401
    } == {
        (5, "1 common phrase"),
        (6, "common phrase 401"),
    }
    assert len({(row["text"], row["bucket"]) for row in bucketed_rows}) == 1200
    assert np.bincount([row["bucket"] for row in bucketed_rows]).max() < 400
