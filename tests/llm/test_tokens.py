from __future__ import annotations

import base64
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardscreen.llm import bpe, queries, word_cache
from cardscreen.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_best_fit_decreasing,
    tokenize_into_pieces,
    place_pieces,
)
from cardscreen.llm.queries import (
    BYTE_BPE_RANKS,
    PACKING_TOKENIZER,
    resolve_tokenizer_path,
)
from tests.llm.corpora import edge_case_corpus, sha256, make_dirty_documents
from tests.support import assert_rows, data_folder, frame, records

FRAGMENTS = [
    *"aaest .,'\n\r\t0é字😀\u00a0\u2003\u3000\u0085\x1c\u0301ΣİS=-",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]
edge_case_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@cache
def merging_encoder(name: str = BYTE_BPE_RANKS) -> tiktoken.Encoding:
    lines = (
        line.rpartition(b" ")
        for line in Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def prefix_encoder(name: str = BYTE_BPE_RANKS) -> bpe.PrefixEncoder:
    return bpe.PrefixEncoder(*bpe.load_vocabulary(resolve_tokenizer_path(name)))


@cache
def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))


def word_ids(text: str) -> list[int]:
    return word_tokenizer().encode(text, add_special_tokens=False).ids


def encode_with_word_cache(texts, encode) -> list[list[int]]:
    batches = [
        pa.record_batch({"text": pa.array(texts[i : i + 3], pa.string())})
        for i in range(0, len(texts), 3)
    ]
    encoded_batches = word_cache.encode_by_word(
        batches, lambda words: list(map(encode, words))
    )
    return [row for _, ids in encoded_batches for row in ids.to_pylist()]


@pytest.mark.parametrize("name", [BYTE_BPE_RANKS, "byte_bpe_multi_50k.tiktoken"])
@settings(max_examples=150, deadline=None)
@given(
    texts=st.lists(
        edge_case_texts | st.text(st.characters(exclude_categories=["Cs"])), max_size=5
    )
)
def test_prefix_encoder_matches_tiktoken(name, texts):
    assert encode_with_word_cache(texts, prefix_encoder(name).encode) == list(
        map(merging_encoder(name).encode_ordinary, texts)
    )


@settings(max_examples=150, deadline=None)
@given(st.lists(edge_case_texts, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode_with_word_cache(texts, word_ids) == list(map(word_ids, texts))


def test_unicode_character_classes_match_tiktoken():
    # An apostrophe attaches to a preceding symbol, or else to the next letter, so token IDs reveal the character class.
    code_points = [*range(0xD800), *range(0xF900, 0x20000), *range(0x20000, 0x40000, 7)]
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    assert np.array_equal(
        prefix_encoder().encode(text), merging_encoder().encode_ordinary(text)
    )


def test_splitter_keeps_long_matches_intact():
    matches = ["字" * 500_000, "\u2003" * 499_999, "\u2003", "é"]
    assert list(
        map(len, bpe.make_splitter(bpe.SPLIT_PATTERN)("".join(matches)))
    ) == list(map(len, matches))


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(word_cache, "_CACHE_BYTES", 500)
    texts = [(text or "")[:500] for text in edge_case_corpus().values()]
    assert encode_with_word_cache(texts, word_ids) == list(map(word_ids, texts))


def test_incremental_encoding_matches_tiktoken_for_every_prefix():
    encoder = prefix_encoder()
    word = "antidisestablishmentarianismaaaaaaaaaathethethe"
    encoder.truncate(0)
    for length, letter in enumerate(word, start=1):
        encoder.append(letter.encode())
        assert encoder.ids() == merging_encoder().encode_ordinary(word[:length])


@settings(max_examples=200, deadline=None)
@given(edge_case_texts, edge_case_texts, edge_case_texts, edge_case_texts)
def test_edit_matches_reencoding_edited_text(prefix, old, new, suffix):
    encode = merging_encoder().encode_ordinary
    start = len(prefix.encode())
    edited_ids = prefix_encoder().edit(
        encode(prefix + old + suffix), start, start + len(old.encode()), new
    )
    assert edited_ids == encode(prefix + new + suffix)


@pytest.mark.parametrize(
    ("start", "end", "edited"),
    [
        (99, 99, "a café trees"),
        (-4, 1, "s café tree"),
        (7, 2, "a cafés tree"),
        (6, 7, "a cafs tree"),
    ],
)
def test_edit_normalizes_invalid_offsets(start, end, edited):
    encode = merging_encoder().encode_ordinary
    assert prefix_encoder().edit(encode("a café tree"), start, end, "s") == encode(
        edited
    )


def test_encode_decode_round_trips_every_row(cramped):
    docs_df = make_dirty_documents(cramped, edge_case_corpus())
    ranks_path = resolve_tokenizer_path(BYTE_BPE_RANKS)
    texts = [(row["doc_id"], row["text"] or "") for row in records(docs_df)]
    expected = [
        (doc_id, merging_encoder().encode_ordinary(text), text.encode())
        for doc_id, text in texts
    ]
    assert_rows(
        bpe.decode_documents(bpe.encode_documents(docs_df, ranks_path), ranks_path),
        expected,
    )


def test_apply_edits_appends_deletes_and_inserts(spark):
    encode = merging_encoder().encode_ordinary
    ids = encode("one tw three")
    rows = [
        (1, ids, None, None, "s"),
        (2, ids, 3, 6, None),
        (3, ids, 6, 6, "o"),
        (None, None, None, None, "new"),
    ]
    edits_df = frame(
        spark,
        "doc_id BIGINT, ids ARRAY<INT>, start INT, end INT, replacement STRING",
        rows,
    )
    texts = {1: "one tw threes", 2: "one three", 3: "one two three", None: "new"}
    assert_rows(
        bpe.apply_edits(edits_df, resolve_tokenizer_path(BYTE_BPE_RANKS)),
        [(key, encode(texts[key])) for key in texts],
    )


def test_query_digests_match_reference_tokenizers(spark):
    data_dir = data_folder("sf0.001")
    texts = {
        row["doc_id"]: row["text"]
        for row in records(queries.read_documents(spark, data_dir))
    }
    encoded = {
        doc_id: merging_encoder().encode_ordinary(text)
        for doc_id, text in texts.items()
    }
    digests = [
        (key, len(ids), sha256(" ".join(map(str, ids))), sha256(texts[key]))
        for key, ids in encoded.items()
    ]
    assert_rows(queries.byte_bpe_round_trip(spark, data_dir), digests)

    expected_pieces = []
    for doc_id, text in texts.items():
        ids = np.array([*word_ids(text), 1], "<u4")
        for piece_index, piece_tokens in enumerate(
            np.split(ids, range(4096, len(ids), 4096))
        ):
            expected_pieces.append(
                (
                    doc_id,
                    piece_index,
                    4096 * piece_index,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    assert_rows(
        queries.best_fit_packing(spark, data_dir).drop("sequence_id", "offset"),
        expected_pieces,
    )


def test_best_fit_assigns_item_to_fullest_bin_with_capacity():
    bins, offsets = pack_best_fit_decreasing(np.array([1, 7, 5, 4, 3]), 10)
    assert list(zip(bins, offsets)) == [(1, 9), (0, 0), (1, 0), (1, 5), (0, 7)]


def test_packed_sequences_contain_each_token_once_with_low_overhead(cramped):
    corpus = edge_case_corpus()
    config = PackingConfig(capacity=512, nearly_full=0.98, group_pieces=24, fan_in=2)
    pieces_df = tokenize_into_pieces(
        make_dirty_documents(cramped, corpus),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        1,
        config,
    )
    placed_df = place_pieces(pieces_df, config)
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in records(assemble_sequences(placed_df))
    }

    tokens_by_doc = defaultdict(list)
    for piece in records(placed_df.orderBy("doc_id", "piece")):
        assert (
            piece["start"]
            == 512 * piece["piece"]
            == len(tokens_by_doc[piece["doc_id"]])
        )
        tokens_by_doc[piece["doc_id"]] += list(
            sequences[piece["sequence_id"]][piece["offset"] :][: piece["length"]]
        )
    assert tokens_by_doc == {
        doc_id: [*word_ids(text or ""), 1] for doc_id, text in corpus.items()
    }
    lengths = [len(ids) for ids in sequences.values()]
    assert max(lengths) == 512 and sum(lengths) == sum(map(len, tokens_by_doc.values()))
    assert len(lengths) <= 1.03 * (
        pack_best_fit_decreasing(placed_df.toArrow()["length"].to_numpy(), 512)[0].max()
        + 1
    )


@pytest.mark.parametrize(("length", "sequences"), [(6, 40), (5, 20)])
def test_underfilled_bins_merge_across_groups_when_they_fit(spark, length, sequences):
    pieces_df = frame(
        spark,
        "doc_id BIGINT, piece INT, length BIGINT",
        [(doc_id, 0, length) for doc_id in range(40)],
    )
    placements = records(
        place_pieces(pieces_df, PackingConfig(capacity=10, group_pieces=5, fan_in=3))
    )
    assert len({(row["sequence_id"], row["offset"]) for row in placements}) == 40
    assert len({row["sequence_id"] for row in placements}) == sequences
