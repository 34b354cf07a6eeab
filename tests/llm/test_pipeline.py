from __future__ import annotations

import random

import pytest

import corpus_pipeline
from cardscreen.expected import load_expected_sql
from cardscreen.llm import queries
from cardscreen.llm.__main__ import main
from cardscreen.store.scratch import materialize
from tests.llm import corpora
from tests.llm.corpora import (
    make_documents,
    edge_case_corpus,
    random_text,
    replace_random_words,
    make_dirty_documents,
)
from tests.support import assert_matches_sql, assert_rows, data_folder, records

QUERIES = [
    queries.suffix_array_dedup,
    queries.license_scan,
    queries.best_fit_packing,
    queries.quality_rules,
    queries.substring_dedup,
    queries.minhash_near_dedup,
    queries.exact_dedup,
    queries.byte_bpe_round_trip,
]


def collect_corpus(docs_df) -> corpora.Corpus:
    return {row["doc_id"]: row["text"] for row in records(docs_df)}


@pytest.mark.parametrize("query", [queries.exact_dedup, queries.substring_dedup])
def test_query_matches_reference_sql(spark, query):
    data_dir = data_folder("sf0.001")
    assert_matches_sql(
        query(spark, data_dir), load_expected_sql(query.__name__), data_dir
    )


def test_queries_match_brute_force_on_sample_data(spark):
    data_dir = data_folder("sf0.001")
    corpus = collect_corpus(queries.read_documents(spark, data_dir))
    clusters_df = queries.minhash_near_dedup(spark, data_dir).select(
        "doc_id", "class_id"
    )
    assert_rows(clusters_df, corpora.near_duplicate_clusters(corpus).items())

    texts = {doc_id: text.encode() for doc_id, text in corpus.items()}
    expected = []
    for doc_id, mask in corpora.covered_by_repeats(
        texts, 50, within_document=False
    ).items():
        deduped = bytes(
            byte for byte, is_repeat in zip(texts[doc_id], mask) if not is_repeat
        )
        expected.append(
            (
                doc_id,
                len(mask),
                sum(mask),
                len(corpora.mask_to_spans(mask)),
                corpora.sha256(deduped),
            )
        )
    assert_rows(queries.suffix_array_dedup(spark, data_dir), expected)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    make_documents(spark, {}).write.parquet(str(tmp_path / "documents.parquet"))
    assert not query(spark, str(tmp_path)).collect()


def test_cli_runs_pack_operator(spark, tmp_path):
    make_documents(spark, {1: "the the the", 2: "the", 3: "the"}).write.parquet(
        f"{tmp_path}/documents"
    )
    main(
        [
            "pack",
            f"{tmp_path}/documents",
            f"{tmp_path}/sequences",
            "--sequence-tokens",
            "4",
        ]
    )
    sequences_df = spark.read.parquet(f"{tmp_path}/sequences").select(
        "doc_ids", "offsets"
    )
    assert_rows(sequences_df, [([1], [0]), ([2, 3], [0, 2])])


def test_pipeline_applies_all_stages_despite_executor_loss(spark, tmp_path, losses):
    rng = random.Random(5)
    clean_text = random_text(rng, 200)
    shared_passage = random_text(rng, 60)
    unique_text = random_text(rng, 80)
    corpus = {
        1: clean_text,
        2: "too short",
        3: f"{clean_text}\n",
        4: replace_random_words(rng, clean_text, 1),
        5: None,
    }
    corpus |= {
        6: f"{random_text(rng, 90)}!{shared_passage}",
        7: f"{unique_text}?{shared_passage}",
        8: shared_passage,
    }
    make_documents(spark, corpus).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))

    expected_docs_df = make_documents(
        spark, {3: corpus[3], 6: corpus[6], 7: f"{unique_text}?"}
    )
    assert_rows(packed_df, corpus_pipeline.pack_sequences(spark, expected_docs_df, ""))
    assert packed_df.select("sequence_id").distinct().count() == 1


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_and_values_of_dirty_rows(spark, name, stage):
    corpus = edge_case_corpus()
    docs_df = make_dirty_documents(spark, corpus)
    result_df = materialize(stage(spark, docs_df, ""))
    rows = records(result_df)
    assert result_df.dtypes == docs_df.dtypes and 0 < len(rows) == len(
        collect_corpus(result_df)
    ) < len(corpus)
    assert all(
        row["n_chars"] == len(row["text"] or "")
        and row["kept"] == row["a.b"] == "other"
        for row in rows
    )
    assert (name == "suffix_array_dedup") == any(
        row["text"] != corpus[row["doc_id"]] for row in rows
    )
