from __future__ import annotations

import random

from cardscreen.llm.quality import judge_quality
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_documents,
    edge_case_corpus,
    random_text,
    text_counts,
    make_dirty_documents,
)
from tests.support import assert_rows, frame

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_counts_match_reference_implementation(cramped):
    corpus = {
        **edge_case_corpus(),
        1001: "a b c a b c d\n#\n\n#\n \n \n#\r\n<*> x x x x",
        1002: "ab c d a bc d",
    }
    counts_df = judge_quality(make_dirty_documents(cramped, corpus)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_rows(
        counts_df, [(doc_id, *text_counts(text)) for doc_id, text in corpus.items()]
    )


def test_small_corpus_applies_only_base_rules_at_exact_thresholds(spark):
    def text(n_unique: int, n_repeated: int) -> str:
        return " ".join(
            [f"#u{n}" for n in range(n_unique)]
            + [f"t{n}" for n in range(n_repeated)] * 2
        )

    result = judge_quality(
        make_documents(
            spark, {1: text(49, 0), 2: text(50, 0), 3: text(50, 25), 4: text(49, 25)}
        )
    )
    assert_rows(
        result.select("doc_id", "base_failed", "kept"),
        [(n, n in (1, 4), n in (2, 3)) for n in range(1, 5)],
    )


def test_outlier_thresholds_depend_on_source(spark):
    rng = random.Random(3)

    def symbol_heavy_text() -> str:
        return random_text(rng, 100).replace(" ", "* ", 50)

    groups = [
        ("en", "prose"),
        ("en", "prose"),
        ("en", "prose"),
        ("en", "prose"),
        ("en", "code"),
        (None, None),
    ]
    rows = [
        (
            doc_id,
            random_text(rng, 100) if source == "prose" else symbol_heavy_text(),
            lang,
            source,
            None,
        )
        for doc_id, (lang, source) in enumerate(groups * 40)
    ]
    cases = {
        -1: ("en", "prose"),
        -2: ("en", "code"),
        -3: ("en", "rare"),
        -4: (None, "rare"),
        -5: ("xx", "rare"),
    }
    rows += [
        (doc_id, symbol_heavy_text(), *group, None) for doc_id, group in cases.items()
    ]
    rejected_df = (
        judge_quality(frame(spark, DOCUMENT_SCHEMA, rows))
        .filter("NOT kept")
        .select("doc_id", "outliers")
    )
    assert_rows(rejected_df, [(-1, ["symbol_share"]), (-3, ["symbol_share"])])
