"""Small synthetic test corpora and pure-Python reference implementations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardscreen.llm.corpus import WORD_PATTERN
from tests.support import frame

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
CONFLICTING_COLUMNS = (
    "kept",
    "block",
    "row",
    "rank",
    "key",
    "hash",
    "bucket",
    "words",
    "lines",
    "start",
    "ids",
    "offset",
    "a.b",
)

Corpus = dict[int, str | None]


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate random words, some containing non-ASCII characters."""
    syllables = [
        "ka",
        "to",
        "mi",
        "ren",
        "sul",
        "é",
        "ß",
        "dor",
        "va",
        "字",
        "pe",
        "lu",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_replacements: int) -> str:
    """Replace ``n_replacements`` randomly chosen words in the text."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_replacements):
        words[i] = random_text(rng, 1)
    return " ".join(words)


def edge_case_corpus() -> Corpus:
    """Build a corpus of exact and near duplicates, shared passages, and periodic, very long, blank and null texts."""
    rng = random.Random(7)
    passage = random_text(rng, 60)
    duplicate_text = random_text(rng, 120)
    texts = [
        None,
        None,
        "",
        "",
        " \t\n",
        "one",
        "one",
        "o n e",
        "\0" * 120,
        "\0" * 70 + "x",
        "a" * 3000,
        "ab " * 400,
    ]
    texts += [
        "a" * 49,
        "a" * 50,
        "é" * 25 + "😀",
        "è" + "é" * 25 + "😁",
        "\u00a0",
        "x\x1cy\u2003z\r\nw\x0b\x0cv",
    ]
    texts += [random_text(rng, rng.randint(1, 150)) for _ in range(30)]
    texts += [duplicate_text] * 25 + [
        duplicate_text.replace(" ", "  ", 3),
        duplicate_text.replace(" ", "\n", 5),
    ]
    texts += [
        replace_random_words(rng, duplicate_text, rng.randint(1, 5)) for _ in range(30)
    ]
    texts += [
        f"{random_text(rng, rng.randint(0, 20))} {passage} {random_text(rng, n_words)}"
        for n_words in range(25)
    ]
    texts += [
        f"{random_text(rng, 12_000)} {passage}",
        f"{passage}\n{passage}\n{random_text(rng, 30)}",
    ]
    doc_ids = rng.sample(range(-500, 500), len(texts) - 2) + [2**63 - 1, -(2**63)]
    return dict(zip(doc_ids, texts, strict=True))


def make_documents(spark: SparkSession, corpus: Corpus) -> DataFrame:
    """Build a documents DataFrame from the corpus, with a single language and source."""
    return frame(
        spark,
        DOCUMENT_SCHEMA,
        [
            (doc_id, text, "en", "web", len(text or ""))
            for doc_id, text in corpus.items()
        ],
    )


def make_dirty_documents(spark: SparkSession, corpus: Corpus) -> DataFrame:
    """Extend ``make_documents`` with duplicate rows, duplicate IDs and null IDs that deduplication should drop.

    Also adds columns whose names collide with the operators' internal columns.
    """
    clean_df = make_documents(spark, corpus)
    duplicate_id_rows = [
        (doc_id, None, None, None, None)
        for doc_id, text in list(corpus.items())[::9]
        if text
    ]
    invalid_df = frame(
        spark,
        DOCUMENT_SCHEMA,
        [(None, "no id " * 40, "en", "web", 0), (None,) * 5, *duplicate_id_rows],
    )
    dirty_df = clean_df.union(clean_df.filter("doc_id % 5 = 0")).union(invalid_df)
    return dirty_df.select(
        "*", *(lit("other").alias(name) for name in CONFLICTING_COLUMNS)
    ).repartition(3)


def sha256(data: str | bytes) -> str:
    """Return the SHA-256 hex digest, encoding strings as UTF-8."""
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(WORD_PATTERN, text or "")


def mask_to_spans(mask: Iterable[bool]) -> list[dict[str, int]]:
    """Convert a boolean mask to half-open spans of consecutive True values."""
    spans, offset = [], 0
    for is_covered, run in groupby(mask):
        start, offset = offset, offset + len(list(run))
        spans += [{"start": start, "end": offset}] * is_covered
    return spans


def covered_by_repeats(
    tokens_by_doc: dict[int, bytes | tuple], window_size: int, within_document: bool
) -> dict[int, list[bool]]:
    """Return a mask per document marking the bytes or tokens covered by a previously seen window."""
    first_seen, masks = {}, {}
    for doc_id, tokens in sorted(tokens_by_doc.items()):
        masks[doc_id] = [False] * len(tokens)
        for start in range(len(tokens) - window_size + 1):
            position = (doc_id, start * within_document)
            if (
                first_seen.setdefault(tokens[start : start + window_size], position)
                != position
            ):
                masks[doc_id][start : start + window_size] = [True] * window_size
    return masks


def near_duplicate_clusters(corpus: Corpus) -> dict[int, int]:
    """Map each document to its cluster, using weighted Jaccard similarity on all pairs sharing a five-word shingle."""
    shingles, inverted_index = {}, {}
    for doc_id, text in corpus.items():
        words = split_words(text)
        shingles[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
        for shingle in shingles[doc_id]:
            inverted_index.setdefault(shingle, []).append(doc_id)
    clusters = {doc_id: doc_id for doc_id in corpus}
    for a, b in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }:
        low, high = sorted((clusters[a], clusters[b]))
        if (
            low != high
            and 5 * (shingles[a] & shingles[b]).total()
            >= 4 * (shingles[a] | shingles[b]).total()
        ):
            clusters = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return clusters


def text_counts(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
