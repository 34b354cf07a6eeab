"""Quality rules whose thresholds adapt to each language and source.

Typical word lengths and symbol ratios vary by language and by source, such as a forum versus a manual. Each
signal is therefore summarised per peer group (language and source) in a mergeable KLL quantile sketch, and a
document is rejected when it falls outside its group's Tukey fences. Unlike a percentile cutoff, these fences reject
nothing in a clean source. Only built-in DataFrame functions are used, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cardscreen.llm.corpus import WORD_PATTERN, deduplicate_by_doc_id
from cardscreen.llm.workspace import workspace
from cardscreen.operators.joins import lookup_join
from cardscreen.store.scratch import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
_PHRASE_WORDS = 3
_SKETCH_SIZE = 4096
_MERGE_GROUPS = 256
_PEER_GROUP_KEYS = (("lang", "source"), ("lang",), ())


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts. ``least_spread`` is a floor on the interquartile range, for low-variance groups."""

    name: str
    count: str
    per: str
    least_spread: float
    can_be_too_low: bool = False


SIGNALS = (
    Signal(
        "word_length", "word_chars", "n_words", least_spread=0.5, can_be_too_low=True
    ),
    Signal("symbol_share", "n_symbols", "n_words", least_spread=0.03),
    Signal("repeated_line_share", "n_dup_lines", "n_lines", least_spread=0.15),
    Signal("repeated_word_share", "n_repeat_words", "n_words", least_spread=0.1),
)


@dataclass(frozen=True)
class QualityRules:
    """Settings for the two global base rules and the adaptive thresholds."""

    min_words: int = 50
    max_repeat_percent: int = 50
    signals: Sequence[Signal] = SIGNALS
    fence: float = 3.0
    """Distance from a quartile to its threshold, in interquartile ranges; 3 is Tukey's fence for extreme outliers."""
    min_peers: int = 30
    """Minimum group size. Smaller groups fall back from source to language, then corpus, then no thresholds."""


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each document's counts, signals and pass/fail result. The input also needs ``lang`` and ``source``.

    ``base_failed`` documents are too short or too repetitive for any source and are excluded from threshold fitting.
    ``outliers`` lists the signals outside their thresholds, and ``kept`` is true when both checks pass.

    Null or empty text has no words and fails. Thresholds are inclusive, and texts are never truncated. A null
    language or source forms its own group. Null and duplicate ids are handled as in ``deduplicate_by_doc_id``.
    Quartiles are exact for groups of up to 4,096 documents, with a rank error within about 0.1% above that.
    """
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    counts = count_text_features(
        deduplicate_by_doc_id(docs.select("doc_id", "text", "lang", "source"))
    )
    signal_cols = {
        signal.name: try_divide(signal.count, signal.per) for signal in rules.signals
    }
    base_failed = (col("n_words") < rules.min_words) | too_repetitive
    with workspace(docs.sparkSession):
        metrics = materialize(
            counts.withColumns({**signal_cols, "base_failed": base_failed})
        )
        thresholds = materialize(
            fit_thresholds(metrics.filter("NOT base_failed AND n_words > 0"), rules)
        )

    joined = _join_peer_groups(metrics, thresholds, _PEER_GROUP_KEYS[0])
    fences = col("fences")
    violations = [
        when(~col(name).between(fences[name]["low"], fences[name]["high"]), name)
        for name in signal_cols
    ]
    flagged = joined.withColumn("outliers", array_compact(array(*violations))).drop(
        "fences"
    )
    return flagged.withColumn("kept", ~col("base_failed") & (size("outliers") == 0))


def fit_thresholds(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``fences`` per ``lang`` and ``source``: each signal's ``low`` and ``high``, or null if none apply.

    Each task sketches its own rows. The sketches are merged in two stages, so that a skewed source does not send
    all of its sketches to one task, and are then rolled up to the language and corpus levels.
    """
    names = [signal.name for signal in rules.signals]
    merge_aggs = [
        F.sum("peers").alias("peers"),
        *(kll_merge_agg_double(n, _SKETCH_SIZE).alias(n) for n in names),
    ]
    salted = metrics.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
    partial_sketches = salted.groupBy(*_PEER_GROUP_KEYS[0], "merge_group").agg(
        F.count("*").alias("peers"),
        *(kll_sketch_agg_double(name, _SKETCH_SIZE).alias(name) for name in names),
    )
    sketches = materialize(
        partial_sketches.groupBy(*_PEER_GROUP_KEYS[0]).agg(*merge_aggs)
    )

    fences = struct(
        *(
            _compute_fences(signal, rules.fence).alias(signal.name)
            for signal in rules.signals
        )
    )
    groups = sketches.select(*_PEER_GROUP_KEYS[0])
    for level, group_keys in enumerate(_PEER_GROUP_KEYS):
        sketches = sketches.groupBy(*group_keys).agg(*merge_aggs) if level else sketches
        eligible = sketches.filter(col("peers") >= rules.min_peers)
        groups = _join_peer_groups(
            groups,
            eligible.select(*group_keys, fences.alias(f"fences_{level}")),
            group_keys,
        )
    return groups.select(
        *_PEER_GROUP_KEYS[0],
        coalesce(*(f"fences_{level}" for level in range(len(_PEER_GROUP_KEYS)))).alias(
            "fences"
        ),
    )


def count_text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang`` and ``source`` with the counts used to compute the signals.

    ``word_chars`` counts code points in words, ``n_lines`` lines containing a word, ``n_dup_lines`` those that
    duplicate an earlier line, and ``n_repeat_words`` words in any trigram that occurs more than once in the text.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    tokenized = docs.select(
        *("doc_id", "lang", "source"),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("n_symbols"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    gaps = transform(
        "repeats",
        lambda start, i: least(get("repeats", i + 1) - start, lit(_PHRASE_WORDS)),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": aggregate(gaps, lit(0), lambda acc, gap: acc + gap),
    }
    count_cols = (count.cast("long").alias(name) for name, count in counts.items())
    return _with_repeats(tokenized).select("doc_id", "lang", "source", *count_cols)


def _with_repeats(df: DataFrame) -> DataFrame:
    """Add ``repeats``, the sorted start positions of the repeated n-grams in ``words``.

    Sorting integers is much cheaper than sorting strings, so 32 hash bits and the position are packed into one sort
    key. Only n-grams with a duplicate hash are then sorted and compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get("words", start + n) for n in range(_PHRASE_WORDS)]

    def key_to_ngram(key: Column) -> Column:
        start = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    last_start = size("words") - _PHRASE_WORDS
    starts = when(last_start >= 0, sequence(lit(0), last_start)).otherwise(array())
    keys = transform(
        starts,
        lambda start: shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start),
    )
    candidates = _filter_adjacent_duplicates("keys", lambda key: shiftright(key, 32))
    return (
        df.withColumn("keys", sort_array(keys))
        .withColumn("suspects", sort_array(transform(candidates, key_to_ngram)))
        .withColumn(
            "repeats",
            sort_array(
                _filter_adjacent_duplicates("suspects", lambda x: x["phrase"])["start"]
            ),
        )
    )


def _filter_adjacent_duplicates(
    array_col: str, key: Callable[[Column], Column]
) -> Column:
    return F.filter(
        array_col,
        lambda x, i: (key(x) == key(get(array_col, i - 1)))
        | (key(x) == key(get(array_col, i + 1))),
    )


def _compute_fences(signal: Signal, iqr_multiplier: float) -> Column:
    q1, q3 = (
        kll_sketch_get_quantile_double(signal.name, lit(rank)) for rank in (0.25, 0.75)
    )
    margin = iqr_multiplier * greatest(q3 - q1, lit(signal.least_spread))
    low = q1 - margin if signal.can_be_too_low else lit(0.0)
    return struct(low.alias("low"), (q3 + margin).alias("high"))


def _join_peer_groups(
    df: DataFrame, groups: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Add the non-key columns of ``groups`` to each row, using a null-safe join on ``group_keys``."""
    if not group_keys:
        (column,) = groups.columns
        return df.withColumn(column, groups.scalar())
    join_key = to_json(struct(*group_keys))
    keyed_groups = groups.withColumn("peer_group", join_key).drop(*group_keys)
    return lookup_join(
        df.withColumn("peer_group", join_key), keyed_groups, "peer_group"
    ).drop("peer_group")
