"""Parse and reconcile raw history files, which may have differing headers and malformed lines.

The jobs take a DataFrame of lines: ``seq`` (position across all files), ``file_name`` and ``line_text``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    get,
    least,
    max_by,
    min_by,
    size,
    struct,
    transform,
    when,
)

from cardscreen.functions.csv_text import field_text, split_fields, cast_field
from cardscreen.operators.joins import lookup_join
from cardscreen.operators.picks import first_row_per_key
from cardscreen.schemas import TRANSACTION
from cardscreen.store.table import SiftedTable

PROBLEMS = ("bad_header", "malformed", "no_card")


def parse_lines(lines: DataFrame, sequence_column: str | None = None) -> DataFrame:
    """Parse each data line using its file's header, and set ``problem`` on invalid lines.

    ``bad_header``: a transaction column is missing or duplicated in the header. ``malformed``: the line is empty
    or has the wrong number of fields. ``no_card``: the card id is missing or unparseable. If the source numbers its
    rows across files, pass that column's name as ``sequence_column`` to parse it as well.
    """
    schema = (
        {**TRANSACTION, sequence_column: "BIGINT"} if sequence_column else TRANSACTION
    )
    body = lookup_join(
        lines, _parse_headers(lines, list(schema)), "file_name", how="inner"
    ).filter("seq != header_seq")
    tokenized = body.withColumn("fields", split_fields(col("line_text")))
    validated = tokenized.withColumn(
        "problem",
        when(~col("complete"), "bad_header").when(
            size("fields") != col("width"), "malformed"
        ),
    )
    raw_fields = validated.withColumns(
        {
            name: when(col("problem").isNull(), get("fields", col("places")[name]))
            for name in schema
        }
    )
    text_fields = raw_fields.withColumns(
        {name: field_text(col(name)) for name in schema}
    )
    typed_fields = text_fields.withColumns(
        {name: cast_field(col(name), dtype) for name, dtype in schema.items()}
    )
    problem = coalesce("problem", when(col("card_id").isNull(), "no_card"))
    return typed_fields.select(
        "seq", "file_name", *schema, problem.alias("problem"), "line_text"
    )


def store_lines(
    lines: DataFrame,
    target: SiftedTable,
    name: str | None = None,
    sequence_column: str | None = None,
) -> None:
    """Append the parsed lines to ``target``, quarantining invalid ones with their raw text and ``problem``."""
    target.append(parse_lines(lines, sequence_column), col("problem").isNotNull(), name)


def reconcile_files(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return reconciliation counts for each file, given the stored result of ``parse_lines``.

    Besides the counts per problem, reports ``seen_before`` (accepted lines that duplicate an earlier one in any
    file), ``cards`` (distinct cards in the file) and ``surviving`` (lines that are their card's last across all files).
    """
    accepted = parsed.filter(col("problem").isNull())
    line_counts = parsed.groupBy("file_name").agg(
        count("*").alias("lines_read"),
        count_if(col("problem").isNull()).alias("accepted"),
        *(count_if(col("problem") == problem).alias(problem) for problem in PROBLEMS),
    )
    cards_per_file = accepted.groupBy("card_id", "file_name").agg(
        F.max("seq").alias("seq")
    )
    rows_by_metric = {
        "novel": accepted.groupBy(*TRANSACTION).agg(
            min_by("file_name", "seq").alias("file_name")
        ),
        "cards": cards_per_file,
        "surviving": cards_per_file.groupBy("card_id").agg(
            max_by("file_name", "seq").alias("file_name")
        ),
    }
    report = lines.select("file_name").distinct().join(line_counts, "file_name", "left")
    for metric, df in rows_by_metric.items():
        report = report.join(
            df.groupBy("file_name").agg(count("*").alias(metric)), "file_name", "left"
        )
    duplicate_count = (col("accepted") - col("novel")).alias("seen_before")
    return report.fillna(0).select(
        "file_name",
        "lines_read",
        "accepted",
        *PROBLEMS,
        duplicate_count,
        "cards",
        "surviving",
    )


def _parse_headers(lines: DataFrame, required: list[str]) -> DataFrame:
    """Return each header's ``seq``, field count, required column indexes, and whether each appears exactly once."""
    header_lines = first_row_per_key(lines, ["file_name"], "seq")
    headers = header_lines.withColumn(
        "names", transform(split_fields(col("line_text")), field_text)
    )

    def appears_once(name: str) -> Column:
        return size("names") - size(array_remove("names", name)) == 1

    return headers.select(
        "file_name",
        col("seq").alias("header_seq"),
        size("names").alias("width"),
        struct(
            *(
                (array_position("names", name) - 1).cast("int").alias(name)
                for name in required
            )
        ).alias("places"),
        least(*map(appears_once, required)).alias("complete"),
    )
