"""Readers for the transaction history and postcode CSV files.

Duplicate keys are resolved by file order, so every reader adds ``seq``: a value that sorts by file path
and then by position in the file.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    struct,
)

from cardscreen import schemas
from cardscreen.operators.joins import lookup_join

# Quotes inside a quoted field are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_history_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read a history CSV, selecting the seven transaction columns by header name and casting them to the schema.

    Empty fields and unparseable numbers become null; other text is unchanged. All files under ``path`` must have
    the same header, or the read fails; use ``read_lines`` when headers differ. Set ``multiline``
    if fields may contain line breaks; each file is then read by one task instead of being split.
    """
    raw_df = spark.read.options(**CSV_DIALECT).csv(
        path, header=True, enforceSchema=False, multiLine=multiline
    )
    missing = [name for name in schemas.TRANSACTION if name not in raw_df.columns]
    if missing:
        raise ValueError(f"the header of {path} lacks or repeats the columns {missing}")
    columns = [
        nullif(name, lit("")).try_cast(dtype).alias(name)
        for name, dtype in schemas.TRANSACTION.items()
    ]
    return _add_file_order_seq(raw_df, *columns)


def read_postcodes(
    spark: SparkSession, path: str, multiline: bool = False, line_sep: str | None = None
) -> DataFrame:
    """Read the headerless five-column postcode file. Postcodes are read as strings to preserve leading zeros.

    With ``multiline``, also pass the file's ``line_sep``. Spark would otherwise infer it from the first line break,
    even if that is inside a quoted field.
    """
    reader = spark.read.options(**CSV_DIALECT)
    df = reader.csv(
        path,
        schemas.to_ddl(schemas.POSTCODE_FILE),
        multiLine=multiline,
        lineSep=line_sep,
    )
    return _add_file_order_seq(df, *df.columns)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of all files under ``path`` as ``seq``, ``file_name`` (the path) and ``line_text``."""
    return number_lines(_select_lines(spark.read.text(path, recursiveFileLookup=True)))


def read_line_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of files as they arrive under ``input_dir``. Pass each micro-batch to ``number_lines``."""
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
    return _select_lines(reader.text(input_dir, recursiveFileLookup=True))


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``seq`` to lines that are still in scan order. Not supported on a streaming DataFrame."""
    return lines.select(
        _file_order(col("split")).alias("seq"),
        col("split.path").alias("file_name"),
        "line_text",
    )


def _add_file_order_seq(scan: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` after a numeric (file, offset, row) ``seq``, so sorts and shuffles need not carry file paths."""
    df = scan.select(_file_order(_split()).alias("seq"), *columns)
    # Normalize the URIs: inputFiles() includes the empty host (":///"), but _metadata.file_path omits it (":/").
    paths = sorted(path.replace(":///", ":/", 1) for path in scan.inputFiles())
    file_rank = lit(0).cast("long")
    if len(paths) > 1:
        file_ranks = scan.sparkSession.createDataFrame(
            pa.table({"_path": paths, "_rank": range(len(paths))})
        )
        df = lookup_join(df.withColumn("_path", col("seq.path")), file_ranks, "_path")
        file_rank = coalesce(
            "_rank", raise_error(concat("_path", lit(" is not among the listed files")))
        )
    return df.withColumn(
        "seq", struct(file_rank.alias("file"), "seq.offset", "seq.row")
    ).drop("_path", "_rank")


def _select_lines(text_df: DataFrame) -> DataFrame:
    return text_df.select(_split().alias("split"), col("value").alias("line_text"))


def _split() -> Column:
    return struct(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("offset"),
    )


def _file_order(file_split: Column) -> Column:
    """Build a (path, offset, row) sort key. Generated ids increase within a file split but do not order the splits."""
    row_id = monotonically_increasing_id().alias("row")
    return struct(
        file_split.path.alias("path"), file_split.offset.alias("offset"), row_id
    )
