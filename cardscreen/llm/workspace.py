"""Temporary storage for the intermediate tables of jobs that move corpus-sized data at every step."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardscreen.session import temporary_settings
from cardscreen.store import files
from cardscreen.store.scratch import shared_folder

_SETTINGS = {
    # Clean up each step's shuffle files once its table is written, so the largest step bounds disk usage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Rows are whole documents, so the default batch sizes would be far too large.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@dataclass(frozen=True)
class Workspace:
    """A new folder under ``spark.checkpoint.dir``. What is stored there survives the loss of any executor."""

    folder: str

    def path(self, prefix: str) -> str:
        """Return a unique path in the workspace folder."""
        return f"{self.folder}/{prefix}-{uuid.uuid4().hex[:12]}"

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back. The result is valid for the lifetime of the workspace."""
        path = self.path("rows")
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace that is deleted on exit. Call ``materialize`` on any result that must outlive it."""
    with temporary_settings(spark, _SETTINGS), files.short_lived_folder(
        spark, shared_folder(spark)
    ) as folder:
        yield Workspace(folder)
