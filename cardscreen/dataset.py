"""Access to a directory of Parquet extracts and the derived inputs shared across queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardscreen import schemas
from cardscreen.learning.scorecard import build_card_attributes
from cardscreen.operators.rules import Rules
from cardscreen.operators.scoring import score_batch
from cardscreen.operators.travel import postcode_directory
from cardscreen.plans.archive import clean_transactions
from cardscreen.plans.ingest import project_member_scores
from cardscreen.plans.profiles import card_limits
from cardscreen.sources.messages import decode_transactions
from cardscreen.store.scratch import materialize
from cardscreen.store.table import Table

ARCHIVE_SETTING = "spark.cardscreen.archive"
_SCREENING_COLUMNS = ("seq", "card_id", "amount", "postcode", "txn_ts")


@dataclass(frozen=True)
class Dataset:
    """Reader for the input tables, each stored as ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table using the schema declared in ``schemas.EXTRACTS``."""
        return self.spark.read.schema(schemas.to_ddl(schemas.EXTRACTS[name])).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def scores(self) -> DataFrame:
        """Read each member's ``credit_score`` and ``ucl``. The schema is inferred to detect missing limits."""
        return project_member_scores(
            self.spark.read.parquet(f"{self.folder}/member_score.parquet")
        )

    def limits(self) -> DataFrame:
        """Return each card's ``credit_score`` and ``ucl`` by joining card members to their scores."""
        return card_limits(self.table("card_member"), self.scores())

    def directory(self) -> DataFrame:
        """Return the postcode lookup table."""
        return postcode_directory(self.table("postcodes"))

    def backgrounds(self) -> DataFrame:
        """Return the attributes used as model inputs for each registered card."""
        return build_card_attributes(
            self.table("card_member"), self.scores(), self.directory()
        )

    def clean(self) -> DataFrame:
        """Return the validated, deduplicated history for queries that scan it once.

        It is derived from ``txn_history``, unless ``spark.cardscreen.archive`` points to a stored archive.
        """
        archive_path = self.spark.conf.get(ARCHIVE_SETTING, None)
        return (
            Table(self.spark, archive_path).read()
            if archive_path
            else clean_transactions(self.table("txn_history"))
        )

    def archive(self, *columns: str) -> DataFrame:
        """Return the given columns of the cleaned history, materialized for queries that scan it repeatedly."""
        df = self.clean().select(*columns)
        return df if self.spark.conf.get(ARCHIVE_SETTING, None) else materialize(df)

    def decoded(self) -> DataFrame:
        """Return the messages decoded into typed columns."""
        return decode_transactions(self.table("txn_messages")).drop("payload")

    def history_verdicts(self, *columns: str, rules: Rules = Rules()) -> DataFrame:
        """Return the given columns of the raw history, with verdicts based on current member scores and limits."""
        return score_batch(
            self.table("txn_history"),
            self.limits(),
            self.directory(),
            rules,
            keep=columns,
        )

    def message_verdicts(self, *columns: str) -> DataFrame:
        """Return the given columns of the decoded messages, with the same verdicts as stream screening."""
        txns_df = materialize(
            self.decoded().select(*dict.fromkeys([*_SCREENING_COLUMNS, *columns]))
        )
        return score_batch(
            txns_df, self.table("card_lookup"), self.directory(), keep=columns
        )
