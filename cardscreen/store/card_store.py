"""The screening system's internal tables, stored under one root directory."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cardscreen import schemas
from cardscreen.store.folder import Folder
from cardscreen.store.keyed import KeyedTable
from cardscreen.store.scratch import scratch_path

KEYED_TABLES = {
    "card_transactions": schemas.TRANSACTION,
    "card_member": schemas.CARD_MEMBER,
    "member_score": schemas.MEMBER_SCORE,
    "card_lookup": schemas.CARD_LOOKUP,
}


class CardStore:
    """The four keyed tables used for screening, plus the postcode lookup table and the append-only logs.

    ``card_transactions`` holds each card's latest transaction and ``card_lookup`` its profile: credit score,
    upper control limit (``ucl``) and last genuine location. ``audit_log`` records every screened message.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.folder = Folder(spark, self.path)
        self.card_transactions = self.folder.keyed("card_transactions", "card_id")
        self.card_member = self.folder.keyed("card_member", "card_id")
        self.member_score = self.folder.keyed("member_score", "member_id")
        self.card_lookup = self.folder.keyed("card_lookup", "card_id")
        self.postcode_directory = self.folder.table("postcode_directory")
        self.audit_log = self.folder.log("audit_log")
        self.rows_without_card = self.folder.log("rows_without_card")

    @classmethod
    def temporary(
        cls, spark: SparkSession, card_lookup_df: DataFrame | None = None
    ) -> CardStore:
        """Create a store in scratch space for a dry run, optionally seeded with a copy of ``card_lookup_df``."""
        store = cls(spark, scratch_path(spark, "store"))
        if card_lookup_df is not None:
            store.card_lookup.upsert_rows(card_lookup_df)
        return store

    def ensure_tables(self) -> DataFrame:
        """Create any missing keyed tables, leaving existing ones unchanged.

        Returns each table's name, key column, whether this call created it, and row count.
        """
        summary_dfs = []
        for table_name, column_types in KEYED_TABLES.items():
            table: KeyedTable = getattr(self, table_name)
            created = table.create(column_types)
            summary_dfs.append(
                table.read().select(
                    lit(table_name).alias("table_name"),
                    lit(table.key[0]).alias("key_column"),
                    lit(created).alias("created"),
                    count("*").alias("row_count"),
                )
            )
        return reduce(DataFrame.unionByName, summary_dfs)

    def fetch(self, table_name: str, ids: Iterable[int]) -> DataFrame:
        """Look up the current rows for the given card or member IDs in a keyed table. See ``KeyedTable.fetch``."""
        if table_name not in KEYED_TABLES:
            raise ValueError(
                f"{table_name} is none of the keyed tables {list(KEYED_TABLES)}"
            )
        return getattr(self, table_name).fetch(ids)
