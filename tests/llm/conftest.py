from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from cardscreen.llm.corpus import BLOCK_BYTES_SETTING
from cardscreen.operators.skew import BLOCK_ROWS_SETTING


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Return a session that disables auto-broadcast and forces many blocks, hops, ranges and tiles on small corpora."""
    session = spark.newSession()
    session.conf.set(BLOCK_BYTES_SETTING, 4096)
    session.conf.set(BLOCK_ROWS_SETTING, 5)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session
