"""Compute upper control limits from each card's genuine transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, desc, stddev_pop

from cardscreen.functions.values import is_genuine
from cardscreen.operators.picks import top_rows_per_key
from cardscreen.operators.scoring import CONTROL_DEVIATIONS, CONTROL_WINDOW


def control_limits(
    clean_history: DataFrame,
    window: int = CONTROL_WINDOW,
    num_std: float = CONTROL_DEVIATIONS,
) -> DataFrame:
    """Compute each card's UCL: the mean of its latest genuine amounts plus ``num_std`` population standard deviations."""
    genuine = clean_history.filter(is_genuine()).select(
        "card_id", "amount", "txn_ts", "seq"
    )
    latest = top_rows_per_key(
        genuine, ["card_id"], [desc("txn_ts"), desc("seq")], window, "recency"
    )
    stats = latest.groupBy("card_id").agg(
        count("*").cast("int").alias("n_used"),
        avg("amount").alias("mean_amount"),
        stddev_pop("amount").alias("sd_amount"),
    )
    return stats.withColumn("ucl", col("mean_amount") + num_std * col("sd_amount"))
