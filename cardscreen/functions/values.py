"""Column expressions for amounts, labels and card numbers."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    length,
    lit,
    lower,
    lpad,
    right,
    trim,
    when,
)

FRAUD = "fraud"
GENUINE = "genuine"
REJECTED = "rejected"


def all_not_null(*columns: str) -> Column:
    """Return whether all given columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(and_, map(isnotnull, columns))


def is_finite(amount: Column | str) -> Column:
    """Return whether the amount is finite, or null for null. NaN gives false, as Spark orders it above infinity."""
    return F.abs(amount) < math.inf


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values in the named column with null so that aggregates skip them."""
    return when(is_finite(name), col(name))


def round_to_cents(total: Column | str) -> Column:
    """Round a monetary total to two decimal places, treating null (an empty sum) as 0."""
    return F.round(coalesce(total, lit(0.0)), 2)


def parse_label(status: Column | str) -> Column:
    """Normalize a status to ``fraud`` or ``genuine``, ignoring case and padding. Other values become null."""
    normalized = lower(trim(status))
    return when(normalized.isin(FRAUD, GENUINE), normalized)


def is_fraud(name: str = "label") -> Column:
    """Return whether the named column equals ``fraud``, using null-safe equality."""
    return col(name).eqNullSafe(FRAUD)


def is_genuine(name: str = "label") -> Column:
    """Return whether the named column equals ``genuine``, using null-safe equality."""
    return col(name).eqNullSafe(GENUINE)


def mask_card(card_id: Column) -> Column:
    """Mask all but the last four characters of the card number with asterisks."""
    digits = card_id.cast("string")
    return lpad(right(digits, lit(4)), length(digits), "*")
