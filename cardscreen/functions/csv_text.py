"""Column expressions for parsing CSV records whose column order is defined by each file's header."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# A quoted or unquoted field and its trailing comma. Possessive quantifiers prevent stack overflow on long fields.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'

# Accepted formats for each numeric type. Spark's casts alone also accept forms such as 1d and 0x1p3.
_NUMBER_PATTERNS = {
    "BIGINT": r"\A *[+-]?[0-9]+ *\z",
    "DOUBLE": r"\A *(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:nan)) *\z",
}


def split_fields(line: Column) -> Column:
    """Split a CSV record into an array of fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def field_text(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Empty fields become null."""
    is_quoted = field.startswith('"') & field.endswith('"')
    unquoted = replace(substring(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def cast_field(text: Column, data_type: str) -> Column:
    """Cast field text to the given SQL type. For numeric types, invalid values become null."""
    if data_type == "STRING":
        return text
    return when(text.rlike(_NUMBER_PATTERNS[data_type]), text.try_cast(data_type))
