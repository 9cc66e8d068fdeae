"""Strict parsing of individual CSV records.

Spark's ``from_csv`` tolerates stray and unclosed quotes and does not expose the field count, so it
cannot distinguish malformed lines from valid ones. These expressions can.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import DataType, FractionalType

from epispark.functions.columns import ColumnOrName, column

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER = r"-?\d++"
_NUMBER = rf"(?:{_INTEGER}(?:\.\d++)?)"
_NUMBER_FIELD = rf'(?:"{_NUMBER}?"|{_NUMBER}?)'


def is_well_quoted(line: ColumnOrName) -> Column:
    """Return true if the record has no stray or unclosed quotes."""
    return column(line).rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def record_fields(line: ColumnOrName) -> Column:
    """Split a line into unquoted fields, returning null if it has a stray or unclosed quote."""
    line = column(line)
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    fast_path = when(~line.contains('"'), split(line, ","))
    return fast_path.when(is_well_quoted(line), transform(raw_fields, _unquote))


def _unquote(field: Column) -> Column:
    content = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def count_complete_fields(line: Column) -> Column:
    """Count the complete fields in a line that may end inside a quoted field. Return null for a stray quote."""
    repaired_fields = record_fields(concat(line, lit('"')))
    return coalesce(array_size(record_fields(line)), array_size(repaired_fields) - 1)


def parse_typed_value(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``, or null on failure. Fractional values may have an exponent but must be finite."""
    value = text.try_cast(data_type)
    if isinstance(data_type, FractionalType):
        return when(
            text.rlike(r"\A[-+.\deE ]++\z") & (F.abs(value) < float("inf")), value
        )
    return value


def matches_layout(line: ColumnOrName, numeric_flags: Iterable[bool]) -> Column:
    """Return true for a well-formed record with one field per flag, where each flagged field is numeric or empty."""
    layout_pattern = ",".join(
        _NUMBER_FIELD if is_numeric else _FIELD for is_numeric in numeric_flags
    )
    return column(line).rlike(rf"\A{layout_pattern}\z")


def is_integer(text: ColumnOrName) -> Column:
    """Return true if the text consists of ASCII digits with an optional leading minus sign."""
    return column(text).rlike(rf"\A{_INTEGER}\z")


def is_number(text: ColumnOrName) -> Column:
    """Return true if the text is an integer, optionally followed by a decimal point and digits."""
    return column(text).rlike(rf"\A{_NUMBER}\z")


def strict_number(text: ColumnOrName) -> Column:
    """Parse a plain decimal as a double. Return null otherwise, even for castable text like 'NaN', '1e3' or ' 7'."""
    return when(is_number(text), column(text).try_cast("double"))
