"""Missing-value handling and strict type casting."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

FLOATING_TYPES = ("double", "float")
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# Year-first dates. Timestamps may add a time with at most microsecond precision (no rounding) and no time zone.
STRICT_DATE_PATTERN = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
TEMPORAL_PATTERNS = {
    "date": STRICT_DATE_PATTERN,
    "timestamp_ntz": STRICT_DATE_PATTERN
    + r"(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?)?",
}


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_numeric(data_type: str) -> bool:
    return data_type in FLOATING_TYPES + INTEGER_TYPES or data_type.startswith(
        "decimal"
    )


def present(value: ColumnOrName, data_type: str = "double") -> Column:
    """Replace NaN with null. Spark orders NaN above all numbers, whereas this library treats it as missing."""
    value = as_column(value)
    return F.when(~F.isnan(value), value) if data_type in FLOATING_TYPES else value


def finite_or_default(value: ColumnOrName, default: float | None = None) -> Column:
    """Cast the value to double, returning ``default`` if it is null, NaN or infinite."""
    number = as_column(value).cast("double")
    return F.when(F.abs(number) < float("inf"), number).otherwise(default)


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$`` anchoring, this rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def strict_cast(text: ColumnOrName, data_type: str) -> Column:
    """Cast a string to ``data_type``, returning null unless it strictly matches that type's format.

    A plain cast is too lenient for monetary values: it accepts ``' 7 '``, ``'1d'`` and ``'inf'``.
    """
    text = as_column(text)
    if data_type in INTEGER_TYPES:
        return F.when(is_full_match(text, INTEGER_PATTERN), text.try_cast(data_type))
    if data_type in FLOATING_TYPES:
        return F.when(
            is_full_match(text, f"{DECIMAL_PATTERN}|NaN"), text.try_cast(data_type)
        )
    if data_type in TEMPORAL_PATTERNS:
        return F.when(
            is_full_match(text, TEMPORAL_PATTERNS[data_type]), text.try_cast(data_type)
        )
    return text.try_cast(data_type)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array from a single JSON literal instead of one literal per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def sum_or_zero(value: ColumnOrName) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    if not conditions:
        return F.array().cast("array<string>")
    return F.array_compact(
        F.array(
            *[F.when(condition, F.lit(name)) for name, condition in conditions.items()]
        )
    )
