"""Column expressions for splitting CSV lines into fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.values import ColumnOrName, as_column

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
CSV_FIELD_PATTERN = rf',("{QUOTED_TEXT_PATTERN}"(?=,|\z)|[^,]*+)'


def is_blank(line: ColumnOrName) -> Column:
    return as_column(line).rlike(r"\A\s*\z")


def split_csv_line(line: ColumnOrName) -> Column:
    """Split a CSV line into untrimmed fields. Double-quoted fields may contain commas and are returned unquoted."""
    line = as_column(line)
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",", -1)
    )


def get_csv_field(fields: ColumnOrName, index: Column | int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or the index is out of bounds."""
    return null_if_empty(F.get(fields, index))


def null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)


def _unquote(cell: Column) -> Column:
    is_quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) > 1)
    inner_text = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(is_quoted, F.replace(inner_text, F.lit('""'), F.lit('"'))).otherwise(
        cell
    )
