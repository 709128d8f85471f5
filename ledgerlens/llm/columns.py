"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint")


def text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def word_count(content: Column) -> Column:
    return F.regexp_count(content, F.lit(WORD_PATTERN)).cast("bigint")


def pack_record(df: DataFrame) -> Column:
    """Pack all columns into a ``record`` struct to avoid name collisions with an operator's own columns."""
    return F.struct(*[_quoted_column(name) for name in df.columns]).alias("record")


def unpack_records(df: DataFrame) -> DataFrame:
    """Restore the columns packed by :func:`pack_record`."""
    return df.select("record.*")


def pack_record_without_text(df: DataFrame) -> Column:
    """Pack all columns, replacing ``text`` with a null flag. Use when :func:`text` is selected separately."""
    return pack_record(df).withField("text", F.col("text").isNull()).alias("record")


def unpack_records_with_text(df: DataFrame) -> DataFrame:
    """Restore the original columns from a :func:`pack_record_without_text` struct and a ``text`` column."""
    restored = F.col("record").withField(
        "text", F.when(~F.col("record.text"), F.col("text"))
    )
    return unpack_records(df.select(restored.alias("record")))


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
