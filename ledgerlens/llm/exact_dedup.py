"""Exact deduplication by content hash, with byte-for-byte comparison within each group.

Rows are grouped by the 128-bit hash and then by the text itself, so a hash collision cannot merge two
texts. Partial aggregation combines duplicates within each partition before the shuffle: a text that
makes up a third of the table is shuffled only once per task, and a unique text is shuffled once.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import columns
from ledgerlens.primitives.joins import lookup_join
from ledgerlens.primitives.storage import materialize

KeepStrategy = Literal["smallest", "largest"]
ContentHash = Callable[[Column], Column]

_ID_AGGREGATES = {"smallest": F.min, "largest": F.max}
_ROW_AGGREGATES = {"smallest": F.min_by, "largest": F.max_by}


def md5_digest(content: Column) -> Column:
    return F.unhex(F.md5(content))


def mark_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    content_hash: ContentHash = md5_digest,
) -> DataFrame:
    """Flag duplicates, returning ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row.

    ``keep_id`` is the smallest or largest id among rows with byte-identical text; null and empty texts
    are treated as equal. It is null only if every id in the group is null. Rows with the same id and text
    all count towards ``group_size`` and get the same flag; :func:`drop_exact_duplicates` keeps only one.
    """
    hashed = docs.select(
        columns.doc_id().alias("doc_id"),
        content_hash(columns.text()).alias("digest"),
        columns.text().alias("text"),
    )

    def aggregate_groups(df: DataFrame) -> DataFrame:
        keep_id_agg = _ID_AGGREGATES[keep]("doc_id").alias("keep_id")
        return df.groupBy("digest", "text").agg(
            keep_id_agg, F.count("*").alias("group_size")
        )

    def join_groups(
        df: DataFrame, groups: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        fingerprinted = df.select(
            "doc_id", F.sha2("text", 256).alias("text_sha256"), *join_keys
        )
        return lookup_join(
            fingerprinted, groups.where(F.col("group_size") > 1), join_keys
        ).drop(*join_keys)

    groups = materialize(aggregate_groups(hashed).drop("text"))
    collisions = materialize(
        groups.groupBy("digest").count().where(F.col("count") > 1).select("digest")
    )
    if collisions.isEmpty():
        marked = join_groups(hashed, groups, ["digest"])
    else:
        # Only rows with a hash collision need their text shuffled again.
        non_colliding, colliding = (
            lookup_join(hashed, collisions, ["digest"], how) for how in ("anti", "semi")
        )
        resolved = join_groups(
            colliding, aggregate_groups(colliding), ["digest", "text"]
        )
        marked = join_groups(non_colliding, groups, ["digest"]).unionByName(resolved)

    keep_id = F.coalesce("keep_id", "doc_id")
    return marked.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    content_hash: ContentHash = md5_digest,
) -> DataFrame:
    """Deduplicate by text, returning all columns of the row that :func:`mark_exact_duplicates` marks as kept.

    If several rows share both that text and id, an arbitrary one is kept.
    """
    id_is_null = columns.doc_id().isNull()
    sort_key = F.struct(
        (id_is_null if keep == "smallest" else ~id_is_null).alias("nameless"),
        columns.doc_id(),
    )
    keyed = docs.select(
        content_hash(columns.text()).alias("digest"),
        columns.text().alias("text"),
        sort_key.alias("order"),
        columns.pack_record_without_text(docs),
    )
    deduplicated = keyed.groupBy("digest", "text").agg(
        _ROW_AGGREGATES[keep]("record", "order").alias("record")
    )
    return columns.unpack_records_with_text(deduplicated)
