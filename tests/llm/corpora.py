"""Small test corpora. All text is synthetic, including the licence lines and junk content."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.primitives.small import create_local_df

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "record",
    "block",
    "row",
    "digest",
    "score",
    "key",
    "position",
    "size",
    "order",
    "dropped",
    "a.b",
)

SYLLABLES = ("ka", "lo", "mi", "ne", "su", "tré", "vo", "ßa", "ding", "An")


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for edit in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long texts; null, negative and duplicate ids; exact and near duplicates."""
    shared_text = generate_text(1, 90)
    other_text = generate_text(2, 120)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "Two words"),
        (5, " two\nWORDS "),
        (-6, f"{generate_text(3, 40)}\n{shared_text}\t{generate_text(4, 30)}"),
        (7, shared_text),
        (7, shared_text),
        (None, shared_text),
        (None, generate_text(5, 80)),
        (None, None),
        (8, other_text),
        (8, f"{other_text} {generate_text(6, 300)}"),
        (9, apply_random_edits(other_text, 1, 1)),
        (10, "ab " * 400),
        (11, "x" * 5000),
        (12, "nul\x00byte no break Kelvin 字 😀 " * 30),
        (2**63 - 2, f"{generate_text(7, 30_000)} {shared_text}"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], add_conflicting_columns: bool = True
) -> DataFrame:
    """Build a three-partition DataFrame from (id, text[, source]) rows, optionally adding columns with conflicting names."""
    rows = [(*row, None)[:3] for row in rows]
    docs = create_local_df(
        spark, rows, {"doc_id": "bigint", "text": "string", "source": "string"}
    )
    extra_columns = [
        f"concat('extra ', doc_id) AS `{name}`"
        for name in CONFLICTING_COLUMNS
        if add_conflicting_columns
    ]
    return docs.selectExpr("*", *extra_columns).repartition(3)
