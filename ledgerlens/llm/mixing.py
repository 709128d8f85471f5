"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents in seeded random order, repeated up to the maximum number of epochs.
A document's virtual finish time is the queue's cumulative size, including that document, divided by the
source's target. Sorting by finish time interleaves the queues so that every prefix of the mix has the
target proportions. The mix ends when the budget is exhausted. Each source's last document is truncated
at that point, so a long document cannot use up another source's share.

Running totals are computed over range partitions, so neither a skewed source nor millions of sources end
up in a single task. Planning sorts only ids and sizes; texts are shuffled only when mixed rows are requested.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import columns
from ledgerlens.primitives.joins import lookup_join
from ledgerlens.primitives.ordered import with_row_number, running_sums
from ledgerlens.primitives.storage import materialize

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a sequence
    assigned round-robin to the sources in code point order, nulls last. ``budget`` is a multiple of the
    corpus size. ``max_epochs`` limits how many times a document can be selected. ``size`` computes the
    size of a text and defaults to word count.
    """

    weights: Weights
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0
    size: Callable[[Column], Column] = columns.word_count

    def __post_init__(self) -> None:
        values = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "a mix needs weights and a budget that are not negative, and at least one epoch"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how much of each document is included in the mix, and where.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` and ``positions`` for
    each input row.

    ``target`` is the source's share of the budget, capped at ``max_epochs`` times the source's size. Any
    excess is redistributed to the other sources by weight. Each source contributes its target, rounded down,
    which may truncate its last document. ``positions`` holds the start offset of each occurrence in the mix.

    A null source is treated like any other, and documents of size 0 are never selected. Duplicate rows are
    queued consecutively, and ties on finish time are broken by the seeded random order. The plan depends
    only on the rows and the seed, not on their order or partitioning.
    """
    return _build_mix_plan(docs, config).drop("key", "copy")


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows selected by :func:`plan_mix` with all their columns, once per occurrence and in mix order.

    Texts are never truncated: a partial occurrence is included if the plan covers at least half of it. Rows
    with the same id, source and text are treated as duplicates, and any one of them may represent the rest.
    """
    plan_df = _build_mix_plan(docs, config).select(
        "key", "size", "taken", F.posexplode("positions").alias("epoch", "position")
    )
    at_least_half = 2 * F.col("taken") >= (2 * F.col("epoch") + 1) * F.col("size")
    occurrences_df = plan_df.where(at_least_half).select("key", "position")
    records_df = docs.select(
        _row_key(config.seed).alias("key"), columns.pack_record(docs)
    ).dropDuplicates(["key"])
    # The range sort evaluates the join twice, but reuses its shuffle files, so the texts need not be materialized.
    return columns.unpack_records(
        records_df.join(occurrences_df, "key").drop("key").orderBy("position")
    )


def compute_source_targets(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` and the total ``budget`` to a DataFrame of ``source`` and ``source_size``.

    Uses water-filling: sources saturate in order of capacity per unit of weight. For each source, compute the
    fill level that would exhaust the budget if exactly the preceding sources were saturated. The actual level
    is the maximum of these candidates.
    """
    capacity = F.col("source_size") * config.max_epochs
    weighted_df = _with_weights(sizes_df, config.weights).withColumn(
        "room", F.when(F.col("weight") > 0, capacity).otherwise(0)
    )
    order_by = [F.try_divide("room", "weight"), "source"]
    cumulative_df = running_sums(
        weighted_df, [], order_by, ["room", "weight", "source_size"]
    )
    cumulative_df = cumulative_df.withColumn(
        "budget", F.col("source_size_in_all") * F.lit(float(config.budget))
    )
    preceding_capacity = F.col("room_so_far") - F.col("room")
    remaining_weight = F.col("weight_in_all") - F.col("weight_so_far") + F.col("weight")
    levels_df = materialize(
        cumulative_df.withColumn(
            "level",
            F.try_divide(F.col("budget") - preceding_capacity, remaining_weight),
        )
    )
    fill_level = levels_df.agg(F.max("level")).first()[0] or 0.0
    target = F.least(F.col("room").cast("double"), F.col("weight") * fill_level)
    return levels_df.select("source", "source_size", target.alias("target"), "budget")


def _build_mix_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    doc_sizes_df = docs.select(
        _row_key(config.seed).alias("key"),
        columns.doc_id().alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        config.size(columns.text()).cast("bigint").alias("size"),
    )
    distinct_df = materialize(
        doc_sizes_df.groupBy(*doc_sizes_df.columns).agg(F.count("*").alias("copies"))
    )
    source_sizes_df = distinct_df.groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("source_size")
    )
    targets_df = compute_source_targets(materialize(source_sizes_df), config)

    # Wrap the source in a struct to make the join null-safe. Every epoch reuses the same random order.
    join_key = F.struct("source").alias("queue")
    cumulative_df = running_sums(
        distinct_df.withColumn("load", F.col("size") * F.col("copies")),
        ["source"],
        ["key"],
        ["load"],
    )
    queued_df = lookup_join(
        cumulative_df.select("*", join_key),
        targets_df.select("*", join_key).drop("source"),
        ["queue"],
    )
    copies_df = queued_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    queue_offset = F.col("load_so_far") - F.col("load") + F.col("copy") * F.col("size")
    documents_df = materialize(
        copies_df.select(
            "key",
            "copy",
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "budget",
            queue_offset.alias("before"),
        )
    )

    epoch = F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1)))
    start = F.col("before") + F.col("epoch") * F.col("source_size")
    length = F.least("size", F.floor("target") - start)
    occurrences_df = documents_df.withColumn("epoch", epoch).where(length > 0)
    finish_time = ((start + length) / F.col("target")).alias("finish")
    finish_times_df = occurrences_df.select(
        "key", "copy", length.alias("size"), "budget", finish_time
    )
    scheduled_df = running_sums(
        finish_times_df, [], ["finish", "key", "copy"], ["size"]
    )
    within_budget_df = scheduled_df.where(F.col("size_so_far") <= F.col("budget"))
    positions = F.array_sort(
        F.collect_list(F.col("size_so_far") - F.col("size"))
    ).alias("positions")
    allocations_df = within_budget_df.groupBy("key", "copy").agg(
        F.sum("size").alias("taken"), positions
    )
    return documents_df.join(allocations_df, ["key", "copy"], "left").select(
        *["key", "copy", "doc_id", "source", "size", "source_size", "target"],
        F.coalesce("taken", F.lit(0)).alias("taken"),
        F.coalesce("positions", F.array().cast("array<bigint>")).alias("positions"),
    )


def _row_key(seed: int) -> Column:
    """Return a seeded 128-bit hash used as both the row identifier and its random sort key."""
    key_fields = F.struct(
        F.lit(seed).alias("seed"),
        columns.doc_id().alias("doc_id"),
        F.col("source").cast("string"),
    )
    return F.unhex(F.md5(F.concat(F.to_json(key_fields), F.md5(columns.text()))))


def _with_weights(sizes_df: DataFrame, weights: Weights) -> DataFrame:
    source = F.col("source")
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = F.create_map(
            *[F.lit(item) for pair in named_weights.items() for item in pair]
        ).cast("map<string,double>")
        weight = F.when(source.isNull(), float(weights.get(None, 0))).otherwise(
            F.try_element_at(weight_map, source)
        )
        return sizes_df.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    ranked_df = with_row_number(sizes_df, [], [source.isNull(), source], "rank")
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked_df.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), weight_index)
    ).drop("rank")
