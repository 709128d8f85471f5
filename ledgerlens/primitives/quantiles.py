"""Column quantiles computed without a full sort or shuffle."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.values import array_literal
from ledgerlens.primitives.ordered import unpivot_features, running_sums

# Maximum rank error of an approximate quantile, as a fraction of the row count.
RANK_ERROR = 0.0005
# A margin of three times the rank error on each side always contains the quantile, even with rank rounding.
MARGIN = 3 * RANK_ERROR
# Sample size for the initial bracket estimates on large tables.
GUESSING_ROWS = 250_000

MEDIAN = Fraction(1, 2)
DECILES = tuple(Fraction(tenths, 10) for tenths in range(1, 10))


def approximate_quantiles(
    rows: DataFrame, values: Mapping[str, Column], shares: Sequence[Fraction | float]
) -> dict[str, list[float]]:
    """Return approximate quantiles of each named expression at the probabilities in ``shares``.

    Each is an input value within ``RANK_ERROR`` of the target rank. An expression with no values gets an empty list.
    """
    numeric_df = rows.select(
        *[value.cast("double").alias(name) for name, value in values.items()]
    )
    return dict(
        zip(
            values,
            numeric_df.approxQuantile(
                list(values), list(map(float, shares)), RANK_ERROR
            ),
            strict=True,
        )
    )


def exact_quantiles(
    rows: DataFrame,
    values: Mapping[str, Column],
    shares: Sequence[Fraction],
    row_count: int = 0,
) -> dict[str, list[float]]:
    """Return the value at rank ``ceil(p * n)`` for each named expression and each probability ``p`` in ``shares``.

    The expressions must map NaN to null; ``n`` is the non-null count. The first scan uses a quantile sketch
    to find a narrow bracket around each quantile. The second counts each distinct value inside the brackets
    and snaps all others to the bracket bounds, so only about 0.3% of the rows per quantile are ranked.

    Sketching is much more expensive than counting, so for a large ``row_count``, brackets of about 1% are estimated
    from a sample. The full count detects missed quantiles, and only those expressions fall back to a full sketch.
    """
    results = {}
    if row_count > 2 * GUESSING_ROWS:
        # Widen the margin by four standard errors of the sample median.
        margin = MARGIN + 2 / math.sqrt(GUESSING_ROWS)
        sample_brackets = _estimate_brackets(
            rows.sample(GUESSING_ROWS / row_count, seed=0), values, shares, margin
        )
        # Out-of-bracket values snap to the bounds, so nudge each bound outward to distinguish it from its sampled value.
        directions = [-math.inf, math.inf] * len(shares)
        brackets = {
            name: list(map(math.nextafter, bounds, directions))
            for name, bounds in sample_brackets.items()
        }
        candidates = _quantiles_within(rows, values, shares, brackets)
        results = {
            name: quantiles
            for name, quantiles in candidates.items()
            if set(quantiles).isdisjoint(brackets[name])
        }
    if unresolved := {
        name: value for name, value in values.items() if name not in results
    }:
        results |= _quantiles_within(
            rows,
            unresolved,
            shares,
            _estimate_brackets(rows, unresolved, shares, MARGIN),
        )
    return {name: results.get(name, []) for name in values}


def bin_number(value: Column, cut_points: Sequence[float]) -> Column:
    """Return the number of cut points strictly below ``value``, or null if ``value`` is null."""
    return sum(
        ((value > cut_point).cast("int") for cut_point in cut_points),
        F.when(value.isNotNull(), 0),
    )


def _estimate_brackets(
    rows: DataFrame,
    values: Mapping[str, Column],
    shares: Sequence[Fraction],
    margin: float,
) -> dict[str, list[float]]:
    """Return a flat list of lower and upper bounds, one pair per quantile, for each expression that has values."""
    probabilities = [
        min(1, max(0, p + sign * margin)) for p in shares for sign in (-1, 1)
    ]
    return {
        name: bounds
        for name, bounds in approximate_quantiles(rows, values, probabilities).items()
        if bounds
    }


def _quantiles_within(
    rows: DataFrame,
    values: Mapping[str, Column],
    shares: Sequence[Fraction],
    brackets: Mapping[str, list[float]],
) -> dict[str, list[float]]:
    """Return each quantile's exact value if it falls inside a bracket, or one of the bracket bounds otherwise."""
    if not brackets:
        return {}

    numeric_df = rows.select(
        *[values[name].cast("double").alias(name) for name in brackets]
    )
    snapped_df = unpivot_features(
        numeric_df,
        {
            name: _snap_to_brackets(F.col(name), bounds)
            for name, bounds in brackets.items()
        },
    )
    counts_df = snapped_df.groupBy("feature", "value").agg(
        F.count("value").alias("count")
    )
    ranked_df = running_sums(counts_df, ["feature"], ["value"], ["count"])

    fractions = array_literal([p.as_integer_ratio() for p in shares], "array<bigint>")
    target_rank = F.greatest(
        F.lit(1), F.expr("(count_in_all * share[0] + share[1] - 1) div share[1]")
    )
    quantiles_df = ranked_df.select(
        "*", F.posexplode(fractions).alias("index", "share")
    ).where(
        target_rank.between(
            F.col("count_so_far") - F.col("count") + 1, F.col("count_so_far")
        )
    )
    quantiles = {
        (row.feature, row["index"]): row.value for row in quantiles_df.collect()
    }
    return {
        name: [quantiles[name, index] for index in range(len(shares))]
        for name in brackets
    }


def _snap_to_brackets(value: Column, bounds: Sequence[float]) -> Column:
    """Snap a value outside the brackets to the next higher bound, or to the last bound if there is none.

    This preserves sort order and leaves values inside a bracket unchanged, so bracketed quantiles are unaffected.
    """
    brackets = sorted(zip(bounds[::2], bounds[1::2], strict=True))
    result = F.when(value.isNull(), None)
    for low, high in brackets:
        result = result.when(value <= high, F.greatest(value, F.lit(low)))
    return result.otherwise(brackets[-1][1])
