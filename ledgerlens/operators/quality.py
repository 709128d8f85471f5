"""Data quality rules, with table-level, group-level and row-level validation.

Missing values (null or NaN) do not count as range or allowed-value violations, but a rule passes
only if its column has no missing values. A failed rule never stops a job or drops a row.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ledgerlens.functions.values import is_numeric, matching_condition_names, present
from ledgerlens.primitives.joins import lookup_join, materialize_for_size_estimate
from ledgerlens.primitives.small import create_local_df
from ledgerlens.primitives.storage import materialize

# Number of catalog rules to fetch and plan at a time.
RULES_PER_CHUNK = 1000
# Limit the aggregates per scan to keep the query small enough for Spark to compile efficiently.
RULES_PER_SCAN = 100


@dataclass(frozen=True)
class Rule:
    rule_id: str
    column: str

    @property
    def description(self) -> str:
        raise NotImplementedError

    def applies_to(self, data_type: str) -> bool:
        return True

    def rejects(self, value: Column) -> Column:
        """Return whether a value violates the rule. A null result (missing value) is not a violation."""
        raise NotImplementedError

    def failed(self, value: Column) -> Column:
        """Return an aggregate expression that counts violations."""
        return F.count_if(self.rejects(value))

    def value_in(self, df: DataFrame) -> Column:
        return present(self.column, df.schema[self.column].dataType.simpleString())


@dataclass(frozen=True)
class NotNull(Rule):
    @property
    def description(self) -> str:
        return f"{self.column} is present"

    def rejects(self, value: Column) -> Column:
        return value.isNull()


@dataclass(frozen=True)
class Unique(Rule):
    """Uniqueness check. Missing values and duplicates after the first occurrence are violations."""

    @property
    def description(self) -> str:
        return f"{self.column} is present and unique"

    def failed(self, value: Column) -> Column:
        return F.count("*") - F.count_distinct(value)


@dataclass(frozen=True)
class InRange(Rule):
    """Range check with inclusive bounds. None leaves that side unbounded."""

    low: float | None = None
    high: float | None = None

    @property
    def description(self) -> str:
        bounds = [
            f"at {side} {bound:,}"
            for side, bound in (("least", self.low), ("most", self.high))
            if bound is not None
        ]
        return f"{self.column} is {' and '.join(bounds) or 'a number'}"

    def applies_to(self, data_type: str) -> bool:
        return is_numeric(data_type)

    def rejects(self, value: Column) -> Column:
        low = -math.inf if self.low is None else self.low
        high = math.inf if self.high is None else self.high
        return ~value.between(low, high)


@dataclass(frozen=True)
class OneOf(Rule):
    allowed: tuple[str, ...] = ()

    @property
    def description(self) -> str:
        return f"{self.column} is one of: {', '.join(self.allowed)}"

    def applies_to(self, data_type: str) -> bool:
        return data_type == "string"

    def rejects(self, value: Column) -> Column:
        return value.isNotNull() & ~value.isin(list(self.allowed))


# Business limit on amounts and the allowed payment channels.
AMOUNT_LIMIT = 10_000_000
CHANNELS = ("online", "offline", "mobile", "atm", "phone")

STANDARD_RULES = (
    NotNull("R001", "transaction_amount"),
    Unique("R002", "transaction_id"),
    InRange("R003", "transaction_amount", -AMOUNT_LIMIT, AMOUNT_LIMIT),
    InRange("R004", "credit_score", 0, 850),
    OneOf("R005", "channel", CHANNELS),
    InRange("R006", "transaction_hour", 0, 23),
)


def verdicts(df: DataFrame, rules: Sequence[Rule]) -> Column:
    """Build an aggregate array of (``rule_id``, ``total``, ``failed``, ``missing``, ``passed``) in rule order."""

    def build_result(rule: Rule) -> Column:
        value = rule.value_in(df)
        failed_count = rule.failed(value)
        missing_count = F.count("*") - F.count(value)
        return F.struct(
            F.lit(rule.rule_id).alias("rule_id"),
            F.count("*").alias("total"),
            failed_count.alias("failed"),
            missing_count.alias("missing"),
            passed(failed_count, missing_count).alias("passed"),
        )

    return F.array(*map(build_result, rules))


def passed(failed_count: Column, missing_count: Column) -> Column:
    return (failed_count == 0) & (missing_count == 0)


def check(
    df: DataFrame, rules: Sequence[Rule] = STANDARD_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Return one validation result per rule, or per rule and group.

    Row-level rules share a scan and shuffle only partial counts. Each uniqueness rule has to
    shuffle its column, so it runs separately to keep other data out of that shuffle.
    """
    row_rules = [rule for rule in rules if not isinstance(rule, Unique)]
    batches = [
        *batched(row_rules, RULES_PER_SCAN),
        *[[rule] for rule in rules if isinstance(rule, Unique)],
    ]
    results = [
        df.groupBy(*by)
        .agg(verdicts(df, batch).alias("verdicts"))
        .select(*by, F.inline("verdicts"))
        for batch in batches
    ]
    return reduce(DataFrame.unionByName, results)


def suite_report(df: DataFrame, rules: Sequence[Rule] = STANDARD_RULES) -> DataFrame:
    """Return each rule's result and description, along with the number of rules that passed."""
    descriptions = F.create_map(
        *[F.lit(text) for rule in rules for text in (rule.rule_id, rule.description)]
    )
    return check(df, rules).select(
        "rule_id",
        descriptions[F.col("rule_id")].alias("description"),
        "passed",
        "failed",
        "missing",
        F.count_if("passed")
        .over(Window.partitionBy())
        .cast("int")
        .alias("rules_passed"),
    )


def check_catalog(
    df: DataFrame, catalog: DataFrame, rules_per_chunk: int = RULES_PER_CHUNK
) -> DataFrame:
    """Run the rules in a catalog table. Rules that cannot be applied to ``df`` are reported as not ``runnable``."""
    chunks = batched(catalog.toLocalIterator(), rules_per_chunk)
    report_df = _check_entries(df, next(chunks, ()))
    for entries in chunks:
        report_df = materialize(report_df).unionByName(_check_entries(df, entries))
    return report_df


def _check_entries(df: DataFrame, entries: Sequence[Row]) -> DataFrame:
    column_types = dict(df.dtypes)
    rules = [
        rule
        for rule in map(_parse_rule, entries)
        if rule is not None
        and rule.column in column_types
        and rule.applies_to(column_types[rule.column])
    ]
    runnable_ids = {rule.rule_id for rule in rules}
    skipped_df = create_local_df(
        df.sparkSession,
        [
            (entry.rule_id, False, None, None, None)
            for entry in entries
            if entry.rule_id not in runnable_ids
        ],
        {
            "rule_id": "string",
            "runnable": "boolean",
            "missing": "bigint",
            "failed": "bigint",
            "passed": "boolean",
        },
    )
    if not rules:
        return skipped_df
    return skipped_df.unionByName(
        check(df, rules).withColumn("runnable", F.lit(True)).drop("total")
    )


def flag_rows(df: DataFrame, rules: Sequence[Rule] = STANDARD_RULES) -> DataFrame:
    """Add a ``failed_rules`` column with the IDs of the rules each row violates.

    Here a missing value violates every rule on its column, and all rows with a duplicate value
    violate uniqueness, since there is no way to tell which one is correct.
    """
    flagged_df, violations = df, {}
    for index, rule in enumerate(rules):
        value = rule.value_in(df)
        if isinstance(rule, Unique):
            flag_col = f"_repeated_{index}"
            duplicates_df = find_duplicate_values(df, rule.column).select(
                rule.column, F.lit(True).alias(flag_col)
            )
            flagged_df = lookup_join(flagged_df, duplicates_df, [rule.column])
            violations[rule.rule_id] = value.isNull() | F.col(flag_col)
        else:
            violations[rule.rule_id] = value.isNull() | rule.rejects(value)
    return flagged_df.select(
        *df.columns,
        matching_condition_names(dict(sorted(violations.items()))).alias(
            "failed_rules"
        ),
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur in more than one row."""
    counts_df = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("_rows"))
    )
    return materialize_for_size_estimate(
        counts_df.where(F.col("_rows") > 1).select(column)
    )


def explain_duplicates(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Report each duplicate key's row count (``copies``), distinct row count (``versions``) and differing columns.

    Duplicates are detected on the key alone, so full rows are compared only for duplicate keys.
    """
    non_key_cols = [name for name in df.columns if name != key]
    duplicates_df = lookup_join(df, find_duplicate_values(df, key), [key], "semi")
    versions_df = duplicates_df.groupBy(key, *non_key_cols).agg(
        F.count("*").alias("_copies")
    )
    diff_conditions = {
        name: (F.min(name) != F.max(name))
        | ((F.count(name) > 0) & (F.count(name) < F.count("*")))
        for name in non_key_cols
    }
    return versions_df.groupBy(key).agg(
        F.sum("_copies").alias("copies"),
        F.count("*").alias("versions"),
        matching_condition_names(diff_conditions).alias("differing_columns"),
    )


def _parse_rule(entry: Row) -> Rule | None:
    match entry.kind:
        case "not_null":
            return NotNull(entry.rule_id, entry.column_name)
        case "unique":
            return Unique(entry.rule_id, entry.column_name)
        case "in_range":
            low, high = (
                None if bound is None or math.isnan(bound) else bound
                for bound in (entry.low, entry.high)
            )
            return InRange(entry.rule_id, entry.column_name, low, high)
        case "one_of":
            allowed = tuple(value for value in entry.allowed or () if value is not None)
            return OneOf(entry.rule_id, entry.column_name, allowed)
    return None
