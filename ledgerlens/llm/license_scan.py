"""License detection using prioritized signature rules.

Each text is normalized to a sequence of words. A keyword prefilter selects the candidate rules, and only
their regular expressions are evaluated. Overlaps are resolved in two steps: matches contained in a longer
match are dropped, then any remaining overlaps are resolved by priority. As a result, "gnu lesser general
public license version 2 1" produces one detection instead of three.

All logic is row-level and uses built-in functions, so a scan is a single pass with no shuffle.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import columns
from ledgerlens.llm.license_rules import RULES, LicenseRule

# Any non-alphanumeric ASCII character.
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

# Control characters are separators, so these markers never occur in normalized text.
_OPENS, _CLOSES = "\x01", "\x02"
_RULE_TYPE = "array<struct<rule:int,label:string,kind:string,priority:int,confidence:double,keyword:string,regex:string>>"


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Detect license statements in each document.

    Returns one row per input row with ``doc_id``, ``n_words`` and:

    - ``matches``: every rule match, with zero-based word offsets ``start`` and ``end`` (exclusive) and
      the rule's ``label``, ``kind``, ``priority`` and ``confidence``.
    - ``detections``: the matches left after overlap resolution. Priority ties go to the earlier rule.
    - ``labels``: the sorted, distinct labels of the detections.
    - ``score``: the highest detection confidence, or 0 if there are no detections.

    Words are runs of ASCII letters, digits and non-ASCII characters. Matching is case-insensitive for
    A-Z. A null or empty text has no words and no matches.
    """
    keywords = _typed_literal(sorted({rule.keyword for rule in rules}), "array<string>")
    rule_catalog = _typed_literal(
        [_rule_to_dict(rule_index, rule) for rule_index, rule in enumerate(rules)],
        _RULE_TYPE,
    )

    # Skip single spaces: they are by far the most common separator and need no replacement.
    normalized_text = F.regexp_replace(
        columns.text(), f"{SEPARATOR_PATTERN}{{2,}}|[{SEPARATOR_PATTERN}&&[^ ]]", " "
    )
    normalized_df = docs.select(
        columns.doc_id().alias("doc_id"), F.trim(normalized_text).alias("plain")
    )
    words_df = normalized_df.withColumn("words", F.split(F.lower("plain"), " "))
    keywords_df = words_df.select(
        "doc_id",
        "plain",
        F.when(F.col("plain") == "", 0)
        .otherwise(F.size("words"))
        .cast("bigint")
        .alias("n_words"),
        F.array_intersect("words", keywords).alias("keywords"),
    )

    def rule_matches(rule: Column) -> Column:
        return F.array_contains("keywords", rule["keyword"]) & F.regexp_like(
            "plain", rule["regex"]
        )

    matching_rules = F.when(
        F.size("keywords") > 0, F.filter(rule_catalog, rule_matches)
    ).otherwise(F.array().cast(_RULE_TYPE))
    spans = F.flatten(
        F.transform(
            matching_rules, lambda rule: _find_match_spans(F.col("plain"), rule)
        )
    )
    matches_df = keywords_df.select(
        "doc_id", "n_words", F.sort_array(spans).alias("matches")
    )

    # Matches of the same rule never overlap, so at most (longest span * distinct rules) start within any one span.
    max_span_length = F.array_max(
        F.transform("matches", lambda match: match["end"] - match["start"])
    )
    with_radius_df = matches_df.withColumn(
        "reach", max_span_length * F.size(F.array_distinct(F.col("matches.rule")))
    )
    outermost_df = with_radius_df.withColumn(
        "outermost",
        _bind_once(
            F.col("reach"), lambda n: _filter_dominated_matches("matches", n, _contains)
        ),
    )
    resolved_df = outermost_df.withColumn(
        "detections",
        _bind_once(
            F.col("reach"),
            lambda n: _filter_dominated_matches("outermost", n, _outranks),
        ),
    )
    return resolved_df.select(
        "doc_id",
        "n_words",
        "matches",
        "detections",
        F.array_sort(F.array_distinct(F.col("detections.label"))).alias("labels"),
        F.coalesce(F.array_max(F.col("detections.confidence")), F.lit(0.0)).alias(
            "score"
        ),
    )


def _rule_to_dict(rule_index: int, rule: LicenseRule) -> dict:
    whole_word_regex = f"(?i)(?<![^ ])(?:{rule.pattern})(?![^ ])"
    return {"rule": rule_index, **rule._asdict(), "regex": whole_word_regex}


def _typed_literal(value: list, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it in a loop."""
    return F.transform(F.array(value), func)[0]


def _find_match_spans(normalized_text: Column, rule: Column) -> Column:
    """Return the rule's matches as word spans, by wrapping each match in markers and locating the marked words."""

    def find_marker_positions(words: Column, marker: str) -> Column:
        return F.array_compact(
            F.transform(words, lambda word, index: F.when(word.contains(marker), index))
        )

    def build_span(first: Column, last: Column) -> Column:
        rule_fields = [
            rule[name].alias(name)
            for name in ("rule", "label", "kind", "priority", "confidence")
        ]
        return F.struct(first.alias("start"), (last + 1).alias("end"), *rule_fields)

    marked_words = F.split(
        F.regexp_replace(normalized_text, rule["regex"], F.lit(f"{_OPENS}$0{_CLOSES}")),
        " ",
    )
    return _bind_once(
        marked_words,
        lambda words: F.zip_with(
            find_marker_positions(words, _OPENS),
            find_marker_positions(words, _CLOSES),
            build_span,
        ),
    )


def _filter_dominated_matches(
    matches_col: str, radius: Column, dominates: Callable[[Column, Column], Column]
) -> Column:
    """Drop matches that are dominated by another match.

    Matches are sorted by start offset, so only ``radius`` neighbours on each side need to be checked.
    """

    def is_undominated(match: Column, index: Column) -> Column:
        neighbour_indices = F.sequence(
            F.greatest(index - radius, F.lit(0)),
            F.least(index + radius, F.size(matches_col) - 1),
        )
        return ~F.exists(
            neighbour_indices, lambda i: dominates(F.get(matches_col, i), match)
        )

    return F.filter(matches_col, is_undominated)


def _contains(outer: Column, inner: Column) -> Column:
    is_longer = outer["end"] - outer["start"] > inner["end"] - inner["start"]
    return (
        is_longer & (outer["start"] <= inner["start"]) & (inner["end"] <= outer["end"])
    )


def _outranks(winner: Column, loser: Column) -> Column:
    wins_tiebreak = (winner["priority"] == loser["priority"]) & (
        winner["rule"] < loser["rule"]
    )
    overlaps = (winner["start"] < loser["end"]) & (loser["start"] < winner["end"])
    return overlaps & ((winner["priority"] > loser["priority"]) | wins_tiebreak)
