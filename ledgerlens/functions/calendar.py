"""Date and time expressions for transactions.

Timestamps are ``timestamp_ntz`` in the bank's local time. No expression depends on the session time
zone, so results are consistent across clusters and daylight-saving transitions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.values import ColumnOrName, as_column, is_full_match

SECONDS_PER_DAY = 86_400

DATE_PATTERN = r"(?s)\s*[0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2}(?:[ T].*)?)?)?\s*"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_date(text: ColumnOrName = "transaction_date") -> Column:
    """Parse a year-first date string, ignoring any time suffix. Return null for other formats and invalid dates."""
    text = as_column(text).cast("string")
    return F.when(is_full_match(text, DATE_PATTERN), text.try_cast("date"))


def parse_second_of_day(text: ColumnOrName = "transaction_time") -> Column:
    """Parse a strict ``HH:mm:ss`` string into seconds since midnight. Return null for anything else."""
    hours, minutes, seconds = (
        F.substring(text, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return F.when(
        is_full_match(text, TIME_PATTERN), hours * 3600 + minutes * 60 + seconds
    )


def seconds_to_interval(seconds: Column | int) -> Column:
    return F.expr("INTERVAL '1' SECOND") * seconds


def timestamp_at_second(date: ColumnOrName, second_of_day: ColumnOrName) -> Column:
    """Return the timestamp ``second_of_day`` seconds after midnight on ``date``."""
    return as_column(date).cast("timestamp_ntz") + seconds_to_interval(
        as_column(second_of_day)
    )


def parse_timestamp(
    date_text: ColumnOrName = "transaction_date",
    time_text: ColumnOrName = "transaction_time",
) -> Column:
    """Parse date and time strings into a timestamp. Return null unless both are valid."""
    return timestamp_at_second(parse_date(date_text), parse_second_of_day(time_text))


def truncate_to_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    return timestamp_at_second(truncate_to_date(timestamp), F.hour(timestamp) * 3600)


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    second_of_day = (
        F.hour(timestamp) * 3600 + F.minute(timestamp) * 60 + F.second(timestamp)
    )
    return (
        F.unix_date(truncate_to_date(timestamp)).cast("bigint") * SECONDS_PER_DAY
        + second_of_day
    )
