"""Post dates and times as shown on the boards: ``M/d/yyyy`` and ``h:mm:ss AM|PM``.

AM/PM may be in any case, leading zeros are allowed, 12 AM is hour 0 and 12 PM hour 12.
Empty, malformed and impossible values (``2/30/2011``, hour 13) give null. The result is a
``timestamp_ntz``: posts carry wall-clock time without a zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# date and time joined by one space
POST_TIME_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) ([AaPp][Mm])\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_post_time(date_col, time_col) -> Column:
    """Wall-clock timestamp of a post from its date and time text; null when invalid."""
    text = F.concat_ws(" ", _col(date_col), _col(time_col))

    def part(i: int) -> Column:
        return F.regexp_extract(text, POST_TIME_PATTERN, i)

    hour12 = part(4).try_cast("int")
    minute = part(5).try_cast("int")
    second = part(6).try_cast("int")
    is_pm = F.upper(part(7)) == F.lit("PM")
    hour24 = F.when(hour12 == 12, F.lit(0)).otherwise(hour12) + F.when(is_pm, 12).otherwise(0)
    valid = text.rlike(POST_TIME_PATTERN) & hour12.between(1, 12) & (minute < 60) & (second < 60)
    return F.when(
        valid,
        F.try_make_timestamp_ntz(part(3).try_cast("int"), part(1).try_cast("int"), part(2).try_cast("int"),
                                 hour24, minute, second.cast("decimal(8,6)")),
    )


def hour_of_week(ts) -> Column:
    """Hour of the week with Sunday 00:00 as 0 (Spark's dayofweek has Sunday = 1)."""
    ts = _col(ts)
    return ((F.dayofweek(ts) - 1) * 24 + F.hour(ts)).cast("int")


def duck_post_time(date_sql: str, time_sql: str) -> str:
    """The same parse as DuckDB SQL text, for the SQL statements that check the jobs."""
    text = f"concat_ws(' ', {date_sql}, {time_sql})"
    return (
        f"(CASE WHEN regexp_full_match({text}, '{POST_TIME_PATTERN}') "
        f"THEN try_strptime(concat_ws(' ', {date_sql}, upper({time_sql})), '%m/%d/%Y %I:%M:%S %p') END)"
    )
