"""UTC date and time helpers that are independent of the session and system time zones."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, lit, unix_seconds

# Format of the run timestamp on snapshots, e.g. 20250320_060000.
RUN_STAMP_FORMAT = "%Y%m%d_%H%M%S"

SECONDS_PER_DAY = 86_400


def normalize_run_time(run_time: datetime | None = None) -> datetime:
    """Convert the run time to UTC and truncate it to seconds. Defaults to now; naive datetimes are treated as UTC."""
    timestamp = run_time or datetime.now(UTC)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    ).replace(microsecond=0)


def format_run_stamp(run_time: datetime) -> str:
    return normalize_run_time(run_time).strftime(RUN_STAMP_FORMAT)


def created_at(run_time: datetime) -> Column:
    """Return the load timestamp as a literal, so that it is identical across rows and task retries."""
    return lit(normalize_run_time(run_time)).alias("created_at")


def utc_day(moment: Column) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )
