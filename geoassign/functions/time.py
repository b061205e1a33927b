"""UTC calendar helpers that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def utc_timestamp(text: str) -> Column:
    """A literal timestamp for a 'YYYY-MM-DD HH:MM:SS' text read as UTC."""
    from datetime import datetime, timezone

    moment = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    micros = int(moment.timestamp()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))
