"""Event-time parsing: `yyyy-MM-dd HH:mm:ss` text read as UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four-digit year, two-digit fields, one space; hours 00-23, minutes and
# seconds 00-59. Day-of-month validity is checked by the date parser.
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def epoch_seconds_from_text(text: Column) -> Column:
    """Epoch second (long) of `yyyy-MM-dd HH:mm:ss` text in UTC; NULL otherwise.

    Anything that is not exactly that form, or names an impossible date such as
    2025-09-31, gives NULL and never fails the job. The arithmetic does not use
    the session time zone."""
    date = F.substring(text, 1, 10).try_cast("date")
    seconds = (
        F.unix_date(date).cast("long") * F.lit(86400)
        + F.substring(text, 12, 2).cast("long") * F.lit(3600)
        + F.substring(text, 15, 2).cast("long") * F.lit(60)
        + F.substring(text, 18, 2).cast("long")
    )
    return F.when(text.rlike(_TIMESTAMP_TEXT) & date.isNotNull(), seconds)


def format_epoch_seconds(seconds: Column) -> Column:
    """Inverse of `epoch_seconds_from_text`, independent of the session time zone."""
    day = F.floor(seconds / F.lit(86400)).cast("int")
    rest = seconds - day.cast("long") * F.lit(86400)
    return F.format_string(
        "%s %02d:%02d:%02d",
        F.date_format(F.date_from_unix_date(day), "yyyy-MM-dd"),
        (rest / 3600).cast("int"),
        ((rest % 3600) / 60).cast("int"),
        (rest % 60).cast("int"),
    )
