"""Event-time parsing: valid text round-trips, anything else is NULL."""

import calendar
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txrisk.functions.time import epoch_seconds_from_text, format_epoch_seconds

VALID = st.datetimes(min_value=dt.datetime(1000, 1, 1), max_value=dt.datetime(9999, 12, 31, 23, 59, 59)).map(
    lambda d: d.replace(microsecond=0)
)

# Made-up near misses of the accepted form.
INVALID = [
    "", "N/A", "2025/09/14 08:15:00", "2025-09-14T08:15:00", "2025-09-14T08:15:00Z", "1757000000",
    "2025-09-31 10:00:00", "2025-09-30 25:00:00", "2025-02-29 00:00:00", "2025-9-30 01:02:03",
    " 2025-09-30 01:02:03", "2025-09-30 01:02:03 ", "2025-09-30  01:02:03", "2025-09-30 01:02:60",
    "14-09-2025 08:15:00", "2025-09-30 01:02", "20250-09-30 01:02:03",
]


@settings(max_examples=1, deadline=None)
@given(st.lists(VALID, min_size=200, max_size=200))
def test_valid_text_round_trips(spark, stamps):
    texts = [d.strftime("%Y-%m-%d %H:%M:%S") for d in stamps]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select("t", epoch_seconds_from_text(F.col("t")).alias("e")).select(
        "t", "e", format_epoch_seconds(F.col("e")).alias("back")
    ).collect()
    for r in out:
        want = calendar.timegm(dt.datetime.strptime(r["t"], "%Y-%m-%d %H:%M:%S").timetuple())
        assert r["e"] == want and r["back"] == r["t"]


def test_invalid_text_is_null(spark):
    df = spark.createDataFrame([(t,) for t in INVALID] + [(None,)], "t string")
    assert all(r["e"] is None for r in df.select(epoch_seconds_from_text(F.col("t")).alias("e")).collect())
