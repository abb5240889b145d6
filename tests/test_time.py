"""Time expressions across a change of clocks in the session time zone."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.functions.time import from_epoch_seconds, shift_days, to_epoch_seconds, utc_date


def test_days_are_24_hours_where_clocks_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        start = 1_710_014_400  # 2024-03-09 20:00 UTC, the day before clocks go forward there
        instant, reading = F.timestamp_seconds(F.lit(start)), F.lit("2024-03-10 02:30:00").cast("timestamp_ntz")
        row = spark.range(1).select(
            F.unix_seconds(shift_days(instant, 1, instant=True)) - start, F.unix_seconds(shift_days(instant, -30, instant=True)) - start,
            shift_days(reading, 1).cast("string"), to_epoch_seconds(reading), F.unix_seconds(from_epoch_seconds(to_epoch_seconds(reading))),
            utc_date(F.timestamp_seconds(F.lit(start + 14_399))).cast("string"), utc_date(F.timestamp_seconds(F.lit(start + 14_400))).cast("string")).first()
        assert tuple(row) == (86_400, -30 * 86_400, "2024-03-11 02:30:00", 1_710_037_800.0, 1_710_037_800, "2024-03-09", "2024-03-10")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
