"""The hourly forecast on small made-up readings, and its accuracy over whole tables."""

from decimal import Decimal

from builders import readings, ts
from pyspark.sql import functions as F

from fieldline import jobs
from fieldline.operators.forecast import hourly_forecast

DAY = "2026-12-30 00:00:00"


def test_forecast_of_small_series(spark):
    rows = [
        (1, 1, "2026-12-26 05:10:00", 100), (1, 2, "2026-12-27 05:00:00", 1), (1, 3, "2026-12-28 05:59:59", 2),
        (1, 4, "2026-12-29 05:00:00", 7), (1, 5, "2026-12-29 05:30:00", 8), (1, 6, "2026-12-29 07:00:00", -3), (1, 7, "2026-12-29 08:00:00", None),
        (1, 8, "2026-12-30 05:00:00", 1), (1, 9, "2026-12-30 05:01:00", 2), (1, 10, "2026-12-31 00:00:00", 9),
        (2, 1, "2026-12-30 00:00:00", 5), (3, 1, "2026-12-01 00:00:00", None),
    ]
    got = {r.hour_start: tuple(r)[2:] for r in hourly_forecast(readings(spark, rows), 1, DAY).collect() if r.channel_id == 1}
    assert sorted(got) == [ts(f"2026-12-30 {h:02}:00:00") for h in range(24)]
    # At five: 7.5 yesterday, 2 and 1 before; the median of the three is 2.
    assert got.pop(ts("2026-12-30 05:00:00")) == (4.75, Decimal("7.5"), Decimal("1.5"))
    assert set(got.values()) == {(-3.0, Decimal(-3), None)}
    assert hourly_forecast(readings(spark, rows), 1, DAY).where("channel_id <> 1").count() == 0


def test_later_readings_change_no_forecast(spark, tables_dir):
    table = spark.read.parquet(f"{tables_dir}/readings.parquet")
    forecast = lambda df: sorted(map(tuple, hourly_forecast(df, 1, DAY).drop("actual").collect()))
    assert forecast(table) == forecast(table.where(F.col("created_at") < F.lit(DAY).cast("timestamp")))


def test_forecast_beats_the_naive_one(spark, tables_dir):
    for day in (DAY, "2026-12-17 00:00:00"):
        judged = jobs.hourly_forecast(spark, tables_dir, as_of=day).where("actual is not null")
        off = F.abs(F.col("predicted") - F.col("actual")) - F.abs(F.col("naive") - F.col("actual")).cast("double")
        nearer, farther = judged.agg(F.count_if(off < -1e-9), F.count_if(off > 1e-9)).first()
        assert nearer > farther
