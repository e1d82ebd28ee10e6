"""States that add up, against plain Python. All values are made up for the test."""

import random
from collections import defaultdict
from datetime import timedelta
from decimal import ROUND_DOWN, Decimal, localcontext

from builders import readings, ts
from pyspark.sql import functions as F

from fieldline import session
from fieldline.plans.warehouse import Warehouse
from fieldline.streaming import uptime

MICRO = Decimal("0.000001")


def _rows(count=300):
    random.seed(2)
    kinds = {1: lambda: Decimal(random.choice(["999.999999", "1000.000001", "1000"])), 2: lambda: Decimal(random.randint(-10**18 + 1, 10**18 - 1)) * MICRO, 3: lambda: random.choice([None, Decimal("-0.5"), Decimal("0.25")])}
    start = ts("2026-10-30 00:00:00")
    return [(c := random.choice([1, 2, 3]), i, str(start + timedelta(minutes=random.randint(0, 9000))), kinds[c](), None if c == 1 else Decimal(i)) for i in range(count)]


def _months(rows):
    values = defaultdict(list)
    for channel, _, created, *fields in rows:
        for n, value in enumerate(fields, 1):
            if value is not None:
                values[channel, created[:7], n].append(value)
    found = set()
    with localcontext() as ctx:
        ctx.prec = 120
        for (channel, month, n), v in values.items():
            mean = sum(v) / len(v)
            spread = (sum((x - mean) ** 2 for x in v) / (len(v) - 1)).sqrt() if len(v) > 1 else None
            found.add((channel, month, n, len(v), mean.quantize(MICRO, ROUND_DOWN), min(v), max(v), spread))
    return found


def test_uptime_in_any_order(spark):
    day = ts("2026-11-01 00:00:00")
    hours = [0, 24, 24, 48.5, 90, 100, 72.5, 300]  # 72.5 closes the gap between 48.5 and 90
    rows = [(c, i, str(day + timedelta(hours=h)), 1) for c in (1, 2) for i, h in enumerate(hours if c == 1 else hours[::-1])]
    landing, checkpoint = session.fresh_dir(spark, "landing"), session.fresh_dir(spark, "checkpoint")
    store = Warehouse(spark, session.fresh_dir(spark, "store"))
    for part in (rows[:3], rows[3:12], rows[12:]):  # the stream is started anew for each part
        readings(spark, part).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(store.read("readings").schema).parquet(landing)
        uptime.start_uptime(stream, store, checkpoint).awaitTermination()
    at = lambda h: day + timedelta(hours=h)
    found = uptime.uptime_periods(store, at(324)).orderBy("channel_id", "first_reading").collect()
    one = [(at(0), at(24), 3, True), (at(48.5), at(100), 4, True), (at(300), at(300), 1, False)]
    assert [tuple(r) for r in found] == [(c, *p) for c in (1, 2) for p in one]
    assert uptime.uptime_periods(store, at(324.5)).where(~F.col("ended")).count() == 0
