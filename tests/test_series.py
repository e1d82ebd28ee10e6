"""Hourly series, level shifts and service levels against plain Python.

All values are made up for the tests.
"""

import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal
from functools import cache
from math import log

import numpy as np
from builders import readings, ts

from fieldline import schemas
from fieldline.operators import operations, series

MICRO = Decimal("0.000001")
START = ts("2026-12-24 00:00:00")


def test_hourly_series(spark):
    random.seed(4)
    rows = [(c, i, str(START + timedelta(minutes=random.randint(0, 9000))), random.choice([None, Decimal(random.randint(-10**7, 10**7)) * MICRO])) for c in (1, 2) for i in range(60)]
    rows += [(3, 1, str(START), None), (4, 1, str(START), Decimal("-999999999999.999999")), (4, 2, str(START + timedelta(hours=3)), Decimal("999999999999.999999"))]
    values = defaultdict(list)
    for channel, _, created, value in rows:
        if value is not None:
            values[channel, ts(created).replace(minute=0, second=0)].append(value)
    means = {k: (sum(v) / len(v)).quantize(MICRO, ROUND_DOWN) for k, v in values.items()}
    want = set()
    for channel in (1, 2, 4):
        hours = sorted(h for c, h in means if c == channel)
        for a, b in zip(hours, [*hours[1:], hours[-1] + timedelta(hours=1)]):
            steps = (b - a) // timedelta(hours=1)
            want.add((channel, a, means[channel, a], "measured"))
            for k in range(1, steps):
                value = ((means[channel, a] * (steps - k) + means[channel, b] * k) / steps).quantize(MICRO, ROUND_HALF_UP) if steps <= 6 else None
                want.add((channel, a + timedelta(hours=k), value, "interpolated" if steps <= 6 else "missing"))
    found = series.hourly_series(readings(spark, rows), 1, START, START + timedelta(days=30)).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert {r.source for r in found} == {"measured", "interpolated", "missing"}


def _least_cost(x):
    penalty = 3 * log(len(x)) * (np.diff(x) ** 2).mean() / 2

    @cache
    def best(end):
        return min((best(begin) + penalty + ((x[begin:end] - x[begin:end].mean()) ** 2).sum() for begin in range(end)), default=0)

    return best(len(x)), penalty


def test_periods_cost_the_least():
    random.seed(5)
    for n in (2, 3, 10, 40):
        for shift in (0, 1e6):
            x = np.array([random.gauss(5 * (i // 13), 1) for i in range(n)]) + shift
            cuts = series.cut_into_periods(x)
            least, penalty = _least_cost(x)
            cost = sum(penalty + ((p - p.mean()) ** 2).sum() for p in np.split(x, cuts[1:]))
            assert cuts[0] == 0 and abs(cost - least) < 1e-6 * least
    assert series.cut_into_periods(np.array([7.0])) == series.cut_into_periods(np.full(9, 0.1)) == [0]


def test_level_shifts(spark):
    level = lambda day: 20 if day < 12 else 26
    rows = [(1, 3 * d + k, str(START + timedelta(days=d, hours=k)), level(d) + (d % 2) / 2 if k else 900) for d in range(24) if d != 5 for k in range(3)]
    first, second = series.level_shifts(readings(spark, rows)).orderBy("first_day").collect()
    assert (first.first_day, first.last_day, first.days, first.change) == (date(2026, 12, 24), date(2027, 1, 4), 11, None)
    assert (second.days, second.level, round(second.change, 6)) == (12, 26.25, round(second.level - first.level, 6))
    assert series.level_shifts(readings(spark, [])).count() == 0


def test_service_levels(spark):
    random.seed(6)
    times = [("2026-12-30 10:00:00", "2026-12-30 10:05:00"), ("2026-12-30 10:08:00", "2026-12-30 10:12:00")]
    rows = [(1, i, a, b) for i, (a, b) in enumerate(times)]
    for i in range(200):
        created = START + timedelta(minutes=random.randint(-60, 8 * 1440))
        rows.append((2, i, str(created), random.choice([None, str(created + timedelta(minutes=random.randint(-3, 20)))])))
    table = readings(spark, [r[:3] for r in rows]).drop("imported_at")
    imports = spark.createDataFrame([(c, i, b and ts(b)) for c, i, _, b in rows], "channel_id long, entry_id long, imported_at timestamp")
    table = table.join(imports, ["channel_id", "entry_id"])
    targets = spark.createDataFrame([(1, True), (2, True), (3, False)], "channel_id long, enabled boolean")
    polls = [(k, START + timedelta(hours=k), 1, k != 3, 1, 1, 0, 0, None) for k in range(20)]
    log_rows = spark.createDataFrame([*polls, polls[0]], schemas.RUN_LOG)
    found = {(r.channel_id, r.day): r for r in operations.service_levels(targets, table, log_rows, "2026-12-31 07:00:00").collect()}
    assert len(found) == 14
    fresh = defaultdict(set)
    for channel, _, created, imported in rows:
        minute = imported and ts(imported)
        while minute and minute < ts(created) + timedelta(minutes=15):
            fresh[channel, minute.date()].add(minute)
            minute += timedelta(minutes=1)
    for key, row in found.items():
        assert abs(row.fresh_share - len(fresh[key]) / 1440) < 1e-12
    assert round(found[1, date(2026, 12, 30)].fresh_share * 1440) == 18
    day = found[1, START.date()]
    assert (day.calls, day.success_rate, day.target_met) == (20, 0.95, False)
    assert found[2, START.date()].target_met is None
