"""Sessions that cross midnight, including chains through days of continuous activity.

The actions are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from runlens.operators.sessions import sessionize

BASE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
GAP_US = 30 * 60 * 1_000_000


def at(day, hour, minute):
    return BASE + dt.timedelta(days=day, hours=hour, minutes=minute)


def brute_force(events):
    out = []
    for who in sorted({w for w, _ in events}):
        times = sorted(t for w, t in events if w == who)
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > dt.timedelta(minutes=30):
                out.append((who, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((who, start, prev, n))
    return sorted((w, a.replace(tzinfo=None), b.replace(tzinfo=None), n) for w, a, b, n in out)


def test_chains_across_days(spark):
    steady = [("a", at(0, 22, 0) + dt.timedelta(minutes=20 * k)) for k in range(3 * 24 * 3 + 13)]
    events = steady + [("a", at(3, 9, 0))]
    events += [
        ("b", at(0, 23, 50)), ("b", at(1, 0, 10)),  # crosses midnight
        ("b", at(1, 12, 0)),  # its own session, same day
        ("b", at(1, 23, 55)), ("b", at(2, 0, 25)), ("b", at(2, 0, 55)),  # crosses again
        ("b", at(2, 23, 40)), ("b", at(3, 0, 20)),  # gap over thirty minutes: no link
        ("c", at(0, 23, 59)), ("c", at(0, 23, 59)), ("c", at(1, 0, 29)),  # exactly thirty minutes
    ]
    frame = spark.createDataFrame(events, "who string, ts timestamp").repartition(5)
    got = sorted(tuple(r) for r in sessionize(frame, "who", "ts", GAP_US).collect())
    assert got == brute_force(events)
