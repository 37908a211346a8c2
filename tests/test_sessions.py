"""Reading sessions across midnight, and how often reads are shuffled for them."""

import datetime as dt

from inkstone.streaming.reads import sessions

DAY = dt.datetime(2025, 3, 1)
SCHEMA = "reader_id string, article_id string, read_at timestamp, read_duration_sec int"


def _reads(spark):
    # Minutes from the first midnight, made up for the test.
    minutes = {
        "night": [1410, 1425, 1450, 1481],  # 23:30 to 00:10, then 31 minutes later
        "exact": [1439, 1469, 1500],  # exactly 30 minutes go on, 31 do not
        "days": list(range(600, 4000, 20)),
        "noon": [720, 2160],
    }
    rows = [(r, f"a{m % 3}", DAY + dt.timedelta(minutes=m), 10 if m % 2 else None) for r, ms in minutes.items() for m in ms]
    return minutes, spark.createDataFrame([*rows, (None, "a0", DAY, 5), ("no time", None, None, 5), ("no time", "a1", None, 5)], SCHEMA)


def test_sessions_go_on_after_midnight(spark):
    minutes, reads = _reads(spark)
    expected = {("no time", None, None, 2, 1, 10)}
    for reader, at in minutes.items():
        starts = [i for i, m in enumerate(at) if i == 0 or m - at[i - 1] > 30]
        for a, z in zip(starts, [*starts[1:], len(at)]):
            ms = at[a:z]
            times = [DAY + dt.timedelta(minutes=m) for m in (ms[0], ms[-1])]
            expected.add((reader, *times, len(ms), len({m % 3 for m in ms}), 10 * sum(m % 2 for m in ms)))
    found = sessions(reads).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_reads_are_shuffled_once(spark):
    found = sessions(_reads(spark)[1])
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning(reader_id") - plan.count("ReusedExchange") <= 2
    # One more for the few pieces at midnight.
    assert plan.count("Exchange hashpartitioning(reader_id") >= 1
