"""The seasonal forecast equals the weighted same-weekday average computed by
hand, with missing days counted as zero; reader segments cover every reader."""

import datetime as dt

from pyspark.sql import functions as F

from inkstone.operators.models import fit_segments, held_out_error, seasonal_forecast, segment_features


def test_seasonal_forecast_by_hand(spark):
    end = dt.date(2025, 6, 7)  # a Saturday
    rows = []
    for back in range(35):
        day = end - dt.timedelta(days=back)
        if back % 3 == 0:
            continue  # a day without reads counts as zero
        rows.append(("news", day, 10 + back))
        if back % 7 == 0:
            rows.append(("mom", day, 4))
    daily = spark.createDataFrame(rows, "category string, read_date date, reads long")
    got = {(r.category, r.forecast_date): r.reads_forecast for r in seasonal_forecast(daily, end).collect()}
    assert len(got) == 14
    length = (end - min(r[1] for r in rows)).days + 1
    for (cat, target), value in got.items():
        same = [b for b in range(length) if (end - dt.timedelta(days=b)).weekday() == target.weekday()]
        reads = {(end - r[1]).days: r[2] for r in rows if r[0] == cat}
        weight = {b: 0.5 ** (b // 7 / 4) for b in same}
        assert abs(value - sum(weight[b] * reads.get(b, 0) for b in same) / sum(weight.values())) < 1e-9
    assert 0 < held_out_error(daily, end) < 2


def test_every_reader_gets_one_segment(spark):
    rows = [(f"r{i % 40}", ["news", "mom", None][i % 3], ["mobile", "desktop"][i % 2], i % 24) for i in range(400)]
    reads = spark.createDataFrame(rows, "reader_id string, category string, device_class string, hour_of_day int")
    features = segment_features(reads)
    shares = [c for c in features.columns if c.startswith("share_cat_")]
    total = features.select(sum(F.col(c) for c in shares).alias("t")).agg(F.min("t"), F.max("t")).first()
    assert abs(total[0] - 1) < 1e-12 and abs(total[1] - 1) < 1e-12
    _, assigned = fit_segments(features, k=3)
    assert assigned.count() == 40
    assert assigned.select("reader_id").distinct().count() == 40
