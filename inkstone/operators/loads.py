"""Extraction from the sources by cursor, staging, the raw audit layer,
backfill month labels and extraction cursors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstone.operators.articles import latest_change_per_id
from inkstone.operators.dedup import earliest_landing
from inkstone.sources.schemas import IMPRESSION_COLUMNS


def month_start(ts: dt.datetime) -> dt.datetime:
    """The first instant of ``ts``'s UTC calendar month."""
    u = ts.astimezone(dt.timezone.utc)
    return dt.datetime(u.year, u.month, 1, tzinfo=dt.timezone.utc)


def extract_article_writes(
    changes: DataFrame, cursor: dt.datetime, now: dt.datetime, lookback: dt.timedelta = dt.timedelta(0)
) -> DataFrame:
    """Change-log rows with ``cursor - lookback <= updated_at < now``; a NULL
    ``updated_at`` never matches. Exact repeats appear once. The range
    filter reaches the Parquet scan."""
    lo = cursor - lookback
    return changes.filter((F.col("updated_at") >= F.lit(lo)) & (F.col("updated_at") < F.lit(now))).distinct()


def stage_article_batch(extracted: DataFrame) -> DataFrame:
    """One row per article id, its latest write (updated_at, then
    captured_at, then title)."""
    from inkstone.sources.schemas import ARTICLE_COLUMNS

    return latest_change_per_id(extracted).select(*ARTICLE_COLUMNS)


def extract_reads(
    landings: DataFrame, cursor: dt.datetime, now: dt.datetime, lookback: dt.timedelta | None = None
) -> DataFrame:
    """New reads from the landing table, one per impression (earliest visible
    landing; ties: least device_type, NULL first).

    Visible rows landed before ``now``. With no lookback the bounds are
    strict ``read_at > cursor`` and no upper bound, so future-dated reads
    that already landed are taken and late ones behind the cursor are
    missed. With a lookback the bounds are ``cursor - lookback <= read_at <
    now``.
    """
    visible = landings.filter(F.col("landed_at") < F.lit(now))
    if lookback is None or lookback == dt.timedelta(0):
        wanted = F.col("read_at") > F.lit(cursor)
    else:
        wanted = (F.col("read_at") >= F.lit(cursor - lookback)) & (F.col("read_at") < F.lit(now))
    return earliest_landing(visible.filter(wanted)).select(*IMPRESSION_COLUMNS)


def _steps_before(ts: F.Column, start: dt.datetime, every: dt.timedelta) -> F.Column:
    """How many whole steps lie between ``start`` and a time."""
    step = int(every.total_seconds() * 1_000_000)
    return F.floor((F.unix_micros(ts) - F.lit(int(start.timestamp() * 1_000_000))) / step).cast("int")


def replay_reads(first: DataFrame, cursor: dt.datetime, start: dt.datetime, every: dt.timedelta, runs: int) -> tuple[DataFrame, dt.datetime]:
    """Work out which of several scheduled runs extract each read, without running
    them. Run ``n`` (from 1) is at ``start + n * every``.

    ``first`` holds the first landing of each read. A run sees what landed before it
    and takes reads made after the cursor, which then moves to the run's time unless
    nothing was found. Adds ``first_run``, the first run to see the read, and
    ``last_run``, the last whose cursor lies before it; if that is less, no run takes
    the read. Also returns the cursor after all runs. Only the latest read per run
    reaches the driver.
    """
    seen = F.greatest(F.lit(1), _steps_before(F.col("landed_at"), start, every) + 1)
    first = first.withColumn("first_run", seen).where(F.col("first_run") <= runs)
    latest = dict(first.groupBy("first_run").agg(F.unix_micros(F.max("read_at"))).collect())
    moved, newest = [], None  # the runs that moved the cursor
    for run in range(1, runs + 1):
        newest = max(filter(None, (newest, latest.get(run))), default=None)
        before = start + moved[-1] * every if moved else cursor
        if newest is not None and newest > int(before.timestamp() * 1_000_000):
            moved.append(run)
    # For reads made after run n and not after the next: the last run whose cursor is
    # at or before run n. A cursor stays until the run after the next that moves it.
    upto = [next((m for m in moved if m > n), runs) for n in range(-1, runs + 1)]
    upto[0] = moved[0] if moved else runs
    made = _steps_before(F.col("read_at") - F.expr("INTERVAL 1 MICROSECOND"), start, every)
    place = F.least(F.greatest(made, F.lit(-1)), F.lit(runs)) + 2
    last = F.when(F.col("read_at") > F.lit(cursor), F.element_at(F.array(*map(F.lit, upto)), place)).otherwise(0)
    return first.withColumn("last_run", last), start + moved[-1] * every if moved else cursor


def fold_versions(versions: DataFrame, key: str, changing: list[str] | None) -> DataFrame:
    """What rows merged run after run come to: one row per ``key`` with the
    ``changing`` columns (all when None) of its last ``run``, the others of its first,
    and ``since``, that first run."""
    columns = [c for c in versions.columns if c not in (key, "run")]
    row = F.struct(*columns)
    ends = versions.groupBy(key).agg(F.min_by(row, "run").alias("_a"), F.max_by(row, "run").alias("_z"), F.min("run").alias("since"))
    return ends.select(key, *(F.col("_z" if changing is None or c in changing else "_a")[c].alias(c) for c in columns), "since")


def month_batches(
    df: DataFrame, ts_col: str, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Rows with ``month_start(start) <= ts < end``, labelled ``_batch_id``
    = ``yyyyMM`` of ``ts`` in UTC. One range filter and one label replace a
    loop over months."""
    lo = month_start(start)
    kept = df.filter((F.col(ts_col) >= F.lit(lo)) & (F.col(ts_col) < F.lit(end)))
    return kept.withColumn("_batch_id", F.date_format(F.col(ts_col), "yyyyMM"))


def stamp_raw(batch: DataFrame, extracted_at: dt.datetime, batch_id: str | None, row_id_base: int = 0) -> DataFrame:
    """Raw audit rows: the extracted columns plus ``_extracted_at``,
    ``_batch_id`` (given, or already on the rows) and a ``_row_id`` above
    ``row_id_base``, unique within the write (partition index and position,
    no sort or extra pass). With the base set to the table's largest id, ids
    stay unique across batches; a rerun replaces its batch's partition, ids
    and all."""
    stamped = batch.withColumn("_extracted_at", F.lit(extracted_at).cast("timestamp"))
    if batch_id is not None:
        stamped = stamped.withColumn("_batch_id", F.lit(batch_id))
    cols = list(stamped.columns)
    row_id = F.lit(int(row_id_base) + 1).cast("long") + F.monotonically_increasing_id()
    return stamped.select(row_id.alias("_row_id"), *cols)

