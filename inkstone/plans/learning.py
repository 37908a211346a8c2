"""Learned reports of ``(spark, source_dir)``: completion scoring and
category suggestions. Models are saved under the session's checkpoint
root; held-out quality is logged."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.operators import models as M
from inkstone.plans.model import model_at
from inkstone.plans.schedule import DEFAULT_SCHEDULE
from inkstone.session import checkpoint_root

log = logging.getLogger(__name__)


def _model_dir(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/models/{name}-{uuid.uuid4().hex[:8]}"


def completion_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit on reads before the increment window, score every read from it."""
    m = model_at(spark, root)
    reads = m.reads(
        ["category", "word_count"],
        ["membership_type", F.col("age_group").alias("reader_age_group")],
        ["follower_tier"],
    )
    feats = M.completion_features(reads).checkpoint(eager=True)
    cut = F.lit(DEFAULT_SCHEDULE.backfill_end)
    train = feats.filter((F.col("read_at") < cut) & F.col("is_completed").isNotNull()).checkpoint(eager=True)
    model = M.fit_completion_model(train)
    model.write().overwrite().save(_model_dir(spark, "completion"))
    scored = M.score_completion(model, feats.filter(F.col("read_at") >= cut)).checkpoint(eager=True)
    log.info("completion model: held-out area under ROC %.4f", M.held_out_auc(scored))
    return scored.select("impression_id", "p_completed")


def category_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fit on labelled articles except the held-out fifth; suggest a category
    for held-out and unlabelled articles."""
    m = model_at(spark, root)
    train, held_out, unlabelled = M.split_labelled(m.current_articles)
    model = M.fit_category_model(train)
    model.write().overwrite().save(_model_dir(spark, "category"))
    held = M.predict_category(model, held_out).checkpoint(eager=True)
    log.info("category classifier: held-out accuracy %.4f", M.accuracy(held))
    rest = M.predict_category(model, unlabelled)
    return held.unionByName(rest).select("id", "predicted")


def daily_reads_forecast(spark: SparkSession, root: str, horizon: int = 7) -> DataFrame:
    """Reads per category for the days after the change window, from the
    same weekday of the last four weeks. Reads are one per impression
    (earliest landing) with the article's current category."""
    import datetime as dt

    from inkstone.operators.dedup import earliest_landing

    m = model_at(spark, root)
    cats = m.current_articles.select(F.col("id").alias("article_id"), "category")
    reads = earliest_landing(m.sources.impressions).join(cats, "article_id", "left")
    daily = reads.groupBy("category", "read_date").agg(F.count(F.lit(1)).alias("reads")).checkpoint(eager=True)
    history_end = DEFAULT_SCHEDULE.increment_now.date() - dt.timedelta(days=1)
    log.info("error of the forecast for the last known week: %s", M.held_out_error(daily, history_end))
    return M.seasonal_forecast(daily, history_end, horizon)


def reader_segments(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    """Readers clustered by their mix of categories, devices and times of
    day (KMeans on read shares); the model is saved."""
    m = model_at(spark, root)
    cats = m.current_articles.select(F.col("id").alias("article_id"), "category")
    reads = m.int_impressions.filter(F.col("reader_id").isNotNull()).join(cats, "article_id", "left")
    features = M.segment_features(reads).checkpoint(eager=True)
    model, assigned = M.fit_segments(features, k)
    model.write().overwrite().save(_model_dir(spark, "segments"))
    return assigned.select("reader_id", F.col("segment").cast("int").alias("segment"), "reads")


def article_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Ten unread articles for every reader active in the last week of the
    history, from implicit feedback: reads of each article, with completed
    reads counting double."""
    m = model_at(spark, root)
    # Only articles that readers can still open.
    live = m.current_articles.filter(F.col("deleted_at").isNull()).select(F.col("id").alias("article_id"))
    live = live.join(m.sources.live_article_ids.select(F.col("id").alias("article_id")), "article_id", "left_semi")
    reads = m.reads().join(live, "article_id", "left_semi")
    weight = F.count(F.lit(1)) + F.count_if(F.coalesce(F.col("is_completed"), F.lit(False)))
    interactions = reads.groupBy("reader_id", "article_id").agg(weight.alias("weight"))
    start = DEFAULT_SCHEDULE.increment_now - dt.timedelta(days=7)
    active = reads.filter(F.col("read_at") >= F.lit(start)).select("reader_id").distinct()
    return M.recommend_unread(interactions, active, k)
