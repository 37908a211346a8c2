"""Learned reports with Spark ML pipelines: completion of a read, and the
channel category of an article from its text. Features are assembled with
built-in transformers and models are fitted on the executors."""

from __future__ import annotations

import logging
from collections.abc import Iterator

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstone.functions import CATEGORIES, WS
from inkstone.session import ship_code_by_value

log = logging.getLogger(__name__)

COMPLETION_CATEGORICAL = ["device_class", "platform", "category", "membership_type", "reader_age_group",
                          "follower_tier", "hour_of_day", "day_of_week"]


def _level(c: str) -> F.Column:
    """A categorical value as an indexable label (NULL and empty get names)."""
    v = F.col(c).cast("string")
    return F.when(v.isNull(), "<null>").when(v == "", "<empty>").otherwise(v).alias(c)


def completion_features(reads: DataFrame) -> DataFrame:
    """Read-time features: the read's duration (log-scaled, with a missing
    flag and its ratio to article length), device, platform, hour and
    weekday, the article's length and category, and reader and author
    attributes. The read's own completion flag is never a feature."""
    dur = F.col("read_duration_sec").cast("double")
    words = F.col("word_count").cast("double")
    return reads.select(
        "impression_id",
        "read_at",
        "is_completed",
        F.log1p(F.greatest(F.coalesce(dur, F.lit(0.0)), F.lit(0.0))).alias("log_duration"),
        F.col("read_duration_sec").isNull().cast("double").alias("duration_missing"),
        (F.coalesce(dur, F.lit(0.0)) <= 0).cast("double").alias("duration_nonpositive"),
        F.log1p(F.coalesce(words, F.lit(0.0))).alias("log_words"),
        F.log1p(F.greatest(F.coalesce(dur, F.lit(0.0)), F.lit(0.0)) / (F.coalesce(words, F.lit(0.0)) + 1.0)).alias(
            "log_sec_per_word"
        ),
        *[_level(c) for c in COMPLETION_CATEGORICAL],
    )


def fit_completion_model(train: DataFrame) -> PipelineModel:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in COMPLETION_CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in COMPLETION_CATEGORICAL],
        outputCols=[f"{c}_oh" for c in COMPLETION_CATEGORICAL],
        handleInvalid="keep",
    )
    numeric = ["log_duration", "duration_missing", "duration_nonpositive", "log_words", "log_sec_per_word"]
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_oh" for c in COMPLETION_CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=60, regParam=0.001)
    labelled = train.withColumn("label", F.col("is_completed").cast("double"))
    return Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(labelled)


def score_completion(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.select("impression_id", "is_completed", vector_to_array("probability")[1].alias("p_completed"))


def held_out_auc(scored: DataFrame) -> float:
    labelled = scored.filter(F.col("is_completed").isNotNull()).select(
        F.col("is_completed").cast("double").alias("label"), F.col("p_completed").alias("rawPrediction")
    )
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(labelled)


def text_pipeline() -> Pipeline:
    tokens = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=f"[{WS}]+", toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    label = StringIndexer(inputCol="category", outputCol="label", handleInvalid="skip")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=60, regParam=0.01, family="multinomial")
    return Pipeline(stages=[tokens, tf, idf, label, lr])


def split_labelled(articles: DataFrame, holdout_share: float = 0.2) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Returns (train, held_out, unlabelled). Labelled articles have a
    category exactly equal to one of the channel slugs; the greatest
    ``holdout_share`` of their ids in binary order are held out, by an exact
    rank from the dense-key operator (no single-task window)."""
    from inkstone.operators.keys import assign_dense_keys

    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("content", F.lit("")))
    docs = articles.select("id", "category", text.alias("text")).checkpoint(eager=True)
    is_label = F.coalesce(F.col("category").isin(CATEGORIES), F.lit(False))
    ranked = assign_dense_keys(docs.filter(is_label), "id", "_rank")
    n = ranked.count()
    cut = int(n * (1.0 - holdout_share))
    train = ranked.filter(F.col("_rank") <= cut).drop("_rank").checkpoint(eager=True)
    held_out = ranked.filter(F.col("_rank") > cut).drop("_rank")
    unlabelled = docs.filter(~is_label)
    return train, held_out, unlabelled


def fit_category_model(train: DataFrame) -> PipelineModel:
    return text_pipeline().fit(train)


def predict_category(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """Predicted slug per document. The label indexer is left out when
    predicting, so documents without a known category are kept."""
    tokens, tf, idf, label, lr = model.stages
    features_and_model = PipelineModel(stages=[tokens, tf, idf, lr])
    to_slug = IndexToString(inputCol="prediction", outputCol="predicted", labels=label.labels)
    return to_slug.transform(features_and_model.transform(docs)).select("id", "category", "predicted")


def accuracy(predicted: DataFrame) -> float:
    scored = predicted.select(
        (F.col("predicted") == F.col("category")).cast("double").alias("hit")
    )
    row = scored.agg(F.avg("hit")).first()
    return float(row[0]) if row[0] is not None else float("nan")



def seasonal_forecast(daily: DataFrame, history_end, horizon: int = 7, half_life: float = 4.0) -> DataFrame:
    """Next ``horizon`` days of reads per category: a mean over the same weekday
    of every week of the history, in which a week counts half as much as one
    ``half_life`` weeks later. Days without reads count as zero, so every
    category gets every day. ``daily`` holds category, read_date and reads; the
    history begins with its first read date."""
    import datetime as dt

    history = daily.filter(F.col("read_date") <= F.lit(history_end))
    start = history.agg(F.min("read_date")).first()[0] or history_end
    length = (history_end - start).days + 1
    days = []
    for ahead in range(1, horizon + 1):
        back = range((-ahead) % 7, length, 7)  # days from the end of the history
        days.append((history_end + dt.timedelta(days=ahead), (-ahead) % 7, float(sum(0.5 ** (d // 7 / half_life) for d in back))))
    ahead = daily.sparkSession.createDataFrame(days, "forecast_date date, _phase int, _weights double")
    age = F.datediff(F.lit(history_end), "read_date")
    by_weekday = history.groupBy("category", (age % 7).alias("_phase")).agg(
        F.sum(F.col("reads") * F.pow(F.lit(0.5), F.floor(age / 7) / half_life)).alias("_sum")
    )
    every_day = history.select("category").distinct().select(
        "category", F.explode(F.array(*[F.lit(i) for i in range(7)])).alias("_phase")
    )
    filled = every_day.alias("c").join(by_weekday.alias("s"), F.expr("c.category <=> s.category AND c._phase = s._phase"), "left")
    return (
        filled.select("c.category", "c._phase", F.coalesce("_sum", F.lit(0.0)).alias("_sum"))
        .join(F.broadcast(ahead), "_phase")
        .select("category", "forecast_date", F.when(F.col("_weights") > 0, F.col("_sum") / F.col("_weights")).otherwise(0.0).alias("reads_forecast"))
    )


def held_out_error(daily: DataFrame, history_end) -> float | None:
    """Forecast the last week of the history from what came before: the sum of
    absolute errors over the sum of reads. None if that week has no reads."""
    import datetime as dt

    forecast = seasonal_forecast(daily, history_end - dt.timedelta(days=7)).withColumnRenamed("forecast_date", "read_date")
    week = daily.filter(F.col("read_date").between(F.lit(history_end - dt.timedelta(days=6)), F.lit(history_end)))
    both = forecast.select("category", "read_date", F.col("reads_forecast").alias("x"), F.lit(0).cast("long").alias("y")).unionByName(
        week.select("category", "read_date", F.lit(0.0).alias("x"), F.col("reads").alias("y"))
    )
    per_day = both.groupBy("category", "read_date").agg(F.sum("x").alias("x"), F.sum("y").alias("y"))
    missed, reads = per_day.agg(F.sum(F.abs(F.col("x") - F.col("y"))), F.sum("y")).first()
    return float(missed / reads) if reads else None


def segment_features(reads: DataFrame) -> DataFrame:
    """Per reader: the shares of reads by channel category, device class and
    time of day, and the log of the read count."""
    cat = F.when(F.col("category").isin(CATEGORIES), F.col("category")).otherwise(F.lit("other_category"))
    part_of_day = (
        F.when(F.col("hour_of_day") < 6, "night").when(F.col("hour_of_day") < 12, "morning")
        .when(F.col("hour_of_day") < 18, "afternoon").otherwise("evening")
    )
    groups = (
        ("cat", cat, CATEGORIES + ["other_category"]),
        ("dev", F.col("device_class"), ["mobile", "tablet", "desktop", "unknown"]),
        ("tod", part_of_day, ["night", "morning", "afternoon", "evening"]),
    )
    counts = [
        F.count_if(expr == F.lit(v)).alias(f"{name}_{v}") for name, expr, values in groups for v in values
    ]
    per_reader = reads.groupBy("reader_id").agg(F.count(F.lit(1)).alias("_n"), *counts)
    share_cols = [c for c in per_reader.columns if c not in ("reader_id", "_n")]
    return per_reader.select(
        "reader_id",
        F.col("_n").alias("reads"),
        F.log1p("_n").alias("log_reads"),
        *[(F.col(c) / F.col("_n")).alias(f"share_{c}") for c in share_cols],
    )


def fit_segments(features: DataFrame, k: int = 6, seed: int = 11):
    from pyspark.ml.clustering import KMeans

    inputs = [c for c in features.columns if c.startswith("share_")] + ["log_reads"]
    assembled = VectorAssembler(inputCols=inputs, outputCol="features").transform(features)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(assembled)
    return model, model.transform(assembled)


def _best_unread(k: int):
    """Takes the readers of one group, then all articles by falling length of their
    factors, and gives each reader's ``k`` best unread articles.

    A score is at most the product of both lengths, so a reader whose ``k``-th best
    score exceeds that for the next articles needs no more of them."""
    import numpy as np
    import pyarrow as pa

    def factors(batch: pa.RecordBatch) -> np.ndarray:
        column = batch.column("features")
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers, seen, ready = [], [], False
        for batch in batches:
            is_reader = batch.column("_i").is_null()
            if found := batch.filter(is_reader):
                readers.append((found.column("_u").to_numpy(), factors(found)))
                read = found.column("_read")
                seen.append((np.repeat(readers[-1][0], np.diff(read.offsets.to_numpy())), read.flatten().to_numpy()))
            batch = batch.filter(batch.column("_i").is_valid())
            if not readers or not len(batch):
                continue
            if not ready:
                users, vectors = (np.concatenate(c) for c in zip(*readers))
                lengths = np.linalg.norm(vectors, axis=1)
                seen_user, seen_item = (np.concatenate(c) for c in zip(*seen))
                by_item = np.argsort(seen_item, kind="stable")
                seen_row, seen_item = np.searchsorted(users, seen_user[by_item]), seen_item[by_item]
                scores, items = np.full((len(users), k), -np.inf, np.float32), np.full((len(users), k), -1)
                ready = True
            ids, articles = batch.column("_i").to_numpy(), factors(batch)
            # Where readers of the group have read one of these articles.
            first, last = (np.searchsorted(seen_item, ids, side) for side in ("left", "right"))
            times = last - first
            rows = seen_row[np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)]
            columns = np.repeat(np.arange(len(ids)), times)
            by_row = np.argsort(rows, kind="stable")
            rows, columns = rows[by_row], columns[by_row]
            # Rounding may lift a score slightly above the product.
            open_ = np.flatnonzero(scores.min(1) <= lengths * np.linalg.norm(articles, axis=1).max() * 1.0001)
            for start in range(0, len(open_), 1024):
                tile = open_[start : start + 1024]
                new = vectors[tile] @ articles.T
                a, b = np.searchsorted(rows, [tile[0], tile[-1] + 1])
                at = np.searchsorted(tile, rows[a:b])
                hit = tile[at] == rows[a:b]
                new[at[hit], columns[a:b][hit]] = -np.inf
                better = new.max(1) > scores[tile].min(1)
                tile, new = tile[better], new[better]
                top = np.argpartition(-new, k - 1, axis=1)[:, :k] if len(ids) > k else np.broadcast_to(np.arange(len(ids)), new.shape)
                both = np.concatenate([scores[tile], np.take_along_axis(new, top, 1)], 1)
                both_ids = np.concatenate([items[tile], ids[top]], 1)
                order = np.lexsort((both_ids, -both), axis=1)[:, :k]
                scores[tile], items[tile] = np.take_along_axis(both, order, 1), np.take_along_axis(both_ids, order, 1)
        if ready:
            for start in range(0, len(users), 1000):
                part = slice(start, start + 1000)
                row, place = np.nonzero(np.isfinite(scores[part]))
                found = [users[part][row], place + 1, items[part][row, place], scores[part][row, place].astype(float)]
                types = [pa.int32(), pa.int32(), pa.int32(), pa.float64()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(found, types)], ["_u", "rank", "_i", "score"])

    return best


def recommend_unread(interactions: DataFrame, active: DataFrame, k: int = 10, rank: int = 16, seed: int = 7) -> DataFrame:
    """Top ``k`` unread articles per active reader from implicit feedback
    (``reader_id``, ``article_id``, ``weight``), with an alternating least
    squares model.

    Every reader is compared with every article that may still be among the best.
    Readers are dealt into groups of up to about 131,072, at least one per core. A
    group's task keeps its readers' factors and what they have read, and goes through
    the articles batch by batch.
    """
    from pyspark.ml.recommendation import ALS

    from inkstone.operators.keys import assign_dense_keys

    ship_code_by_value()
    readers = assign_dense_keys(interactions.select("reader_id").distinct(), "reader_id", "_u")
    articles = assign_dense_keys(interactions.select("article_id").distinct(), "article_id", "_i")
    ratings = (
        interactions.join(readers, "reader_id").join(articles, "article_id")
        .select(F.col("_u").cast("int"), F.col("_i").cast("int"), F.col("weight").cast("float"))
        .checkpoint(eager=True)
    )
    als = ALS(userCol="_u", itemCol="_i", ratingCol="weight", implicitPrefs=True, rank=rank, maxIter=10,
              regParam=0.05, alpha=10.0, seed=seed, coldStartStrategy="drop")
    model = als.fit(ratings)
    wanted = active.select("reader_id").distinct().join(readers, "reader_id").select(F.col("_u").cast("int")).checkpoint(eager=True)
    groups = max(active.sparkSession.sparkContext.defaultParallelism, wanted.count() >> 17)
    read = ratings.join(wanted, "_u", "left_semi").groupBy("_u").agg(F.collect_list("_i").alias("_read"))
    users = model.userFactors.withColumnRenamed("id", "_u").join(read, "_u").withColumn("_group", F.col("_u") % groups)
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    items = model.itemFactors.select(
        F.col("id").alias("_i"), "features", length.alias("_length"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("_group")
    )
    dealt = users.unionByName(items, allowMissingColumns=True).repartitionById(groups, "_group")
    # Readers come first, as they have no article.
    in_order = dealt.sortWithinPartitions(F.col("_i").isNotNull(), "_u", F.desc("_length"), "_i")
    top = in_order.select("_u", "_i", "features", "_read").mapInArrow(_best_unread(k), "_u int, rank int, _i int, score double")
    return top.join(readers, "_u").join(articles, "_i").select("reader_id", "rank", "article_id", "score")
