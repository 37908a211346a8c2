"""The learned reports meet their held-out quality bars on the test tables."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from inkstone.plans import learning, readership
from tests.support import data_root


def test_completion_model_quality(spark):
    root = data_root("sf0.01")
    scored = learning.completion_model(spark, root)
    facts = readership.fact_impression(spark, root).select("impression_id", "is_completed", "read_at")
    joined = scored.join(facts, "impression_id")
    assert scored.count() == facts.filter(F.col("read_at") >= F.lit("2025-06-01 00:00:00")).count()
    labelled = joined.filter(F.col("is_completed").isNotNull())
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_completed", labelCol="label").evaluate(
        labelled.withColumn("label", F.col("is_completed").cast("double"))
    )
    assert auc >= 0.70
    mean_p, share = labelled.agg(F.avg("p_completed"), F.avg(F.col("is_completed").cast("double"))).first()
    assert abs(mean_p - share) <= 0.05
    assert joined.filter((F.col("p_completed") < 0) | (F.col("p_completed") > 1)).count() == 0


def test_category_classifier_accuracy(spark):
    root = data_root("sf0.01")
    predicted = learning.category_classifier(spark, root)
    articles = readership.article_snapshot_merge(spark, root).select("id", "category")
    slugs = ["news", "entertainment", "woman", "mom", "bola-sports", "tekno-sains", "otomotif", "food-travel",
             "bolanita", "bisnis"]
    labelled = articles.filter(F.col("category").isin(slugs)).orderBy(F.col("id").desc())
    n = labelled.count()
    held = labelled.limit(n - int(n * 0.8))
    joined = held.join(predicted, "id")
    assert joined.count() == held.count()
    acc = joined.agg(F.avg((F.col("predicted") == F.col("category")).cast("double"))).first()[0]
    assert acc >= 0.70
    unlabelled = articles.filter(~F.coalesce(F.col("category").isin(slugs), F.lit(False)))
    assert unlabelled.join(predicted, "id", "left_anti").count() == 0
    assert predicted.filter(~F.col("predicted").isin(slugs)).count() == 0
