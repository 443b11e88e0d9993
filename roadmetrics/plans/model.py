"""Alcohol involvement: a logistic-regression model learnt from crashes with
a confirmed test result, used to score every crash.

Features are built with column expressions (indicator columns for the
three-valued flags and the severity classes), assembled into a vector and fed
to Spark ML, so training and scoring are distributed jobs over the crash
table; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmetrics.functions import expr as X

LABEL = "alcohol_confirmed"


def _flag(name: str) -> dict[str, Column]:
    c = F.col(name)
    return {
        f"{name}_true": F.coalesce(c, F.lit(False)).cast("double"),
        f"{name}_null": c.isNull().cast("double"),
    }


def features(crash_raw: DataFrame) -> DataFrame:
    """Adds numeric feature columns; every column of the crash table except
    the label may contribute."""
    cols: dict[str, Column] = {}
    for flag in ("predicted_alcohol", "young_driver", "rail_road_train_involved"):
        cols.update(_flag(flag))
    for source, prefix in (("crash_severity_code", "sev"), ("crash_severity_cmv_code", "cmv")):
        cls = X.crash_class(source, other="Other")
        for name in (*X.CRASH_CLASSES, "Other"):
            cols[f"{prefix}_{name.lower()}"] = F.coalesce(cls == name, F.lit(False)).cast("double")
        cols[f"{prefix}_null"] = F.col(source).isNull().cast("double")
    cols["crash_weight"] = F.col("crash_count").cast("double")
    cols["unknown_parish"] = F.coalesce(F.col("parish_code") == -1, F.col("parish_code").isNull()).cast("double")
    cols["weekend"] = F.dayofweek("crash_date").isin(1, 7).cast("double")
    return crash_raw.withColumns(cols)


FEATURES = (
    "predicted_alcohol_true", "predicted_alcohol_null", "young_driver_true", "young_driver_null",
    "rail_road_train_involved_true", "rail_road_train_involved_null",
    "sev_fatal", "sev_injury", "sev_pdo", "sev_other", "sev_null",
    "cmv_fatal", "cmv_injury", "cmv_pdo", "cmv_other", "cmv_null",
    "crash_weight", "unknown_parish", "weekend",
)


def fit(crash_raw: DataFrame, train_filter: Column | None = None) -> PipelineModel:
    """Fits the model on crashes with a non-NULL label (optionally a subset)."""
    train = crash_raw.filter(F.col(LABEL).isNotNull())
    if train_filter is not None:
        train = train.filter(train_filter)
    train = features(train).withColumn("label", F.col(LABEL).cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ])
    return pipeline.fit(train)


def score(model: PipelineModel, crash_raw: DataFrame) -> DataFrame:
    """One row per crash: ``crash_pk`` and the probability of alcohol involvement."""
    scored = model.transform(features(crash_raw))
    return scored.select("crash_pk", vector_to_array("probability")[1].alias("score"))


def auc(scores: DataFrame, crash_raw: DataFrame) -> float:
    """Area under the ROC curve of scores against the label, over labelled crashes."""
    labelled = crash_raw.filter(F.col(LABEL).isNotNull()).select("crash_pk", F.col(LABEL).cast("double").alias("label"))
    joined = scores.join(labelled, "crash_pk")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC")
    return float(evaluator.evaluate(joined))
