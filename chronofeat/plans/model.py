"""Chargeback classifier on point-in-time correct features.

Training rows come from ``raw_direct_training_set``: every order's six counts
as of the UTC midnight before it, so no feature sees the future. The label is
whether the order was charged back. Orders before a cut-off date train a
logistic regression (Spark ML, distributed); later orders are scored and the
held-out ROC area is recorded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofeat.plans.states import CHARGEBACK_COUNTS, ORDER_COUNTS
from chronofeat.plans.training import raw_direct_training_set
from chronofeat.session import settled

FEATURES = [*ORDER_COUNTS, *CHARGEBACK_COUNTS]


def labelled(rows: DataFrame) -> DataFrame:
    return rows.withColumn("label", F.col("chargeback_timestamp").isNotNull().cast("double"))


def train_chargeback_model(train_rows: DataFrame) -> PipelineModel:
    """Fit assembler + logistic regression on the six counts only."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.0),
        ]
    )
    return pipeline.fit(labelled(train_rows).fillna(0, subset=FEATURES))


def score(model: PipelineModel, rows: DataFrame, id_cols: list[str]) -> DataFrame:
    """Probability of a chargeback for each row, in [0, 1]."""
    scored = model.transform(rows.fillna(0, subset=FEATURES))
    return scored.select(*id_cols, vector_to_array("probability")[1].alias("score"))


def train_and_score(
    raw: DataFrame,
    model_path: str,
    train_before: dt.date = dt.date(2024, 7, 1),
    score_until: dt.date = dt.date(2024, 9, 30),
) -> tuple[DataFrame, float]:
    """Train on orders placed before ``train_before``, save the model, score the
    orders placed from ``train_before`` through ``score_until`` and return the
    scores with the held-out ROC area."""
    rows = settled(raw_direct_training_set(raw), "model_rows")  # read by every pass of the fit, and to score
    day = F.to_date("timestamp")
    train = rows.where(day < F.lit(train_before))
    test = rows.where(day.between(F.lit(train_before), F.lit(score_until)))
    model = train_chargeback_model(train)
    model.save(model_path)
    scored = score(model, labelled(test), ["order_id", "label"])
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    return scored.select("order_id", "score"), auc


def score_serving_snapshot(snapshot: DataFrame, model_path: str) -> DataFrame:
    """Score serving-snapshot rows (one per active user) with a saved model."""
    model = PipelineModel.load(model_path)
    return score(model, snapshot, ["user_id", "cpf"])


# ---------------------------------------------------------------- entry points


MODELS = "models/chargeback"
METRICS = "metrics"  # written last


def chargeback_model_training(spark, tables_dir: str) -> DataFrame:
    """Train on orders before 2024-07-01, save the model as a new version next to its
    held-out ROC area, and return the scores of orders from 2024-07-01 to 2024-09-30."""
    from chronofeat.session import lasting_folder
    from chronofeat.sinks.versions import new_version
    from chronofeat.sources.tables import load_table

    folder = new_version(spark, lasting_folder(spark, MODELS))
    scores, auc = train_and_score(load_table(spark, tables_dir, "order_events"), f"{folder}/model")
    spark.createDataFrame([(float(auc),)], "held_out_roc_auc double").write.json(f"{folder}/{METRICS}")
    return scores


def chargeback_scoring_serving(spark, tables_dir: str) -> DataFrame:
    """Score every active user's serving snapshot with the newest saved model; the
    first run trains one if there is none."""
    from chronofeat.plans.states import serving_snapshot_job
    from chronofeat.session import lasting_folder
    from chronofeat.sinks.versions import newest_version

    root, finished = lasting_folder(spark, MODELS), f"{METRICS}/_SUCCESS"
    if newest_version(spark, root, finished) is None:
        chargeback_model_training(spark, tables_dir)
    return score_serving_snapshot(serving_snapshot_job(spark, tables_dir), f"{newest_version(spark, root, finished)}/model")
