"""Predict next-day price direction with a logistic regression on the gold indicators."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.windows import ticker_window
from barwright.models.result import ModelResult, log_and_build_result
from barwright.sources.scratch import materialise

INPUTS = ("daily_return", "volatility_20", "rsi", "z_score")


def predict_direction(
    gold: DataFrame, test_from: dt.date, model_path: str
) -> ModelResult:
    """Train on outcomes known before ``test_from``, save the model, and score the test period.

    ``model_path`` must not exist yet, so that a model in use is never overwritten.
    If the training set lacks either class, no model is fitted and every probability is 0.5.
    """
    window = ticker_window()
    labelled = gold.select(
        "ticker",
        "date",
        *INPUTS,
        F.lead("date").over(window).alias("next_date"),
        (F.lead("close").over(window) > F.col("close")).alias("went_up"),
    )
    examples = materialise(labelled.dropna(), "direction").withColumn(
        "label", F.col("went_up").cast("double")
    )
    train = examples.filter(F.col("next_date") < test_from)
    test = examples.filter(F.col("date") >= test_from)

    if _has_both_classes(train):
        estimator = LogisticRegression(regParam=1e-3, tol=1e-5)
        estimator.fit(train.withColumn("features", _build_features())).save(model_path)
        scored = score_direction(test, model_path)
    else:
        scored = test.withColumn("up_probability", F.lit(0.5))

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="up_probability")
    return log_and_build_result(
        "next-day direction",
        scored.select("ticker", "date", "went_up", "up_probability"),
        area_under_roc=evaluator.evaluate(scored) if _has_both_classes(test) else None,
    )


def score_direction(gold: DataFrame, model_path: str) -> DataFrame:
    """Add ``up_probability`` from the saved model, dropping gold rows with missing inputs."""
    features_df = gold.dropna(subset=list(INPUTS)).withColumn(
        "features", _build_features()
    )
    scored = LogisticRegressionModel.load(model_path).transform(features_df)
    return scored.select(
        *gold.columns, vector_to_array(F.col("probability"))[1].alias("up_probability")
    )


def _build_features() -> Column:
    """Build features normalised by the ticker's own volatility, to dampen splits and bad ticks."""
    daily_return = F.col("daily_return")
    scaled_return = F.zeroifnull(
        F.try_divide(daily_return, F.hypot(daily_return, "volatility_20"))
    )
    return array_to_vector(F.array(scaled_return, "rsi", "z_score"))


def _has_both_classes(examples: DataFrame) -> bool:
    return len(examples.select("went_up").distinct().take(2)) == 2
