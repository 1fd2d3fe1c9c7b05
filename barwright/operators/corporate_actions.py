"""Adjust price history for splits and attribute price changes to corporate actions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.numeric import is_positive
from barwright.functions.windows import ticker_window, expanding_window
from barwright.operators import indicators
from barwright.operators.cleaning import get_latest_records
from barwright.operators.joins import as_of_join

# Corporate action types that affect the price, in order of attribution priority.
CAUSES = ("split", "dividend")


def get_effective_actions(actions: DataFrame) -> DataFrame:
    """Return the latest version of each action as ``ticker, kind, date, amount``.

    A correction without a positive amount cancels the action.
    """
    dated_actions = actions.filter(F.col("ex_date").isNotNull()).withColumnRenamed(
        "ex_date", "date"
    )
    latest_actions = get_latest_records(
        dated_actions, ["ticker", "kind", "date"], "action_id"
    )
    return latest_actions.filter(is_positive("amount")).drop("action_id")


def adjust_for_splits(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Back-adjust each bar's prices and volume for all subsequent splits."""
    newest_first = Window.partitionBy("ticker").orderBy(F.desc("date"))
    split_factors = (
        get_effective_actions(actions)
        .filter(F.col("kind") == "split")
        .select(
            "ticker",
            "date",
            F.product("amount").over(expanding_window(newest_first)).alias("factor"),
        )
    )
    factor = F.coalesce("factor", F.lit(1.0))
    return as_of_join(bars, split_factors, forward=True, strict=True).select(
        "ticker",
        "date",
        factor.alias("split_factor"),
        *[
            (F.col(price) / factor).alias(price)
            for price in ("open", "high", "low", "close")
        ],
        (F.col("volume") * factor).alias("volume"),
    )


def with_cause(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Add ``cause``: the kind of action that took effect since the previous bar, or ``none``."""
    window = ticker_window()
    last_action_dates = [
        F.max(F.when(F.col("kind") == kind, F.col("date")))
        .over(window)
        .alias(f"last_{kind}")
        for kind in CAUSES
    ]
    relevant_actions = get_effective_actions(actions).filter(
        F.col("kind").isin(*CAUSES)
    )
    timeline = relevant_actions.select("ticker", "date", *last_action_dates).distinct()
    cause = F.coalesce(
        *[
            F.when(F.col(f"last_{kind}") > F.col("previous_date"), kind)
            for kind in CAUSES
        ],
        F.lit("none"),
    )
    joined = as_of_join(bars, timeline).withColumn(
        "previous_date", F.lag("date").over(window)
    )
    return joined.select(*bars.columns, cause.alias("cause"))


def attribute_anomalies(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Return bars flagged SPIKE or CRASH, with their attributed ``cause``."""
    flagged = indicators.with_anomaly_flags(
        indicators.with_returns(with_cause(bars, actions))
    )
    return flagged.filter(F.col("anomaly_flag") != "NORMAL").select(
        "ticker", "date", "daily_return", "z_score", "anomaly_flag", "cause"
    )


def attribute_adjustments(
    bars: DataFrame, actions: DataFrame, threshold: float = 0.001
) -> DataFrame:
    """Return bars where ``adj_close / close`` changes by a fraction greater than ``threshold``.

    The provider adjusts only for splits and dividends, so a change whose ``cause`` is ``none``
    indicates a missing action or a restatement of just one of the two close prices.
    """
    ratio = F.col("adj_close") / F.col("close")
    valid_bars = bars.filter((F.col("close") > 0) & (F.col("adj_close") > 0))
    changes = with_cause(valid_bars, actions).withColumn(
        "adjustment", F.try_divide(ratio, F.lag(ratio).over(ticker_window())) - 1
    )
    return changes.filter(F.abs("adjustment") > threshold).select(
        "ticker", "date", "adjustment", "cause"
    )
