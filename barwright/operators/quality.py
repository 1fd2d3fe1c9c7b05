"""Data quality checks for raw bars and bronze-to-silver row count reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.numeric import has_distinct_values
from barwright.functions.windows import ticker_window, expanding_window
from barwright.operators.cleaning import is_complete
from barwright.operators.sessions import with_session_flag
from barwright.schemas import PRICES

RULES = (
    "missing_value",
    "bad_ticker",
    "non_positive_price",
    "bad_range",
    "negative_volume",
    "closed_day",
)


def split_by_rules(
    bronze: DataFrame, calendar: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated (valid, invalid) rows. Invalid rows list failed rules in ``reasons``."""
    # Convert NaN to null so that comparisons with it are never true.
    prices = {name: F.nanvl(name, F.lit(None)) for name in PRICES}
    failure_conditions = {
        "missing_value": ~is_complete(),
        "bad_ticker": F.col("ticker").rlike(r"\A\z|[ a-z]"),
        "non_positive_price": F.least(*prices.values()) <= 0,
        "bad_range": (
            prices["high"] < F.greatest(prices["low"], prices["open"], prices["close"])
        )
        | (prices["low"] > F.least(prices["open"], prices["close"])),
        "negative_volume": F.col("volume") < 0,
        "closed_day": F.col("date").isNotNull() & ~F.col("is_session"),
    }
    violations = [F.when(failure_conditions[rule], rule) for rule in RULES]
    is_valid = F.coalesce(*violations).isNull()
    with_sessions = with_session_flag(bronze, calendar)
    reasons = F.concat_ws(",", *violations).alias("reasons")
    # Deduplicate after filtering so that each row is shuffled for only one of the two outputs.
    return (
        with_sessions.filter(is_valid).select(bronze.columns).distinct(),
        with_sessions.filter(~is_valid).select(*bronze.columns, reasons).distinct(),
    )


def count_failures_by_rule(invalid_rows: DataFrame) -> DataFrame:
    """Count failures per rule in the invalid rows returned by ``split_by_rules``."""
    violations = invalid_rows.select(F.explode(F.split("reasons", ",")).alias("rule"))
    return violations.groupBy("rule").agg(F.count("*").alias("failures"))


def find_stale_runs(bars: DataFrame, min_bars: int = 3) -> DataFrame:
    """Find runs of at least ``min_bars`` bars with the same close (trading halts or a stale feed).

    These runs bias volatility towards zero and make the next real price move look like a spike.
    """
    window = ticker_window()
    with_change_flag = bars.withColumn(
        "moved", F.col("close") != F.lag("close").over(window)
    )
    runs = with_change_flag.withColumns(
        {
            "run": F.count_if("moved").over(expanding_window(window)),
            "alone": F.col("moved") & F.lead("moved").over(window),
        }
    )
    # Drop single-bar runs early: nearly every bar is one, and each would add an aggregation group.
    if min_bars > 1:
        runs = runs.filter("alone IS NOT TRUE")
    return (
        runs.groupBy("ticker", "run")
        .agg(
            F.min("date").alias("run_start"),
            F.max("date").alias("run_end"),
            F.count("*").alias("bar_count"),
            F.min("close").alias("close"),
            F.sum("volume").alias("volume"),
        )
        .filter(F.col("bar_count") >= min_bars)
        .drop("run")
    )


def reconcile_row_counts(bronze: DataFrame) -> DataFrame:
    """Count duplicate, incomplete, superseded and retained bronze rows per ticker.

    Aggregates by version, then day, then ticker, so no step holds all of a hot ticker's rows.
    """
    version_counts = bronze.groupBy(
        "bar_id",
        "ticker",
        "date",
        F.when(is_complete(), F.col("close")).alias("usable_close"),
    ).agg(F.count("*").alias("copies"))
    daily_counts = version_counts.groupBy("ticker", "date").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.count("usable_close").alias("usable"),
        has_distinct_values("usable_close").alias("restated"),
    )
    in_silver = F.col("usable") > 0
    silver_date = F.when(in_silver, F.col("date"))
    return daily_counts.groupBy("ticker").agg(
        F.sum("copies").alias("bronze_rows"),
        (F.sum("copies") - F.sum("versions")).alias("repeated_rows"),
        (F.sum("versions") - F.sum("usable")).alias("incomplete_rows"),
        (F.sum("usable") - F.count_if(in_silver)).alias("superseded_rows"),
        F.count_if(in_silver).alias("silver_rows"),
        F.count_if("restated").alias("restated_days"),
        F.min(silver_date).alias("first_date"),
        F.max(silver_date).alias("last_date"),
    )
