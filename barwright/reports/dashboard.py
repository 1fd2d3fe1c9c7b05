"""Dashboard reports. Each takes a gold DataFrame, either stored or computed on the fly.

Metrics are rounded before filtering or ranking, so results are consistent with the displayed
values. Ties are broken by ticker and date to keep the output deterministic.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.numeric import nan_to_null, to_percent
from barwright.operators.indicators import OVERBOUGHT, OVERSOLD
from barwright.operators.long_series import SlicedSeries
from barwright.operators.ranking import top_n, top_n_per_group

ALL = "All"
DEFAULT_ROWS = 15
SECTOR_ROWS = 100
MOVES_PER_ROW = 5
LOW_VOLATILITY_PCT = 2.5
INSIGHTS = ("consistent", "overbought", "oversold")


class Insight(NamedTuple):
    """Definition of a daily ticker ranking: filter, ascending sort keys and display value."""

    condition: Column
    first_by: Column
    then_by: Column
    value: Column


class TickerTotals(NamedTuple):
    """Per-ticker counts and sums, shared by several reports to avoid rescanning gold."""

    rows: DataFrame

    @classmethod
    def of(cls, gold: DataFrame) -> "TickerTotals":
        """Aggregate ``gold`` by ticker, and by sector if that column is present."""
        metrics = ("daily_return", "volatility_20", "price_change")
        totals_df = gold.groupBy(
            *[name for name in ("ticker", "sector") if name in gold.columns]
        ).agg(
            F.count("*").alias("bars"),
            F.min("date").alias("min_date"),
            F.max("date").alias("max_date"),
            (F.var_pop("daily_return") * F.count("daily_return")).alias(
                "squared_deviations"
            ),
            *[F.sum(name).alias(f"sum_{name}") for name in metrics],
            *[F.count(name).alias(f"count_{name}") for name in metrics],
        )
        return cls(totals_df)

    def overview(self) -> DataFrame:
        """Return the overview metrics as a single row, even for empty input."""
        total = F.col("sum_daily_return")
        count = F.col("count_daily_return")
        between_ticker_ss = F.sum(F.try_divide(total**2, count)) - F.try_divide(
            F.sum(total) ** 2, F.sum(count)
        )
        sum_of_squares = F.sum("squared_deviations") + F.greatest(
            between_ticker_ss, F.lit(0.0)
        )
        bars_with_ticker = F.when(F.col("ticker").isNotNull(), F.col("bars"))
        return self.rows.agg(
            F.zeroifnull(F.sum("bars")).alias("rows"),
            F.zeroifnull(F.sum(bars_with_ticker)).alias("non_null_ticker_rows"),
            _mean_percent("daily_return").alias("avg_daily_return_pct"),
            to_percent(F.sqrt(F.try_divide(sum_of_squares, F.sum(count) - 1))).alias(
                "daily_return_std_pct"
            ),
            _mean_percent("volatility_20").alias("avg_volatility_pct"),
            F.min("min_date").alias("min_date"),
            F.max("max_date").alias("max_date"),
        )

    def most_volatile(self, rows: int = DEFAULT_ROWS) -> DataFrame:
        """Return the tickers with the highest mean rolling volatility."""
        ticker_stats_df = self.rows.groupBy("ticker").agg(
            _mean_percent("volatility_20").alias("avg_volatility_pct"),
            _mean_percent("daily_return").alias("avg_return_pct"),
            F.sum("bars").alias("observations"),
        )
        return top_n(ticker_stats_df, rows, [F.desc("avg_volatility_pct"), "ticker"])

    def sector_performance(self, rows: int = SECTOR_ROWS) -> DataFrame:
        """Rank sectors by mean return. Tickers without a sector form a separate group."""
        sector_stats_df = self.rows.groupBy("sector").agg(
            _mean_percent("daily_return").alias("avg_return_pct"),
            _mean_percent("volatility_20").alias("avg_volatility_pct"),
            _mean_percent("price_change").alias("avg_price_change_pct"),
            F.sum("bars").alias("records"),
        )
        return top_n(
            sector_stats_df,
            rows,
            [F.desc("avg_return_pct"), F.asc_nulls_last("sector")],
        )


def filter_gold(
    gold: DataFrame, ticker: str | None = ALL, sector: str | None = ALL
) -> DataFrame:
    """Filter by ticker and sector. Pass ``All`` or None to disable either filter."""
    for column, value in (("ticker", ticker), ("sector", sector)):
        if value not in (ALL, None):
            gold = gold.filter(F.col(column) == value)
    return gold


def filter_choices(gold: DataFrame) -> DataFrame:
    """Return the distinct ticker and sector filter options, each list numbered in sorted order."""
    choices_df = (
        gold.select("ticker", "sector")
        .unpivot([], ["ticker", "sector"], "scope", "choice")
        .filter(F.col("choice") != "")
        .distinct()
    )
    numbered_df = SlicedSeries(choices_df, ["scope"], ["choice"]).with_row_numbers(
        "position"
    )
    return numbered_df.withColumn("position", F.col("position").cast("int"))


def compute_overview_by_filter(gold: DataFrame) -> DataFrame:
    """Compute the overview metrics overall, per ticker and per sector in a single pass."""
    per_ticker = F.grouping("ticker") == 0
    per_sector = F.grouping("sector") == 0
    scope = F.when(per_ticker, "ticker").when(per_sector, "sector").otherwise("all")
    metrics_df = gold.groupingSets(
        [["ticker"], ["sector"], []], "ticker", "sector"
    ).agg(
        scope.alias("scope"), F.count("*").alias("rows"), *_build_overview_aggregates()
    )
    choice = F.when(F.col("scope") == "all", ALL).otherwise(
        F.coalesce("ticker", "sector")
    )
    valid_df = metrics_df.filter((choice != "") & (F.col("rows") > 0))
    return valid_df.select(
        "scope",
        choice.alias("choice"),
        *metrics_df.drop("ticker", "sector", "scope").columns,
    )


def extreme_moves(
    gold: DataFrame, rows: int = MOVES_PER_ROW * DEFAULT_ROWS, by_size: bool = False
) -> DataFrame:
    """Return the top anomalies by z-score, or by absolute z-score if ``by_size`` is set."""
    anomalies_df = _filter_anomalies(gold).select(
        "date",
        "ticker",
        "sector",
        to_percent(F.col("daily_return")).alias("daily_return_pct"),
        F.round("z_score", 2).alias("z_score"),
        "anomaly_flag",
    )
    score = F.abs("z_score") if by_size else F.col("z_score")
    return top_n(anomalies_df, rows, [score.desc(), "ticker", "date"])


def get_extreme_moves_per_sector(
    gold: DataFrame, rows: int = DEFAULT_ROWS
) -> DataFrame:
    """Return the top anomalies in each sector by absolute z-score."""
    order_by = [F.round(F.abs("z_score"), 2).desc(), "ticker", "date"]
    return top_n_per_group(_filter_anomalies(gold), ["sector"], rows, order_by).select(
        "sector",
        "position",
        "ticker",
        "date",
        "daily_return",
        "z_score",
        "anomaly_flag",
    )


def consistent_performers(
    gold: DataFrame, rows: int = DEFAULT_ROWS, below: float = LOW_VOLATILITY_PCT
) -> DataFrame:
    """Return the top gainers on the latest date with volatility under ``below`` percent."""
    return _get_latest_insight_list(
        gold, _build_consistent_insight(below), rows, "volatility_pct"
    )


def overbought(
    gold: DataFrame, rows: int = DEFAULT_ROWS, above: float = OVERBOUGHT
) -> DataFrame:
    """Return tickers whose RSI on the latest date is greater than ``above``."""
    return _get_latest_insight_list(gold, _build_overbought_insight(above), rows, "rsi")


def oversold(
    gold: DataFrame, rows: int = DEFAULT_ROWS, below: float = OVERSOLD
) -> DataFrame:
    """Return tickers whose RSI on the latest date is less than ``below``."""
    return _get_latest_insight_list(gold, _build_oversold_insight(below), rows, "rsi")


def build_insight_history(
    gold: DataFrame, rows: int = DEFAULT_ROWS, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the three insight rankings for every date, passing through the ``keep`` columns."""
    insights = (
        _build_consistent_insight(LOW_VOLATILITY_PCT),
        _build_overbought_insight(OVERBOUGHT),
        _build_oversold_insight(OVERSOLD),
    )
    insight_structs = [
        F.struct(
            F.lit(name).alias("insight"),
            *[column.alias(field) for field, column in insight._asdict().items()],
        )
        for name, insight in zip(INSIGHTS, insights)
    ]
    exploded_df = _with_display_columns(gold).select(
        "date", "ticker", *keep, F.inline(F.array(*insight_structs))
    )
    ranked_df = top_n_per_group(
        exploded_df.filter("condition"),
        ["date", "insight"],
        rows,
        ["first_by", "then_by", "ticker"],
    )
    return ranked_df.select("date", "insight", "position", "ticker", "value", *keep)


def _build_consistent_insight(below: float) -> Insight:
    return_pct = F.col("daily_return_pct")
    volatility = F.col("volatility_pct")
    return Insight(
        (volatility < below) & (return_pct > 0), -return_pct, volatility, return_pct
    )


def _build_overbought_insight(above: float) -> Insight:
    rsi = F.col("rsi")
    return Insight(rsi > above, -rsi, rsi, rsi)


def _build_oversold_insight(below: float) -> Insight:
    rsi = F.col("rsi")
    return Insight(rsi < below, rsi, rsi, rsi)


def _get_latest_insight_list(
    gold: DataFrame, insight: Insight, rows: int, metric: str
) -> DataFrame:
    """Rank matching tickers on the dataset's latest date, excluding those with no bar that day.

    Sorting by date first finds both the latest date and its top rows in a single pass.
    """
    flagged_df = _with_display_columns(gold).withColumn("listed", insight.condition)
    order_by = [
        F.desc("date"),
        F.desc("listed"),
        insight.first_by,
        insight.then_by,
        "ticker",
    ]
    ranked_df = top_n(flagged_df, rows, order_by).withColumn(
        "latest", F.max("date").over(Window.partitionBy())
    )
    return ranked_df.filter("listed AND date = latest").select(
        "position", "ticker", "sector", metric, "daily_return_pct"
    )


def _with_display_columns(gold: DataFrame) -> DataFrame:
    return gold.withColumns(
        {
            "daily_return_pct": to_percent(nan_to_null("daily_return")),
            "volatility_pct": to_percent(nan_to_null("volatility_20")),
            "rsi": F.round(nan_to_null("rsi"), 2),
        }
    )


def _filter_anomalies(gold: DataFrame) -> DataFrame:
    return gold.filter(F.col("anomaly_flag") != "NORMAL")


def _mean_percent(metric: str) -> Column:
    return to_percent(F.try_divide(F.sum(f"sum_{metric}"), F.sum(f"count_{metric}")))


def _build_overview_aggregates() -> list[Column]:
    return [
        to_percent(F.avg("daily_return")).alias("avg_daily_return_pct"),
        to_percent(F.stddev_samp("daily_return")).alias("daily_return_std_pct"),
        to_percent(F.avg("volatility_20")).alias("avg_volatility_pct"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    ]
