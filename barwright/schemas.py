"""Schema definitions for the input tables and stored layers."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def fields(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


def with_timestamp_date(schema: StructType) -> StructType:
    """Return ``schema`` with ``date`` typed as a timestamp, for intraday bars."""
    return fields(
        **{field.name: field.dataType for field in schema} | {"date": TIMESTAMP}
    )


BAR_KEY = ("ticker", "date")
PRICES = ("open", "high", "low", "close", "adj_close")
BAR_VALUES = (*PRICES, "volume")

# Column names used by quote providers. The bronze layer is stored with these names.
SOURCE_LABELS = {
    "date": "Date",
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "adj_close": "Adj Close",
    "volume": "Volume",
}

# The numeric indicator columns of the gold layer, in stored order.
INDICATORS = (
    "prev_close",
    "daily_return",
    "sma_20",
    "price_change",
    "gain",
    "loss",
    "avg_gain",
    "avg_loss",
    "rs",
    "rsi",
    "volatility_20",
    "daily_range",
    "mean_return",
    "std_return",
    "z_score",
)

_PRICE_COLUMNS = dict.fromkeys(PRICES, DOUBLE)

BAR = fields(ticker=STRING, date=DATE, **_PRICE_COLUMNS, volume=LONG)
QUOTE = fields(ticker=STRING, **_PRICE_COLUMNS, volume=DOUBLE)

DELIVERED_BRONZE = fields(fields(bar_id=LONG), BAR)
DOWNLOADED_BRONZE = fields(
    fields(download_id=LONG, date=TIMESTAMP), QUOTE, position=INT
)
EXPORTED_BRONZE = fields(fields(file_id=LONG, line_no=INT), BAR)
SILVER = fields(BAR, sector=STRING)
# Stored silver also tracks lineage: a bar's last update and the source chosen by consolidation.
STORED_SILVER = fields(SILVER, update_id=LONG, source=STRING, source_id=LONG)
GOLD = fields(SILVER, **dict.fromkeys(INDICATORS, DOUBLE), anomaly_flag=STRING)

TABLES = {
    "daily_bars": DELIVERED_BRONZE,
    "download_frames": fields(download_id=LONG, date=TIMESTAMP, bars=ArrayType(QUOTE)),
    "price_files": fields(file_id=LONG, ticker=STRING, body=STRING),
    "bar_updates": fields(
        fields(update_id=LONG), BAR, withdrawn=BOOLEAN, issued_at=TIMESTAMP
    ),
    "price_ticks": fields(
        tick_id=LONG,
        ticker=STRING,
        traded_at=TIMESTAMP,
        price=DOUBLE,
        volume=LONG,
        received_at=TIMESTAMP,
    ),
    "sector_map": fields(ticker=STRING, sector=STRING),
    "sector_changes": fields(
        change_id=LONG, ticker=STRING, sector=STRING, effective_date=DATE
    ),
    "corporate_actions": fields(
        action_id=LONG, ticker=STRING, ex_date=DATE, kind=STRING, amount=DOUBLE
    ),
    "watchlists": fields(list_id=LONG, title=STRING, tickers=ArrayType(STRING)),
    "trading_calendar": fields(date=DATE, is_open=BOOLEAN),
}
