"""Parse per-ticker CSV exports into bars, recording a reason for each rejected line or file.

Each file has its own header and column order, which Spark's CSV reader does not support.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.operators.partitioning import repartition_for_compute
from barwright.schemas import BAR, PRICES

LINE_END_PATTERN = r"\r?\n"
BYTE_ORDER_MARK = "\ufeff"
NULL_VALUES = ("", "null")
LINES_PER_CHUNK = 1024

# Field validation patterns.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
PRICE_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
VOLUME_PATTERN = r"\A-?[0-9]{1,18}\z"

_FIELDS = ("date", *PRICES, "volume")


def read_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read ``<ticker>.csv`` files as a ``price_files`` table, with the path hash as ``file_id``."""
    files_df = spark.read.text(path, wholetext=True, pathGlobFilter="*.csv")
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return files_df.select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.regexp_replace(file_name, r"\.csv\z", "").alias("ticker"),
        F.col("value").alias("body"),
    )


def parse_price_files(files_df: DataFrame) -> DataFrame:
    """Parse files into one row per data line, or a single row (null ``line_no``) per rejected file.

    Valid lines have the bar columns and a null ``reason``; rejected rows keep their raw ``text``.
    """
    lines_df = _split_into_numbered_lines(files_df).withColumn(
        "cells", F.when(F.col("file_fault").isNull(), F.split("text", ","))
    )
    fields_df = lines_df.withColumns({name: _get_field_value(name) for name in _FIELDS})
    validated_df = fields_df.withColumn(
        "reason", F.coalesce("file_fault", _line_rejection_reason())
    )
    is_valid = F.col("reason").isNull()
    return validated_df.select(
        "file_id",
        "line_no",
        "ticker",
        *[
            F.when(is_valid, F.col(name).try_cast(BAR[name].dataType)).alias(name)
            for name in _FIELDS
        ],
        F.when(~is_valid, F.col("text")).alias("text"),
        "reason",
    )


def _split_into_numbered_lines(files_df: DataFrame) -> DataFrame:
    """Explode files into numbered lines with field indexes, spreading large files across tasks."""
    first_line = F.regexp_extract(
        "body", rf"(?s)\A{BYTE_ORDER_MARK}?(.*?)(?:{LINE_END_PATTERN}|\z)", 1
    )
    normalised_header = F.translate(
        first_line, "ABCDEFGHIJKLMNOPQRSTUVWXYZ ", "abcdefghijklmnopqrstuvwxyz_"
    )
    with_header_df = files_df.withColumn(
        "header", F.split(normalised_header, ",")
    ).select(
        "file_id",
        "ticker",
        "body",
        _file_rejection_reason().alias("file_fault"),
        F.size("header").alias("width"),
        *[
            (F.array_position("header", n) - 1).cast("int").alias(f"{n}_at")
            for n in _FIELDS
        ],
    )
    is_valid_file = F.col("file_fault").isNull()
    raw_lines = F.when(is_valid_file, F.split("body", LINE_END_PATTERN)).otherwise(
        F.array("body")
    )
    lines_df = (
        with_header_df.select("*", F.posexplode(raw_lines).alias("index", "text"))
        .filter(~is_valid_file | ((F.col("index") > 0) & (F.col("text") != "")))
        .withColumn("line_no", F.when(is_valid_file, F.col("index") + 1))
        .drop("body", "index")
    )
    return repartition_for_compute(
        lines_df, "file_id", F.floor(F.col("line_no") / LINES_PER_CHUNK)
    )


def _file_rejection_reason() -> Column:
    has_required_cols = F.array_contains("header", "date") & F.array_contains(
        "header", "close"
    )
    known_cols = F.filter("header", lambda name: name.isin(*_FIELDS))
    return (
        F.when(F.col("ticker").isNull(), "no_ticker")
        .when(F.col("body").isNull(), "no_body")
        .when(~has_required_cols, "header_lacks_date_or_close")
        .when(
            F.size(F.array_distinct(known_cols)) < F.size(known_cols),
            "header_repeats_name",
        )
    )


def _get_field_value(field_name: str) -> Column:
    raw_value = F.get("cells", F.col(f"{field_name}_at"))
    return F.when(~raw_value.isin(*NULL_VALUES), raw_value)


def _line_rejection_reason() -> Column:
    date = F.col("date")
    reason = F.when(F.size("cells") != F.col("width"), "wrong_field_count").when(
        F.when(date.rlike(DATE_PATTERN), date.try_cast("date")).isNull(), "bad_date"
    )
    for price_col in PRICES:
        reason = reason.when(~F.col(price_col).rlike(PRICE_PATTERN), "bad_price")
    return reason.when(~F.col("volume").rlike(VOLUME_PATTERN), "bad_volume")
