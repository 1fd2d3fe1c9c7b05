"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from barwright.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, with the ``DOCUMENT_COLUMNS`` and any extra columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``quality`` labels (1 = good, 0 = bad) for a subset of documents, by ``doc_id``."""
    return spark.read.parquet(table_path(data_dir, "labels"))
