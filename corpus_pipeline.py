"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``. All but the last return the ``documents`` columns.
Each output is materialized before the next stage reads it, so losing an executor recomputes at most
one stage. Nulls, empty texts, ties and duplicate rows are handled as documented by each stage's
operator. Extra columns are dropped, and empty input produces empty output.

``python corpus_pipeline.py DATA_DIR OUTPUT`` writes the assembled sequences to a new directory.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.boilerplate import remove_boilerplate
from barwright.llm.language import fit_language_model, identify_language
from barwright.llm.near_duplicates import drop_near_duplicates
from barwright.llm.packing import (
    assemble_sequences,
    chunk_documents,
    build_packing_layout,
    pack_chunks,
)
from barwright.llm.quality_rules import apply_quality_rules
from barwright.llm.tables import DOCUMENT_COLUMNS, read_documents
from barwright.session import build_session
from barwright.sources.scratch import (
    delete_scratch_folder,
    save,
    new_scratch_path,
    scratch_scope,
)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def keep_sound_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that fail a quality rule or come from a host where most documents fail."""
    evaluated = apply_quality_rules(docs.select(*DOCUMENT_COLUMNS))
    return evaluated.filter("kept").select(*DOCUMENT_COLUMNS)


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is ambiguous and fill null ``lang`` values with the prediction.

    The model is trained on documents with a language label. If there are none, nothing is dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = fit_language_model(docs)
    if not model.is_trained:
        return docs
    unambiguous = identify_language(docs, model).filter(~F.col("ambiguous"))
    return unambiguous.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``."""
    cleaned = remove_boilerplate(docs.select(*DOCUMENT_COLUMNS))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest ``doc_id`` in each cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return build_packing_layout(docs)


STAGES: list[Stage] = [
    ("quality_rules", keep_sound_documents),
    ("language_id", keep_clear_languages),
    ("line_dedup", strip_boilerplate),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table in ``sf_dir``."""
    return _run_stages(spark, STAGES, sf_dir)


def write_sequences(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Like ``run``, but write each sequence's token IDs to ``output_dir``, which must not exist."""
    with scratch_scope(spark):
        chunks = chunk_documents(_run_stages(spark, STAGES[:-1], sf_dir))
        assemble_sequences(pack_chunks(chunks)).write.parquet(output_dir)


def _run_stages(spark: SparkSession, stages: Sequence[Stage], sf_dir: str) -> DataFrame:
    """Run and materialize each stage, then delete its scratch tables and the previous output."""
    docs = read_documents(spark, sf_dir)
    previous_path = None
    for name, transform in stages:
        stage_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = save(transform(spark, docs, sf_dir), stage_path)
        if previous_path:
            delete_scratch_folder(spark, previous_path)
        previous_path = stage_path
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data_dir", help="holds documents.parquet")
    parser.add_argument("output", help="a new Parquet folder to write")
    arguments = parser.parse_args()
    write_sequences(build_session(), arguments.data_dir, arguments.output)
