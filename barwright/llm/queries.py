"""Queries that apply each corpus operator to the full ``documents`` table of a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.boilerplate import remove_boilerplate
from barwright.llm.bpe import encode_decode
from barwright.llm.exact_duplicates import mark_exact_duplicates, without_whitespace
from barwright.llm.language import fit_language_model, identify_language
from barwright.llm.licenses import scan_licenses
from barwright.llm.masked_lm import fit_masked_lm, score_pseudo_likelihood
from barwright.llm.near_duplicates import cluster_near_duplicates
from barwright.llm.packing import build_packing_layout
from barwright.llm.quality_model import fit_quality_model, score_quality
from barwright.llm.quality_rules import apply_quality_rules
from barwright.llm.tables import read_documents, read_labels


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines from its documents."""
    cleaned = remove_boilerplate(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_removed_lines")


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences mentioned in each document and the positions of the base phrases."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return scan_licenses(docs).drop("text", "matches")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return encode_decode(read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and position assigned to each document chunk."""
    return build_packing_layout(read_documents(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _assign_fold(3) == 1
    predicted = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the longest in its group of exact duplicates, ignoring whitespace."""
    docs = read_documents(spark, data_dir)
    return mark_exact_duplicates(docs, without_whitespace, prefer_longest=True)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a fifth of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = _assign_fold(5) == 0
    model = fit_quality_model(docs, read_labels(spark, data_dir).filter(~held_out))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood with a masked LM fitted to the full corpus."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return score_pseudo_likelihood(docs, fit_masked_lm(docs), drop=["text"])


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, failed rules, and document and host filter flags."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    return apply_quality_rules(docs, drop=["text", "source"]).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_rejected",
    )


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id``, so that other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
