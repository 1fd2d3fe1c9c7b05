"""Exact deduplication by 128-bit content hash, verified by byte comparison.

Aggregations and joins run on compact fingerprint rows. Only texts with a duplicate hash are
shuffled, to check for collisions. They are deduplicated map-side first, so a text with millions of
copies is shuffled at most once per task.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.bloom import bloom_semi_join
from barwright.llm.columns import WHITESPACE, text_or_empty
from barwright.llm.skew import join_groups
from barwright.sources.scratch import materialise

Transform = Callable[[Column], Column]


def without_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``."""
    for character in WHITESPACE:
        text = F.replace(text, F.lit(character))
    return text


def md5_bytes(content: Column) -> Column:
    """Return the 128-bit MD5 digest. Crafted collisions are harmless, as bytes are compared too."""
    return F.unhex(F.md5(content))


def mark_exact_duplicates(
    docs_df: DataFrame,
    normalise: Transform | None = None,
    prefer_longest: bool = False,
    content_hash: Transform = md5_bytes,
) -> DataFrame:
    """Group documents with identical text after ``normalise`` and mark one per group to keep.

    The document with the smallest ``doc_id`` is kept. With ``prefer_longest``, the longest
    original text (in code points) takes priority. Returns one row per document with ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of the normalised text. Other
    input columns are ignored.

    Null text is treated as empty, and empty texts are duplicates of each other. Null ids rank last
    in tie-breaks. Rows with the same id and text count as one document.
    """
    text = text_or_empty()
    rank = F.struct(
        (-F.length(text) if prefer_longest else F.lit(0)).alias("shortness"),
        F.col("doc_id").isNull().alias("nameless"),
        F.col("doc_id"),
    )
    content = (normalise(text) if normalise else text).cast("binary")
    hashed_df = docs_df.select(rank.alias("rank"), content.alias("content")).select(
        "*",
        content_hash(F.col("content")).alias("hash"),
        F.sha2("content", 256).alias("digest"),
    )
    fingerprints_df = materialise(hashed_df.drop("content").distinct(), "fingerprints")
    groups_df = _find_duplicate_groups(fingerprints_df, "hash")
    collisions_df = _find_hash_collisions(hashed_df, groups_df)
    if collisions_df.isEmpty():
        return _resolve_duplicates(fingerprints_df, groups_df, "hash")

    collision_free_df = fingerprints_df.join(collisions_df, "hash", "left_anti")
    colliding_docs_df = materialise(
        hashed_df.join(collisions_df, "hash", "left_semi").distinct(), "collided-texts"
    )
    regrouped_df = _resolve_duplicates(
        colliding_docs_df,
        _find_duplicate_groups(colliding_docs_df, "content"),
        "content",
    )
    return _resolve_duplicates(collision_free_df, groups_df, "hash").union(regrouped_df)


def _find_duplicate_groups(df: DataFrame, key_col: str) -> DataFrame:
    groups_df = df.groupBy(key_col).agg(
        F.count("*").alias("copies"), F.min("rank").alias("best")
    )
    return materialise(groups_df.filter(F.col("copies") > 1), "duplicate-groups")


def _find_hash_collisions(hashed_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Return the hashes shared by more than one distinct byte sequence."""
    candidates_df = bloom_semi_join(
        hashed_df.select("hash", "content"), groups_df, "hash"
    )
    distinct_counts_df = candidates_df.distinct().groupBy("hash").count()
    return materialise(
        distinct_counts_df.filter(F.col("count") > 1).select("hash"), "collided-hashes"
    )


def _resolve_duplicates(df: DataFrame, groups_df: DataFrame, key_col: str) -> DataFrame:
    best_rank = F.coalesce("best", "rank")
    return join_groups(df, groups_df, key_col, "copies", F.col("rank"), "left").select(
        F.col("rank.doc_id"),
        best_rank["doc_id"].alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (best_rank == F.col("rank")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
