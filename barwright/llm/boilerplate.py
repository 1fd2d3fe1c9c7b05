"""Line deduplication by per-host frequency, to remove menus, footers and notices.

Lines are counted as 64-bit hashes with map-side aggregation, so finding boilerplate shuffles no
text. Each host's boilerplate list stays small regardless of page count: its length is at most the
mean number of lines per page divided by ``max_ratio``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.columns import WHITESPACE, bind, with_struct_fields
from barwright.llm.skew import join_hosts
from barwright.sources.scratch import materialise, staged

MAX_RATIO = 0.02
MIN_PAGES = 3


def remove_boilerplate(
    docs_df: DataFrame,
    host_col: str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of the host's pages.

    A line must also appear on at least ``min_pages`` pages, or very small hosts would lose all
    their content. Lines are split on line feeds and trimmed of whitespace for comparison. Blank
    lines and lines exactly at the threshold are kept. Every row is returned, with ``n_lines`` and
    ``n_removed_lines`` added.

    Every row counts as a page, including duplicates and rows without text. Rows with a null host
    are grouped as one host. Null text stays null and has zero lines; text containing only
    boilerplate becomes empty.
    """
    host = F.col(host_col).cast("string")
    boilerplate_df = find_boilerplate(
        docs_df.select(host.alias("host"), "text"), max_ratio, min_pages
    )
    joined_df, lookup_col = join_hosts(
        docs_df, host, boilerplate_df, 8 * F.size("lines")
    )
    cleaned = bind(
        _split_lines(), lambda lines: _remove_lines(lines, F.col(lookup_col)["lines"])
    )
    return with_struct_fields(joined_df, cleaned).drop(lookup_col)


def find_boilerplate(
    pages_df: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return sorted boilerplate hashes (``lines``) per ``host`` with at least ``min_pages``."""
    page_counts_df = pages_df.groupBy("host").agg(F.count("*").alias("pages"))
    line_hashes = F.array_compact(
        F.array_distinct(F.transform(_split_lines(), _line_hash))
    )
    repeated_lines_df = (
        pages_df.select("host", F.explode(line_hashes).alias("line"))
        .groupBy("host", "line")
        .count()
        .filter(F.col("count") >= min_pages)
    )
    with staged(
        page_counts_df.filter(F.col("pages") >= min_pages), "host-pages"
    ) as hosts_df:
        joined_df, lookup_col = join_hosts(repeated_lines_df, F.col("host"), hosts_df)
        frequent_lines_df = joined_df.filter(
            F.col("count") / F.col(lookup_col)["pages"] > max_ratio
        )
        boilerplate_df = (
            frequent_lines_df.select("host", "line")
            .unionByName(hosts_df, allowMissingColumns=True)
            .groupBy("host")
            .agg(
                F.max("pages").alias("pages"),
                F.sort_array(F.collect_list("line")).alias("lines"),
            )
        )
        return materialise(boilerplate_df, "boilerplate")


def _split_lines() -> Column:
    return F.coalesce(F.split("text", "\n"), F.array())


def _line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(WHITESPACE))
    return F.nullif(F.xxhash64(trimmed), F.xxhash64(F.lit("")))


def _remove_lines(lines: Column, boilerplate_hashes: Column) -> Column:
    def build_result(content_lines: Column) -> Column:
        return F.struct(
            F.when(F.col("text").isNotNull(), F.array_join(content_lines, "\n")).alias(
                "text"
            ),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(content_lines))
            .cast("long")
            .alias("n_removed_lines"),
        )

    def is_content(line: Column) -> Column:
        return ~bind(
            _line_hash(line),
            lambda line_hash: _sorted_contains(boilerplate_hashes, line_hash),
        )

    return bind(F.filter(lines, is_content), build_result)


def _sorted_contains(values: Column, target: Column) -> Column:
    """Binary-search for ``target``; ``array_contains`` is quadratic on long boilerplate pages."""

    def search_step(offset: Column, bit: Column) -> Column:
        next_offset = offset + F.pow(F.lit(2), bit).cast("int")
        return F.when(F.get(values, next_offset - 1) <= target, next_offset).otherwise(
            offset
        )

    bits = F.sequence(F.floor(F.log2(F.array_size(values))), F.lit(0))
    found = F.get(values, F.aggregate(bits, F.lit(0), search_step) - 1) == target
    return F.coalesce(found, F.lit(False))
