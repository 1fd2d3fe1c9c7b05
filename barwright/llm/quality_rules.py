"""Rule-based quality filtering of documents, and of the hosts whose documents mostly fail.

A host's failure rate is shrunk towards a beta prior fitted to all hosts, so that two bad pages do
not condemn a site while two thousand do. Everything is built-in functions: one pass over the
texts, one aggregate per host, and one join back.
"""

import functools
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.columns import (
    WHITESPACE,
    bind,
    count_characters,
    split_words,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from barwright.llm.skew import join_hosts
from barwright.sources.scratch import materialise

SYMBOLS = "[#*$%&|<>]"
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# The prior counts as this many pages at least, and at most, where hosts differ only by chance.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 10_000.0


@dataclass(frozen=True)
class QualityThresholds:
    """The limits that a document and its host must keep; a value exactly at a limit passes."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 25
    max_dup_line_percent: int = 50
    # A host is rejected if its pages pass less than this share as often as a typical host's.
    min_relative_pass_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """For each document rule by name, whether a row of signals fails it."""
        words = F.col("n_words")
        return {
            "too_short": words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * words,
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * words,
            "dup_lines": 100 * F.col("n_dup_lines")
            > self.max_dup_line_percent * F.col("n_lines"),
        }


class BetaPrior(NamedTuple):
    """A typical host's failure rate, and how many pages of evidence that belief is worth."""

    mean: float
    strength: float

    def shrink(self, failed: Column, pages: Column) -> Column:
        """The posterior mean of a host's failure rate."""
        return (failed + self.mean * self.strength) / (pages + self.strength)


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    rules: QualityThresholds = QualityThresholds(),
    drop: Sequence[str] = (),
) -> DataFrame:
    """Judge every document by its own text and by the record of its host.

    Adds the ``SIGNALS``, ``failed_rules`` (their names), ``base_failed`` (too short or
    repetitive), ``host_failure_rate``, ``host_rejected`` and ``kept``, which needs every rule
    passed and the host accepted. The measured rows are stored once; name in ``drop`` the input
    columns that the result does not need, such as the text.

    A null text has no words and fails. Rows without a host are judged on their text alone and
    have a null rate. Repeated rows are pages of their own and get the same verdict.
    """
    site = unique_column_name(docs, "site")
    measured = with_struct_fields(
        docs.withColumn(site, F.col(host).cast("string")),
        text_signals(text_or_empty(), rules.repeat_window),
    )
    measured = _stage_as_parquet(measured.drop(*drop))
    failures = rules.failures()
    failed = functools.reduce(operator.or_, failures.values())

    per_host = measured.groupBy(F.col(site).alias("host"))
    counts = per_host.agg(
        F.count("*").alias("pages"), F.count_if(failed).alias("failed")
    )
    hosts = materialise(counts, "host-failures")
    known = F.col("host").isNotNull()
    prior = fit_beta_prior(hosts.filter(known))
    rate = F.when(known, prior.shrink(F.col("failed"), F.col("pages")))
    verdicts = hosts.withColumns(
        {
            "rate": rate,
            "rejected": 1 - rate < rules.min_relative_pass_rate * (1 - prior.mean),
        }
    )

    joined, verdict = join_hosts(measured, F.col(site), verdicts)
    rejected = F.coalesce(F.col(verdict)["rejected"], F.lit(False))
    names = F.array(*[F.when(fails, name) for name, fails in failures.items()])
    return joined.withColumns(
        {
            "failed_rules": F.array_compact(names),
            "base_failed": failures["too_short"] | failures["repetitive"],
            "host_failure_rate": F.col(verdict)["rate"],
            "host_rejected": rejected,
            "kept": ~failed & ~rejected,
        }
    ).drop(site, verdict)


def fit_beta_prior(hosts: DataFrame) -> BetaPrior:
    """Match a beta distribution to the moments of the hosts' ``failed`` out of ``pages``.

    Observed rates scatter by chance as well as by real differences. What the variance has beyond
    the binomial part is the correlation between pages of a host, ``1 / (strength + 1)``.
    """
    rate = F.col("failed") / F.col("pages")
    mean, variance, chance = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("pages"))
    ).first()
    if not variance or chance == 1:
        return BetaPrior(mean or 0.0, STRONGEST_PRIOR)
    correlation = (variance / (mean * (1 - mean)) - chance) / (1 - chance)
    strength = 1 / correlation - 1 if correlation > 0 else STRONGEST_PRIOR
    return BetaPrior(mean, min(max(strength, WEAKEST_PRIOR), STRONGEST_PRIOR))


def text_signals(text: Column, repeat_window: int) -> Column:
    """The ``SIGNALS`` of a non-null text as a struct. Only lines with a word count as lines."""

    def measure(words: Column, lines: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            count_characters(text, SYMBOLS),
            F.size(lines),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated_words(words, repeat_window),
        )
        return F.struct(
            *[value.cast("long").alias(name) for name, value in zip(SIGNALS, values)]
        )

    filled = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]"))
    return bind(
        split_words(text),
        lambda words: bind(filled, lambda lines: measure(words, lines)),
    )


def _stage_as_parquet(rows: DataFrame) -> DataFrame:
    """Store ``rows`` by column, so that the count per host reads no text.

    The columns are numbered on the way, as Parquet refuses a name that occurs twice.
    """
    numbered = rows.toDF(*[f"column_{place}" for place in range(len(rows.columns))])
    return materialise(numbered, "measured").toDF(*rows.columns)


def _count_repeated_words(words: Column, width: int) -> Column:
    """How many words lie in a window of ``width`` words that the text has more than once."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            before = F.get(ordered, place - 1)
            after = F.get(ordered, place + 1)
            return (entry["window"] == before["window"]) | (
                entry["window"] == after["window"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        reach = F.transform(
            starts, lambda at, k: F.least(F.get(starts, k + 1) - at, F.lit(width))
        )
        return F.aggregate(reach, F.lit(0), lambda total, more: total + more)

    def placed_window(start: Column) -> Column:
        window = F.concat_ws(" ", F.slice(words, start + 1, width))
        return F.struct(window.alias("window"), start.alias("start"))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - width), placed_window)
    total = bind(bind(F.sort_array(windows), repeated_starts), covered)
    # Most texts repeat nothing, which hashes prove without building and sorting the windows.
    may_repeat = F.size(F.array_distinct(_window_hashes(words, 1, width))) < F.size(
        words
    )
    return F.when((F.size(words) > width) & may_repeat, total).otherwise(0)


def _window_hashes(runs: Column, covered: int, width: int) -> Column:
    """Hashes of ``width`` words from each place, by doubling ``runs`` of ``covered`` words."""
    step = min(covered, width - covered)
    if not step:
        return runs

    def lengthened(values: Column) -> Column:
        return F.transform(
            values, lambda value, at: F.xxhash64(value, F.get(values, at + step))
        )

    return _window_hashes(bind(runs, lengthened), covered + step, width)
