"""An interpretable quality classifier: a small ensemble of weighted rules over text statistics.

The rules are fitted to a bounded sample of labelled documents and compiled into one column
expression, so scoring a corpus needs neither a Python UDF nor a shuffle.
"""

import functools
import operator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.columns import (
    bind,
    count_characters,
    split_words,
    text_or_empty,
    uniform,
    unique_column_name,
)
from barwright.llm.quality_rules import SYMBOLS
from barwright.llm.rule_fit import (
    Rule,
    base_margin,
    holds,
    fit_lasso_logistic,
    generate_candidate_rules,
)

SAMPLE_SIZE = 20_000
PENALTY = 2e-4
THRESHOLD = 0.3

STATISTICS = (
    "words",
    "mean_word_length",
    "distinct_word_share",
    "words_per_line",
    "distinct_line_share",
    "upper_case_share",
    "digit_share",
    "symbol_share",
    "exclamations_per_word",
    "stops_per_word",
)


class RuleEnsemble(NamedTuple):
    """Models the log-odds of good quality as ``intercept`` plus the weights of matching rules."""

    intercept: float
    rules: list[tuple[Rule, float]]

    def probability(self, statistics: Column) -> Column:
        """Build the predicted probability as an expression over a struct of ``STATISTICS``."""
        margin = F.lit(self.intercept)
        for rule, weight in self.rules:
            conditions = [
                (statistics[STATISTICS[feature]] > threshold) == above
                for feature, above, threshold in rule
            ]
            margin += F.when(
                functools.reduce(operator.and_, conditions), weight
            ).otherwise(0.0)
        return 1 / (1 + F.exp(-margin))

    def describe(self) -> list[str]:
        """Format the rules as text, sorted by descending absolute weight."""
        return [
            f"{weight:+.2f} if "
            + " and ".join(
                f"{STATISTICS[feature]} {'>' if above else '<='} {threshold:.4g}"
                for feature, above, threshold in rule
            )
            for rule, weight in sorted(
                self.rules, key=lambda weighted_rule: -abs(weighted_rule[1])
            )
        ]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    penalty: float = PENALTY,
) -> RuleEnsemble:
    """Fit a model of ``labels.quality`` on the texts of at most ``sample_size`` labelled documents.

    Documents are sampled by a hash of ``doc_id``. Only labels 0 and 1 with a non-null id and a
    matching document are used, and rows are deduplicated. A larger lasso ``penalty`` yields fewer
    rules, and rules with more conditions are penalised more. Unless the sample contains both
    labels, the model has no rules and scores every text with the smoothed positive rate.
    """
    sample_key = uniform("doc_id")
    valid_labels = labels.filter(
        F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    matched_labels = valid_labels.select("doc_id", "quality").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    # Pre-filter so that the top-k does not collect a full sample from every partition.
    sample_rate = 2 * sample_size / max(matched_labels.count(), 1)
    sampled_labels = (
        matched_labels.filter(sample_key < sample_rate)
        .distinct()
        .orderBy(sample_key, "quality")
        .limit(sample_size)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id", "quality", F.inline(F.array(text_statistics(text_or_empty())))
        )
        .distinct()
    )
    sample = (
        examples.orderBy(sample_key, *examples.columns).limit(sample_size).toArrow()
    )

    target = sample["quality"].to_numpy().astype(np.float64)
    features = np.column_stack([sample[name].to_numpy() for name in STATISTICS])
    rules = (
        generate_candidate_rules(features, target)
        if 0 < target.sum() < len(target)
        else []
    )
    if not rules:
        return RuleEnsemble(base_margin(target), [])
    design_matrix = np.column_stack([holds(rule, features) for rule in rules])
    penalties = penalty * np.sqrt([len(rule) for rule in rules])
    intercept, weights = fit_lasso_logistic(design_matrix, target, penalties)
    return RuleEnsemble(
        intercept, [pair for pair in zip(rules, weights.tolist()) if pair[1]]
    )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, 1 if ``score >= threshold``.

    Only ``text`` is read, so identical texts get the same score. A null text is scored as an empty
    one, whose statistics are all 0.
    """
    stats_col = unique_column_name(docs, "statistics")
    with_stats = docs.withColumn(
        stats_col, F.explode(F.array(text_statistics(text_or_empty())))
    )
    scored = with_stats.withColumn("score", model.probability(F.col(stats_col))).drop(
        stats_col
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def text_statistics(text: Column) -> Column:
    """Return a non-null text's ``STATISTICS`` as a struct of doubles; division by zero gives 0."""

    def compute_statistics(words: Column, lines: Column, char_count: Column) -> Column:
        word_count = F.size(words)
        ratios = (
            (word_count, F.lit(1)),
            (char_count, word_count),
            (F.size(F.array_distinct(words)), word_count),
            (word_count, F.size(lines)),
            (F.size(F.array_distinct(lines)), F.size(lines)),
            (count_characters(text, r"\p{Lu}"), char_count),
            (count_characters(text, "[0-9]"), char_count),
            (count_characters(text, SYMBOLS), char_count),
            (count_characters(text, "[!?]"), word_count),
            (count_characters(text, "[.]"), word_count),
        )
        values = [
            F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
            for numerator, denominator in ratios
        ]
        return F.struct(*[value.alias(name) for name, value in zip(STATISTICS, values)])

    def compute_from_words(words: Column) -> Column:
        return bind(
            split_words(text, "\n"),
            lambda lines: bind(
                F.length(F.concat_ws("", words)),
                lambda char_count: compute_statistics(words, lines, char_count),
            ),
        )

    return bind(split_words(text), compute_from_words)
