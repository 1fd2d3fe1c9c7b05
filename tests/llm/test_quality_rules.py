"""Tests for quality signals against reference counts and host filtering by smoothed failure rate."""

import random
import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barwright.llm import skew
from barwright.llm.quality_rules import SIGNALS, apply_quality_rules, fit_beta_prior
from barwright.sources.scratch import scratch_scope
from tests.llm.corpus import (
    ODD_TEXTS,
    assert_extra_columns_preserved,
    collect_by_id,
    make_documents_df,
    generate_prose,
)

WORD = re.compile("[^ \t-\r]+")


def compute_expected_signals(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines),
        num_duplicate_lines,
        len(repeated_positions),
    )


def test_signals_match_reference_counts(spark):
    rng = random.Random(0)
    parts = ["a ", "b ", "a\n", "b\r\n", "é😀# ", "\n", "<|>\t"]
    texts = [
        *ODD_TEXTS,
        *[
            "".join(rng.choices(parts, [9, 9, 2, 1, 1, 1, 1], k=size))
            for size in range(150)
        ],
        *["w " * size for size in (7, 8, 9)],
        f"{generate_prose(1, 30_000)}\n{generate_prose(1, 100)}",
    ]
    rows = collect_by_id(
        apply_quality_rules(make_documents_df(spark, enumerate(texts)))
    )

    for doc_id, text in enumerate(texts):
        row = rows[doc_id]
        assert tuple(row[name] for name in SIGNALS) == compute_expected_signals(
            text or ""
        ), repr(text)
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.text == text and not (row.kept and row.base_failed)
    assert_extra_columns_preserved(rows[0], "kept", "n_words", "n_lines")


def test_rules_fail_only_beyond_their_thresholds(spark):
    repeated_text = " ".join([generate_prose(2, 15)] * 2)
    expected = {
        generate_prose(0, 20): [],
        generate_prose(0, 19): ["too_short"],
        f"{repeated_text} {generate_prose(3, 70)}": [],
        f"{repeated_text} {generate_prose(3, 69)}": ["repetitive"],
        generate_prose(0, 40) + "#" * 10: [],
        generate_prose(0, 40) + "#" * 11: ["symbols"],
        generate_prose(0, 40) + "\nagain" * 3: [],
        generate_prose(0, 40) + "\nagain" * 4: ["dup_lines"],
    }
    rows = apply_quality_rules(make_documents_df(spark, enumerate(expected))).collect()
    assert {row.text: row.failed_rules for row in rows} == expected
    assert all(row.kept == (not row.failed_rules) for row in rows)


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0])
def test_rejects_failing_host_only_with_sufficient_sample_size(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    pass_fail_counts = {f"usual{n}": (18, 2) for n in range(12)}
    pass_fail_counts |= {"spam": (20, 40), "tiny": (1, 2), None: (1, 30)}
    pages = [
        (None, text, None, host)
        for host, (num_passed, num_failed) in pass_fail_counts.items()
        for text in [generate_prose(0)] * num_passed + ["buy now"] * num_failed
    ]
    rows = apply_quality_rules(make_documents_df(spark, pages), drop=["text"]).collect()

    assert len(rows) == len(pages) and "text" not in rows[0]
    passed_by_host = {row.source: row for row in rows if not row.failed_rules}
    assert {host for host, row in passed_by_host.items() if not row.kept} == {"spam"}
    assert (
        0.1
        < passed_by_host["tiny"].host_failure_rate
        < 0.5
        < passed_by_host["spam"].host_failure_rate
        < 2 / 3
    )
    assert passed_by_host[None].host_failure_rate is None


def test_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    page_counts = rng.integers(1, 60, 20_000)
    failure_counts = rng.binomial(page_counts, rng.beta(2, 8, len(page_counts)))
    prior = fit_beta_prior(
        spark.createDataFrame(
            pa.table({"pages": page_counts, "failed": failure_counts})
        )
    )
    assert prior == pytest.approx((0.2, 10), rel=0.1)


def test_scratch_files_are_deleted_on_scope_exit(spark):
    docs_df = make_documents_df(spark, [(0, generate_prose(0))]).withColumn(
        "nothing", F.lit(None)
    )
    with scratch_scope(spark):
        result_df = apply_quality_rules(docs_df)
        assert [(row.text, row.nothing) for row in result_df.collect()] == [
            (generate_prose(0), None)
        ]
        scratch_files = [
            Path(urlparse(file).path)
            for file in result_df.inputFiles()
            if "/measured-" in file
        ]
        assert scratch_files and all(file.exists() for file in scratch_files)
    assert not any(file.exists() for file in scratch_files)


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_documents_df(spark, [])).collect() == []
