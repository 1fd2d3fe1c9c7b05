"""Tests that sequence packing places each token exactly once with little unused capacity."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barwright.llm.packing import (
    assemble_sequences,
    chunk_documents,
    build_packing_layout,
    pack_chunks,
)
from barwright.llm.packing_plan import (
    best_fit_decreasing,
    fill_by_complements,
    plan_packing,
)
from tests.llm.corpus import ODD_TEXTS, make_documents_df, generate_prose


def count_sequences(plan):
    return sum(pattern.times for pattern in plan)


def packed_counts(plan):
    counts = Counter()
    for lengths, repeats in plan:
        for length in lengths:
            counts[length] += repeats
    return counts


@settings(max_examples=200, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9) | st.integers(1, 10**12)))
def test_plans_pack_each_chunk_once_within_capacity(counts):
    partial_plan, residual = fill_by_complements(counts, 30)
    for plan in (
        partial_plan + best_fit_decreasing(residual, 30),
        best_fit_decreasing(counts, 30),
        plan_packing(counts, 30),
    ):
        assert packed_counts(plan) == counts
        assert all(sum(lengths) <= 30 and repeats > 0 for lengths, repeats in plan)


def test_complement_packing_uses_fewer_sequences_than_best_fit():
    counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert count_sequences(best_fit_decreasing(counts, 100)) == 11
    assert plan_packing(counts, 100) == [((51, 26, 23), 6), ((27, 27, 23, 23), 3)]


def test_reserves_short_chunks_for_small_gaps():
    counts = {62: 20, 37: 20, 41: 40, 40: 40, 19: 40}
    assert plan_packing(counts, 100) == [((62, 37), 20), ((41, 40, 19), 40)]


@pytest.mark.parametrize("pieces", [200, 1_000, 5_000])
def test_small_corpus_plan_is_no_worse_than_best_fit(pieces):
    sizes = (
        np.random.default_rng(pieces).lognormal(6.3, 0.8, pieces).astype(int) % 1024 + 1
    )
    counts = Counter(sizes.tolist())
    assert count_sequences(plan_packing(counts, 1024)) <= count_sequences(
        best_fit_decreasing(counts, 1024)
    )


def test_large_corpus_plan_is_compact_and_near_lower_bound():
    sizes = np.random.default_rng(0).lognormal(5, 1, 200_000).astype(int) % 256 + 1
    counts = {
        length: count * 10**6 for length, count in Counter(sizes.tolist()).items()
    }
    plan = plan_packing(counts, 256)
    assert len(plan) < 3 * 256
    assert count_sequences(plan) <= 1.0001 * math.ceil(sizes.sum() * 10**6 / 256)


def test_assembled_sequences_round_trip_every_document(spark, library_tokenizer):
    texts = [*ODD_TEXTS, *[" a" * size for size in (62, 63, 64, 127, 128)]]
    texts += [generate_prose(seed, seed % 40) for seed in range(150)]
    rows = [*enumerate(texts), (4, texts[4]), (None, "nameless")]
    packed_df = pack_chunks(
        chunk_documents(make_documents_df(spark, rows), capacity=64), 64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }

    expected = Counter()
    for doc_id, text in rows:
        ids = [*library_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range(len(ids), 0, -64)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[doc_id, chunk_index, start, tuple(ids[start:end])] += 1
    actual = Counter(
        (
            *row[:3],
            tuple(sequences[row.sequence_id][row.offset : row.offset + row.length]),
        )
        for row in packed_df.collect()
    )
    assert actual == expected
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 64
    assert sum(map(len, sequences.values())) == sum(
        len(key[3]) for key in expected.elements()
    )


def test_packs_many_equal_length_chunks_without_overlap(spark):
    chunks_df = spark.range(3_000).select(
        F.col("id").alias("doc_id"),
        F.lit(0).alias("piece"),
        F.expr("if(id % 3 = 0, 10, 3)").alias("length"),
        *[F.lit("extra").alias(name) for name in ("row", "lane", "number", "offset")],
    )
    rows = pack_chunks(chunks_df, 10).collect()
    assert len({(row.sequence_id, row.offset) for row in rows}) == 3_000
    assert {(row.length, row.offset) for row in rows} == {
        (10, 0),
        (3, 0),
        (3, 3),
        (3, 6),
    }
    assert len({row.sequence_id for row in rows}) == 1_000 + 667
    assert rows[0]["row"] == rows[0].lane == rows[0].number == "extra"


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="between 1 and 8"):
        plan_packing({9: 1}, 8)


def test_empty_input_returns_no_rows(spark):
    assert build_packing_layout(make_documents_df(spark, [])).collect() == []
