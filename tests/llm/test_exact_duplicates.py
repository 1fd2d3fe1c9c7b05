"""Tests that identical texts form one group with one retained document, for any hash function."""

import hashlib

import pytest
from pyspark.sql import functions as F

from barwright.llm.exact_duplicates import (
    mark_exact_duplicates,
    md5_bytes,
    without_whitespace,
)
from tests.llm.corpus import collect_by_id, make_documents_df, generate_prose

LONG_TEXT = generate_prose(0, 50_000)
ROWS = [
    (5, "a b"),
    (3, "a b"),
    (3, "a b"),
    (4, "ab"),
    (9, "a \t\r\n\x0b\x0cb"),
    (10, "a b"),
    (11, "A b"),
    (12, None),
    (13, ""),
    (14, " "),
    (None, "😀 x"),
    (15, "😀 x"),
    (16, LONG_TEXT),
    (17, LONG_TEXT),
    (18, LONG_TEXT[:-1] + "!"),
]


def by_length(content):
    return (F.length(content) % 2).cast("string")


@pytest.mark.parametrize("content_hash", [md5_bytes, by_length])
def test_keeps_longest_original_despite_hash_collisions(spark, content_hash):
    marked_df = mark_exact_duplicates(
        make_documents_df(spark, ROWS), without_whitespace, True, content_hash
    )
    rows = marked_df.collect()

    groups = {9: (5, 3, 4, 9), 10: (10,), 11: (11,), 14: (12, 13, 14), 15: (None, 15)}
    groups |= {16: (16, 17), 18: (18,)}
    expected = {
        (member, keep_id, len(members), member == keep_id)
        for keep_id, members in groups.items()
        for member in members
    }
    assert len(rows) == len(expected) and {row[:4] for row in rows} == expected
    digests = {row.doc_id: row.text_sha256 for row in rows}
    assert digests[9] == hashlib.sha256(b"ab").hexdigest()
    assert digests[12] == hashlib.sha256(b"").hexdigest()


def test_defaults_to_byte_equality_and_keeps_smallest_id(spark):
    rows = collect_by_id(mark_exact_duplicates(make_documents_df(spark, ROWS)))
    dropped = {doc_id: row.keep_id for doc_id, row in rows.items() if not row.kept}
    assert dropped == {5: 3, 13: 12, None: 15, 17: 16}


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(make_documents_df(spark, [])).collect() == []
