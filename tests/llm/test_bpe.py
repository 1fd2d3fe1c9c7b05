"""Test that BPE encoding and decoding match the ``tokenizers`` library on arbitrary text."""

import os
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.llm import bpe
from tests.llm.corpus import (
    ODD_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_prose,
)

# Fragments that exercise edge cases in pre-tokenization and BPE merges.
EDGE_CASE_FRAGMENTS = (
    *" \n\t  \x1c'stmdaS1²é中😀.́",
    *("  ", "re", "ve", "ll", "'s", "'ll", "<|endoftext|>", "<|endof", "text|>", "the"),
)


@pytest.fixture(scope="module", params=[bpe.Codec, bpe.LibraryCodec])
def codec(spark, request):
    return request.param(spark)


def assert_matches_reference_tokenizer(codec, library_tokenizer, texts):
    ids = codec.encode(pa.array(["ahead'", *texts], pa.string())[1:])
    expected = library_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert ids.to_lists().to_pylist() == [encoding.ids for encoding in expected]
    assert codec.decode(ids).to_pylist() == texts


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
        | st.text()
    )
)
def test_encoding_matches_reference_for_arbitrary_text(codec, library_tokenizer, texts):
    assert_matches_reference_tokenizer(codec, library_tokenizer, texts)


def test_character_classes_match_reference_across_unicode_planes(
    codec, library_tokenizer
):
    code_points = [
        cp for cp in range(0, sys.maxunicode, 61) if not 0xD800 <= cp < 0xE000
    ]
    assert_matches_reference_tokenizer(
        codec, library_tokenizer, [f"{chr(cp)}'s" for cp in code_points]
    )


def test_encoding_matches_reference_when_cache_is_full(
    codec, library_tokenizer, monkeypatch
):
    monkeypatch.setattr(bpe, "MAX_CACHED_WORDS", 10)
    assert_matches_reference_tokenizer(
        codec, library_tokenizer, [generate_prose(seed) for seed in (1, 2, 1)]
    )


def test_round_trips_edge_case_rows(spark, library_tokenizer):
    texts = [*ODD_TEXTS, "again", "again", generate_prose(0, 30_000, "zu")]
    docs = make_documents_df(spark, [(None, text) for text in texts])
    rows = bpe.encode_decode(docs).collect()

    assert [row.text for row in rows] == texts
    for row in rows:
        assert (
            row.ids
            == library_tokenizer.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")
    assert_extra_columns_preserved(rows[0], "ids")
    assert bpe.decode(bpe.encode(docs)).collect() == rows


def test_decoding_matches_reference_for_invalid_ids(spark, library_tokenizer):
    emoji_ids = library_tokenizer.encode("😀").ids
    id_lists = [emoji_ids[:1], emoji_ids[1:] + [64], [50256, 64], [99_999, 64], []]
    rows = [(ids,) for ids in (*id_lists, None, [None, -1, 64])]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "ids array<long>").coalesce(1)
    ).collect()
    expected = [
        library_tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    assert [row.decoded for row in decoded] == [*expected, "", "a"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_empty_input_returns_no_rows(spark):
    assert bpe.encode_decode(make_documents_df(spark, [])).collect() == []
