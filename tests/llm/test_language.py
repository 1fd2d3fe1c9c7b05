"""Tests for language identification on held-out texts and flagging of ambiguous texts."""

import numpy as np
import pyarrow as pa
import pytest

from barwright.llm import language
from barwright.llm.language import (
    LanguageModel,
    generate_codewords,
    fit_language_model,
    identify_language,
)
from tests.llm.corpus import (
    ODD_TEXTS,
    SYLLABLES,
    assert_extra_columns_preserved,
    collect_by_id,
    make_documents_df,
    generate_prose,
)

# Imbalanced classes: one language has most of the rows, and one has only five.
ROWS_PER_LANGUAGE = dict(zip(SYLLABLES, (600, 60, 60, 5)))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, generate_prose(seed, 10 + seed % 60, lang), lang)
        for lang, count in ROWS_PER_LANGUAGE.items()
        for seed in range(count)
    ]
    edge_case_rows = [
        (None, generate_prose(0), "ka"),
        (1, generate_prose(1, 50, "el"), None),
        (2, None, "xx"),
        (3, "12", "xx"),
    ]
    return make_documents_df(spark, rows + rows[:3] + edge_case_rows)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, sample_size=200)


def test_predicts_held_out_languages_ignoring_existing_labels(spark, model):
    languages = [lang for lang in SYLLABLES for _ in range(50)]
    rows = [
        (n, generate_prose(10_000 + n, 12, lang).upper(), "wrong")
        for n, lang in enumerate(languages)
    ]
    predictions = collect_by_id(
        identify_language(make_documents_df(spark, rows), model)
    )

    assert model.languages == sorted(SYLLABLES)
    assert [predictions[n].lang_pred for n in range(len(languages))] == languages
    assert all(
        0.8 < row.score <= 1 and not row.ambiguous for row in predictions.values()
    )
    assert_extra_columns_preserved(predictions[0], "score", "ambiguous")


def test_handles_edge_case_texts(spark, model):
    mostly_el = f"{generate_prose(0, 3_000, 'ka')} {generate_prose(0, 60_000, 'el')}"
    texts = [*ODD_TEXTS, mostly_el, "中文字", "中文字"]
    rows = identify_language(
        make_documents_df(spark, enumerate(texts)), model
    ).collect()

    for row in rows:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.ambiguous) == ("und", 0, True)
    assert rows[-3].lang_pred == "el"
    assert rows[-1].ambiguous and rows[-1].score == rows[-2].score


def test_sample_is_bounded_and_keeps_rare_languages(labelled):
    known_df = labelled.filter("lang != 'xx'").select("doc_id", "lang", "text")
    sampled_languages = [
        lang
        for lang, _, _ in language._sample_features(known_df, ROWS_PER_LANGUAGE, 80)
    ]
    assert [sampled_languages.count(lang) for lang in SYLLABLES] == [20, 20, 20, 5]


@pytest.mark.parametrize("count", [4, 6, 7, 40])
def test_decoding_corrects_single_bit_errors(count):
    codewords = generate_codewords(count)
    model = LanguageModel([], codewords, np.ones(codewords.shape), np.zeros(0))
    bit_flips = 1 - 2 * np.eye(codewords.shape[1])
    for index, codeword in enumerate(codewords):
        assert (model.decode(3 * codeword * bit_flips).argmax(axis=1) == index).all()


def test_ngram_features_are_computed_per_text():
    features = language.ngram_features(pa.array(["Ab, ab", None, "ab"]))
    assert features.buckets.lengths.tolist() == [6, 0, 6]
    assert (features.buckets.values[:6] == features.buckets.values[6:]).all()
    assert features.values == pytest.approx(np.full(12, 6**-0.5))


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(0, "only one", "ka")], "ka")]
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    model = fit_language_model(make_documents_df(spark, rows))
    (row,) = identify_language(
        make_documents_df(spark, [(0, "some text")]), model
    ).collect()
    assert row.lang_pred == expected
    assert identify_language(make_documents_df(spark, []), model).collect() == []
