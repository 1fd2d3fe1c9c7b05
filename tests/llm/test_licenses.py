"""Tests that the indexed license scan matches a naive search and that notices require key phrases."""

import random
import re

import pytest

from barwright.llm.license_templates import LicenseTemplate
from barwright.llm.licenses import build_index, scan_licenses, compute_idf
from tests.llm.corpus import (
    ODD_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_prose,
)

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

NOTICES = {
    "Released under the MIT License.": "mit",
    "MIT License": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache",
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
    "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3",
    "under the GNU General Public License, at least version 2": "gpl,gpl-2",
    "under the GNU General Public License, which we have not read in its version 2": "gpl",
    "This is free and unencumbered software, hereby released into the public domain.": "unlicense",
    "This is free and unencumbered software released into the wild.": "",
    "Released under the license of MIT": "",
}


def reference_phrase_search(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    matches = [
        (pos, label)
        for phrase, label in PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    positions = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


@pytest.fixture(scope="module")
def scanned(spark):
    rng = random.Random(0)
    words = "cc CC by BY all Rights reserved general PUBLIC license licenses é".split()
    separators = [" ", " ", " ", "\n", "-_", "", " "]
    texts = [
        *ODD_TEXTS,
        *NOTICES,
        *[
            "".join(
                rng.choice([*words, *PHRASES]) + rng.choice(separators)
                for _ in range(size)
            )
            for size in range(120)
        ],
        *[
            "rights reserved",
            "all rights",
            "by cc",
            "ALL RİGHTS RESERVED",
            "cc by",
            "cc by",
        ],
        f"{generate_prose(0, 40_000)} All rights reserved." + " cc by" * 3_000,
    ]
    rows = scan_licenses(
        make_documents_df(spark, [(None, text, None, None) for text in texts])
    ).collect()
    assert len(rows) == len(texts)
    return {row.text: row for row in rows}


def test_base_phrases_match_reference_search(scanned):
    for text, row in scanned.items():
        actual = (
            row.n_words,
            row.n_base,
            row.first_word,
            row.last_word,
            row.base_labels,
        )
        assert actual == reference_phrase_search(text or ""), repr(text)
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 < row.score <= 1 if row.labels else row.score == 0
    assert_extra_columns_preserved(scanned[None], "labels", "score", "n_words")


def test_notices_require_key_phrases_near_expected_offsets(scanned):
    assert {text: scanned[text].labels for text in NOTICES} == NOTICES


def test_score_is_fraction_of_template_matched(scanned):
    assert (
        scanned["MIT License"].score
        < scanned["Released under the MIT License."].score
        == 1
    )


def test_indexes_rarest_words_in_corpus(spark):
    templates = [LicenseTemplate("made-up", "see [the quux of frob] here")]
    docs_df = make_documents_df(spark, enumerate(["the of", "the of quux", "the see"]))
    index = build_index(templates, compute_idf(docs_df, templates))
    assert index.postings == {
        "frob": [{"template": 0, "offset": 3}],
        "quux": [{"template": 0, "offset": 1}],
    }


def test_rejects_template_without_key_phrase():
    with pytest.raises(ValueError, match="key phrase"):
        build_index(
            [LicenseTemplate("made-up", "no brackets")], {"no": 1, "brackets": 1}
        )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
