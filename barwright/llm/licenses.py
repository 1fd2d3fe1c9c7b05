"""Licence scanning with a positional index of rare words, in built-in functions only.

One pass counts in how many documents each licence word occurs. The rarest words of each
template's rarest key phrase are then indexed with their offsets. In the second pass each such
word in a text votes for the place where that phrase would start. Only where all postings of a
template agree are its key phrases verified and its wording scored. Key phrases are mandatory, so
the index loses no match. The index is as small as the templates, and no text is shuffled.
"""

import json
import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.columns import bind, split_words, text_or_empty, with_struct_fields
from barwright.llm.license_templates import TEMPLATES, LicenseTemplate

# Every ASCII character but digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

INDEXED_WORDS = 2

# A word or key phrase may stand this many words from where its template has it.
POSITION_TOLERANCE = 3

_POSTINGS_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"
_ENTRIES_SCHEMA = """array<struct<
    label: string, base: boolean, votes: int,
    phrases: array<struct<text: string, offset: int, length: int, slack: int>>,
    words: array<struct<text: string, offset: int, weight: double>>>>"""


class RareWordIndex(NamedTuple):
    """The ``postings`` of each indexed word, and one entry per template to verify and score it."""

    postings: dict[str, list[dict]]
    entries: list[dict]


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Find the licence notices in every ``text``.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowered, and are
    counted from 0. A template matches where all its key phrases stand, and scores the share of
    its wording found there, weighted by rarity. Adds:

    - ``n_words``, and ``matches``: the ``label``, ``start``, ``score`` and ``base`` of each;
    - ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` of the base phrases' matches;
    - ``labels`` of all matches (distinct, sorted, joined by commas) and their best ``score``.

    A text without matches, also a null or empty one, has empty labels, null places and score 0.
    Every row is scanned, repeated or not; no other column is read.
    """
    index = build_index(templates, compute_idf(docs, templates))

    def scan(words: Column) -> Column:
        return bind(
            _find_matches(words, index), lambda found: _summarize_matches(words, found)
        )

    return with_struct_fields(docs, bind(_tokenize_text(), scan))


def compute_idf(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[str, float]:
    """The inverse document frequency of every word of the templates, over all of ``docs``."""
    vocabulary = sorted(
        {
            word
            for template in templates
            for word in _tokenize_template(template.wording)
        }
    )
    present = F.array_distinct(
        F.filter(_tokenize_text(), lambda word: word.isin(vocabulary))
    )
    # Every document also reports the empty word, whose count is then the number of documents.
    seen = docs.select(F.explode(F.concat(present, F.array(F.lit("")))).alias("word"))
    counts = dict(seen.groupBy("word").count().collect())
    total = counts.get("", 0)
    return {
        word: 1 + math.log((total + 1) / (counts.get(word, 0) + 1))
        for word in vocabulary
    }


def build_index(
    templates: Sequence[LicenseTemplate], rarity: Mapping[str, float]
) -> RareWordIndex:
    """Index each template by its rarest key phrase; all offsets count from that phrase's start."""
    postings, entries = defaultdict(list), []
    for number, template in enumerate(templates):
        words, phrases = _parse_template(template)
        weights = [rarity[word] for word in words]
        lead = max(phrases, key=lambda phrase: sum(weights[at] for at in phrase))
        rarest = sorted(lead, key=lambda at: -weights[at])[:INDEXED_WORDS]
        for at in rarest:
            postings[words[at]].append({"template": number, "offset": at - lead.start})
        checks = [
            {
                "text": f" {' '.join(words[phrase.start : phrase.stop])} ",
                "offset": phrase.start - lead.start,
                "length": len(phrase),
                "slack": 0 if phrase is lead else POSITION_TOLERANCE,
            }
            for phrase in phrases
        ]
        shares = [
            {
                "text": word,
                "offset": at - lead.start,
                "weight": weights[at] / sum(weights),
            }
            for at, word in enumerate(words)
        ]
        entry = {"label": template.label, "base": template.base, "votes": len(rarest)}
        entries.append(entry | {"phrases": checks, "words": shares})
    return RareWordIndex(dict(postings), entries)


def _tokenize_template(wording: str) -> list[str]:
    return [word for word in re.split(SEPARATORS, wording.lower()) if word]


def _parse_template(template: LicenseTemplate) -> tuple[list[str], list[range]]:
    """A template's words, and the places of the words of each key phrase."""
    words, phrases = [], []
    for number, part in enumerate(re.split(r"[\[\]]", template.wording)):
        start = len(words)
        words += _tokenize_template(part)
        if number % 2 and len(words) > start:
            phrases.append(range(start, len(words)))
    if not phrases or not template.wording.isascii():
        raise ValueError(
            f"template {template.label!r} needs ASCII wording with a [key phrase]"
        )
    return words, phrases


def _tokenize_text() -> Column:
    lowered = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return split_words(lowered, SEPARATORS)


def _find_matches(words: Column, index: RareWordIndex) -> Column:
    postings = F.from_json(F.lit(json.dumps(index.postings)), _POSTINGS_SCHEMA)
    entries = F.from_json(F.lit(json.dumps(index.entries)), _ENTRIES_SCHEMA)

    def votes_of(at: Column) -> Column:
        return F.transform(
            postings[words[at]],
            lambda posting: F.struct(
                (at - posting["offset"]).alias("start"),
                posting["template"].alias("template"),
            ),
        )

    def agreed(votes: Column) -> Column:
        return F.filter(
            votes,
            lambda vote, k: F.get(votes, k + entries[vote["template"]]["votes"] - 1)
            == vote,
        )

    def verify(vote: Column) -> Column:
        return bind(
            entries[vote["template"]],
            lambda entry: _match_template(words, entry, vote["start"]),
        )

    places = F.transform(
        words, lambda word, at: F.when(word.isin(list(index.postings)), at)
    )
    votes = F.sort_array(F.flatten(F.transform(F.array_compact(places), votes_of)))
    return F.array_compact(F.transform(bind(votes, agreed), verify))


def _match_template(words: Column, entry: Column, start: Column) -> Column:
    """The match of one template at ``start``, or null if a key phrase is missing."""

    def around(offset: Column, length: Column | int, slack: Column | int) -> Column:
        first = F.greatest(start + offset - slack, F.lit(0))
        end = F.greatest(start + offset + length + slack, first)
        return F.slice(words, first + 1, end - first)

    def stands(phrase: Column) -> Column:
        nearby = around(phrase["offset"], phrase["length"], phrase["slack"])
        return F.concat_ws(" ", F.lit(""), nearby, F.lit("")).contains(phrase["text"])

    def add_weight(total: Column, word: Column) -> Column:
        found = F.array_contains(
            around(word["offset"], 1, POSITION_TOLERANCE), word["text"]
        )
        return F.when(found, total + word["weight"]).otherwise(total)

    match = F.struct(
        entry["label"].alias("label"),
        start.cast("long").alias("start"),
        F.round(F.aggregate(entry["words"], F.lit(0.0), add_weight), 9).alias("score"),
        entry["base"].alias("base"),
    )
    return F.when(F.forall(entry["phrases"], stands), match)


def _summarize_matches(words: Column, matches: Column) -> Column:
    def labels(found: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(found["label"])), ",")

    base = F.filter(matches, lambda match: match["base"])
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["start"]).alias("first_word"),
        F.array_max(base["start"]).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
        matches.alias("matches"),
    )
