"""Language identification using error-correcting output codes (ECOC) over character n-grams.

Each language is assigned a codeword, and one binary logistic classifier is trained per bit. A text
is assigned the language whose codeword has the lowest loss. Bits are weighted by their training
accuracy for that language, so predictions tolerate errors in individual classifiers.

The classifiers are trained on a bounded stratified sample with an equal quota per language.
Prediction makes a single pass over each full text and requires no shuffle.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.llm.batches import (
    RaggedArray,
    lengths_to_offsets,
    map_slices,
    run_starts,
)
from barwright.llm.columns import uniform, with_struct_fields

UNDETERMINED = "und"

SAMPLE_SIZE = 4_000
MAX_LANGUAGES = 500

# A prediction is ambiguous if the top two probabilities differ by less than this margin.
MIN_MARGIN = 0.2

_BUCKET_BITS = 17
_EPOCHS, _LEARNING_RATE = 5, 0.3
_SLICE_BYTES = 2**18


class LanguageModel(NamedTuple):
    """ECOC classifier. ``code`` (-1 or 1) and ``reliability`` have shape (languages, bits)."""

    languages: list[str]
    code: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    @property
    def is_trained(self) -> bool:
        return self.languages != [UNDETERMINED]

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return each language's probability from the weighted logistic loss of its codeword."""
        loss = np.logaddexp(0, -margins) @ (self.reliability * (self.code > 0)).T
        loss += np.logaddexp(0, margins) @ (self.reliability * (self.code < 0)).T
        odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return odds / odds.sum(axis=1, keepdims=True)


class NGrams(NamedTuple):
    """L2-normalized sparse feature vectors, stored as hash ``buckets`` and ``values`` per text."""

    buckets: RaggedArray
    values: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the classifier margin for each text and codeword bit."""
        rows = map(slice, self.buckets.bounds[:-1], self.buckets.bounds[1:])
        buckets = self.buckets.values
        return np.array(
            [self.values[row] @ weights.take(buckets[row], axis=0) for row in rows]
        )


def fit_language_model(
    docs: DataFrame, sample_size: int = SAMPLE_SIZE
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on at most ``sample_size`` hash-sampled rows.

    Rows with a null language or no letters are ignored. If no training rows remain, the model
    only predicts ``UNDETERMINED``.
    """
    labelled_df = docs.filter(F.col("lang").isNotNull()).select(
        "doc_id", "lang", "text"
    )
    lang_counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > min(MAX_LANGUAGES, sample_size):
        raise ValueError(
            f"lang has more than {min(MAX_LANGUAGES, sample_size)} different values"
        )
    examples = (
        _sample_features(labelled_df, lang_counts, sample_size) if lang_counts else []
    )
    languages = sorted({language for language, _, _ in examples}) or [UNDETERMINED]

    codewords = generate_codewords(len(languages))
    weights = np.zeros((2**_BUCKET_BITS, codewords.shape[1]), np.float32)
    grad_sq_sums = np.full_like(weights, 1e-3)
    n_correct = np.ones(codewords.shape)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for example_idx in rng.permutation(len(examples)):
            language, buckets, values = examples[example_idx]
            lang_idx = languages.index(language)
            signed_margins = codewords[lang_idx] * (values @ weights[buckets])
            n_correct[lang_idx] += signed_margins > 0
            grad = np.outer(
                values, codewords[lang_idx] * np.exp(-np.logaddexp(0, signed_margins))
            )
            grad_sq_sums[buckets] = updated_sq_sums = grad_sq_sums[buckets] + grad**2
            weights[buckets] += _LEARNING_RATE * grad / np.sqrt(updated_sq_sums)
    return LanguageModel(
        languages, codewords, n_correct / n_correct.mean(axis=1, keepdims=True), weights
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and an ``ambiguous`` flag, using only ``text``.

    Null texts and texts with no letters are ``UNDETERMINED``, score 0 and are flagged as ambiguous.
    Ties are broken alphabetically and flagged as ambiguous. Identical texts get identical results.
    """
    languages = np.array(model.languages, object)

    def predict(texts: pa.Array) -> pa.Array:
        features = ngram_features(texts)
        probs = model.decode(features.margins(model.weights).astype(np.float64))
        predictions = np.where(
            features.buckets.lengths > 0, languages[probs.argmax(axis=1)], UNDETERMINED
        )
        sorted_probs = np.sort(np.pad(probs, ((0, 0), (1, 0))), axis=1)
        is_undetermined = predictions == UNDETERMINED
        columns = [
            pa.array(predictions, pa.string()),
            np.where(is_undetermined, 0.0, sorted_probs[:, -1]),
            is_undetermined | (sorted_probs[:, -1] - sorted_probs[:, -2] < min_margin),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "ambiguous"])

    schema = "lang_pred string, score double, ambiguous boolean"
    return with_struct_fields(
        docs, map_slices(F.col("text"), predict, schema, _SLICE_BYTES)
    )


def generate_codewords(n_classes: int) -> np.ndarray:
    """Return a matrix of well-separated -1/1 codewords, with one row per class.

    Up to six classes use an exhaustive code with one bit per binary split. For more classes, the
    best of several random codes with ``10 log2(n_classes)`` balanced bits is selected.
    """
    if n_classes <= 6:
        splits = np.arange(1, max(2 ** (n_classes - 1), 2))
        return (2 * (splits >> np.arange(n_classes)[:, None] & 1) - 1).astype(
            np.float32
        )
    balanced_signs = np.where(np.arange(n_classes) % 2, 1, -1).astype(np.float32)
    columns = np.tile(balanced_signs[:, None], math.ceil(10 * math.log2(n_classes)))
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(columns, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_classes, 1)].max(),
    )


def ngram_features(texts: pa.Array) -> NGrams:
    """Return square-root relative frequencies of each text's lowercase character 1- to 3-grams.

    The square root keeps repeated words from dominating. Any run of non-letters is treated as a
    single separator.
    """
    padded_texts = [f" {text or ''} ".lower() for text in texts.to_pylist()]
    codepoints = np.frombuffer("".join(padded_texts).encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(codepoints.view("<U1"))
    symbols = codepoints.astype(np.uint16) * is_letter

    # Each key packs (text index, letter, previous character, next character). Sorting the keys
    # also sorts their shorter n-gram prefixes, so one sort is enough to count all three orders.
    fields = np.empty((len(codepoints) - 2, 4), "<u2")
    fields[:, 0], fields[:, 1], fields[:, 2] = symbols[2:], symbols[:-2], symbols[1:-1]
    fields[:, 3] = np.repeat(
        np.arange(len(padded_texts), dtype="<u2"), list(map(len, padded_texts))
    )[1:-1]
    keys = np.sort(fields.view("<u8").ravel()[is_letter[1:-1]])

    n_keys = len(keys)
    positions = None
    features_by_order = []
    for order in (3, 2, 1):
        starts = run_starts(keys)
        keys = keys[starts]
        positions = starts if positions is None else positions[starts]
        ngrams = keys & np.uint64(2 ** (16 * order) - 1) | np.uint64(order << 48)
        buckets = ngrams * np.uint64(0x9E3779B97F4A7C15) >> (64 - _BUCKET_BITS)
        text_ids = (keys >> 16 * order).astype(np.uint16)
        features_by_order.append(
            (text_ids, buckets.astype(np.int32), np.diff(positions, append=n_keys))
        )
        keys = keys >> 16

    text_ids, buckets, counts = map(np.concatenate, zip(*features_by_order))
    freqs = counts / np.bincount(text_ids, counts)[text_ids]
    sort_idx = np.argsort(text_ids, kind="stable")
    offsets = lengths_to_offsets(np.bincount(text_ids, minlength=len(padded_texts)))
    return NGrams(
        RaggedArray(buckets[sort_idx], offsets),
        np.sqrt(freqs, dtype=np.float32)[sort_idx],
    )


def _sample_features(
    labelled_df: DataFrame, lang_counts: dict[str, int], sample_size: int
) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Return (language, buckets, values) for a stratified sample, skipping texts with no letters."""

    def extract_features(texts: pa.Array) -> pa.Array:
        buckets, values = ngram_features(texts)
        columns = [buckets.to_lists(), RaggedArray(values, buckets.bounds).to_lists()]
        return pa.StructArray.from_arrays(columns, ["buckets", "values"])

    # Pre-filter each language to slightly more than its quota to keep the shuffle small.
    quota = sample_size // len(lang_counts)
    fractions = [
        (quota + 4 * math.sqrt(quota)) / count for count in lang_counts.values()
    ]
    fraction = F.map_from_arrays(F.lit(list(lang_counts)), F.lit(fractions))[
        F.col("lang")
    ]
    candidates_df = labelled_df.withColumn("draw", uniform("doc_id", "text")).filter(
        F.col("draw") < fraction
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled_df = candidates_df.withColumn("place", row_number).filter(
        F.col("place") <= quota
    )

    schema = "buckets array<int>, values array<float>"
    features_df = with_struct_fields(
        sampled_df, map_slices(F.col("text"), extract_features, schema, _SLICE_BYTES)
    )
    sample = features_df.filter(F.size("buckets") > 0).drop("text").toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("place", "ascending")])
    return [
        (language.as_py(), buckets.values.to_numpy(), values.values.to_numpy())
        for language, buckets, values in zip(
            sample["lang"], sample["buckets"], sample["values"]
        )
    ]
