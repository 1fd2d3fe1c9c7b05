"""Tests for the masked LM's probability normalisation, gradients and use of bidirectional context."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.llm.batches import RaggedArray, hash_words
from barwright.llm.masked_lm import fit_masked_lm, score_pseudo_likelihood
from barwright.llm.window_network import (
    CONTEXT_TOKENS,
    VOCABULARY,
    WindowNetwork,
    build_context_windows,
)
from tests.llm.corpus import (
    ODD_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_prose,
)

COUNTS = np.arange(300, 0, -1)


def generate_paired_text(seed, num_pairs=100):
    """Generate synthetic text in which each word ``a<n>`` is followed by ``b<n>``."""
    rng = random.Random(seed)
    return " ".join(f"a{n} b{n}" for n in rng.choices(range(20), k=num_pairs))


@pytest.fixture
def network():
    state = WindowNetwork.initial_state()
    state[0] = np.random.default_rng(1).normal(0, 0.2, state.shape[1])
    return WindowNetwork(COUNTS, state)


@pytest.fixture(scope="module")
def corpus():
    return [*[generate_paired_text(seed) for seed in range(3_000)], *ODD_TEXTS]


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_masked_lm(make_documents_df(spark, [(None, text) for text in corpus]))


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("abAé\x00 \t\n\x1c", max_size=60), min_size=1))
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = [(text or "").lower().encode().split() for text in texts]
    hashed = hash_words(pa.array(texts, pa.string()))
    all_words = sum(words, [])
    assert hashed.lengths.tolist() == [len(row) for row in words]
    assert (
        len(set(all_words))
        == len(set(hashed.values))
        == len(set(zip(all_words, hashed.values)))
    )


def test_context_window_excludes_target_token_and_other_texts():
    pad_id = CONTEXT_TOKENS
    assert build_context_windows(
        RaggedArray(np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4]))
    ).tolist() == [
        [pad_id, pad_id, 2, 3],
        [pad_id, 1, 3, pad_id],
        [1, 2, pad_id, pad_id],
        [pad_id] * 4,
    ]


def test_probabilities_at_masked_position_sum_to_one(network):
    texts = np.array([[5, 6, token, 7, 8] for token in range(len(COUNTS))])
    log_probs = network.log_probabilities(
        RaggedArray(texts.ravel(), np.arange(0, texts.size + 1, 5))
    )
    assert np.exp(log_probs[2::5]).sum() == pytest.approx(1, abs=1e-5)


def test_untrained_network_matches_unigram_model():
    untrained = WindowNetwork(COUNTS, WindowNetwork.initial_state())
    log_probs = untrained.log_probabilities(
        RaggedArray(np.arange(300), np.array([0, 300]))
    )
    assert log_probs == pytest.approx(np.log(COUNTS / COUNTS.sum()), abs=1e-5)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    texts = RaggedArray(rng.integers(0, 300, 50), np.array([0, 20, 50]))
    gradient = network.gradient(texts.values, build_context_windows(texts))
    for _ in range(5):
        step = np.zeros_like(network.state)
        step[0] = rng.normal(0, 1e-3, len(gradient))
        minus_network, plus_network = (
            WindowNetwork(COUNTS, network.state + sign * step) for sign in (-1, 1)
        )
        loss_delta = (
            minus_network.log_probabilities(texts)
            - plus_network.log_probabilities(texts)
        ).sum()
        assert loss_delta / 2 == pytest.approx(gradient @ step[0], abs=1e-4)


def test_counts_every_word_in_corpus(model, corpus):
    counts = Counter(
        word for text in corpus for word in (text or "").lower().encode().split()
    )
    assert model.counts[1:].tolist() == sorted(
        (n for n in counts.values() if n > 1), reverse=True
    )
    assert model.rare_words == sum(n == 1 for n in counts.values())


def test_held_out_text_has_lower_perplexity_than_shuffled_or_unseen_words(spark, model):
    text = generate_paired_text(-1)
    shuffled_text = " ".join(random.Random(0).sample(text.split(), 200))
    docs_df = make_documents_df(
        spark, enumerate([text, shuffled_text, "never seen before " * 20])
    )
    fluent, shuffled, unseen = score_pseudo_likelihood(docs_df, model).collect()
    # A unidirectional model must guess every second word, so its perplexity is at least √20.
    assert fluent.perplexity < 2 and min(shuffled.perplexity, unseen.perplexity) > 1_000


def test_document_log_likelihood_sums_over_all_tokens(spark, model):
    texts = [*ODD_TEXTS, generate_paired_text(-2, 150_000), "a1 b1", "a1 b1"]
    rows = score_pseudo_likelihood(
        make_documents_df(spark, enumerate(texts)), model
    ).collect()

    assert [row.n_tokens for row in rows] == [
        len((text or "").encode().split()) for text in texts
    ]
    assert all((row.log_likelihood, row.perplexity) == (0, None) for row in rows[:4])
    network = WindowNetwork(model.counts, model.state)
    for row in rows[4:]:
        tokens = model.tokens(pa.array([row.text]))
        rare_word_penalty = (tokens.values == 0).sum() * math.log(model.rare_words + 1)
        expected = network.log_probabilities(tokens).sum() - rare_word_penalty
        assert row.log_likelihood == pytest.approx(expected, rel=1e-3)
    assert_extra_columns_preserved(rows[0], "n_tokens", "perplexity")


def test_out_of_vocabulary_words_are_scored_by_frequency(spark):
    # Synthetic corpus in which the frequent words alone fill the network's vocabulary.
    frequent_words = " ".join(f"w{n}" for n in range(VOCABULARY))
    texts = [*[frequent_words] * 4, "thrice thrice twice", "thrice twice once"]
    model = fit_masked_lm(make_documents_df(spark, enumerate(texts)))
    docs_df = make_documents_df(spark, enumerate(["thrice", "twice", "once", "never"]))
    likelihoods = np.exp(
        [
            row.log_likelihood
            for row in score_pseudo_likelihood(docs_df, model).collect()
        ]
    )
    assert likelihoods / likelihoods[2] == pytest.approx([3, 2, 1, 0.5], rel=1e-4)


@pytest.mark.parametrize("vocabulary", [2, 50])
def test_untrained_model_matches_unigram_model_over_all_words(
    spark, configured, vocabulary
):
    texts = [*[generate_prose(seed % 20) for seed in range(30)], *ODD_TEXTS]
    words = [(text or "").lower().encode().split() for text in texts]
    counts = Counter(sum(words, []))
    expected = [
        sum(math.log(counts[word] / (counts.total() + 1)) for word in row)
        for row in words
    ]

    docs_df = make_documents_df(
        spark, [(index % 3 or None, text) for index, text in enumerate(texts)]
    )
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scored_df = score_pseudo_likelihood(
            docs_df, fit_masked_lm(docs_df, 0, vocabulary), drop=["text"]
        )
        assert [row.log_likelihood for row in scored_df.collect()] == pytest.approx(
            expected, rel=1e-5
        )
    assert scored_df.columns == [*docs_df.drop("text").columns, "log_likelihood"]


@pytest.mark.parametrize(
    "vocabulary", [VOCABULARY, CONTEXT_TOKENS], ids=["own token", "token 0"]
)
def test_distinguishes_rare_context_words(spark, vocabulary):
    # Synthetic corpus: each cue word is rarer than all the fillers and determines the next word.
    fillers = " ".join(f"w{n}" for n in range(CONTEXT_TOKENS))
    texts = [f"{fillers} {n}" for n in range(41)] + ["cue1 left", "cue2 right"] * 40
    model = fit_masked_lm(
        make_documents_df(spark, enumerate([*texts, "left", "right"])), 2, vocabulary
    )
    network = WindowNetwork(model.counts, model.state)
    tokens = model.tokens(
        pa.array(["cue1 left", "cue2 left", "cue2 right", "cue1 right"])
    )
    assert not any(0 < cue < CONTEXT_TOKENS for cue in tokens.values[::2])
    correct_cue_scores, wrong_cue_scores = (
        network.log_probabilities(tokens)[1::2].reshape(2, 2).T
    )
    assert all(correct_cue_scores > wrong_cue_scores + 1e-3)


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert score_pseudo_likelihood(docs_df, fit_masked_lm(docs_df)).collect() == []
