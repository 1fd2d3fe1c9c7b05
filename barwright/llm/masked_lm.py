"""Pseudo-likelihood scoring of documents with a masked language model trained on the corpus.

Every word in the corpus is counted, and is used for training once per epoch. Each epoch splits the
documents into shards. For each shard, every task trains a network replica on its partition, and
the replicas are averaged through a shuffle. Shards double in size, so the replicas' hidden units
are aligned before they can diverge. Tasks are stateless, so failed tasks can simply be retried.

The network predicts frequent words individually and maps all rare words to one token. That token's
probability is split among the rare words using the full word count table, which stays distributed.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.batches import (
    RaggedArray,
    hash_words,
    map_slices,
    run_starts,
    iter_slices,
)
from barwright.llm.columns import uniform, unique_column_name, with_struct_fields
from barwright.llm.window_network import VOCABULARY, WindowNetwork, HashedTokens
from barwright.sources.scratch import materialise

SHARDS_PER_EPOCH = 4

# Token 0 reserves one extra count for words not in the corpus; each gets this fraction of it.
UNSEEN_PSEUDOCOUNT = 0.5

# Replicas are averaged per weight block, first within groups of this many tasks, then globally.
_BLOCKS, _TASKS_PER_AVERAGE = 128, 512
_REPLICA_SCHEMA = "block int, tokens long, values binary"


class MaskedLanguageModel(NamedTuple):
    """Vocabulary and weights. Token ``i + 1`` has hash ``words[i]``; token 0 covers all rare words.

    ``word_counts`` is a scratch table with the corpus count (``times``) of every ``word``, so a
    model fitted inside a ``scratch_scope`` is only valid until that scope exits.
    """

    words: np.ndarray
    counts: np.ndarray
    rare_words: int
    state: np.ndarray
    word_counts: DataFrame | None = None

    def tokens(self, texts: pa.Array) -> HashedTokens:
        return self.numbered(hash_words(texts))

    def numbered(self, words: RaggedArray) -> HashedTokens:
        hashes, offsets = words
        vocab_idx = pc.index_in(hashes.view(np.int64), pa.array(self.words))
        return HashedTokens(
            vocab_idx.fill_null(-1).to_numpy().astype(np.int64) + 1, offsets, hashes
        )


def fit_masked_lm(
    docs: DataFrame, epochs: int = 1, vocab_size: int = VOCABULARY
) -> MaskedLanguageModel:
    """Train a masked language model on ``text``, lowercased and split on ASCII whitespace.

    The most frequent words that occur at least twice get their own tokens, with ties broken by
    hash. ``vocab_size`` only limits the number of tokens; exact counts are kept for all words.
    Null and empty texts are ignored, and duplicate rows are counted each time. The weights depend
    slightly on the input partitioning.
    """
    if not 1 < vocab_size <= VOCABULARY:
        raise ValueError(f"the vocabulary must have between 2 and {VOCABULARY} tokens")
    texts_df = docs.select("text")
    model, word_counts_df = _count_words(texts_df, vocab_size)
    shard_bounds = [
        (2**shard - 1) / (2**SHARDS_PER_EPOCH - 1)
        for shard in range(SHARDS_PER_EPOCH + 1)
    ]
    for epoch, (low, high) in itertools.product(
        range(epochs), itertools.pairwise(shard_bounds)
    ):
        shard_key = uniform("text", F.lit(epoch))
        model = _train(model, texts_df.filter((shard_key >= low) & (shard_key < high)))
    return model._replace(word_counts=word_counts_df)


def score_pseudo_likelihood(
    docs: DataFrame, model: MaskedLanguageModel, drop: Sequence[str] = ()
) -> DataFrame:
    """Add ``n_tokens``, ``log_likelihood`` and ``perplexity``, computed over the full ``text``.

    The log-likelihood is the sum of each word's natural log probability given its left and right
    context. Rare words split the probability of token 0 in proportion to their corpus counts.
    Unseen words use ``UNSEEN_PSEUDOCOUNT``, so they score below any rare word in the same position.
    Null texts and texts with no words get 0 tokens, a log-likelihood of 0 and a null perplexity.
    All rows are scored, including duplicates, and row order is preserved.

    Rows are materialized to a scratch table and shuffled, excluding the columns listed in ``drop``.
    """
    row_id_col, rare_col, adjustment_col = (
        unique_column_name(docs, name) for name in ("row", "rare", "share")
    )
    # DataFrames cannot be serialized and sent to executors.
    serializable_model = model._replace(word_counts=None)

    def score_batch(texts: pa.Array) -> pa.Array:
        words = hash_words(texts)
        tokens = serializable_model.numbered(words)
        log_probs = WindowNetwork(
            serializable_model.counts, serializable_model.state
        ).log_probabilities(tokens)
        log_likelihoods = np.bincount(tokens.owners, log_probs, len(texts)).astype(
            np.float64
        )
        fields = [
            tokens.lengths,
            log_likelihoods,
            _term_frequencies(words, tokens.values == 0),
        ]
        return pa.StructArray.from_arrays(
            fields, ["n_tokens", "log_likelihood", rare_col]
        )

    schema = f"n_tokens long, log_likelihood double, {rare_col} array<struct<word long, uses long>>"
    scored_df = with_struct_fields(
        docs, map_slices(F.col("text"), score_batch, schema)
    ).drop(*drop)
    # Materialize so that row IDs stay stable if a downstream task is retried.
    scored_df = materialise(
        scored_df.withColumn(row_id_col, F.monotonically_increasing_id()),
        "network-scores",
    )

    rare_counts_df = scored_df.select(row_id_col, F.inline(rare_col)).join(
        model.word_counts, "word", "left"
    )
    conditional_prob = F.coalesce("times", F.lit(UNSEEN_PSEUDOCOUNT)) / int(
        model.counts[0]
    )
    adjustments_df = rare_counts_df.groupBy(row_id_col).agg(
        F.sum(F.col("uses") * F.log(conditional_prob)).alias(adjustment_col)
    )
    return (
        scored_df.join(adjustments_df, row_id_col, "left")
        .withColumn(
            "log_likelihood",
            F.col("log_likelihood") + F.coalesce(adjustment_col, F.lit(0.0)),
        )
        .withColumn("perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens")))
        .orderBy(row_id_col)
        .drop(row_id_col, rare_col, adjustment_col)
    )


def _term_frequencies(words: RaggedArray, mask: np.ndarray) -> pa.Array:
    """Return the distinct words selected by ``mask`` and their counts, as one list per text."""
    text_ids = words.owners[mask]
    hashes = words.values[mask].view(np.int64)
    hashes = hashes[np.lexsort((hashes, text_ids))]
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_ids[1:] != text_ids[:-1])
    counts = np.diff(np.flatnonzero(is_first), append=len(hashes))
    pairs = pa.StructArray.from_arrays([hashes[is_first], counts], ["word", "uses"])
    offsets = np.searchsorted(text_ids[is_first], np.arange(len(words.bounds)))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), pairs)


def _count_words(
    texts_df: DataFrame, vocab_size: int
) -> tuple[MaskedLanguageModel, DataFrame]:
    """Build the vocabulary and return an untrained model and the exact counts of all words."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"]
            for rows in iter_slices(texts, 16 * 2**20):
                chunks = [
                    hash_words(texts[rows][chunk]).values
                    for chunk in iter_slices(texts[rows])
                ]
                words = np.sort(np.concatenate(chunks).view(np.int64))
                starts = run_starts(words)
                word_counts = np.diff(starts, append=len(words))
                yield pa.record_batch({"word": words[starts], "times": word_counts})

    partial_counts_df = texts_df.mapInArrow(count_partition, "word long, times long")
    totals_df = partial_counts_df.groupBy("word").agg(F.sum("times").alias("times"))
    word_counts_df = materialise(totals_df, "word-counts")
    # Use a log2 histogram of the counts to find a cutoff that prunes most words outside the top k.
    count_bin = F.floor(F.log2("times"))
    histogram = sorted(
        word_counts_df.groupBy(count_bin).agg(F.count("*"), F.sum("times")).collect()
    )[::-1]
    cumulative_words = itertools.accumulate(n_words for _, n_words, _ in histogram)
    min_bin = next(
        (
            row[0]
            for row, n_words in zip(histogram, cumulative_words)
            if n_words >= vocab_size
        ),
        0,
    )
    frequent_df = word_counts_df.filter(count_bin >= max(min_bin, 1))
    top_words = (
        frequent_df.orderBy(F.desc("times"), "word").limit(vocab_size - 1).toArrow()
    )

    words = top_words["word"].to_numpy()
    counts = top_words["times"].to_numpy()
    n_rare_words = sum(row[1] for row in histogram) - len(words)
    n_rare_occurrences = sum(row[2] for row in histogram) - counts.sum()
    counts = np.concatenate([[n_rare_occurrences + 1], counts])
    return (
        MaskedLanguageModel(words, counts, n_rare_words, WindowNetwork.initial_state()),
        word_counts_df,
    )


def _train(model: MaskedLanguageModel, texts_df: DataFrame) -> MaskedLanguageModel:
    """Train one replica per partition and average the replicas, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(model.counts, model.state)
        n_tokens = 0
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                tokens = model.tokens(batch["text"][rows])
                network.train(tokens)
                n_tokens += len(tokens.values)
        if n_tokens:
            blocks = np.array_split(network.state.ravel(), _BLOCKS)
            yield pa.record_batch(
                {
                    "block": np.arange(_BLOCKS, dtype=np.int32),
                    "tokens": np.full(_BLOCKS, n_tokens),
                    "values": [block.tobytes() for block in blocks],
                }
            )

    def average_replicas(replicas: pa.Table) -> pa.Table:
        token_counts = replicas["tokens"].to_numpy()
        values = [
            np.frombuffer(block, np.float32) for block in replicas["values"].to_pylist()
        ]
        mean = np.average(values, axis=0, weights=token_counts).astype(np.float32)
        return pa.table(
            {
                "block": replicas["block"][:1],
                "tokens": [token_counts.sum()],
                "values": [mean.tobytes()],
            }
        )

    replicas_df = texts_df.mapInArrow(train_partition, _REPLICA_SCHEMA)
    task_groups_df = replicas_df.withColumn(
        "tasks", F.floor(F.spark_partition_id() / _TASKS_PER_AVERAGE)
    )
    partial_avg_df = task_groups_df.groupBy("block", "tasks").applyInArrow(
        average_replicas, _REPLICA_SCHEMA
    )
    blocks = sorted(
        partial_avg_df.groupBy("block")
        .applyInArrow(average_replicas, _REPLICA_SCHEMA)
        .collect()
    )
    if not blocks:
        return model
    state = np.frombuffer(b"".join(block["values"] for block in blocks), np.float32)
    return model._replace(state=state.reshape(model.state.shape))
