"""Byte-level BPE encoding and decoding that matches the output of the tokenizers library.

A word's bytes are stored in a doubly linked list. A priority queue holds the rank of every
mergeable adjacent pair. The lowest-ranked merge is applied, the new adjacent pairs are queued, and
entries made stale by an earlier merge are skipped. This is O(n log n) even for multi-megabyte
words. Each Python worker keeps a bounded cache of encoded words. No shuffle is required.
"""

import codecs
import json
import os
from array import array
from collections.abc import Callable
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barwright.llm.batches import (
    RaggedArray,
    lengths_to_offsets,
    to_ragged_bytes,
    map_slices,
)
from barwright.llm.columns import with_struct_fields
from barwright.llm.pretokens import character_classes, word_bounds

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Limits the cache to about 45 MB per Python worker.
MAX_CACHED_WORDS = 230_000
MAX_CACHED_WORD_BYTES = 48

# Tokenizer files store printable bytes as-is and map the rest to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_ESCAPED_BYTES = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100))


class Vocabulary(NamedTuple):
    """A tokenizer's lookup tables. Merge ranks start at 1, and lower ranks are applied first."""

    strings: list[bytes]
    byte_ids: list[int]
    ranks: list[dict[int, int]]
    merged_ids: list[int]
    special_ids: dict[bytes, int]
    classes: np.ndarray

    def merge(self, word: bytes) -> list[int]:
        """Apply BPE merges to one word and return its token ids."""
        ranks = self.ranks
        merged_ids = self.merged_ids
        size = len(word)
        symbols = list(map(self.byte_ids.__getitem__, word))
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        pair_ranks = [
            ranks[left].get(right) for left, right in zip(symbols, symbols[1:])
        ] + [None]
        heap = [rank * size + pos for pos, rank in enumerate(pair_ranks) if rank]
        heapify(heap)
        while heap:
            rank, pos = divmod(heappop(heap), size)
            if pair_ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            symbols[pos] = symbol = merged_ids[rank]
            symbols[removed_pos] = pair_ranks[removed_pos] = None
            left, right = prev_pos[pos], next_pos[removed_pos]
            next_pos[pos], prev_pos[right] = right, pos
            pair_ranks[pos] = rank = (
                ranks[symbol].get(symbols[right]) if right < size else None
            )
            if rank:
                heappush(heap, rank * size + pos)
            if left >= 0:
                pair_ranks[left] = rank = ranks[symbols[left]].get(symbol)
                if rank:
                    heappush(heap, rank * size + left)
        return [symbol for symbol in symbols if symbol is not None]


class Codec:
    """A BPE codec with a broadcast vocabulary and a bounded word cache per Python worker."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        # A worker deserialises a broadcast once and reuses it, so the cache persists across tasks.
        vocabulary = read_vocabulary(path)
        token_bytes = pa.array([*vocabulary.strings, b""], pa.large_binary())
        self._shared: Broadcast = spark.sparkContext.broadcast(
            (tuple(vocabulary), token_bytes, {})
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as 32-bit token ids."""
        fields, _, cache = self._shared.value
        vocabulary = Vocabulary(*fields)
        merge = self._merger(vocabulary)
        special_ids = vocabulary.special_ids

        def encode_and_cache(word: bytes) -> bytes:
            ids = array(
                "i", [special_ids[word]] if word in special_ids else merge(word)
            ).tobytes()
            if len(cache) >= MAX_CACHED_WORDS:
                # Frequent words tend to be cached early, so evict the newer half.
                for _ in range(MAX_CACHED_WORDS // 2):
                    cache.popitem()
            if len(word) <= MAX_CACHED_WORD_BYTES:
                cache[word] = ids
            return ids

        data = to_ragged_bytes(texts)
        word_offsets = word_bounds(data, vocabulary.classes, special_ids)
        words = RaggedArray(data.values, word_offsets).to_binary().dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(
            [cache.get(word) or encode_and_cache(word) for word in unique_words],
            pa.large_binary(),
        )
        ids, offsets = to_ragged_bytes(encoded.take(words.indices))
        return RaggedArray(
            ids.view(np.int32), offsets[np.searchsorted(word_offsets, data.bounds)] // 4
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of token ids to text."""
        _, token_bytes, _ = self._shared.value
        unknown_id = len(token_bytes) - 1
        data, offsets = to_ragged_bytes(
            token_bytes.take(np.minimum(ids.values.view(np.uint32), unknown_id))
        )
        rows = RaggedArray(data, offsets[ids.bounds]).to_binary().to_pylist()
        return pa.array([row.decode(errors="replace") for row in rows], pa.string())

    def _merger(self, vocabulary: Vocabulary) -> Callable[[bytes], list[int]]:
        return vocabulary.merge


class LibraryCodec(Codec):
    """A ``Codec`` that merges uncached words with the tokenizers library's compiled model."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        super().__init__(spark, path)
        self._model = spark.sparkContext.broadcast(
            Tokenizer.from_file(_resolve_tokenizer_path(path)).model
        )

    def _merger(self, vocabulary: Vocabulary) -> Callable[[bytes], list[int]]:
        tokenize = self._model.value.tokenize
        byte_to_codepoint = {
            byte: codepoint for codepoint, byte in _ESCAPED_BYTES.items()
        }
        alphabet = "".join(
            chr(byte_to_codepoint.get(byte, byte)) for byte in range(256)
        )

        def merge(word: bytes) -> list[int]:
            return [
                token.id
                for token in tokenize(codecs.charmap_decode(word, None, alphabet)[0])
            ]

        return merge


def encode(docs_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column; see ``read_vocabulary`` for ``tokenizer_path``.

    No tokens are added and no padding or truncation is applied. A special token that appears
    literally in the text maps to its own id. Null or empty text yields no ids. Every row is
    encoded, including duplicates.
    """
    codec = Codec(docs_df.sparkSession, tokenizer_path)

    def encode_batch(texts: pa.Array) -> pa.Array:
        return codec.encode(texts).to_lists()

    return docs_df.withColumn(
        "ids", map_slices(F.col("text"), encode_batch, "array<int>")
    )


def decode(rows: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add a ``decoded`` column by concatenating the tokens for each row's ``ids``.

    Null and unknown ids are skipped, and a null list decodes to an empty string. Invalid UTF-8,
    such as a character split at a sequence boundary, is replaced with U+FFFD.
    """
    codec = Codec(rows.sparkSession, tokenizer_path)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return codec.decode(
            RaggedArray(
                id_lists.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
            )
        )

    ids = F.col("ids").try_cast("array<int>")
    return rows.withColumn("decoded", map_slices(ids, decode_batch, "string"))


def encode_decode(docs_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Compute ``decode(encode(docs_df))`` in a single JVM-to-Python round trip."""
    codec = Codec(docs_df.sparkSession, tokenizer_path)

    def encode_decode_batch(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [ids.to_lists(), codec.decode(ids)], ["ids", "decoded"]
        )

    schema = "ids array<int>, decoded string"
    return with_struct_fields(
        docs_df, map_slices(F.col("text"), encode_decode_batch, schema)
    )


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a byte-level BPE file in the tokenizers format; executors do not need access to it.

    Defaults to ``DEFAULT_TOKENIZER`` in the directory set by the ``TOKENIZER_DIR`` env variable.
    """
    with open(_resolve_tokenizer_path(path), encoding="utf-8") as file:
        description = json.load(file)
    if not _is_plain_byte_level(description):
        raise ValueError(
            f"{_resolve_tokenizer_path(path)} is not a plain byte-level BPE tokenizer"
        )

    ids = description["model"]["vocab"]
    merges = description["model"]["merges"]
    byte_decoder = {byte: byte for byte in _PRINTABLE_BYTES} | _ESCAPED_BYTES
    special_ids = {
        token["content"].encode(): token["id"] for token in description["added_tokens"]
    }
    id_to_bytes = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in ids.items()
    }
    id_to_bytes |= {token_id: token for token, token_id in special_ids.items()}
    token_bytes = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
    ]

    ranks, merged_ids = [{} for _ in token_bytes], [0]
    for rank, pair in enumerate(merges, 1):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        ranks[ids[left]][ids[right]] = rank
        merged_ids.append(ids[left + right])
    byte_ids = [
        ids[chr(codepoint)] for codepoint in sorted(byte_decoder, key=byte_decoder.get)
    ]
    return Vocabulary(
        token_bytes, byte_ids, ranks, merged_ids, special_ids, character_classes()
    )


def _resolve_tokenizer_path(path: str | None) -> str:
    return str(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))


def _is_plain_byte_level(description: dict) -> bool:
    model = description["model"]
    pre_tokenizer = description.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (description.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token.get(option)
            for token in description["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
