"""Vectorised pre-tokenisation: split a batch of texts into the words that bound byte-level BPE merges.

The splits match the standard GPT-2 pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Whether a word starts at a byte depends only on the neighbouring bytes, so array comparisons find
the boundaries without allocating a Python string for every word.
"""

import re
import sys
from collections.abc import Collection

import numpy as np
from tokenizers import Regex, pre_tokenizers

from barwright.llm.batches import RaggedArray

OTHER, LETTER, NUMBER, SPACE = range(4)

# Suffixes that form a word together with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Unicode has no letters, numbers or whitespace in the planes after the first four.
_CLASSIFIED_CODE_POINTS = 0x40000


def character_classes() -> np.ndarray:
    """Return the class of every code point, using the tokenizers library's Unicode version."""
    code_points = np.arange(_CLASSIFIED_CODE_POINTS, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    characters = code_points.tobytes().decode("utf-32-le")
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, pattern in (
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
        (SPACE, r"\S+"),
    ):
        runs = pre_tokenizers.Split(Regex(pattern), "removed").pre_tokenize_str(
            characters
        )
        for _, (start, end) in runs:
            classes[start:end] = char_class
    return classes


def word_bounds(
    texts: RaggedArray, classes: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the start byte offset of each word in the UTF-8 ``texts``, plus the final end offset.

    Every occurrence of one of the ``special_tokens`` is a single word, and the text on each side of
    it is split independently.
    """
    size = len(texts.values)
    data = np.concatenate([texts.values, np.zeros(4, np.uint8)])
    spans = _special_spans(texts, special_tokens)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[texts.bounds] = is_boundary[np.array(spans, int)] = True

    byte_classes = _byte_classes(data, classes)
    is_start = is_boundary.copy()
    is_start[1:] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before a word; a plain space becomes the word's prefix.
    is_whitespace = byte_classes == SPACE
    last_space = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:]
    )
    is_start[last_space + 1] = data[last_space] != ord(" ")
    while (is_continuation := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation
    is_start[last_space] = True

    apostrophes = np.flatnonzero(is_start & (data == ord("'")))
    for suffix in CONTRACTIONS:
        offsets = apostrophes[:, None] + np.arange(1, len(suffix) + 1)
        matches = apostrophes[
            ((data[offsets] == list(suffix)) & ~is_boundary[offsets]).all(axis=1)
        ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

    for start, end in spans:
        is_start[start + 1 : end] = False
    return np.flatnonzero(is_start[: size + 1])


def _byte_classes(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to the class of the character it belongs to."""
    byte_classes = np.frombuffer(
        bytearray(data).translate(classes[:256].tobytes()), np.uint8
    )
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    for width in (2, 3, 4):
        offsets = lead_offsets[widths == width] + np.arange(width)[:, None]
        code_points = (data[offsets[0]] & (0x7F >> width)).astype(np.int32)
        for continuation_bytes in data[offsets[1:]]:
            code_points = code_points << 6 | continuation_bytes & 0x3F
        byte_classes[offsets] = classes[code_points]
    return byte_classes


def _special_spans(
    texts: RaggedArray, special_tokens: Collection[bytes]
) -> list[tuple[int, int]]:
    data = texts.values.tobytes()
    bounds = texts.bounds.tolist()
    present_tokens = sorted(
        (token for token in special_tokens if token in data), key=len, reverse=True
    )
    if not present_tokens:
        return []
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    return [
        match.span()
        for start, end in zip(bounds, bounds[1:])
        for match in pattern.finditer(data, start, end)
    ]
