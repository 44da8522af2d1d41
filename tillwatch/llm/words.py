"""Utilities for tokenizing Arrow text batches into NumPy arrays of byte offsets and word hashes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"

_SLICE_BYTES = 1 << 20
_ROW_BYTES = 1 << 10
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_slices(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield UTF-8 encoded texts in slices of about 1 MB without splitting any text. Nulls become empty bytes."""
    texts = texts.cast(pa.large_binary())
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    )
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // _SLICE_BYTES)) + 1
    for start, end in pairwise([0, *boundaries, len(texts)]):
        yield [text or b"" for text in texts[start:end].to_pylist()]


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    values = values * _ODD_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values * _ODD_MULTIPLIER


class TokenizedTexts:
    """A batch of texts split on the `separators` bytes, with words indexed consecutively across the batch.

    `content` concatenates the texts, each preceded by a line feed, which must be a separator. `starts` and `ends`
    are byte offsets into it. Text `t` has the word indices `first[t]:first[t + 1]`, and `owner` maps each word
    index to its text index.
    """

    def __init__(self, texts: list[bytes], separators: bytes = WHITE_SPACE):
        self.content = b"\n".join([b"", *texts, b"\n" * 8])
        is_word_byte = np.frombuffer(
            self.content.translate(
                bytes(byte not in separators for byte in range(256))
            ),
            bool,
        )
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Hash each word by its length and its first and last eight bytes. Equal words have equal hashes."""
        uint64_view = np.ndarray(
            len(self.content) - 7, "<u8", self.content, strides=(1,)
        )
        lengths = self.ends - self.starts
        mask = _LOW_BYTES[np.minimum(lengths, 8)]
        prefix = uint64_view[self.starts] & mask
        suffix = uint64_view[np.maximum(self.starts, self.ends - 8)] & mask
        return hash_uint64(hash_uint64(prefix) + suffix + lengths.astype(np.uint64))

    def strings(self, start: int, end: int) -> list[str]:
        """Decode the words from index `start` (inclusive) to `end` (exclusive)."""
        bounds = zip(self.starts[start:end].tolist(), self.ends[start:end].tolist())
        return [
            self.content[left:right].decode(errors="backslashreplace")
            for left, right in bounds
        ]
