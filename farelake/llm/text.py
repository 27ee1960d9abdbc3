"""Vectorized NumPy operations on the words, word windows and characters of a batch of texts.

Words are delimited by ASCII whitespace: the space and the characters U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from farelake.llm.frames import sizes_to_offsets

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and the offsets of the text boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Words:
    """The words of a batch of texts, indexed consecutively, each with a 64-bit hash.

    Text `t` has `counts[t]` words starting at `offsets[t]`; word `w` belongs to text `text_of[w]`.
    """

    def __init__(self, texts: pa.Array) -> None:
        padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        data, text_offsets = utf8_bytes(padded)
        in_word = (data != 32) & (data - np.uint8(9) > 4)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self._data = np.concatenate([data, np.zeros(8, np.uint8)])
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        self.offsets = np.searchsorted(self._starts, text_offsets)
        self.counts = np.diff(self.offsets)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = self._hash_words()

    def excerpt(self, start: int, count: int = 1) -> bytes:
        """Return the original bytes spanning `count` words from word index `start`."""
        return self._data[self._starts[start] : self._ends[start + count - 1]].tobytes()

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each `width`-word window that fits within a single text."""
        end_text_ids = self.text_of[width - 1 :]
        return np.flatnonzero(self.text_of[: len(end_text_ids)] == end_text_ids)

    def _hash_words(self) -> np.ndarray:
        """Hash all words eight bytes at a time; rare, very long words are hashed individually."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        lengths = self._ends - self._starts
        hashes = uint64_view[self._starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(hashes + lengths.astype(np.uint64) * _GOLDEN_GAMMA)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[self._starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(self.excerpt(word_idx))
        return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a signed 64-bit fingerprint for each full sliding window of `width` hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    acc = hashes[:n_windows].copy()
    for shift in range(1, width):
        acc *= _GOLDEN_GAMMA
        acc += hashes[shift : shift + n_windows]
    return mix64(acc).view(np.int64)


def map_characters(
    texts: Sequence[str], func: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Map each character through `func` and return the flattened values and the text offsets."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    lookup = np.bincount(code_points)
    unique_code_points = np.flatnonzero(lookup)
    lookup[unique_code_points] = [
        func(chr(code_point)) for code_point in unique_code_points
    ]
    return lookup[code_points], sizes_to_offsets([len(text) for text in texts])
