"""Split a batch of texts into words, lines and word n-grams without a Python object per word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

from comptoir.llm.arrays import (
    Ragged,
    gather_ranges,
    mix64,
    lengths_to_offsets,
    find_true_runs,
)

# A word is a run of characters other than the six ASCII whitespace characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD_BYTES = 32


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive character range ``low`` to ``high``."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the non-whitespace bytes, as defined by ``WORD``."""
    return (data != ord(" ")) & ~between(data, "\t", "\r")


def exact_ids(rows: Ragged) -> np.ndarray:
    """Dictionary-encode rows as positive ids, so that only equal rows share an id."""
    return rows.to_bytes().dictionary_encode().indices.to_numpy().astype(np.int64) + 1


class Words:
    """A tokenized batch of texts.

    Word ``i`` is ``texts.values[starts[i]:ends[i]]``; ``offsets`` indexes each text's first word.
    A newline is appended to every text so that no word or line spans two texts.
    """

    def __init__(
        self,
        column: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_space,
    ):
        raw_texts = Ragged.from_bytes(column)
        data = np.insert(raw_texts.values, raw_texts.offsets[1:], ord("\n"))
        self.texts = Ragged(data, raw_texts.offsets + np.arange(len(raw_texts) + 1))
        self.starts, self.ends = find_true_runs(is_word_byte(data))
        self.offsets = np.searchsorted(self.starts, self.texts.offsets)

    def lines(self) -> Ragged:
        """Return the bytes of each line, including its trailing newline."""
        data = self.texts.values
        return Ragged(data, np.append(0, np.flatnonzero(data == ord("\n")) + 1))

    def ids(self) -> Ragged:
        """Return each text's words as collision-free positive ids, valid only within this batch."""
        boundaries = np.append(0, np.column_stack([self.starts, self.ends]))
        words = Ragged(self.texts.values, boundaries).take(
            np.arange(1, len(boundaries), 2)
        )
        return Ragged(exact_ids(words), self.offsets)

    def hashes(self) -> Ragged:
        """Return each text's words as 64-bit hashes that are stable across tasks."""
        data = np.append(self.texts.values, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(data) - 8, "<u8", data, strides=(1,))
        sizes = self.ends - self.starts

        def read_chunk(word_indices: np.ndarray | slice, offset: int) -> np.ndarray:
            mask = _LOW_BYTE_MASKS[np.minimum(sizes[word_indices] - offset, 8)]
            return uint64_view[self.starts[word_indices] + offset] & mask

        hashes = mix64(
            read_chunk(slice(None), 0) + sizes.view(np.uint64) * _HASH_MULTIPLIER
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            hashes[pending] = mix64(hashes[pending] + read_chunk(pending, offset))
            pending = pending[sizes[pending] > offset + 8]
        for index in pending.tolist():
            hashes[index] = xxhash.xxh3_64_intdigest(
                data[self.starts[index] : self.ends[index]]
            )
        return Ragged(hashes, self.offsets)


def _ngram_keys(words: Ragged, size: int, combine: Callable[..., np.ndarray]) -> Ragged:
    """Compute a key for every n-gram of ``size`` words in each row, using prefix doubling."""
    keys, prefix_length = words.values, 1
    while step := min(prefix_length, size - prefix_length):
        keys = combine(keys[:-step], keys[step:])
        prefix_length += step
    starts = words.offsets[:-1]
    return gather_ranges(keys, starts, starts + np.maximum(words.lengths - size + 1, 0))


def ngram_hashes(hashes: Ragged, size: int) -> Ragged:
    """Compute 64-bit hashes of each row's n-grams, in order, from :meth:`Words.hashes`."""
    return _ngram_keys(
        hashes, size, lambda left, right: mix64(left * _HASH_MULTIPLIER + right)
    )


def ngram_ids(ids: Ragged, size: int) -> Ragged:
    """Compute collision-free ids for each row's n-grams, in order, from :meth:`Words.ids`."""

    def rank_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.unique(left << 32 | right, return_inverse=True)[1]

    return _ngram_keys(ids, size, rank_pairs)


def pad_rows(words: Ragged, lengths: np.ndarray) -> Ragged:
    """Right-pad rows with zeros to the given lengths."""
    positions = np.repeat(words.offsets[1:], lengths - words.lengths)
    return Ragged(np.insert(words.values, positions, 0), lengths_to_offsets(lengths))
