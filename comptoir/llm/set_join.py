"""Candidate filters for an exact set-similarity self-join (PPJoin: Xiao et al., WWW 2008).

With the tokens of every set sorted by ascending frequency, two similar sets

- share a token in their short prefixes (prefix filter),
- have similar sizes (length filter),
- both have enough tokens remaining from their first shared token onward (positional filter),
- have a small Hamming distance between their XOR bitmaps (bitmap filter: Sandes et al., 2020).

The filters produce no false negatives. A *posting* is one prefix token of one set, plus the
metadata the filters need, so full sets are only fetched for pairs that pass.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from comptoir.llm.arrays import (
    Ragged,
    gather_ranges,
    mix64,
    range_pairs,
    run_start_mask,
)

COUNTER_BITS = 22
BITMAP_WORDS = 4
# Tokens that may have more postings than this are sharded across several posting lists.
POSTINGS_PER_LIST = 4096

# Bit layout of a sort key, high to low: set index, frequency level, 44 bits of the word hash.
# The last two make up the token.
_HASH_BITS, _TOKEN_BITS = 44, 50
_LEVELS_PER_DOUBLING = 1.5
_SET_BATCH_SIZE = 2 ** (64 - _TOKEN_BITS)
_MAX_SET_SIZE = 2**24 - 1

POSTING_DTYPE = np.dtype(
    [
        ("token", "u8"),
        ("doc_id", "i8"),
        ("line", "i4"),
        ("size", "i4"),
        ("rest", "i4"),
        ("bitmap", "u8", BITMAP_WORDS),
    ]
)


def counter_indices(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to counter indices. Collisions only overestimate a word's frequency."""
    return (hashes >> 64 - COUNTER_BITS).view(np.int64)


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Bucket counts on a log scale, rounding up. Level 0 is a word that occurs once."""
    levels = np.ceil(np.log2(np.maximum(counts, 1)) * _LEVELS_PER_DOUBLING)
    return np.minimum(levels, 2 ** (_TOKEN_BITS - _HASH_BITS) - 1).astype(np.uint8)


def frequency_ordered_sets(hashes: Ragged, levels: np.ndarray) -> Ragged:
    """Return the distinct tokens of each row of word hashes, rarest first."""
    keys = levels.take(counter_indices(hashes.values)).astype(np.uint64) << _HASH_BITS
    keys |= hashes.values >> 64 - _HASH_BITS
    keys |= hashes.owners.view(np.uint64) << _TOKEN_BITS
    for chunk in np.split(keys, hashes.offsets[_SET_BATCH_SIZE::_SET_BATCH_SIZE]):
        chunk.sort()
    return Ragged(keys & 2**_TOKEN_BITS - 1, hashes.offsets).where(run_start_mask(keys))


def build_bitmaps(sets: Ragged) -> Ragged:
    """Build an XOR bitmap for each set, in which every token toggles the bit it hashes to."""
    words = np.zeros(len(sets) * BITMAP_WORDS, np.uint64)
    word_indices = (
        sets.owners * BITMAP_WORDS + (sets.values >> 6).view(np.int64) % BITMAP_WORDS
    )
    np.bitwise_xor.at(words, word_indices, np.uint64(1) << (sets.values & 63))
    return Ragged(words, np.arange(len(sets) + 1) * BITMAP_WORDS)


def posting_list_counts(tokens: np.ndarray) -> np.ndarray:
    """Return the number of posting lists each token is sharded across."""
    max_postings = 2 ** (
        np.arange(2 ** (_TOKEN_BITS - _HASH_BITS)) / _LEVELS_PER_DOUBLING
    )
    list_counts = np.ceil(max_postings / POSTINGS_PER_LIST).astype(np.uint64)
    return list_counts.take((tokens >> _HASH_BITS).view(np.int64))


def posting_list_keys(postings: np.ndarray) -> np.ndarray:
    """Return the hash key of each posting's list, salted for frequent tokens."""
    keys = mix64(postings["token"])
    list_counts = posting_list_counts(postings["token"])
    sharded = np.flatnonzero(list_counts > 1)
    set_hashes = mix64(postings["doc_id"][sharded].view(np.uint64))
    set_hashes += postings["line"][sharded].astype(np.uint64)
    keys[sharded] = mix64(
        keys[sharded] + mix64(keys[sharded] + set_hashes) % list_counts[sharded]
    )
    return keys


@dataclass(frozen=True)
class JaccardFilters:
    """Filters for a Jaccard threshold, using integer arithmetic so rounding never drops a pair."""

    threshold: Fraction

    def _reaches(self, overlap, size_sum):
        """Check whether an overlap meets the threshold. Accepts numpy arrays or Spark columns."""
        p, q = self.threshold.as_integer_ratio()
        return overlap * (p + q) >= size_sum * p

    def _smallest_partners(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def prefixes(self, sets: Ragged) -> Ragged:
        """Return each set's prefix, excluding tokens unique to that set. Sets must be non-empty."""
        ends = sets.offsets[1:] - self._smallest_partners(sets.lengths) + 1
        prefixes = gather_ranges(sets.values, sets.offsets[:-1], ends)
        return prefixes.where(prefixes.values >= 2**_HASH_BITS)

    def rests(self, prefixes: Ragged, sizes: np.ndarray) -> np.ndarray:
        """Return the length of the set's suffix starting at each prefix token."""
        set_ends = (
            prefixes.offsets[1:] - 1 + self._smallest_partners(sizes.astype(np.int64))
        )
        return np.repeat(set_ends, prefixes.lengths) - np.arange(len(prefixes.values))

    def likeliest_partners(
        self, postings: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Filter all pairs within each posting list and select the best candidate per posting.

        Returns three arrays: whether the posting is in any candidate pair, the posting index of
        the earlier set with the highest similarity upper bound, and a positive score that
        increases with that bound (zero if there is no earlier candidate).
        """
        keys = (posting_list_keys(postings) >> 25 << 24).view(np.int64)
        keys += np.minimum(postings["size"], _MAX_SET_SIZE)
        order = np.argsort(keys)
        keys = keys[order]
        sizes, suffix_sizes = (
            postings[name][order].astype(np.int64) for name in ("size", "rest")
        )
        bitmaps = postings["bitmap"][order]

        # Each set probes the smaller sets sorted before it, which can index an even shorter prefix.
        p, q = self.threshold.as_integer_ratio()
        is_indexed = self._reaches(suffix_sizes, 2 * sizes)
        indexed = np.flatnonzero(is_indexed)
        index_keys = keys[indexed]
        list_keys = keys & ~_MAX_SET_SIZE
        min_sizes = np.minimum(self._smallest_partners(sizes), _MAX_SET_SIZE)
        max_sizes = np.clip(suffix_sizes * (p + q) // p - sizes, 0, _MAX_SET_SIZE)
        starts = np.searchsorted(index_keys, list_keys + min_sizes)
        ends = np.searchsorted(index_keys, list_keys + max_sizes, "right")
        ends = np.minimum(ends, np.cumsum(is_indexed) - is_indexed)

        is_paired = np.zeros(len(postings), bool)
        best = np.zeros(len(postings), np.int64)
        for left, right in range_pairs(starts, ends):
            right = indexed[right]
            size_sums = sizes[left] + sizes[right]
            passed = np.flatnonzero(self._reaches(suffix_sizes[right], size_sums))
            left, right, size_sums = left[passed], right[passed], size_sums[passed]
            bit_diffs = np.bitwise_count(
                bitmaps.take(left, axis=0) ^ bitmaps.take(right, axis=0)
            )
            max_overlaps = (size_sums - sum(bit_diffs.T.astype(np.int64))) // 2
            passed = np.flatnonzero(self._reaches(max_overlaps, size_sums))

            left, right = order[left[passed]], order[right[passed]]
            (left_doc, left_line), (right_doc, right_line) = (
                (postings["doc_id"][side], postings["line"][side])
                for side in (left, right)
            )
            swap = np.where(
                left_doc == right_doc, left_line < right_line, left_doc < right_doc
            )
            scores = (max_overlaps[passed] << 30) // size_sums[passed] + 1
            np.maximum.at(
                best,
                np.where(swap, right, left),
                scores << 32 | np.where(swap, left, right),
            )
            is_paired[left] = is_paired[right] = True
        return is_paired, best & 2**32 - 1, best >> 32

    def passes(self, left: Column, right: Column) -> Column:
        """Apply the length, positional and bitmap filters to two posting structs of one token."""
        size_sum = left["size"].cast("long") + right["size"]
        bit_diffs = sum(
            F.bit_count(left[f"bits{word}"].bitwiseXOR(right[f"bits{word}"]))
            for word in range(BITMAP_WORDS)
        )
        suffix = F.least(left["rest"], right["rest"]).cast("long")
        return self._reaches(suffix, size_sum) & self._reaches(
            size_sum - bit_diffs, 2 * size_sum
        )

    def similar(self, left: Column, right: Column) -> Column:
        """Check whether the exact Jaccard similarity of two token sets meets the threshold."""
        overlap = F.size(F.array_intersect(left, right)).cast("long")
        return self._reaches(overlap, F.size(left).cast("long") + F.size(right))
