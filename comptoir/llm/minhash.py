"""MinHash signatures and Bayesian candidate pruning (Satuluri and Parthasarathy, VLDB 2012)."""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np

from comptoir.llm.arrays import Ragged, mix64

VALUES_PER_STEP = 25
# Maximum probability that a pair exactly at the threshold matches on no band.
MAX_FALSE_NEGATIVE_RATE = 1e-6


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH with signatures of ``size`` values, each truncated to 16 bits.

    Two sets are candidates if they match on a whole band, and bands are as long as ``threshold``
    allows. The defaults give 40 bands of 5: the false negative rate is about one in eight million
    at similarity 0.8, and far lower for more similar pairs. A candidate is pruned when its
    posterior probability of reaching ``threshold`` falls below ``tolerance``.
    """

    threshold: float = 0.8
    tolerance: float = 1e-7
    size: int = 200

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 <= self.tolerance < 1):
            raise ValueError("threshold must lie in (0, 1] and tolerance in [0, 1)")
        if not self.band_size:
            raise ValueError(f"{self.size} values would miss pairs at {self.threshold}")

    @cached_property
    def band_size(self) -> int:
        divisors = (
            length for length in range(self.size, 0, -1) if self.size % length == 0
        )
        valid_sizes = (
            n
            for n in divisors
            if (1 - self.threshold**n) ** (self.size // n) <= MAX_FALSE_NEGATIVE_RATE
        )
        return next(valid_sizes, 0)

    @property
    def bands(self) -> int:
        return self.size // self.band_size

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return mix64(np.arange(1, self.size + 1, dtype=np.uint64)) | np.uint64(1)

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Compute one signature per row of 64-bit hashes. Empty sets get an all-zero signature."""
        hashes = sets.values.astype(np.uint32)
        nonempty_rows = np.flatnonzero(sets.lengths)
        starts = sets.offsets[nonempty_rows]
        permuted = np.empty_like(hashes)
        min_hashes = np.zeros((len(sets), self.size), np.uint16)
        for i, (multiplier, increment) in enumerate(
            self._multipliers.view("<u4").reshape(-1, 2)
        ):
            np.multiply(hashes, multiplier, out=permuted)
            permuted += increment
            min_hashes[nonempty_rows, i] = np.minimum.reduceat(permuted, starts)
        return min_hashes

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature, returning one row per band."""
        weighted = (signatures * self._multipliers).reshape(
            -1, self.bands, self.band_size
        )
        return np.ascontiguousarray(weighted.sum(axis=2).T)

    def posteriors(self, n_compared: int) -> list[float]:
        """Return P(similarity >= threshold) given 0, 1, ... matches among ``n_compared`` values.

        Under a uniform prior the similarity follows Beta(m + 1, n - m + 1), whose upper tail is a
        binomial sum.
        """
        trials, t = n_compared + 1, self.threshold
        terms = (
            comb(trials, m) * t**m * (1 - t) ** (trials - m) for m in range(trials)
        )
        return list(accumulate(terms))

    @cached_property
    def _steps(self) -> list[tuple[slice, int]]:
        """The signature slice and minimum cumulative match count for each comparison step."""
        steps = []
        for start in range(0, self.size, VALUES_PER_STEP):
            end = min(start + VALUES_PER_STEP, self.size)
            min_matches = sum(
                posterior < self.tolerance for posterior in self.posteriors(end)
            )
            steps.append((slice(start, end), min(min_matches, end)))
        return steps

    def promising(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Filter ``pairs``, a 2 x N array of row indices, to those passing every comparison step."""
        matches = np.zeros(pairs.shape[1], np.int64)
        for step_slice, min_matches in self._steps:
            left, right = signatures[:, step_slice].take(pairs, axis=0)
            matches += (left == right).sum(axis=1)
            pairs = pairs[:, matches >= min_matches]
            matches = matches[matches >= min_matches]
        return pairs
