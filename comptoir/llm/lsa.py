"""Latent semantic analysis (LSA) of passages, using a multi-pass randomised SVD on Spark.

Each passage is an L2-normalised TF-IDF vector. A term is counted at most once per segment (half a
passage), so that a repeated word cannot dominate. Only terms that occur in the query texts can
contribute to the cosine similarity with them, so the matrix is restricted to those columns, which
bounds the model size. Its rows are all corpus passages and the query texts, with both sets given
the same total weight.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from comptoir.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from comptoir.llm.tasks import sum_arrays
from comptoir.llm.words import Words, between

FEATURE_BITS = 22
# A passage is two adjacent segments, so every word belongs to two passages.
SEGMENT_WORDS = 16
MIN_PASSAGE_WORDS = 4
PASSAGE_BATCH_SIZE = 8192
OVERSAMPLING = 16

_CACHE_BLOCK_ROWS = 512


def _term_byte_mask(data: np.ndarray) -> np.ndarray:
    """Mark letters, digits and non-ASCII bytes, except Latin-1 symbols and general punctuation."""
    mask = between(data, "a", "z") | between(data, "0", "9") | (data > 0x7F)
    symbols = np.flatnonzero(data == 0xC2)
    punctuation = np.flatnonzero(data == 0xE2)
    punctuation = punctuation[data[punctuation + 1] < 0x82]
    mask[
        np.concatenate(
            [symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2]
        )
    ] = False
    return mask


def hash_terms(texts: pa.Array) -> Ragged:
    """Hash the words of each text to non-zero 32-bit values, ignoring case and punctuation."""
    hashes = Words(pc.utf8_lower(texts), _term_byte_mask).hashes()
    terms = np.maximum(hashes.values.astype(np.uint32), 2 ** (32 - FEATURE_BITS))
    return Ragged(terms, hashes.offsets)


def to_feature_indices(terms: np.ndarray) -> np.ndarray:
    """Map term hashes to indices in the weight table. Index zero is padding and has zero weight."""
    return terms >> 32 - FEATURE_BITS


def deduplicate_segment_features(features: np.ndarray) -> np.ndarray:
    """Sort each segment and replace its duplicates with padding. Rows must hold whole segments."""
    segments = np.sort(features.reshape(-1, SEGMENT_WORDS), axis=1).ravel()
    is_run_start = run_start_mask(segments)
    is_run_start[::SEGMENT_WORDS] = True
    return (segments * is_run_start).reshape(features.shape)


def _sum_rows(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Compute ``table[indices].sum(axis=1)`` in blocks that fit in the CPU cache."""
    sums = np.empty((len(indices), table.shape[1]), np.float32)
    ones = np.ones(indices.shape[1], np.float32)
    step = max(_CACHE_BLOCK_ROWS // indices.shape[1], 1)
    for start in range(0, len(indices), step):
        block = table.take(indices[start : start + step].T, axis=0)
        np.dot(
            ones,
            block.reshape(len(ones), -1),
            out=sums[start : start + step].reshape(-1),
        )
    return sums


def inverse_norms(features: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the inverse L2 norm of each row's TF-IDF vector, or zero if it has too few words."""
    sorted_features = np.sort(features, axis=1).ravel()
    is_run_start = run_start_mask(sorted_features)
    is_run_start[:: features.shape[1]] = True
    run_starts = np.flatnonzero(is_run_start)
    weights = np.diff(run_starts, append=len(sorted_features)).astype(
        np.float32
    ) * idf.take(sorted_features[run_starts])
    row_starts = np.searchsorted(
        run_starts, np.arange(0, len(sorted_features), features.shape[1])
    )
    norms = np.sqrt(np.add.reduceat(weights * weights, row_starts))
    has_min_words = sorted_features.reshape(features.shape)[:, -MIN_PASSAGE_WORDS] > 0
    return np.divide(1, norms, out=np.zeros_like(norms), where=has_min_words)


@dataclass(frozen=True)
class Passages:
    """Passage ``i`` is ``segments[i:i + 2]``, starting at word ``starts[i]`` of text ``rows[i]``."""

    segments: np.ndarray
    rows: np.ndarray
    starts: np.ndarray

    @property
    def features(self) -> np.ndarray:
        return np.hstack([self.segments[:-1], self.segments[1:]])


def iter_passage_batches(terms: Ragged) -> Iterator[Passages]:
    """Yield all passages in batches of bounded size. Empty segments separate the texts."""
    segment_counts = -(-terms.lengths // SEGMENT_WORDS) + 1
    offsets = lengths_to_offsets(segment_counts)
    segments = np.zeros((offsets[-1] + 1, SEGMENT_WORDS), np.uint32)
    positions = concat_ranges((offsets[:-1] + 1) * SEGMENT_WORDS, terms.lengths)
    segments.ravel()[positions] = to_feature_indices(terms.values)
    rows = np.repeat(np.arange(len(terms)), segment_counts)
    starts = (np.arange(offsets[-1]) - offsets[rows] - 1) * SEGMENT_WORDS
    n_batches = -(-len(rows) // PASSAGE_BATCH_SIZE)
    for batch_idx in range(n_batches):
        low = batch_idx * len(rows) // n_batches
        high = (batch_idx + 1) * len(rows) // n_batches
        yield Passages(
            deduplicate_segment_features(segments[low : high + 1]),
            rows[low:high],
            starts[low:high],
        )


def compute_idf(corpus: DataFrame) -> tuple[np.ndarray, float]:
    """Return each feature's IDF over the passages in the ``terms`` column, and the passage count."""

    def accumulate_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for passages in iter_passage_batches(
            Ragged.from_bytes(batch["terms"], np.uint32)
        ):
            sorted_features = np.sort(passages.features, axis=1)
            np.add.at(
                counts,
                sorted_features[np.diff(sorted_features, prepend=np.uint32(0)) > 0],
                np.uint32(1),
            )
            counts[0] += len(sorted_features)

    counts = sum_arrays(
        corpus.select("terms"), accumulate_counts, 2**FEATURE_BITS, np.uint32
    )
    idf = np.log((1 + counts[0]) / (1 + counts)) + 1
    idf[0] = 0
    return idf, float(counts[0])


@dataclass(frozen=True)
class Projection:
    """A projection matrix with one row per feature in ``vocabulary``. The first row is padding."""

    vocabulary: np.ndarray
    matrix: np.ndarray

    @cached_property
    def _row_of(self) -> np.ndarray:
        rows = np.zeros(2**FEATURE_BITS, np.min_scalar_type(len(self.vocabulary)))
        rows[self.vocabulary] = np.arange(len(self.vocabulary))
        return rows

    def of_segments(self, segments: np.ndarray) -> np.ndarray:
        """Multiply each segment's term count vector by the projection matrix."""
        return _sum_rows(self.matrix, self._row_of.take(segments))

    def add_transposed(
        self, out: np.ndarray, segments: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Scatter-add each segment's vector to the rows of ``out`` that correspond to its terms."""
        rows = self._row_of.take(segments).ravel()
        order = np.argsort(rows, kind="stable")[np.count_nonzero(rows == 0) :]
        rows = rows[order]
        vector_indices = order // segments.shape[1]
        # Tree reduction: sum each term's vectors in groups of eight until one remains.
        while len(rows):
            vectors = np.vstack([vectors, np.zeros_like(vectors[:1])])
            run_starts = np.flatnonzero(run_start_mask(rows))
            counts = np.diff(run_starts, append=len(rows))
            n_groups = -(-counts // 8)
            groups = np.full((n_groups.sum(), 8), len(vectors) - 1)
            groups.ravel()[
                concat_ranges(8 * lengths_to_offsets(n_groups)[:-1], counts)
            ] = vector_indices
            vectors = _sum_rows(vectors, groups)
            rows = np.repeat(rows[run_starts], n_groups)
            done = np.repeat(n_groups == 1, n_groups)
            out[rows[done]] += vectors[done]
            rows = rows[~done]
            vector_indices = np.flatnonzero(~done)


def _multiply_gram_matrix(
    corpus: DataFrame, idf: Broadcast, weighted_basis: Projection
) -> np.ndarray:
    """Multiply the passage Gram matrix by a basis. The caller must scale the result rows by IDF."""
    basis_broadcast = corpus.sparkSession.sparkContext.broadcast(weighted_basis)

    def accumulate_product(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for passages in iter_passage_batches(
            Ragged.from_bytes(batch["terms"], np.uint32)
        ):
            segment_vectors = basis_broadcast.value.of_segments(passages.segments)
            vectors = segment_vectors[:-1] + segment_vectors[1:]
            vectors *= inverse_norms(passages.features, idf.value)[:, None] ** 2
            segment_vectors[0], segment_vectors[-1] = vectors[0], vectors[-1]
            np.add(vectors[:-1], vectors[1:], out=segment_vectors[1:-1])
            basis_broadcast.value.add_transposed(
                acc, passages.segments, segment_vectors
            )

    product = sum_arrays(
        corpus.select("terms"),
        accumulate_product,
        weighted_basis.matrix.shape,
        np.float32,
    )
    basis_broadcast.destroy()
    return product


@dataclass(frozen=True)
class LatentIndex:
    """Query texts in latent space, as unit vectors (``directions``) and norms (``lengths``)."""

    projection: Projection
    directions: np.ndarray
    lengths: np.ndarray

    def candidates(
        self, passages: Passages, idf: np.ndarray, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage and query indices of pairs whose latent cosine reaches ``min_cosine``.

        A passage's norm is clamped to at least the query's norm. Otherwise a passage with a tiny
        projection, such as from a single word, would be normalised into a perfect match.
        """
        segment_vectors = self.projection.of_segments(passages.segments)
        vectors = segment_vectors[:-1] + segment_vectors[1:]
        vectors *= inverse_norms(passages.features, idf)[:, None]
        dot_products = vectors @ self.directions.T
        flat_idx = np.flatnonzero(dot_products > min_cosine * self.lengths)
        passage_idx, query_idx = np.divmod(flat_idx, len(self.lengths))
        is_match = dot_products[passage_idx, query_idx] >= min_cosine * np.linalg.norm(
            vectors[passage_idx], axis=1
        )
        return passage_idx[is_match], query_idx[is_match]


def fit_index(
    corpus: DataFrame,
    idf: Broadcast,
    n_passages: float,
    queries: np.ndarray,
    rank: int,
    n_passes: int,
) -> LatentIndex:
    """Compute the top right singular vectors and project the ``queries`` feature rows onto them.

    Runs subspace iteration from a random combination of the query rows, followed by a Nystrom step
    that needs no extra pass over the corpus (Halko, Martinsson and Tropp, 2011, algorithm 5.5).
    """
    vocabulary = np.union1d(queries, np.uint32(0))
    weights = idf.value[vocabulary][:, None]
    scales = inverse_norms(queries, idf.value)[:, None]

    def multiply_query_transpose(vectors: np.ndarray) -> np.ndarray:
        acc = np.zeros((len(vocabulary), vectors.shape[1]), np.float32)
        Projection(vocabulary, acc).add_transposed(acc, queries, vectors * scales)
        return acc * weights

    rng = np.random.default_rng(0)
    sketch_size = min(rank + OVERSAMPLING, len(vocabulary))
    product = multiply_query_transpose(
        rng.standard_normal((len(queries), sketch_size), np.float32)
    )
    product += 1e-3 * rng.standard_normal(product.shape, np.float32)
    for _ in range(n_passes):
        basis = np.linalg.qr(product)[0]
        weighted_basis = Projection(vocabulary, basis * weights)
        product = _multiply_gram_matrix(corpus, idf, weighted_basis) * weights
        product *= len(queries) / max(n_passages, len(queries))
        product += multiply_query_transpose(
            weighted_basis.of_segments(queries) * scales
        )

    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    is_significant = eigenvalues > 1e-5 * eigenvalues[-1]
    factor = product @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    components = np.linalg.svd(factor, full_matrices=False)[0][:, :rank]
    vectors = Projection(vocabulary, components * weights).of_segments(queries) * scales
    norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
    return LatentIndex(
        Projection(vocabulary, components * weights), vectors / norms[:, None], norms
    )
