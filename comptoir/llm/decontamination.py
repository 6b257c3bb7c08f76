"""Detect documents that contain benchmark items, verbatim or paraphrased.

Every corpus passage is compared with the items in a latent semantic space. A pair with high cosine
similarity or a long shared n-gram becomes a candidate, which is then verified by aligning the text
around the passage with the item.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm import lsa
from comptoir.llm.arrays import Ragged, gather_ranges, range_pairs, concat_ranges
from comptoir.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    map_partitions,
    materialize_and_clean_shuffle,
    materialize_compacted,
)
from comptoir.sources.tables import from_rows

# Longer items are split into chunks of this many words, with 50% overlap.
CHUNK_WORDS = 64
# The benchmark is processed in blocks of this many chunks per latent dimension.
CHUNKS_PER_DIMENSION = 2
IMPLIED_ANSWER_WORDS = 3
ALIGNMENT_BATCH_SIZE = 512

_MATCHES_SCHEMA = "doc_id long, item_id long, overlap double"
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for matching a text to an item. Any one of three conditions is sufficient:

    - the IDF-weighted longest common subsequence of item and text covers at least the fraction
      ``overlap`` of the item;
    - it covers at least ``overlap_with_answer``, and the answer appears in or soon after the text;
    - the item and the text share ``run_words`` consecutive words.

    A passage is a candidate if its latent cosine similarity is at least ``cosine``, or if such a
    shared n-gram starts in it. Matches of fewer than ``min_words`` words can occur by chance, so
    shorter items get their answer appended, and the text must match ``min_words`` words of the two.
    """

    cosine: float = 0.2
    overlap: float = 0.6
    overlap_with_answer: float = 0.4
    run_words: int = 13
    min_words: int = 8


def _extract_windows(
    terms: Ragged, rows: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Extract ``width`` terms for each row and start offset, zero-padded outside the row."""
    positions = starts[:, None] + np.arange(width)
    in_bounds = (positions >= 0) & (positions < terms.lengths[rows, None])
    return (
        terms.values.take(positions + terms.offsets[rows, None], mode="clip")
        * in_bounds
    )


def _hash_term_ngrams(terms: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` terms along the last axis."""
    count = max(terms.shape[-1] - ngram_size + 1, 0)
    hashes = terms[..., :count].copy()
    for shift in range(1, ngram_size):
        hashes *= _NGRAM_HASH_MULTIPLIER
        hashes += terms[..., shift : shift + count]
    return hashes


def _chunk_items(min_words: int, batch: pa.RecordBatch) -> Columns:
    lengths = lsa.hash_terms(batch["text"]).lengths
    is_short = (lengths > 0) & (lengths < min_words)
    terms = lsa.hash_terms(pc.if_else(is_short, batch["answered"], batch["text"]))
    answers = lsa.hash_terms(batch["answer"])
    max_starts = np.maximum(terms.lengths - CHUNK_WORDS, 0)
    counts = (-(-max_starts // (CHUNK_WORDS // 2)) + 1) * (terms.lengths >= min_words)
    rows = np.repeat(np.arange(len(terms)), counts)
    starts = np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * (CHUNK_WORDS // 2),
        max_starts[rows],
    )
    ends = terms.offsets[rows + 1]
    implied_answers = gather_ranges(terms.values, ends - IMPLIED_ANSWER_WORDS, ends)
    return (
        batch["item_id"].take(rows),
        [
            chunk.tobytes()
            for chunk in _extract_windows(terms, rows, starts, CHUNK_WORDS)
        ],
        [
            bytes(answer) or bytes(fallback)
            for answer, fallback in zip(answers.take(rows), implied_answers)
        ],
        is_short[rows],
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, min_words: int, block_size: int
) -> Iterator[pa.Table]:
    """Yield the distinct chunks of all benchmark items in blocks of up to ``block_size``."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    texts = (F.make_valid_utf8(text.cast("string")) for text in (F.col("text"), answer))
    items = benchmark.select(F.col("item_id").cast("long"), *texts).toDF(
        "item_id", "text", "answer"
    )
    items = items.withColumn("answered", F.concat_ws(" ", "text", "answer"))
    chunk_batch = partial(_chunk_items, max(min_words, lsa.MIN_PASSAGE_WORDS))
    chunks = map_batches(
        items, chunk_batch, "item_id long, terms binary, answer binary, short boolean"
    )
    remaining = chunks = materialize_and_clean_shuffle(
        chunks.withColumn("key", F.xxhash64("*")).dropDuplicates(["key"])
    )
    while len(block := remaining.orderBy("key").limit(block_size).toArrow()):
        yield block
        remaining = chunks.where(F.col("key") > block["key"][-1].as_py())


def align(
    chunks: np.ndarray, weights: np.ndarray, texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's maximum common subsequence weight and longest common substring length."""
    shape = texts.shape[1] + 1, len(texts)
    lcs_weights = np.zeros(shape, np.float32)
    run_lengths = np.zeros(shape, np.uint8)
    longest_run = 0
    texts = np.ascontiguousarray(texts.T)
    for terms, weight in zip(chunks.T, weights.T):
        is_match = (texts == terms) & (terms > 0)
        np.maximum(
            lcs_weights[1:], lcs_weights[:-1] + is_match * weight, out=lcs_weights[1:]
        )
        np.maximum.accumulate(lcs_weights, out=lcs_weights)
        run_lengths[1:] = (run_lengths[:-1] + 1) * is_match
        longest_run = np.maximum(longest_run, run_lengths.max(axis=0))
    return lcs_weights[-1], longest_run


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Search index for one block of benchmark chunks, broadcast to the executors."""

    index: lsa.LatentIndex
    pieces: np.ndarray
    item_ids: pa.Array
    answers: list[bytes]
    short: np.ndarray
    evidence: MatchCriteria

    @cached_property
    def _runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The sorted n-gram hashes, their chunk indices, and a bitmap of their hash prefixes."""
        ngram_size = self.evidence.run_words
        is_complete = self.pieces[:, ngram_size - 1 :] > 0
        hashes = _hash_term_ngrams(self.pieces, ngram_size)[is_complete]
        order = np.argsort(hashes)
        prefix_bitmap = np.zeros(2**lsa.FEATURE_BITS, bool)
        prefix_bitmap[lsa.to_feature_indices(hashes)] = True
        return hashes[order], np.nonzero(is_complete)[0][order], prefix_bitmap

    def candidates(self, idf: np.ndarray, terms: Ragged) -> Iterator[np.ndarray]:
        """Yield the rows, start offsets and benchmark chunk indices of candidate passages."""
        ngram_hashes, ngram_chunks, prefix_bitmap = self._runs
        hashes = _hash_term_ngrams(terms.values, self.evidence.run_words)
        positions = np.flatnonzero(prefix_bitmap.take(lsa.to_feature_indices(hashes)))
        lows, highs = (
            np.searchsorted(ngram_hashes, hashes[positions], side)
            for side in ("left", "right")
        )
        for hits, ngram_indices in range_pairs(lows, highs):
            rows = np.searchsorted(terms.offsets, positions[hits], "right") - 1
            starts = (
                (positions[hits] - terms.offsets[rows])
                // lsa.SEGMENT_WORDS
                * lsa.SEGMENT_WORDS
            )
            in_bounds = (
                positions[hits] + self.evidence.run_words <= terms.offsets[rows + 1]
            )
            yield np.unique(
                np.stack([rows, starts, ngram_chunks[ngram_indices]])[:, in_bounds],
                axis=1,
            )
        for passages in lsa.iter_passage_batches(terms):
            passage_indices, chunk_indices = self.index.candidates(
                passages, idf, self.evidence.cosine
            )
            yield np.stack(
                [
                    passages.rows[passage_indices],
                    passages.starts[passage_indices],
                    chunk_indices,
                ]
            )

    def judge(
        self,
        idf: np.ndarray,
        terms: Ragged,
        rows: np.ndarray,
        starts: np.ndarray,
        chunk_indices: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate passage's overlap with its chunk, and whether they match."""
        chunks = self.pieces[chunk_indices]
        width = 2 * lsa.SEGMENT_WORDS + 2 * CHUNK_WORDS
        margins = np.count_nonzero(chunks, axis=1)
        extended_windows = _extract_windows(
            terms, rows, starts - margins, width + CHUNK_WORDS
        )
        context_mask = np.arange(width) < 2 * (lsa.SEGMENT_WORDS + margins[:, None])
        weights = idf.take(lsa.to_feature_indices(chunks))
        texts = extended_windows[:, :width] * context_mask
        lcs_weights, run_lengths = align(chunks, weights, texts)
        overlaps = np.round(lcs_weights.astype(np.float64) / weights.sum(axis=1), 4)
        is_match = (overlaps >= self.evidence.overlap) | (
            run_lengths >= self.evidence.run_words
        )
        for i in np.flatnonzero(
            ~is_match & (overlaps >= self.evidence.overlap_with_answer)
        ):
            is_match[i] = (
                self.answers[chunk_indices[i]] in extended_windows[i].tobytes()
            )
        if len(short_indices := np.flatnonzero(is_match & self.short[chunk_indices])):
            lcs_lengths, _ = align(
                chunks[short_indices],
                np.ones_like(weights[short_indices]),
                texts[short_indices],
            )
            is_match[short_indices] = lcs_lengths >= self.evidence.min_words
        return overlaps, is_match


def _find_matches(
    shared: Broadcast, idf: Broadcast, batches: Batches
) -> Iterator[Columns]:
    benchmark_index = shared.value
    for batch in batches:
        terms = Ragged.from_bytes(batch["terms"], np.uint32)
        for candidates in benchmark_index.candidates(idf.value, terms):
            for start in range(0, candidates.shape[1], ALIGNMENT_BATCH_SIZE):
                rows, starts, chunk_indices = candidates[
                    :, start : start + ALIGNMENT_BATCH_SIZE
                ]
                overlaps, is_match = benchmark_index.judge(
                    idf.value, terms, rows, starts, chunk_indices
                )
                doc_ids = batch["doc_id"].take(rows[is_match])
                yield doc_ids, benchmark_index.item_ids.take(
                    chunk_indices[is_match]
                ), overlaps[is_match]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    *,
    rank: int = 256,
    passes: int = 1,
) -> DataFrame:
    """Flag the documents that are ``contaminated`` by benchmark items.

    ``benchmark`` has an integer ``item_id``, a ``text`` and an optional ``answer``, which defaults
    to the item's last three words. Matching ignores case and punctuation. The output columns are
    ``doc_id``, ``contaminated``, the sorted matching ``item_ids`` and their maximum ``overlap``.

    The latent space has ``rank`` dimensions and is fitted in ``passes`` passes over the corpus.
    Each block of ``2 * rank`` benchmark chunks requires ``passes + 1`` corpus scans. Broadcast size
    is bounded by the block size, and no text is shuffled.

    Null or empty texts on either side never match, nor do documents with a null ID. An item with a
    null ID still flags documents but is omitted from ``item_ids``. Rows with duplicate IDs get the
    same result. Other columns are dropped. Empty ``docs`` produce an empty result, and an empty
    benchmark flags no documents.
    """
    if rank < 1 or passes < 1:
        raise ValueError("rank and passes must be positive")
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    corpus = map_batches(
        texts.where("doc_id IS NOT NULL"),
        lambda batch: (batch["doc_id"], lsa.hash_terms(batch["text"]).to_bytes()),
        "doc_id long, terms binary",
    )
    corpus = materialize_and_clean_shuffle(corpus)
    weights, n_passages = lsa.compute_idf(corpus)
    idf = spark.sparkContext.broadcast(weights)

    match_dfs = [from_rows(spark, [], _MATCHES_SCHEMA)]
    for block in _iter_benchmark_blocks(
        benchmark, criteria.min_words, CHUNKS_PER_DIMENSION * rank
    ):
        chunks = Ragged.from_bytes(block["terms"], np.uint32).values.reshape(
            -1, CHUNK_WORDS
        )
        query_features = lsa.deduplicate_segment_features(
            lsa.to_feature_indices(chunks)
        )
        latent_index = lsa.fit_index(
            corpus, idf, n_passages, query_features, rank, passes
        )
        item_ids = block["item_id"].combine_chunks()
        answers = block["answer"].to_pylist()
        benchmark_index = _BenchmarkIndex(
            latent_index, chunks, item_ids, answers, block["short"].to_numpy(), criteria
        )
        index_broadcast = spark.sparkContext.broadcast(benchmark_index)
        matches = map_partitions(
            corpus, partial(_find_matches, index_broadcast, idf), _MATCHES_SCHEMA
        )
        match_dfs.append(materialize_compacted(matches))
        index_broadcast.destroy()

    matches_by_doc = (
        reduce(DataFrame.union, match_dfs)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("overlap").alias("overlap"),
        )
    )
    return (
        texts.select("doc_id")
        .join(matches_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            F.col("overlap").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            "overlap",
        )
    )
