"""Substring deduplication across a corpus, with a count-min sketch as a prefilter.

Most word windows occur only once. The first pass sketches the windows of each block of documents
and merges the sketches. A count-min sketch never underestimates, so the second pass can skip all
windows estimated to occur once and group only the remaining candidates. That aggregation returns
just the first occurrence of each window, so it can be combined map-side however frequent the
window is. Every other candidate occurrence is a duplicate.
"""

from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.arrays import Ragged, gather_ranges, concat_ranges, run_start_mask
from comptoir.llm.count_min import PART_SCHEMA, CountMin
from comptoir.llm.tasks import (
    Columns,
    group_round_robin,
    balanced_group_count,
    select_id_and_text,
    map_batches,
    materialize_and_clean_shuffle,
)
from comptoir.llm.words import SPACES, Words, ngram_hashes
from comptoir.sources.workers import ship_package

# At six bytes per word, the false positive rate for unique windows is about 1 in 600.
SKETCH_DEPTH = 2
CELLS_PER_TEXT_BYTE = 4

# Adjacent candidate windows are shuffled as one passage. Content-defined chunking splits copies
# of a text at the same boundaries.
MEAN_PASSAGE_WINDOWS = 64
MAX_PASSAGE_WINDOWS = 1024

# Exclusive upper bound on the word count of any Spark string.
MAX_TEXT_WORDS = 2**31

_PASSAGES_SCHEMA = "doc_id long, start long, windows long, passage string"
_WINDOWS_SCHEMA = "doc_id long, start long, low long, high long"
_RESULT_SCHEMA = """
    doc_id long, text string, n_words long, n_removed long,
    removed array<struct<start: long, end: long>>"""


def _find_block_candidates(
    sketch: CountMin, window: int, texts: pa.Table, parts: pa.Table
) -> pa.Table:
    """Return the runs of windows in a block that the merged sketch flags as possible duplicates."""
    words = Words(texts["text"])
    hashes = ngram_hashes(words.hashes(), window)
    positions = sketch.repeated(hashes.values, parts)
    rows = hashes.row_at(positions)
    starts = positions - hashes.offsets[rows]
    splits = np.flatnonzero(
        run_start_mask(positions - np.arange(len(positions)))
        | (starts % MAX_PASSAGE_WINDOWS == 0)
        | (hashes.values[positions] % MEAN_PASSAGE_WINDOWS == 0)
    )
    rows = rows[splits]
    starts = starts[splits]
    n_windows = np.diff(splits, append=len(positions))
    first = words.offsets[rows] + starts
    last = first + n_windows + window - 2
    passages = gather_ranges(
        words.texts.values, words.starts[first], words.ends[last]
    ).to_bytes()
    columns = [
        texts["doc_id"].take(rows),
        starts,
        n_windows,
        passages.view(pa.string()),
    ]
    return pa.table(columns, ["doc_id", "start", "windows", "passage"])


def find_candidate_passages(
    texts: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return passages ``(doc_id, start, windows, passage)`` covering every duplicated window."""
    ship_package(texts.sparkSession)
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = balanced_group_count(texts.sparkSession, text_bytes // block_bytes + 1)
    n_shards = max(n_blocks // SKETCH_DEPTH, 1)
    sketch = CountMin(
        SKETCH_DEPTH, n_shards, CELLS_PER_TEXT_BYTE * text_bytes // n_shards + 1
    )

    def sketch_block(key: tuple, block: pa.Table) -> pa.Table:
        hashes = ngram_hashes(Words(block["text"]).hashes(), window)
        return sketch.sketch(key[0].as_py(), hashes.values)

    # Both passes reuse the same shuffle of the texts.
    bucketed = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), n_blocks).cast("int")
    )
    by_block = group_round_robin(bucketed, "block", n_blocks)
    by_shard = group_round_robin(
        by_block.applyInArrow(sketch_block, PART_SCHEMA), "shard", n_blocks
    )
    merged = by_shard.applyInArrow(lambda shard: sketch.merge(shard), PART_SCHEMA)
    return by_block.cogroup(group_round_robin(merged, "block", n_blocks)).applyInArrow(
        lambda block, parts: _find_block_candidates(sketch, window, block, parts),
        _PASSAGES_SCHEMA,
    )


def _hash_windows(window: int, batch: pa.RecordBatch) -> Columns:
    """Return each passage window's position and the SHA-256 of its words, truncated to 128 bits."""
    words = Words(batch["passage"])
    delimited = gather_ranges(words.texts.values, words.starts, words.ends + 1)
    delimited.values[delimited.offsets[1:] - 1] = ord(" ")
    content = delimited.values.tobytes()
    n_windows = np.diff(words.offsets) - window + 1
    first = concat_ranges(words.offsets[:-1], n_windows)
    bounds = zip(
        delimited.offsets[first].tolist(), delimited.offsets[first + window].tolist()
    )
    digests = (sha256(content[start:end]).digest() for start, end in bounds)
    hash_halves = (
        np.fromiter(digests, "S16", len(first)).view(np.int64).reshape(-1, 2).T.copy()
    )
    doc_ids, starts = (batch[name].to_numpy() for name in ("doc_id", "start"))
    return np.repeat(doc_ids, n_windows), concat_ranges(starts, n_windows), *hash_halves


def _first_occurrence_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return the earliest ``(doc_id, start)`` for each key."""
    # A numeric ordering key allows hash aggregation; a struct would force a sort aggregation.
    position = F.col("doc_id").cast("decimal(19, 0)") * MAX_TEXT_WORDS + F.col("start")
    agg_exprs = F.min("doc_id").alias("doc_id"), F.min_by("start", position).alias(
        "start"
    )
    return df.groupBy(*keys).agg(*agg_exprs)


def _first_window_occurrences(passages: DataFrame, window: int) -> DataFrame:
    """Return the ``doc_id`` and ``start`` of each window's first occurrence in the passages."""
    hashed = map_batches(
        _first_occurrence_by_key(passages, "passage"),
        partial(_hash_windows, window),
        _WINDOWS_SCHEMA,
    )
    return _first_occurrence_by_key(hashed, "low", "high").select("doc_id", "start")


def _remove_duplicate_spans(window: int, batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    candidates = Ragged.from_lists(batch["suspects"], "start")
    originals = Ragged.from_lists(batch["firsts"])
    n_windows = Ragged.from_lists(batch["suspects"], "windows").values
    rows = np.repeat(candidates.owners, n_windows)
    positions = words.offsets[rows] + concat_ranges(candidates.values, n_windows)
    is_dup = ~np.isin(
        positions, words.offsets[originals.owners] + originals.values, kind="table"
    )
    is_dup &= positions + window <= words.offsets[rows + 1]
    rows, positions = rows[is_dup], positions[is_dup]

    is_start = run_start_mask(rows) | (np.diff(positions, prepend=0) > window)
    rows = rows[is_start]
    starts = positions[is_start]
    ends = positions[np.roll(is_start, -1)] + window
    doc_offsets = words.offsets[rows]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)

    keep_mask = np.ones(len(words.texts.values), bool)
    keep_mask[words.texts.offsets[1:] - 1] = False
    keep_mask[
        concat_ranges(words.starts[starts], words.ends[ends - 1] - words.starts[starts])
    ] = False
    return (
        batch["doc_id"],
        words.texts.where(keep_mask).to_bytes().view(pa.string()),
        np.diff(words.offsets),
        np.bincount(rows, ends - starts, len(batch)).astype(np.int64),
        pa.ListArray.from_arrays(span_offsets, spans),
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, *, block_bytes: int = 2**22
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by start position. Windows are matched against the
    original input, using the SHA-256 of their words truncated to 128 bits. Each output row has
    ``doc_id``, the remaining ``text`` with whitespace preserved, ``n_words`` before removal,
    ``n_removed``, and the ``removed`` ranges of word indices.

    Nothing is removed from null texts, texts shorter than a window or rows with a null id. Rows
    with the same id get the same result. Other columns are dropped, and empty input gives no rows.

    A task needs about thirty times ``block_bytes`` of memory. Each block sends one part to each
    sketch shard, so for terabyte-scale corpora make blocks as large as memory allows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = select_id_and_text(docs)
    passages = materialize_and_clean_shuffle(
        find_candidate_passages(texts.where("doc_id IS NOT NULL"), window, block_bytes)
    )
    candidates = passages.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "windows"))).alias("suspects")
    )
    originals = (
        _first_window_occurrences(passages, window)
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("firsts"))
    )
    annotated = texts.join(candidates, "doc_id", "left").join(
        originals, "doc_id", "left"
    )
    return map_batches(
        annotated, partial(_remove_duplicate_spans, window), _RESULT_SCHEMA
    )
