"""Remove near-duplicate lines using an exact set-similarity join.

Identical lines are deduplicated to their first occurrence, and the distinct lines go through the
filters in :mod:`comptoir.llm.set_join`. One earlier match is enough to remove a line, so a million
variants of one line must not generate all their pairs. Each line is first verified against only its
best candidate, which resolves nearly all lines. Only unresolved lines are then paired with every
earlier line that passes the filters.
"""

import uuid
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm import set_join
from comptoir.llm.arrays import Ragged, run_start_mask
from comptoir.llm.set_join import BITMAP_WORDS, POSTING_DTYPE, JaccardFilters
from comptoir.llm.tasks import (
    Columns,
    group_round_robin,
    balanced_group_count,
    select_id_and_text,
    map_batches,
    materialize_and_clean_shuffle,
    materialize_compacted,
    sum_arrays,
)
from comptoir.llm.words import WORD, Words
from comptoir.operators.columns import with_column_barrier
from comptoir.operators.presence import split_by_bitmap_filter
from comptoir.operators.skew import skew_join

# Posting lists are partitioned into buckets of about this size, each processed as a whole.
POSTINGS_PER_BUCKET = 250_000
POSTING_BATCH_BYTES = 2**22

_LINE_KEY = ["doc_id", "line"]
_BITMAP_COLUMNS = [f"bits{word}" for word in range(BITMAP_WORDS)]
_LINE_SIGNATURE_SCHEMA = (
    "digest binary, doc_id long, line int, size int, bitmap binary, prefix binary"
)
_CANDIDATE_SCHEMA = f"""
    token long, doc_id long, line int, size int, rest int, {" long, ".join(_BITMAP_COLUMNS)} long,
    other_doc_id long, other_line int, score long, is_open boolean"""


def _count_words(counts: np.ndarray, batch: pa.RecordBatch) -> None:
    np.add.at(
        counts,
        set_join.counter_indices(Words(batch["text"]).hashes().values),
        np.uint32(1),
    )


def _compute_line_signatures(
    filters: JaccardFilters, levels: Broadcast, batch: pa.RecordBatch
) -> Columns:
    words = Words(batch["text"])
    lines = words.lines()
    word_offsets = np.searchsorted(words.starts, lines.offsets)
    non_empty = np.flatnonzero(np.diff(word_offsets))
    hashes = Ragged(
        words.hashes().values, np.append(word_offsets[non_empty], word_offsets[-1])
    )
    token_sets = set_join.frequency_ordered_sets(hashes, levels.value)
    rows = words.texts.row_at(lines.offsets[non_empty])
    return (
        list(map(xxhash.xxh3_128_digest, lines.take(non_empty))),
        batch["doc_id"].take(rows),
        (non_empty - np.searchsorted(lines.offsets, words.texts.offsets)[rows]).astype(
            np.int32
        ),
        token_sets.lengths.astype(np.int32),
        set_join.build_bitmaps(token_sets).to_bytes(),
        filters.prefixes(token_sets).to_bytes(),
    )


def _build_postings(
    filters: JaccardFilters, buckets: int, batch: pa.RecordBatch
) -> Columns:
    """Build the postings for a batch of lines, packed into one row per bucket."""
    prefixes = Ragged.from_bytes(batch["prefix"], np.uint64)
    lines = np.zeros(len(batch), POSTING_DTYPE)
    for name in ("doc_id", "line", "size"):
        lines[name] = batch[name]
    lines["bitmap"] = Ragged.from_bytes(batch["bitmap"], np.uint64).values.reshape(
        -1, BITMAP_WORDS
    )
    postings = np.repeat(lines, prefixes.lengths)
    postings["token"], postings["rest"] = prefixes.values, filters.rests(
        prefixes, lines["size"]
    )
    bucket_ids = (set_join.posting_list_keys(postings) % buckets).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    packed = Ragged(postings.take(order), np.append(bucket_starts, len(order)))
    return bucket_ids[order[bucket_starts]].astype(np.int32), packed.to_bytes()


def _find_candidates(filters: JaccardFilters, bucket: pa.Table) -> pa.Table:
    """Return postings that pass the filters in a pair, or whose token has several posting lists."""
    postings = Ragged.from_bytes(bucket["postings"], POSTING_DTYPE).values
    is_paired, best_candidates, scores = filters.likeliest_partners(postings)
    is_sharded = set_join.posting_list_counts(postings["token"]) > 1
    selected = np.flatnonzero(is_paired | is_sharded)
    left = postings.take(selected)
    right = postings.take(best_candidates[selected])
    columns = {
        "token": left["token"].view(np.int64),
        **{name: left[name] for name in (*_LINE_KEY, "size", "rest")},
        **dict(zip(_BITMAP_COLUMNS, left["bitmap"].view(np.int64).T)),
        **{f"other_{name}": right[name] for name in _LINE_KEY},
        "score": scores[selected],
        "is_open": (scores[selected] > 0) | is_sharded[selected],
    }
    return pa.table(
        {name: np.ascontiguousarray(values) for name, values in columns.items()}
    )


def _verify_candidate_pairs(
    pairs: DataFrame, contents: DataFrame, filters: JaccardFilters
) -> DataFrame:
    """Return the keys of lines that meet the Jaccard threshold with one of their candidates."""
    other_contents = contents.toDF("other_doc_id", "other_line", "other_content")
    joined = skew_join(
        pairs,
        other_contents,
        ["other_doc_id", "other_line"],
        spread_by="doc_id",
        how="inner",
    )
    joined = joined.join(contents, _LINE_KEY)
    for name in ("content", "other_content"):
        tokens = F.array_distinct(F.regexp_extract_all(name, F.lit(WORD), 0))
        joined = with_column_barrier(joined, name, tokens)
    return joined.where(
        filters.similar(F.col("content"), F.col("other_content"))
    ).select(_LINE_KEY)


def _find_near_duplicate_lines(
    texts: DataFrame, candidates: DataFrame, filters: JaccardFilters
) -> DataFrame:
    """Return the keys of distinct lines that are near-duplicates of an earlier line."""
    all_lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content")
    )
    contents = materialize_and_clean_shuffle(
        split_by_bitmap_filter(all_lines, candidates, _LINE_KEY)[0].dropDuplicates(
            _LINE_KEY
        )
    )

    best_candidate = F.max(F.struct("score", "other_doc_id", "other_line")).alias(
        "other"
    )
    best_pairs = candidates.where("score > 0").groupBy(_LINE_KEY).agg(best_candidate)
    best_pairs = materialize_and_clean_shuffle(
        best_pairs.select(*_LINE_KEY, "other.other_doc_id", "other.other_line")
    )
    duplicates = materialize_and_clean_shuffle(
        _verify_candidate_pairs(best_pairs, contents, filters)
    )

    posting = F.struct(
        F.struct(*_LINE_KEY).alias("place"), "size", "rest", *_BITMAP_COLUMNS
    )
    unresolved = candidates.where("is_open").join(duplicates, _LINE_KEY, "left_anti")
    unresolved = materialize_compacted(unresolved.select("token", posting.alias("own")))
    other_postings = candidates.select("token", posting.alias("other"))
    joined = skew_join(
        other_postings, unresolved, "token", spread_by="other.place", how="inner"
    )
    is_earlier = F.col("other.place") < F.col("own.place")
    pairs = joined.where(filters.passes(F.col("own"), F.col("other")) & is_earlier)
    pairs = (
        pairs.select("own.place.*", "other.place.*")
        .toDF(*best_pairs.columns)
        .distinct()
    )
    return duplicates.union(
        _verify_candidate_pairs(materialize_and_clean_shuffle(pairs), contents, filters)
    )


def _get_retained_line_numbers(texts: DataFrame, filters: JaccardFilters) -> DataFrame:
    """Return, per document, the numbers of lines that contain words and have no earlier match."""
    spark = texts.sparkSession
    counts = sum_arrays(
        texts.select("text"), _count_words, 2**set_join.COUNTER_BITS, np.uint32
    )
    levels = spark.sparkContext.broadcast(set_join.frequency_levels(counts))
    signatures = map_batches(
        texts,
        partial(_compute_line_signatures, filters, levels),
        _LINE_SIGNATURE_SCHEMA,
    )
    first_occurrence = F.min(F.struct(*signatures.columns[1:])).alias("first")
    distinct_lines = materialize_and_clean_shuffle(
        signatures.groupBy("digest").agg(first_occurrence).select("first.*")
    )

    estimated_postings = (
        counts.sum(dtype=np.float64) * float(1 - filters.threshold)
        + distinct_lines.count()
    )
    n_buckets = balanced_group_count(
        spark, int(estimated_postings / POSTINGS_PER_BUCKET)
    )
    build_postings = partial(_build_postings, filters, n_buckets)
    postings = map_batches(
        distinct_lines,
        build_postings,
        "bucket int, postings binary",
        POSTING_BATCH_BYTES,
    )
    by_bucket = group_round_robin(postings, "bucket", n_buckets)
    candidates = by_bucket.applyInArrow(
        lambda bucket: _find_candidates(filters, bucket), _CANDIDATE_SCHEMA
    )
    retained_lines = distinct_lines.join(
        _find_near_duplicate_lines(
            texts, materialize_and_clean_shuffle(candidates), filters
        ),
        _LINE_KEY,
        "left_anti",
    )
    return materialize_and_clean_shuffle(
        retained_lines.groupBy("doc_id").agg(F.collect_list("line").alias("kept"))
    )


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, *, report: bool = True
) -> DataFrame:
    """Remove lines whose word set meets the Jaccard similarity threshold with any earlier line.

    Lines are split on line feeds and ordered by ``doc_id``, then by line number. A removed line
    still counts as an earlier match. The result has the columns of ``docs``, with the remaining
    lines as ``text``. ``report`` adds or replaces ``n_lines`` (the line count before removal) and
    ``removed_lines`` (zero-based line numbers).

    Lines without words are always kept. A null text stays null and has no lines. Rows with a null
    ID keep all lines, and rows with duplicate IDs get the same result. Empty input produces an
    empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    filters = JaccardFilters(Fraction(threshold).limit_denominator())
    retained_df = _get_retained_line_numbers(
        select_id_and_text(docs).where("doc_id IS NOT NULL"), filters
    )

    # Use random names for temporary columns to avoid collisions with input columns.
    id_col, retained_col, lines_col, line_numbers_col, removed_col = (
        f"_{uuid.uuid4().hex}" for _ in range(5)
    )
    df = docs.join(
        retained_df.toDF(id_col, retained_col), F.col("doc_id") == F.col(id_col), "left"
    )
    df = df.withColumn(lines_col, F.split(F.col("text").cast("string"), "\n"))
    has_text = F.col("text").isNotNull()
    get_line = partial(F.get, lines_col)
    df = df.withColumn(
        line_numbers_col,
        F.when(has_text, F.sequence(F.lit(0), F.size(lines_col) - 1)).otherwise(
            F.array()
        ),
    )
    removal_candidates = F.array_except(
        line_numbers_col, F.coalesce(retained_col, F.array())
    )
    df = df.withColumn(
        removed_col,
        F.filter(
            removal_candidates,
            lambda n: F.col("doc_id").isNotNull() & get_line(n).rlike(WORD),
        ),
    )
    remaining_lines = F.transform(
        F.array_except(line_numbers_col, removed_col), lambda n: get_line(n)
    )
    output_columns = {"text": F.when(has_text, F.array_join(remaining_lines, "\n"))}
    if report:
        output_columns |= {
            "n_lines": F.size(line_numbers_col).cast("long"),
            "removed_lines": F.col(removed_col),
        }
    return df.withColumns(output_columns).drop(
        id_col, retained_col, lines_col, line_numbers_col, removed_col
    )
