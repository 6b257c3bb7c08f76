"""Near-duplicate detection by self-joining a corpus on the Jaccard similarity of word n-grams.

Identical texts are deduplicated first. The distinct texts are bucketed by MinHash band, candidates
are pruned by Bayesian comparison of their signatures, and the remaining pairs are verified by exact
Jaccard similarity. Pairs are never materialised as rows: large buckets are split into tiles of
bounded size, each tile's candidate pairs are shuffled as a bit matrix, and verification returns
each member's link count and one edge that preserves connectivity.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.arrays import Ragged, range_pairs, run_start_mask
from comptoir.llm.minhash import MinHash
from comptoir.llm.tasks import (
    Columns,
    select_id_and_text,
    map_batches,
    materialize_and_clean_shuffle,
    materialize_compacted,
)
from comptoir.llm.words import Words, ngram_hashes, ngram_ids, pad_rows
from comptoir.operators.components import connected_components
from comptoir.operators.presence import split_by_bitmap_filter
from comptoir.operators.skew import skew_join

# Each bucket is hash-partitioned into blocks of about this size. A tile is a pair of its blocks.
BLOCK_TEXTS = 512
BLOCK_BYTES = 2**22
MATRIX_CELLS = 2**21

_TILE_KEY = ["bucket", "band", "low", "high"]


def _pad_to_ngram_size(words: Ragged, size: int) -> Ragged:
    return pad_rows(
        words, np.where(words.lengths > 0, np.maximum(words.lengths, size), 0)
    )


def _compute_signatures(minhash: MinHash, size: int, batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    ngrams = ngram_hashes(_pad_to_ngram_size(words.hashes(), size), size)
    signatures = Ragged(
        minhash.signatures(ngrams).ravel(), np.arange(len(batch) + 1) * minhash.size
    )
    is_excluded = (ngrams.lengths == 0) | batch["doc_id"].is_null().to_numpy(
        zero_copy_only=False
    )
    digests = pa.array(
        list(map(xxhash.xxh3_128_digest, words.texts)), pa.binary(), mask=is_excluded
    )
    return batch["doc_id"], digests, words.texts.lengths, signatures.to_bytes()


def _build_tiles(distinct_docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Tile each bucket of two or more texts, listing each tile's ``members`` and signatures."""
    band_bytes = 2 * minhash.band_size
    banded = distinct_docs.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(minhash.bands - 1)))
    )
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    entries = banded.select(bucket.alias("bucket"), "band", "doc_id", "bytes")
    n_blocks = F.ceil(
        F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("bytes") / BLOCK_BYTES)
    )
    buckets = entries.groupBy("bucket").agg(
        n_blocks.alias("blocks"), F.count("*").alias("texts")
    )
    buckets = materialize_compacted(buckets.where("texts > 1").drop("texts"))

    candidates = skew_join(
        entries.drop("bytes"), buckets, "bucket", spread_by="doc_id", how="inner"
    )
    candidates = candidates.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    with_signatures = candidates.join(
        distinct_docs.select("doc_id", "signature"), "doc_id"
    )
    tiled = with_signatures.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    tiled = tiled.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    member = F.struct(
        (F.col("block") > F.col("low")).alias("is_high"), "doc_id", "signature"
    )
    return tiled.groupBy(_TILE_KEY).agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )


def _iter_candidate_pairs(
    minhash: MinHash, tiles: pa.RecordBatch, is_high: Ragged
) -> Iterator[np.ndarray]:
    """Yield candidate pairs of member indices in order, each only for its first matching band."""
    signatures = Ragged.from_bytes(
        tiles["members"].flatten().field("signature"), np.uint16
    )
    signatures = signatures.values.reshape(-1, minhash.size)
    keys = minhash.band_keys(signatures)
    tile_idx = is_high.owners
    bands = tiles["band"].to_numpy()[tile_idx]
    starts = is_high.offsets[tile_idx]
    is_diagonal = (tiles["low"].to_numpy() == tiles["high"].to_numpy())[tile_idx]
    low_block_ends = starts + is_high.count(~is_high.values)[tile_idx] * is_high.values
    for pairs in range_pairs(
        starts, np.where(is_diagonal, np.arange(len(tile_idx)), low_block_ends)
    ):
        pairs = np.stack(pairs)
        for band, band_keys in enumerate(keys):
            in_later_band = bands[pairs[0]] > band
            if not in_later_band.any():
                break
            pairs = pairs[
                :, ~in_later_band | (band_keys[pairs[0]] != band_keys[pairs[1]])
            ]
        yield minhash.promising(signatures, pairs)


def _prune_tiles(minhash: MinHash, tiles: pa.RecordBatch) -> Columns:
    """For each tile with candidate pairs, return the paired members and a bit matrix of the pairs."""
    is_high = Ragged.from_lists(tiles["members"], "is_high")
    doc_ids = Ragged.from_lists(tiles["members"], "doc_id").values
    pairs = np.concatenate(list(_iter_candidate_pairs(minhash, tiles, is_high)), axis=1)
    pair_offsets = np.searchsorted(pairs[0], is_high.offsets)
    nonempty_tiles = np.flatnonzero(np.diff(pair_offsets))
    members = []
    matrices = []
    for tile_idx in nonempty_tiles.tolist():
        start, end = is_high.offsets[tile_idx : tile_idx + 2]
        matrix = np.zeros((end - start, end - start), bool)
        matrix[
            *(pairs[:, pair_offsets[tile_idx] : pair_offsets[tile_idx + 1]] - start)
        ] = True
        is_paired = matrix.any(axis=0) | matrix.any(axis=1)
        members.append(doc_ids[start:end][is_paired])
        matrices.append(np.packbits(matrix[is_paired][:, is_paired]).tobytes())
    return *tiles.select(_TILE_KEY).take(nonempty_tiles).columns, members, matrices


def _count_ngram_overlaps(ngrams: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Count the distinct n-grams in each row and those shared by each pair of rows."""
    n_rows = len(ngrams)
    keys = np.sort(ngrams.values * n_rows + ngrams.owners)
    ngram, row = np.divmod(keys[run_start_mask(keys)], n_rows)
    sizes = np.bincount(row, minlength=n_rows)
    is_run_start = run_start_mask(ngram)
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    row = row[is_shared]
    column = np.cumsum(is_run_start[is_shared]) - 1
    overlaps = np.zeros((n_rows, n_rows), np.int64)
    n_columns = np.count_nonzero(is_run_start & is_shared)
    chunk_size = min(MATRIX_CELLS // n_rows, n_columns) + 1
    for chunk_start in range(0, n_columns, chunk_size):
        start, end = np.searchsorted(column, [chunk_start, chunk_start + chunk_size])
        incidence = np.zeros((n_rows, chunk_size), np.float32)
        incidence[row[start:end], column[start:end] - chunk_start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return sizes, overlaps


def _find_component_roots(adjacency: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the smallest id in each member's connected component within one tile."""
    roots = doc_ids.copy()
    unvisited = adjacency.any(axis=0)
    for member in np.argsort(doc_ids).tolist():
        frontier = [member] if unvisited[member] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = doc_ids[member], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _verify_candidates(
    threshold: Fraction, size: int, tiles: pa.RecordBatch
) -> Columns:
    members = tiles["members"].flatten()
    ngrams = ngram_ids(
        _pad_to_ngram_size(Words(members.field("text")).ids(), size), size
    )
    doc_ids = Ragged.from_lists(tiles["members"], "doc_id")
    copies = members.field("copies").to_numpy()
    link_counts, roots = [], []
    for start, ids, bits in zip(
        doc_ids.offsets, doc_ids, Ragged.from_bytes(tiles["pairs"])
    ):
        n_docs = len(ids)
        offsets = ngrams.offsets[start : start + n_docs + 1]
        sizes, overlaps = _count_ngram_overlaps(
            Ragged(ngrams.values[offsets[0] : offsets[-1]], offsets - offsets[0])
        )
        union_sizes = sizes + sizes[:, None] - overlaps
        adjacency = (
            np.unpackbits(bits, count=n_docs * n_docs)
            .reshape(n_docs, n_docs)
            .view(bool)
        )
        adjacency = (adjacency | adjacency.T) & (
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        )
        link_counts.append(adjacency @ copies[start : start + n_docs])
        roots.append(_find_component_roots(adjacency, ids))
    return doc_ids.values, np.concatenate(link_counts), np.concatenate(roots)


def _build_similarity_links(
    texts: DataFrame, distinct_docs: DataFrame, minhash: MinHash, size: int
) -> DataFrame:
    """Return the linked document count (``links``) and component ``root`` per tile and text."""
    schema = (
        "bucket long, band int, low long, high long, members array<long>, pairs binary"
    )
    pruned = materialize_and_clean_shuffle(
        map_batches(
            _build_tiles(distinct_docs, minhash), partial(_prune_tiles, minhash), schema
        )
    )
    tile_members = pruned.select(
        *_TILE_KEY, F.posexplode("members").alias("seat", "doc_id")
    )
    candidate_texts = split_by_bitmap_filter(texts, tile_members, ["doc_id"])[
        0
    ].dropDuplicates(["doc_id"])
    members_with_text = tile_members.join(candidate_texts, "doc_id").join(
        distinct_docs.select("doc_id", "copies"), "doc_id"
    )
    members = F.sort_array(F.collect_list(F.struct("seat", "doc_id", "copies", "text")))
    tiles_with_text = (
        members_with_text.groupBy(_TILE_KEY)
        .agg(members.alias("members"))
        .join(pruned.drop("members"), _TILE_KEY)
    )
    verify = partial(
        _verify_candidates, Fraction(minhash.threshold).limit_denominator(), size
    )
    verified = map_batches(
        tiles_with_text.drop(*_TILE_KEY), verify, "doc_id long, links long, root long"
    )
    return materialize_and_clean_shuffle(verified.where("links > 0"))


def cluster_near_duplicates(
    docs: DataFrame, ngram: int = 5, minhash: MinHash = MinHash()
) -> DataFrame:
    """Link and cluster documents whose n-gram Jaccard similarity reaches ``minhash.threshold``.

    Returns ``doc_id``, ``n_links`` (the number of other documents linked to it) and ``class_id``
    (the smallest id in its connected component). There are no false positive links; see
    :class:`MinHash` for the false negative rate.

    A text of fewer than ``ngram`` words is treated as a single n-gram. Rows with null text, no
    words or a null id have no links and form singleton clusters. Rows with the same id count once
    and get the same result. Other columns are dropped, and empty input gives an empty result.
    """
    texts = select_id_and_text(docs)
    schema = "doc_id long, digest binary, bytes long, signature binary"
    signatures = materialize_and_clean_shuffle(
        map_batches(texts, partial(_compute_signatures, minhash, ngram), schema)
    )
    distinct_docs = materialize_and_clean_shuffle(
        signatures.where("digest IS NOT NULL")
        .groupBy("digest", "bytes", "signature")
        .agg(
            F.min("doc_id").alias("doc_id"), F.count_distinct("doc_id").alias("copies")
        )
    )
    links = _build_similarity_links(texts, distinct_docs, minhash, ngram)
    labels = connected_components(links.selectExpr("doc_id AS a", "root AS b"))
    cluster_ids = labels.groupBy("label").agg(F.min("node").alias("class_id"))
    clusters = skew_join(labels, cluster_ids, "label", spread_by="node").selectExpr(
        "node AS doc_id", "class_id"
    )

    by_digest = (
        distinct_docs.join(clusters, "doc_id", "left")
        .join(
            links.groupBy("doc_id").agg(F.sum("links").alias("links")), "doc_id", "left"
        )
        .selectExpr(
            "digest",
            "coalesce(class_id, doc_id) AS class_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    duplicates = materialize_and_clean_shuffle(by_digest.where("n_links > 0"))
    joined = skew_join(
        signatures.select("doc_id", "digest"), duplicates, "digest", spread_by="doc_id"
    )
    return joined.selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )
