"""Byte-level BPE tokenization with chunk-level deduplication across documents.

Texts are split by content-defined chunking with a rolling hash, so a duplicated passage produces
the same chunks at any offset. Chunks shared by multiple documents are encoded once and joined
back to those documents. Chunk boundaries can fall inside words, where per-chunk token IDs differ
from those of the full text, so an expanding window around each boundary is re-encoded until its
token IDs match the chunks' token IDs at both ends.
"""

import json
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.arrays import (
    Ragged,
    gather_ranges,
    mix64,
    lengths_to_offsets,
    run_start_mask,
)
from comptoir.llm.tasks import (
    Columns,
    select_id_and_text,
    map_batches,
    resident,
    materialize_and_clean_shuffle,
)
from comptoir.llm.tokenizing import (
    ENCODING_TASK_OPTIONS,
    Encoder,
    encoder_for,
    broadcast_tokenizer,
    get_component_steps,
)
from comptoir.operators.presence import split_by_bitmap_filter
from comptoir.operators.skew import skew_join

ROLLING_WINDOW = 16

_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_BASE = 0x9E3779B1

# Byte-level vocabularies map these bytes to their own code points and the rest to U+0100 onwards.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def _broadcast_byte_level_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer and validate that it is byte-level and preserves its input exactly."""
    tokenizer = broadcast_tokenizer(spark, path)
    config = json.loads(tokenizer.value)
    steps = [
        (s["type"], s.get("add_prefix_space"))
        for s in get_component_steps(config["pre_tokenizer"])
    ]
    added_tokens_supported = all(
        all("!" <= char <= "~" for char in token["content"])
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config["added_tokens"]
    )
    if (
        steps != [("ByteLevel", False)]
        or config["normalizer"]
        or not added_tokens_supported
    ):
        raise ValueError(
            f"{path} is not a byte-level BPE that leaves its input unchanged"
        )
    return tokenizer


@resident
def _vocab_bytes(encoder: Encoder) -> Ragged:
    """Return the byte sequence of each token, indexed by token ID."""
    remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
    byte_decoder = dict(enumerate(remapped_bytes, start=0x100))
    tokens = (
        encoder.tokenizer.id_to_token(token_id) or ""
        for token_id in range(encoder.id_count)
    )
    return Ragged.from_bytes(
        pa.array([t.translate(byte_decoder).encode("latin-1") for t in tokens])
    )


def _decode_bytes(encoder: Encoder, ids: Ragged) -> pa.Array:
    tokens = _vocab_bytes(encoder).take(ids.values)
    return Ragged(tokens.values, tokens.offsets[ids.offsets]).to_bytes()


def _decode(encoder: Encoder, ids: Ragged) -> list[str]:
    return [
        content.decode(errors="replace")
        for content in _decode_bytes(encoder, ids).to_pylist()
    ]


def split_into_chunks(texts: Ragged, chunk_bytes: int) -> Ragged:
    """Split texts at UTF-8 character boundaries where the rolling hash is below a threshold."""
    hashes, width = _BYTE_HASHES.take(texts.values), 1
    while width < ROLLING_WINDOW:
        hashes[width:] += hashes[:-width] * np.uint32(pow(_BASE, width, 2**32))
        width *= 2
    cut_points = np.flatnonzero(hashes < 2**32 // chunk_bytes)
    min_chunk_bytes = max(chunk_bytes // 4, ROLLING_WINDOW)
    cut_points = cut_points[texts.values[cut_points] & 0xC0 != 0x80]
    cut_points = cut_points[
        cut_points - texts.offsets[texts.row_at(cut_points)] >= min_chunk_bytes
    ]
    cut_points = cut_points[np.diff(cut_points, prepend=0) >= min_chunk_bytes]
    offsets = np.sort(np.append(cut_points, texts.offsets))
    return Ragged(texts.values, offsets[run_start_mask(offsets)])


def _hash_chunks(chunks: Ragged) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(chunks)
    ).view(np.int64)


def repair_chunk_boundaries(
    encoder: Encoder, texts: Ragged, chunks: Ragged, ids: np.ndarray
) -> Ragged:
    """Reconstruct the token IDs of each full text from the concatenated IDs of its chunks.

    Each chunk boundary is re-encoded as a patch, spanning from a word start before the boundary to
    one after it. The patch expands until each end matches the token ID it replaces or reaches the
    edge of the text.
    """
    token_starts = lengths_to_offsets(_vocab_bytes(encoder).lengths.take(ids))
    is_anchor = np.append(encoder.word_starts(texts.values), True)
    # A chunk's last byte was encoded without the following word, so it cannot anchor a patch.
    is_anchor[chunks.offsets[1:] - 1] = False
    is_anchor[texts.offsets] = True
    anchor_tokens = np.flatnonzero(is_anchor[token_starts])
    anchors = token_starts[anchor_tokens]

    boundaries = np.setdiff1d(chunks.offsets, texts.offsets)
    rows = texts.row_at(boundaries)
    first_anchor, last_anchor = (
        np.searchsorted(anchors, texts.offsets[side]) for side in (rows, rows + 1)
    )
    low = np.searchsorted(anchors, boundaries) - 1
    high = np.searchsorted(anchors, boundaries, "right")
    patch_cache: dict[str, bytes] = {}
    step = 1
    while True:
        # Merge overlapping or adjacent patches within each text.
        low = np.minimum.accumulate(low[::-1])[::-1]
        high = np.maximum.accumulate(high)
        is_patch_start = run_start_mask(rows) | (low > np.roll(high, 1))
        start = low[is_patch_start]
        end = high[np.roll(is_patch_start, -1)]
        patch_texts = (
            gather_ranges(texts.values, anchors[start], anchors[end])
            .to_bytes()
            .view(pa.string())
        )
        patch_texts = patch_texts.to_numpy(zero_copy_only=False)
        cache_misses = [text for text in patch_texts if text not in patch_cache]
        patch_cache.update(
            zip(cache_misses, map(bytes, encoder.encode_plainly(cache_misses)))
        )
        patches = Ragged.from_bytes(
            pa.array(map(patch_cache.get, patch_texts), pa.binary()), ids.dtype
        )

        left_matches = patches.values[patches.offsets[:-1]] == ids[anchor_tokens[start]]
        right_matches = (
            patches.values[patches.offsets[1:] - 1] == ids[anchor_tokens[end] - 1]
        )
        expand_left = ~left_matches & (start > first_anchor[is_patch_start])
        expand_right = ~right_matches & (end < last_anchor[is_patch_start])
        if not (expand_left.any() or expand_right.any()):
            break
        patch_indices = np.cumsum(is_patch_start) - 1
        low = np.maximum(low - step * expand_left[patch_indices], first_anchor)
        high = np.minimum(high + step * expand_right[patch_indices], last_anchor)
        step *= 2

    edges = np.concatenate(
        [[0], anchor_tokens[np.column_stack([start, end]).ravel()], [len(ids)]]
    )
    segments = Ragged(
        np.append(ids, patches.values), np.append(edges, patches.offsets[1:] + len(ids))
    )
    order = np.arange(len(edges) - 1)
    order[1::2] = len(order) + np.arange(len(patches))
    length_deltas = np.bincount(
        rows[is_patch_start], patches.lengths - np.diff(edges)[1::2], len(texts)
    )
    lengths = np.diff(
        np.searchsorted(token_starts, texts.offsets)
    ) + length_deltas.astype(np.int64)
    return Ragged(segments.take(order).values, lengths_to_offsets(lengths))


def _list_chunk_digests(chunk_bytes: int, batch: pa.RecordBatch) -> Columns:
    texts = Ragged.from_bytes(batch["text"])
    chunks = split_into_chunks(texts, chunk_bytes)
    digests = Ragged(
        _hash_chunks(chunks), np.searchsorted(chunks.offsets, texts.offsets)
    )
    return batch["doc_id"], digests.where(chunks.lengths >= chunk_bytes // 4).to_lists()


def _encode_selected_chunks(
    tokenizer: Broadcast, chunk_bytes: int, batch: pa.RecordBatch
) -> Columns:
    chunks = split_into_chunks(Ragged.from_bytes(batch["text"]), chunk_bytes)
    digests = pa.array(_hash_chunks(chunks))
    indices = pc.index_in(batch["wanted"].flatten(), digests).drop_null()
    return (
        digests.take(indices),
        encoder_for(tokenizer.value).encode(chunks.take(indices)).to_bytes(),
    )


def encode_shared_chunks(
    texts: DataFrame, tokenizer: Broadcast, chunk_bytes: int
) -> DataFrame:
    """Encode shared chunks once, collecting their digests and token IDs per document as ``known``."""
    doc_digests = map_batches(
        texts,
        partial(_list_chunk_digests, chunk_bytes),
        "doc_id long, digests array<long>",
    )
    chunk_refs = materialize_and_clean_shuffle(doc_digests).select(
        "doc_id", F.explode(F.array_distinct("digests")).alias("digest")
    )
    doc_id_ranges = chunk_refs.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
    )
    shared_by_first_doc = doc_id_ranges.where("doc_id < last").groupBy("doc_id")
    digests_to_encode = materialize_and_clean_shuffle(
        shared_by_first_doc.agg(F.collect_list("digest").alias("wanted"))
    )

    source_docs = split_by_bitmap_filter(texts, digests_to_encode, ["doc_id"])[0].join(
        digests_to_encode, "doc_id"
    )
    encode = partial(_encode_selected_chunks, tokenizer, chunk_bytes)
    encoded_chunks = map_batches(
        source_docs, encode, "digest long, ids binary", **ENCODING_TASK_OPTIONS
    )
    encoded_chunks = materialize_and_clean_shuffle(
        encoded_chunks.dropDuplicates(["digest"])
    )
    matched_chunks = skew_join(
        chunk_refs, encoded_chunks, "digest", spread_by="doc_id", how="inner"
    )
    return matched_chunks.groupBy("doc_id").agg(
        F.collect_list(F.struct("digest", "ids")).alias("known")
    )


def _encode_texts(
    tokenizer: Broadcast, chunk_bytes: int, decode: bool, batch: pa.RecordBatch
) -> Columns:
    encoder = encoder_for(tokenizer.value)
    texts = Ragged.from_bytes(batch["text"])
    chunks = split_into_chunks(texts, chunk_bytes)
    shared_chunks = batch["known"].flatten()
    cached_ids = shared_chunks.field("ids").take(
        pc.index_in(_hash_chunks(chunks), shared_chunks.field("digest"))
    )
    # Guard against hash collisions: reuse token IDs only if they decode to the chunk's bytes.
    decoded_bytes = _decode_bytes(encoder, Ragged.from_bytes(cached_ids, encoder.dtype))
    is_cache_miss = pc.not_equal(decoded_bytes, chunks.to_bytes())
    new_ids = encoder.encode(chunks.take(pc.indices_nonzero(is_cache_miss))).to_bytes()
    chunk_ids = Ragged.from_bytes(
        pc.replace_with_mask(cached_ids, is_cache_miss, new_ids), encoder.dtype
    )
    ids = repair_chunk_boundaries(encoder, texts, chunks, chunk_ids.values)

    cumulative_reused_bytes = lengths_to_offsets(
        np.where(is_cache_miss.to_numpy(zero_copy_only=False), 0, chunks.lengths)
    )
    return (
        batch["doc_id"],
        Ragged(ids.values.astype(np.int32), ids.offsets).to_lists(),
        np.diff(
            cumulative_reused_bytes[np.searchsorted(chunks.offsets, texts.offsets)]
        ),
        *([_decode(encoder, ids)] if decode else []),
    )


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    chunk_bytes: int = 512,
    decode: bool = False,
) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``token_ids`` and ``reused_bytes`` (from shared chunks).

    Token IDs match those from encoding the full text with the tokenizers library and
    ``add_special_tokens=False``, regardless of the target chunk size ``chunk_bytes``. If ``decode``
    is true, a ``decoded`` column is added with the text that :func:`decode_documents` would return,
    at lower cost.

    Null or empty text produces no tokens. Every row is encoded, including duplicates and rows with
    a null ``doc_id``. Other columns are dropped, and empty input produces empty output. Text is
    shuffled only for documents that may share a chunk.
    """
    tokenizer = _broadcast_byte_level_tokenizer(docs.sparkSession, tokenizer_path)
    texts = select_id_and_text(docs)
    shared_chunks = materialize_and_clean_shuffle(
        encode_shared_chunks(texts.where("doc_id IS NOT NULL"), tokenizer, chunk_bytes)
    )
    candidate_docs, unmatched_docs = split_by_bitmap_filter(
        texts, shared_chunks, ["doc_id"]
    )
    encoder_input = candidate_docs.join(shared_chunks, "doc_id", "left").unionByName(
        unmatched_docs, allowMissingColumns=True
    )
    schema = (
        "doc_id long, token_ids array<int>, reused_bytes long"
        + ", decoded string" * decode
    )
    encode = partial(_encode_texts, tokenizer, chunk_bytes, decode)
    return map_batches(encoder_input, encode, schema, **ENCODING_TASK_OPTIONS)


def decode_documents(encoded_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids``, including special tokens, and return ``doc_id`` and ``text``.

    Null and out-of-vocabulary IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    tokenizer = _broadcast_byte_level_tokenizer(
        encoded_docs.sparkSession, tokenizer_path
    )

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        encoder = encoder_for(tokenizer.value)
        ids = Ragged.from_lists(batch["token_ids"])
        in_vocab = (ids.values >= 0) & (ids.values < encoder.id_count)
        return batch["doc_id"], _decode(encoder, ids.where(in_vocab))

    decoder_input = encoded_docs.select(
        F.col("doc_id").cast("long"), F.array_compact("token_ids")
    )
    schema = "doc_id long, text string"
    return map_batches(
        decoder_input.toDF("doc_id", "token_ids"),
        decode_batch,
        schema,
        **ENCODING_TASK_OPTIONS,
    )
