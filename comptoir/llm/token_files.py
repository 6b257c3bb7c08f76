"""A compact binary format for tokenized corpora that a training loop can read with numpy alone.

Token ids are replaced by their frequency rank, most frequent first, so that common tokens take one
byte in Stream VByte. A dataset is a folder containing:

- ``<start>.tokens`` files, named by global token offset so that they sort in corpus order. Each
  file is a sequence of blocks. A block consists of a ``HEADER``, one ``ENTRY_DTYPE`` record per
  document, the control bytes and the data bytes.
- ``ranks.bin``, which holds ``MAGIC`` followed by the token id of each rank as uint32. It is
  written last as a commit marker, so a folder without it is an incomplete dataset.

All numbers are little-endian.
"""

import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm import stream_vbyte
from comptoir.llm.arrays import Ragged, lengths_to_offsets
from comptoir.llm.tasks import Batches, Columns, select_id_and_text, map_partitions
from comptoir.llm.tokenizing import (
    ENCODING_TASK_OPTIONS,
    encoder_for,
    broadcast_tokenizer,
)
from comptoir.sources import files, scratch
from comptoir.sources.workers import lean_jobs, setting, materialize_and_clean_shuffle

MAGIC = b"SVB1"
# Magic, global token offset, document count, data size in bytes, CRC-32 of the block body.
HEADER = struct.Struct("<4sQIQI")
ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
RANKS_FILE = "ranks.bin"

_BLOCKS_SCHEMA = """
    part int, offset long, n_tokens long, entries binary, ids binary,
    counts array<struct<id: int, count: int>>"""


def _tokenize(tokenizer: Broadcast, end_id: int, batches: Batches) -> Iterator[Columns]:
    """Yield one row per batch with its raw token ids, token counts and offset in the partition."""
    encoder, offset = encoder_for(tokenizer.value), 0
    dtype = np.promote_types(encoder.dtype, np.min_scalar_type(end_id))
    for batch in batches:
        encoded = encoder.encode(Ragged.from_bytes(batch["text"]))
        ids = np.insert(encoded.values.astype(dtype), encoded.offsets[1:], end_id)
        entries = np.empty(len(batch), ENTRY_DTYPE)
        entries["doc_id"] = batch["doc_id"].fill_null(0)
        entries["has_id"] = batch["doc_id"].is_valid()
        entries["n_tokens"] = encoded.lengths + 1
        counts = np.bincount(ids).astype(np.int32)
        used_ids = np.flatnonzero(counts).astype(np.int32)
        id_counts = pa.StructArray.from_arrays(
            [used_ids, counts[used_ids]], ["id", "count"]
        )
        row = (
            TaskContext.get().partitionId(),
            offset,
            len(ids),
            entries.tobytes(),
            ids.tobytes(),
        )
        yield *([value] for value in row), pa.ListArray.from_arrays(
            [0, len(used_ids)], id_counts
        )
        offset += len(ids)


def pack_block(start: int, entries: bytes, ranks: np.ndarray) -> bytes:
    """Serialize document entries and token ranks into a checksummed block."""
    control, data = stream_vbyte.encode(ranks)
    body = b"".join([entries, control, data])
    n_docs = len(entries) // ENTRY_DTYPE.itemsize
    return HEADER.pack(MAGIC, start, n_docs, len(data), zlib.crc32(body)) + body


def unpack_blocks(content: np.ndarray) -> Iterator[tuple[int, np.ndarray, Ragged]]:
    """Parse a file's bytes, yielding each block's token offset, entries and per-document ranks."""
    while len(content):
        if len(content) < HEADER.size or bytes(content[: len(MAGIC)]) != MAGIC:
            raise ValueError("not a block of token ids")
        _, start, n_docs, data_size, checksum = HEADER.unpack_from(content)
        body = content[HEADER.size :]
        control_start = n_docs * ENTRY_DTYPE.itemsize
        entries = np.frombuffer(body, ENTRY_DTYPE, n_docs)
        offsets = lengths_to_offsets(entries["n_tokens"])
        data_start = control_start + stream_vbyte.control_size(offsets[-1])
        end = data_start + data_size
        if zlib.crc32(body[:end]) != checksum:
            raise ValueError(f"the block that starts at id {start} is damaged")
        ranks = stream_vbyte.decode(
            body[control_start:data_start], body[data_start:end], offsets[-1]
        )
        yield start, entries, Ragged(ranks, offsets)
        content = body[end:]


def _write_file_atomically(folder: str, name: str, chunks: Iterable[bytes]) -> None:
    """Write to a hidden temporary file and rename it, so failed or retried attempts are safe."""
    if folder.startswith("file:"):
        fs = LocalFileSystem()
        path = folder.removeprefix("file:")
    else:
        # Hadoop and Arrow use different URI schemes for S3.
        fs, path = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))
    temp_path = f"{path}/_{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as stream:
        for chunk in chunks:
            stream.write(chunk)
    fs.move(temp_path, f"{path}/{name}")


def _write_files(
    folder: str, file_tokens: int, layout: Broadcast, batches: Batches
) -> Iterator[Columns]:
    """Write contiguous blocks to the same file, rolling over once it reaches ``file_tokens``."""
    partition_starts, id_to_rank = layout.value

    def iter_file_blocks() -> Iterator[tuple[int, bytes]]:
        file_start = end = None
        for row in (row for batch in batches for row in batch.to_pylist()):
            start = partition_starts[row["part"]] + row["offset"]
            if start != end or start - file_start >= file_tokens:
                file_start = start
            end = start + row["n_tokens"]
            ids = np.frombuffer(row["ids"], f"u{len(row['ids']) // row['n_tokens']}")
            yield file_start, pack_block(start, row["entries"], id_to_rank.take(ids))

    for file_start, blocks in groupby(iter_file_blocks(), lambda pair: pair[0]):
        _write_file_atomically(
            folder, name := f"{file_start:020d}.tokens", (block for _, block in blocks)
        )
        yield [[name]]


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    *,
    end_id: int,
    file_tokens: int = 2**23,
) -> int:
    """Tokenize documents into a new or empty folder in ``doc_id`` order; return the token count.

    Each text is encoded with ``add_special_tokens=False`` and followed by ``end_id``, so a null or
    empty text produces only that id. Every row is written, including duplicates. Rows with a null
    ``doc_id`` sort first, and ties are broken by a hash of the text. Other columns are ignored.
    Empty input produces a dataset with no ``.tokens`` files.

    A file is closed after the block that brings it to ``file_tokens`` tokens, so it fits in memory
    regardless of corpus size. The executors write the files through ``pyarrow.fs``.
    """
    spark = docs.sparkSession
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must fit a non-negative 32-bit integer")
    files.make_folder(spark, folder)
    if spark.read.format("binaryFile").load(folder).inputFiles():
        raise FileExistsError(folder)

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    tokenize = partial(_tokenize, broadcast_tokenizer(spark, tokenizer_path), end_id)
    tokenized = map_partitions(
        sorted_df, tokenize, _BLOCKS_SCHEMA, **ENCODING_TASK_OPTIONS
    )
    # Each row of ``blocks`` takes megabytes, so the Parquet reader's batch size must stay small.
    with scratch.scope(), setting(
        spark, "spark.sql.parquet.columnarReaderBatchSize", "4"
    ):
        blocks = materialize_and_clean_shuffle(tokenized)
        # Safe to collect: one row per vocabulary id and one per partition, respectively.
        counts = (
            blocks.select(F.inline("counts"))
            .groupBy("id")
            .agg(-F.sum("count"))
            .collect()
        )
        sizes = sorted(blocks.groupBy("part").sum("n_tokens").collect())

        rank_to_id = np.array(
            [token for token, _ in sorted(counts, key=lambda row: row[::-1])], "<u4"
        )
        id_to_rank = np.zeros(rank_to_id.max(initial=0) + 1, np.uint32)
        id_to_rank[rank_to_id] = np.arange(len(rank_to_id))
        starts = list(accumulate((size for _, size in sizes), initial=0))
        partition_starts = {
            partition_id: start for (partition_id, _), start in zip(sizes, starts)
        }
        layout = spark.sparkContext.broadcast((partition_starts, id_to_rank))
        write = partial(
            _write_files, files.qualify_path(spark, folder), file_tokens, layout
        )
        with lean_jobs(spark):
            map_partitions(blocks.drop("counts"), write, "file string").count()
    files.write_bytes(spark, f"{folder}/{RANKS_FILE}", MAGIC + rank_to_id.tobytes())
    return starts[-1]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, and ``token_ids``.

    ``token_ids`` is a binary column of uint32 values, ready for ``numpy.frombuffer``. An incomplete
    dataset or a corrupt block raises an error.
    """
    if not files.exists(spark, f"{folder}/{RANKS_FILE}"):
        raise FileNotFoundError(f"{folder} is not a finished dataset")
    rank_bytes = (
        spark.read.format("binaryFile").load(f"{folder}/{RANKS_FILE}").first().content
    )
    rank_to_id = spark.sparkContext.broadcast(
        np.frombuffer(rank_bytes, "<u4", offset=len(MAGIC))
    )

    def decode_files(batches: Batches) -> Iterator[Columns]:
        for content in (
            row for batch in batches for row in Ragged.from_bytes(batch["content"])
        ):
            for start, entries, ranks in unpack_blocks(content):
                yield (
                    pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
                    start + ranks.offsets[:-1],
                    Ragged(
                        rank_to_id.value.take(ranks.values), ranks.offsets
                    ).to_bytes(),
                )

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.tokens")
        .load(folder)
    )
    schema = "doc_id long, start long, token_ids binary"
    return map_partitions(files_df.select("content"), decode_files, schema)
