"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005), too wide for a single machine.

The sketch only detects duplicates, so counters saturate at two. Each partition's sketch is sparse
and is serialized as a sorted list of cell indices, with saturated cells listed twice. Every row of
the sketch is split into shards. One task sums a shard's counters across all partitions and returns,
for each partition, the saturated cells among those it incremented.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from comptoir.llm.arrays import Ragged, mix64, lengths_to_offsets, run_start_mask

PART_SCHEMA = "block int, shard int, cells binary"


def _encode_delta_varint(cells: Ragged) -> pa.Array:
    """Delta-encode sorted, non-empty rows as 7-bit varints. The high bit marks the last byte."""
    deltas = np.diff(cells.values, prepend=0)
    deltas[cells.offsets[:-1]] = cells.values[cells.offsets[:-1]]
    byte_counts = np.ones(len(deltas), np.uint8)
    for bits in range(7, int(deltas.max(initial=0)).bit_length(), 7):
        byte_counts += deltas >= 1 << bits
    byte_offsets = lengths_to_offsets(byte_counts)
    data = np.zeros(byte_offsets[-1], np.uint8)
    data[byte_offsets[1:] - 1] = deltas & 127 | 128
    for byte_pos in range(1, byte_counts.max(initial=0)):
        indices = np.flatnonzero(byte_counts > byte_pos)
        data[byte_offsets[indices + 1] - 1 - byte_pos] = (
            deltas[indices] >> 7 * byte_pos & 127
        )
    return Ragged(data, byte_offsets[cells.offsets]).to_bytes()


def _decode_delta_varint(column: pa.ChunkedArray) -> Ragged:
    data = Ragged.from_bytes(column)
    ends = np.flatnonzero(data.values > 127)
    byte_counts = np.diff(ends, prepend=-1)
    deltas = (data.values[ends] & 127).astype(np.int64)
    for byte_pos in range(1, byte_counts.max(initial=0)):
        indices = np.flatnonzero(byte_counts > byte_pos)
        deltas[indices] |= (
            data.values[ends[indices] - byte_pos].astype(np.int64) << 7 * byte_pos
        )
    offsets = np.searchsorted(ends, data.offsets)
    prefix_sums = lengths_to_offsets(deltas)
    return Ragged(
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


@dataclass(frozen=True)
class CountMin:
    """Sketch dimensions: ``depth`` rows of ``shards * shard_cells`` counters each."""

    depth: int
    shards: int
    shard_cells: int

    def _cells(self, hashes: np.ndarray, row: int) -> np.ndarray:
        width = self.shards * self.shard_cells
        return (mix64(hashes + np.uint64(row)) % np.uint64(width)).view(
            np.int64
        ) + row * width

    def _row_parts(self, block_id: int, hashes: np.ndarray, row: int) -> pa.Table:
        cells = np.sort(self._cells(hashes, row))
        cells = np.append(cells[:2], cells[2:][cells[2:] != cells[:-2]])
        shards, local_cells = np.divmod(cells, self.shard_cells)
        starts = np.flatnonzero(run_start_mask(shards))
        encoded = _encode_delta_varint(
            Ragged(local_cells, np.append(starts, len(cells)))
        )
        columns = [
            np.full(len(starts), block_id, np.int32),
            shards[starts].astype(np.int32),
            encoded,
        ]
        return pa.table(columns, ["block", "shard", "cells"])

    def sketch(self, block_id: int, hashes: np.ndarray) -> pa.Table:
        """Build one partition's sketch, returning one part per non-empty shard."""
        return pa.concat_tables(
            self._row_parts(block_id, hashes, row) for row in range(self.depth)
        )

    def merge(self, parts: pa.Table) -> pa.Table:
        """Sum all parts of one shard and filter each to the cells with a total of at least two."""
        cells = _decode_delta_varint(parts["cells"])
        merged = np.sort(cells.values)
        is_saturated = np.zeros(self.shard_cells, bool)
        is_saturated[merged[~run_start_mask(merged)]] = True
        cells = cells.where(is_saturated[cells.values])
        non_empty = np.flatnonzero(cells.lengths)
        part_keys = parts.select(["block", "shard"]).take(non_empty)
        return part_keys.append_column(
            "cells", _encode_delta_varint(cells.take(non_empty))
        )

    def repeated(self, hashes: np.ndarray, merged_parts: pa.Table) -> np.ndarray:
        """Return the indices of items with an estimated count of two (no false negatives)."""
        cells = _decode_delta_varint(merged_parts["cells"])
        shards = merged_parts["shard"].to_numpy().astype(np.int64)
        shard_offsets = np.repeat(shards * self.shard_cells, cells.lengths)
        saturated = np.sort(
            np.append(cells.values + shard_offsets, np.iinfo(np.int64).max)
        )
        indices = np.arange(len(hashes))
        for row in range(self.depth):
            query_cells = self._cells(hashes[indices], row)
            indices = indices[
                saturated[np.searchsorted(saturated, query_cells)] == query_cells
            ]
        return indices
