"""Compact serialization of word positions, for shuffling one posting per word of a corpus.

A packet holds the postings from one batch of documents for one shard: keys and positions as flat
arrays, with run-length encoded document ids. This takes a fraction of the bytes and rows that one
row per position would.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

PACKET_SCHEMA = "shard int, keys binary, places binary, doc_ids binary, runs binary"
POSITIONS_SCHEMA = "doc_id bigint, places array<int>"


def _split_to_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``values`` at ``starts`` and return each slice's bytes as one binary value."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


class Postings(NamedTuple):
    """Parallel arrays of hash ``keys``, their ``doc_ids`` and their word positions (``places``)."""

    keys: np.ndarray
    doc_ids: np.ndarray
    places: np.ndarray

    def where(self, selector: np.ndarray) -> Postings:
        """Select postings by boolean mask or index array."""
        return Postings(
            self.keys[selector], self.doc_ids[selector], self.places[selector]
        )

    def pack(self, shards: np.ndarray) -> pa.RecordBatch:
        """Serialize the postings into one :data:`PACKET_SCHEMA` row per non-empty shard."""
        order = np.argsort(
            shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
        )
        shards, (keys, doc_ids, positions) = shards[order], self.where(order)
        packet_starts = np.flatnonzero(is_new_shard := _mark_run_starts(shards))
        run_starts = np.flatnonzero(is_new_shard | _mark_run_starts(doc_ids))
        first_runs = np.searchsorted(run_starts, packet_starts)
        return pa.record_batch(
            {
                "shard": shards[packet_starts].astype(np.int32),
                "keys": _split_to_binary(keys, packet_starts),
                "places": _split_to_binary(positions.astype(np.int32), packet_starts),
                "doc_ids": _split_to_binary(doc_ids[run_starts], first_runs),
                "runs": _split_to_binary(
                    np.diff(run_starts, append=len(keys)).astype(np.int32), first_runs
                ),
            }
        )

    @classmethod
    def unpack(cls, packets: pa.Table, key_type: type) -> Postings:
        """Deserialize and concatenate the postings in ``packets``."""

        def decode_column(column: str, dtype: type) -> np.ndarray:
            return np.frombuffer(b"".join(packets[column].to_numpy()), dtype)

        doc_ids = np.repeat(
            decode_column("doc_ids", np.int64), decode_column("runs", np.int32)
        )
        return cls(
            decode_column("keys", key_type), doc_ids, decode_column("places", np.int32)
        )

    def by_document(self) -> pa.Table:
        """Group the positions into one :data:`POSITIONS_SCHEMA` row per document."""
        _, doc_ids, positions = self.where(np.lexsort((self.places, self.doc_ids)))
        run_starts = np.flatnonzero(_mark_run_starts(doc_ids))
        position_lists = pa.ListArray.from_arrays(
            np.append(run_starts, len(positions)).astype(np.int32), positions
        )
        return pa.table({"doc_id": doc_ids[run_starts], "places": position_lists})
