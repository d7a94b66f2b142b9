"""Bloom filters over 64-bit hashes: which values occur, and which occur more than once.

Tasks build partial filters over their own rows, which are joined segment by segment.
A bit that two partial filters both hold once is held twice. A filter follows the number
of values up to ``MOST_BITS``, so it can be sent to every task. Beyond that more values
pass that should not, and none is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PROBES = 4
SEGMENT_BITS = 1 << 20
#: 32 MB.
MOST_BITS = 1 << 28


def _positions(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """The filter positions of each hash, one row per probe."""
    h = hashes.view(np.uint64)
    step = (h >> np.uint64(32)) | np.uint64(1)
    return np.stack([(h + np.uint64(i) * step) & np.uint64(n_bits - 1) for i in range(PROBES)])


def _set(packed: np.ndarray, positions: np.ndarray) -> None:
    np.bitwise_or.at(packed, positions >> np.uint64(3), np.uint8(128) >> (positions & np.uint64(7)).astype(np.uint8))


def _held(packed: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return ((packed[positions >> np.uint64(3)] >> (7 - (positions & np.uint64(7))).astype(np.uint8)) & 1).all(axis=0)


def holds(packed: bytes, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` the filter may hold."""
    return _held(np.frombuffer(packed, np.uint8), _positions(hashes, 8 * len(packed)))


def build_filter(hashes: DataFrame, twice: bool = False) -> bytes:
    """The filter of the first column's values, or of those that occur more than once."""
    n_bits = min(MOST_BITS, 1 << max(13, (16 * hashes.count()).bit_length()))
    segment = min(n_bits, SEGMENT_BITS) // 8
    schema = "segment long, once binary, twice binary"

    def rows(parts):
        for i, once, more in parts:
            yield pa.RecordBatch.from_pydict({"segment": [i], "once": [once.tobytes()], "twice": [more.tobytes()]})

    def partial(batches):
        once, more = np.zeros(n_bits // 8, np.uint8), np.zeros(n_bits // 8, np.uint8)
        for batch in batches:
            values, counts = np.unique(batch.column(0).to_numpy(), return_counts=True)
            at = _positions(values, n_bits)
            _set(more, at[:, (counts > 1) | _held(once, at)])
            _set(once, at)
        cuts = range(0, n_bits // 8, segment)
        yield from rows((i // segment, once[i:i + segment], more[i:i + segment]) for i in cuts if once[i:i + segment].any())

    def merged(batches):
        filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for i, *new in zip(*(c.to_pylist() for c in batch.columns)):
                new_once, new_more = (np.frombuffer(x, np.uint8) for x in new)
                if i in filters:
                    once, more = filters[i]
                    new_once, new_more = once | new_once, more | new_more | (once & new_once)
                filters[i] = new_once, new_more
        yield from rows((i, *both) for i, both in filters.items())

    result = bytearray(n_bits // 8)
    parts = hashes.mapInArrow(partial, schema).repartition(n_bits // 8 // segment, "segment").mapInArrow(merged, schema)
    for row in parts.select("segment", "twice" if twice else "once").toLocalIterator():
        result[row[0] * segment:(row[0] + 1) * segment] = row[1]
    return bytes(result)
