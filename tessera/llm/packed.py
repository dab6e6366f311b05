"""Deal numpy columns out to buckets through a Spark shuffle.

A task packs its records into one row per bucket, each column as bytes. That
moves millions of records without a JVM row for each, and the receiving task
gets whole arrays to sort.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def packed_schema(types: dict[str, str]) -> str:
    """The Spark schema of packed rows for columns of the given numpy types."""
    return ", ".join(["bucket int", *(f"`{name}` binary" for name in types)])


def pack(columns: dict[str, np.ndarray], bucket: np.ndarray, types: dict[str, str]) -> pa.RecordBatch:
    """One row per bucket that has records."""
    order = np.argsort(bucket, kind="stable")
    values, first = np.unique(bucket[order], return_index=True)
    bounds = [*first.tolist(), len(order)]
    out = [pa.array(values, pa.int32())]
    for name, kind in types.items():
        column = columns[name].astype(kind, copy=False)[order]
        out.append(pa.array([column[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()))
    return pa.RecordBatch.from_arrays(out, ["bucket", *types])


def unpack(batches: Iterable[pa.RecordBatch], types: dict[str, str]) -> dict[str, np.ndarray]:
    """All records of a partition, column by column."""
    parts: dict[str, list[bytes]] = {name: [] for name in types}
    for batch in batches:
        for name in types:
            parts[name].extend(batch.column(batch.schema.get_field_index(name)).to_pylist())
    return {name: np.frombuffer(b"".join(parts[name]), kind) for name, kind in types.items()}


def by_key(key: np.ndarray, values: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per distinct key, with its values as lists."""
    order = np.argsort(key, kind="stable")
    keys, first = np.unique(key[order], return_index=True)
    offsets = pa.array(np.append(first, len(order)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(v[order], pa.int32())) for v in values.values()]
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), *lists], ["key", *values])
