"""Sets of hashes that parts of a corpus exchange, packed as bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Stands for a null doc_id: later than any other document.
LAST = np.int64(2**63 - 1)


def doc_ids(part: pa.Table) -> np.ndarray:
    return part.column("doc_id").combine_chunks().fill_null(int(LAST)).to_numpy(zero_copy_only=False)


def among(values: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which of ``values`` are in the sorted ``found``."""
    if not len(found):
        return np.zeros(len(values), bool)
    return found[np.minimum(np.searchsorted(found, values), len(found) - 1)] == values


def lowest(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes, ascending, with the smallest document of each."""
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
    return hashes[first], np.minimum.reduceat(docs[order], first) if len(first) else docs[:0]


def packed(columns: dict[str, np.ndarray], cuts: np.ndarray, **same: int) -> pa.Table:
    """One row per stretch between ``cuts``, each column's numbers as bytes."""
    some = np.flatnonzero(np.diff(cuts))
    out = {"bucket": pa.array(some, pa.int32())} | {k: pa.array([v] * len(some), pa.int32()) for k, v in same.items()}
    return pa.table(out | {k: pa.array([v[cuts[i]:cuts[i + 1]].tobytes() for i in some], pa.binary()) for k, v in columns.items()})


def unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in column.to_pylist()]
