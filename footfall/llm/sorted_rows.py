"""Passes over sorted rows that keep only their last row between Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


class SharedKeys:
    """Picks the rows whose key another row has too, from tables sorted by that key.

    However many rows share a key, only the last one waits for the next table."""

    def __init__(self, key: str):
        self.key, self._last, self._last_shared = key, None, False

    def push(self, rows: pa.Table) -> pa.Table:
        """The rows up to the last one that share their key."""
        if not rows.num_rows:
            return rows
        if self._last is not None:
            rows = pa.concat_tables([self._last, rows])
        keys = rows[self.key].to_numpy()
        same = keys[1:] == keys[:-1]
        shared = np.append(self._last_shared, same) | np.append(same, False)
        self._last, self._last_shared = rows.slice(rows.num_rows - 1).combine_chunks(), bool(shared[-1])
        return rows.take(pa.array(np.flatnonzero(shared[:-1])))

    def rest(self) -> pa.Table | None:
        """The very last row, if it shares its key."""
        return self._last if self._last_shared else None
