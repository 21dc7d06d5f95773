"""Groups of rows inside Spark tasks, from rows that are sorted by their keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[dict[str, np.ndarray]]:
    """The columns of each group of rows with equal ``keys`` (whole numbers without nulls).

    Groups may cross batches. One group is in memory at a time, next to the batch that it ends in.
    """
    held: dict[str, np.ndarray] | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = {name: batch[name].to_numpy(zero_copy_only=False) for name in batch.schema.names}
        if held is not None:
            rows = {name: np.concatenate([held[name], column]) for name, column in rows.items()}
        changes = np.zeros(len(rows[keys[0]]) - 1, bool)
        for key in keys:
            changes |= rows[key][1:] != rows[key][:-1]
        starts = [0, *(np.flatnonzero(changes) + 1).tolist()]
        for start, end in zip(starts, starts[1:]):
            yield {name: column[start:end] for name, column in rows.items()}
        held = {name: column[starts[-1]:] for name, column in rows.items()}
    if held is not None:
        yield held
