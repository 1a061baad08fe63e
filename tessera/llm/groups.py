"""Working through a sorted partition one stretch of whole groups at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Tables that never cut a group, from batches sorted by their first ``keys`` columns.

    A table holds about one batch, or one group where that is larger.
    """
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.zeros(batch.num_rows, bool)
        for column in batch.columns[:keys]:
            values = column.to_numpy(zero_copy_only=False)
            new[1:] |= values[1:] != values[:-1]
        new[0] = bool(held) and any(held[-1].column(i)[-1] != batch.column(i)[0] for i in range(keys))
        starts = np.flatnonzero(new)
        if len(starts):
            last = int(starts[-1])
            yield from _joined([*held, batch.slice(0, last)])
            held = [batch.slice(last)]
        else:
            held.append(batch)
    yield from _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> Iterator[pa.Table]:
    if any(p.num_rows for p in parts):
        yield pa.Table.from_batches(parts).combine_chunks()
