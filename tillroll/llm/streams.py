"""Read the sorted rows of a partition a few whole groups at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[pa.Table]:
    """Yield tables of about ``rows`` rows that never split a group.

    The batches must be sorted so that rows with equal ``keys`` (integers) follow
    each other. Memory is bounded by ``rows`` plus the largest group.
    """
    held: list[pa.Table] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(pa.Table.from_batches([batch]))
        size += batch.num_rows
        if size < rows:
            continue
        table = pa.concat_tables(held)
        columns = [table.column(k).to_numpy() for k in keys]
        last = np.logical_and.reduce([c == c[-1] for c in columns])
        cut = len(last) - int(last[::-1].argmin()) if not last.all() else 0
        if cut:
            yield table.slice(0, cut)
        held, size = [table.slice(cut)], table.num_rows - cut
    if size:
        yield pa.concat_tables(held)
