"""Helpers for processing Arrow record batches in Spark tasks."""

from collections.abc import Iterable, Iterator

import pyarrow as pa

Batches = Iterable[pa.RecordBatch]


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows as dicts, converting one at a time because a row may hold an entire file."""
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1).to_pylist()[0]


def coalesce_batches(batches: Batches, min_rows: int) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches so that all but the last have at least ``min_rows`` rows."""
    pending, num_rows = [], 0
    for batch in batches:
        pending.append(batch)
        num_rows += batch.num_rows
        if num_rows >= min_rows:
            yield pa.concat_batches(pending)
            pending, num_rows = [], 0
    if pending:
        yield pa.concat_batches(pending)
