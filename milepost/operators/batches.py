"""Helpers for processing Arrow record batches in ``mapInArrow`` tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def iter_chunks(batches: Iterable[pa.RecordBatch], max_rows: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of at most ``max_rows`` rows to bound task memory."""
    buffer, n_buffered = [], 0
    for batch in batches:
        while batch.num_rows:
            head = batch[: max_rows - n_buffered]
            batch = batch[max_rows - n_buffered :]
            buffer.append(head)
            n_buffered += head.num_rows
            if n_buffered == max_rows:
                yield pa.Table.from_batches(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def split_on_value_change(
    batch: pa.Table | pa.RecordBatch, column: str
) -> Iterator[pa.Table | pa.RecordBatch]:
    """Yield slices of consecutive rows that have the same value in a numeric column."""
    values = np.asarray(batch[column])
    boundaries = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)]
    for start, stop in zip(boundaries, boundaries[1:]):
        if start < stop:
            yield batch.slice(start, stop - start)


def factorize(values: pa.ChunkedArray) -> tuple[np.ndarray, int]:
    """Dictionary-encode values, including null. Return the 0-based codes and the distinct count."""
    encoded = values.combine_chunks().dictionary_encode(null_encoding="encode")
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)
