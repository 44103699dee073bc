"""Shared helpers for text operators: applying Arrow kernels to text, and bounded collects."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from milepost.functions.values import quote_identifier

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 20
# Per-row overhead added to each text's size, so that chunks of empty texts are also bounded.
_ROW_BYTES = 64

Kernel = Callable[[pa.Array], Sequence]


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string, and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def add_text_columns(
    df: DataFrame,
    text: Column | str,
    kernel: Kernel,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply a kernel to a text column and add its output columns, without a shuffle.

    Only the text column is sent to Python. The kernel receives non-empty chunks of complete texts,
    about ``chunk_bytes`` each, and returns one sequence per column in the schema.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(struct_type))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in chunk_texts(batch, chunk_bytes):
                results = zip(kernel(texts), arrow_fields, strict=True)
                columns = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)
            # Spark reuses Python workers, so Arrow would otherwise hold memory in later stages.
            pa.default_memory_pool().release_unused()

    return add_fields(
        df, arrow_udf(apply_kernel, struct_type)(sanitize_text(text)), struct_type.names
    )


def add_fields(df: DataFrame, struct_column: Column, names: Sequence[str]) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing any with the same names.

    Expanding it with a generator prevents Spark from re-evaluating it in a downstream filter.
    """
    return df.select(
        *_quote_columns_except(df.columns, names), inline(array(struct_column))
    )


def wrap_rows(df: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return df.select(struct("*").alias("row"))


def wrapped_column(name: str) -> Column:
    """Return a field of the ``row`` struct created by ``wrap_rows``."""
    return col("row").getField(name)


def unwrap_rows(df: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_columns``, replacing same-named fields."""
    original_columns = _quote_columns_except(
        df.schema["row"].dataType.names, extra_columns
    )
    return df.select(*(f"row.{name}" for name in original_columns), *extra_columns)


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split non-null texts into chunks that exceed ``chunk_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy()
    for chunk_slice in slice_by_size(sizes + _ROW_BYTES, chunk_bytes):
        yield texts[chunk_slice]


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices whose total size exceeds ``target_size`` by at most one item."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = [
        *np.flatnonzero(np.diff(starts // target_size, prepend=-1)).tolist(),
        len(sizes),
    ]
    return map(slice, boundaries, boundaries[1:])


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def collect_at_most(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect all rows as an Arrow table, raising ``ValueError`` if they exceed ``limit``."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"There are more than {limit} {description}.")
    return table


def _quote_columns_except(names: Sequence[str], excluded: Sequence[str]) -> list[str]:
    excluded_lower = {name.lower() for name in excluded}
    return [
        quote_identifier(name) for name in names if name.lower() not in excluded_lower
    ]
