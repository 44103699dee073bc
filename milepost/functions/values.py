"""Value comparison helpers: finite numbers, nested value canonicalization and row fingerprints."""

import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    lower,
    map_entries,
    regexp_extract_all,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

FINGERPRINT_COLUMNS = ["hash_high", "hash_low"]


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    number = col(number) if isinstance(number, str) else number
    return when(F.abs(number.cast("double")) <= sys.float_info.max, number)


def total(number: Column | str) -> Column:
    """Sum a column, returning 0 instead of null if it has no non-null values."""
    return coalesce(F.sum(number), lit(0))


def quote_identifier(name: str) -> str:
    """Quote a column name so that dots and backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, in order. Null yields an empty array."""
    tokens = regexp_extract_all(coalesce(text, lit("")), lit(r"[\p{L}\p{N}]+"), 0)
    return transform(tokens, lambda token: lower(token))


def canonicalize(value: Column, data_type: DataType) -> Column:
    """Convert a value to a canonical form that Spark can group by and compare for equality.

    Recursively converts maps to entry arrays sorted by key, and variants to compact JSON with
    sorted keys. Array order is preserved.
    """
    if not contains_map_or_variant(data_type):
        return value
    if isinstance(data_type, VariantType):
        return to_json(value)
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: canonicalize(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return sort_array(canonicalize(map_entries(value), ArrayType(entry_type)))
    fields = [
        canonicalize(value[f.name], f.dataType).alias(f.name) for f in data_type.fields
    ]
    return when(value.isNotNull(), struct(*fields))


def contains_map_or_variant(data_type: DataType) -> bool:
    """Check whether a type contains a map or a variant, whose keys can appear in any order."""
    if isinstance(data_type, ArrayType):
        return contains_map_or_variant(data_type.elementType)
    if isinstance(data_type, StructType):
        return any(
            contains_map_or_variant(field.dataType) for field in data_type.fields
        )
    return isinstance(data_type, (MapType, VariantType))


def fingerprint(fields: Iterable[StructField]) -> list[Column]:
    """Compute a 128-bit hash of canonicalized columns, returned as the two ``FINGERPRINT_COLUMNS``.

    Jobs that only count differences shuffle these 16 bytes instead of the full row. Spark's hash
    skips nulls and flattens arrays, which would make ``(x, null)`` collide with ``(null, x)``, so
    null flags and array lengths are hashed along with the values.
    """
    inputs = [
        _hash_inputs(quote_identifier(field.name), field.dataType) for field in fields
    ]
    return [
        expr(f"xxhash64({', '.join([str(seed), *inputs])}) AS {name}")
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    ]


def row_hash(fields: Iterable[StructField]) -> Column:
    """Hash columns of any type to 64 bits, for partitioning or deterministic tie-breaking."""
    return xxhash64(
        *(canonicalize(col(quote_identifier(f.name)), f.dataType) for f in fields)
    )


def _hash_inputs(value: str, data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        parts = [
            f"array_size({value})",
            _array_hash_inputs(value, data_type.elementType),
        ]
    elif isinstance(data_type, StructType):
        parts = [
            _hash_inputs(f"{value}.{quote_identifier(f.name)}", f.dataType)
            for f in data_type
        ]
    else:
        parts = [value]
    return ", ".join([f"isnull({value})", *parts])


def _array_hash_inputs(array: str, element_type: DataType) -> str:
    if isinstance(element_type, (IntegralType, FloatType, DoubleType)):
        # A one-byte separator hashes differently from any number. Avoiding a lambda allows codegen.
        return f"arrays_zip({array}, array_repeat(',', array_size({array})))"
    return f"transform({array}, element -> struct({_hash_inputs('element', element_type)}))"
