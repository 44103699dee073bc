"""Parse and format table names: snapshot names, version stamps and view targets."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    translate,
    when,
)

from milepost.model import IDENTIFICATION

_STATE_PATTERN = r"\A[a-z]{2}\z"
_SNAPSHOT_NAME_PATTERN = r"(?s)\A(.+?)_([0-9]{4})_v"
_VERSION_STAMP_PATTERN = r"\A(?!0000)(\d{4})(\d\d)(\d\d)[tT]?(\d\d)(\d\d)([0-5]\d)\z"
_YEAR_INFIX_LENGTH = len("_2024_v")


def is_state(table_schema: Column) -> Column:
    """Check whether a schema name is a state code: exactly two lowercase letters."""
    return table_schema.rlike(_STATE_PATTERN)


def is_snapshot_name(table_name: Column) -> Column:
    """Check whether a table name starts with ``<family>_<year>_v``."""
    return table_name.rlike(_SNAPSHOT_NAME_PATTERN)


def extract_family(table_name: Column) -> Column:
    """Extract the family from a snapshot name: the shortest prefix followed by ``_<year>_v``."""
    return regexp_extract(table_name, _SNAPSHOT_NAME_PATTERN, 1)


def extract_year(table_name: Column) -> Column:
    """Extract the data year from a snapshot name."""
    return regexp_extract(table_name, _SNAPSHOT_NAME_PATTERN, 2).try_cast("int")


def extract_version_stamp(table_name: Column, family: Column) -> Column:
    """Extract the fixed-width version stamp after ``_v``, ignoring any suffix such as ``_bak``."""
    return table_name.substr(
        length(family) + (_YEAR_INFIX_LENGTH + 1), _version_stamp_length(family)
    )


def stamp_time(stamp: Column, family: Column) -> Column:
    """Parse a stamp as ``timestamp_ntz``; null unless it is a valid time in its family's format."""
    is_well_formed = stamp.rlike(_VERSION_STAMP_PATTERN) & (
        length(stamp) == _version_stamp_length(family)
    )
    timestamp_str = regexp_replace(stamp, _VERSION_STAMP_PATTERN, "$1-$2-$3 $4:$5:$6")
    return when(is_well_formed, timestamp_str.try_cast("timestamp_ntz"))


def _version_stamp_length(family: Column) -> Column:
    """Return the family's stamp length. Only downloads have a ``t`` between date and time."""
    return when(family == IDENTIFICATION.name, 15).otherwise(14)


def qualified_name(table_schema: Column | str, table_name: Column | str) -> Column:
    """Format a qualified table name as the catalog stores it: ``"schema".table``."""
    return concat(lit('"'), table_schema, lit('".'), table_name)


def parse_view_target(data_table: Column | str) -> dict[str, Column]:
    """Parse a view's target into ``table_schema`` and ``table_name`` columns for ``withColumns``.

    Strips double quotes and uses the first two dot-separated parts. Both columns are null if the
    input is null or has no dot.
    """
    parts = split(translate(data_table, '"', ""), r"\.")
    table_name = get(parts, 1)
    return {
        "table_schema": when(table_name.isNotNull(), get(parts, 0)),
        "table_name": table_name,
    }
