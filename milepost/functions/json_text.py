"""Parse and serialize JSON stored in string columns.

Spark's JSON parsers stop after the first value, so they accept ``{"a": 1} junk``. The parsers here
wrap the text in an array and append its hash as a checksum. The checksum is only parsed as the
second element if the text was exactly one JSON value.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    array_remove,
    arrays_zip,
    arrow_udf,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    isnull,
    json_object_keys,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from milepost.functions.json_limits import MAX_DEPTH, SAFE_LENGTH, fit_texts
from milepost.model import LABEL_MEMBER

NUMBER_TYPES = r"BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)"
KEEP_NULLS = {"ignoreNullFields": "false"}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches a string, a bracket or comma, or a run of any other characters.
_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{},]|[^"\[\]{},]++'
_NO_BRACKETS = r'(?:"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++)++'
# Matches an unpaired high or low surrogate escape, or one whose other half is only literal text.
_LONE_SURROGATE = (
    r"(?i)\\(?:ud[89ab]..(?!\\ud[c-f])|(?<!\\ud[89ab]..\\)ud[c-f]|\\ud[89ab])"
)


def parse_strict(text: Column) -> Column:
    """Parse text as a variant, returning null if it is not strict JSON or has duplicate keys.

    Also returns null for the rare valid inputs that require ``parse_with_fallback``.
    """
    return when(~_is_unsafe_for_variant(text), _parse_with_checksum(text))


def parse_with_fallback(rows: DataFrame, text: Column, name: str) -> DataFrame:
    """Add a variant column parsed like ``parse_strict``, accepting JSON of any depth or length.

    Only inputs that may have exceeded Spark's limits are sent to Python. Their variants may contain
    placeholders, so the raw text is kept in ``original``, which is null for rows that Spark parsed.
    """
    may_exceed_limits = (octet_length(text) > SAFE_LENGTH) | _is_unsafe_for_variant(
        text
    )
    sanitized = arrow_udf(fit_texts, "string")(
        when(isnull(name) & may_exceed_limits, text)
    )
    parsed_df = rows.withColumn(name, parse_strict(text))
    parsed_df = parsed_df.withColumn("original", when(isnull(name), text))
    return parsed_df.withColumn(name, coalesce(name, try_parse_json(sanitized)))


def is_object(text: Column) -> Column:
    """Check whether the text is a single strict JSON object. Duplicate keys are allowed."""
    return text.rlike(r"\A\s*\{") & _is_json(text)


def is_array(text: Column) -> Column:
    """Check whether the text is a single strict JSON array."""
    return text.rlike(r"\A\s*\[") & _is_json(text)


def children(text: Column) -> Column:
    """Split a valid JSON object into members, or an array into elements, preserving the raw text.

    Parsing and reserializing them would alter very long numbers and ones such as ``1.10``.
    """

    def split_top_level(tokens: Column) -> Column:
        def find_commas(array: Column) -> Column:
            return array_compact(
                transform(array, lambda token, i: when(token == ",", i))
            )

        def split_at(ends: Column) -> Column:
            def extract_child(end: Column, index: Column) -> Column:
                start = coalesce(get(ends, index - 1) + 1, lit(0))
                return array_join(F.slice(tokens, start + 1, end - start), "")

            return transform(ends, extract_child)

        # A comma is at the top level if the brackets before it are balanced.
        commas = arrays_zip(
            find_commas(tokens).alias("place"),
            find_commas(F.filter(tokens, lambda token: token.isin(*",[{"))).alias(
                "opened"
            ),
            find_commas(F.filter(tokens, lambda token: token.isin(*",]}"))).alias(
                "closed"
            ),
        )
        split_indices = F.filter(
            commas, lambda comma: comma["opened"] == comma["closed"]
        )["place"]
        return _evaluate_once(array_append(split_indices, size(tokens)), split_at)

    body = regexp_extract(text, r"(?s)\A\s*.\s*(.*)[\]}]\s*\z", 1)
    return array_remove(
        _evaluate_once(regexp_extract_all(body, lit(_TOKEN), 0), split_top_level), ""
    )


def get_string_member(text: Column, name: str) -> Column:
    """Return a top-level member of a JSON object if it is a string, otherwise null."""
    value = from_json(text, f"`{name}` variant")[name]
    return when(is_object(text), as_string(value))


def get_string_members(text: Column, name: str) -> Column:
    """Collect the string values of member ``name`` from the objects in a valid JSON array."""
    elements = try_parse_json(text).try_cast("array<variant>")
    from_variant = transform(
        elements, lambda element: as_string(get_member(element, name))
    )
    # Variants cannot hold duplicate keys, so fall back to parsing each element separately.
    fallback = transform(
        children(text), lambda element: get_string_member(element, name)
    )
    return array_compact(coalesce(from_variant, fallback))


def recorded_label(statistics: Column) -> Column:
    """Return the change label from a view's statistics; null if they are malformed or lack one."""
    return get_string_member(statistics, LABEL_MEMBER)


def get_members_except(text: Column, excluded_keys: Iterable[str]) -> Column:
    """Return an object's ``(name, text)`` members minus the excluded keys; empty if no object."""
    members = arrays_zip(
        json_object_keys(text).alias("name"), children(text).alias("text")
    )
    remaining = F.filter(members, lambda member: ~member["name"].isin(*excluded_keys))
    return when(is_object(text), remaining).otherwise(F.array())


def with_members(text: Column, values: Mapping[str, Column]) -> Column:
    """Upsert the given scalar values into a JSON object, preserving its other members."""
    updates = (
        format_json_member(lit(name), to_json_value(value))
        for name, value in values.items()
    )
    return format_json_object(
        concat(F.array(*updates), get_members_except(text, values)["text"])
    )


def get_member(document: Column, path: str) -> Column:
    """Return the variant at a dotted path: SQL null if missing, variant null if it is JSON null."""
    return try_variant_get(document, f"$.{path}", "variant")


def as_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string. Other types yield null and are not cast."""

    def extract_string(variant: Column) -> Column:
        # Rule out objects first, because Spark's schema inference fails on some unusual keys.
        is_string = to_json(variant).startswith('"') & (
            schema_of_variant(variant) == "STRING"
        )
        return when(is_string, variant.cast("string"))

    return _evaluate_once(value, extract_string)


def as_number(value: Column) -> Column:
    """Return a variant's value if it is a JSON number. Other types yield null and are not cast."""
    return when(
        schema_of_variant(value).rlike(f"^({NUMBER_TYPES})$"), value.try_cast("double")
    )


def to_json_value(value: Column | str) -> Column:
    """Serialize a string, number or timestamp as JSON; ``to_json`` only accepts complex types."""
    return btrim(to_json(F.array(value)), lit("[]"))


def format_json_member(name: Column | str, value: Column | str) -> Column:
    """Format a ``"name":value`` member. The value must already be serialized as JSON."""
    return concat(to_json_value(name), lit(":"), value)


def format_json_object(members: Column) -> Column:
    """Build a JSON object from an array of ``format_json_member`` results, preserving order."""
    return concat(lit("{"), array_join(members, ","), lit("}"))


def _is_unsafe_for_variant(text: Column) -> Column:
    """Check whether the text might parse into a variant that Spark's functions then fail on."""
    # Each pass strips at most one nesting level. Typical values have almost no brackets left.
    brackets = regexp_replace(text, _NO_BRACKETS, "")
    empty_pairs = ["[]", "{}"] * 6
    for pair in empty_pairs:
        brackets = replace(brackets, lit(pair))
    is_long = octet_length(text) > 2 * MAX_DEPTH
    is_deep = is_long & (octet_length(brackets) > 2 * (MAX_DEPTH - len(empty_pairs)))
    return is_deep | text.contains("\\u") & text.rlike(_LONE_SURROGATE)


def _parse_with_checksum(text: Column) -> Column:
    def verify_and_unwrap(pair: Column) -> Column:
        checksum_matches = try_variant_get(pair, "$[1]", "string") == _checksum(text)
        return when(checksum_matches, try_variant_get(pair, "$[0]", "variant"))

    return _evaluate_once(try_parse_json(_wrap_with_checksum(text)), verify_and_unwrap)


def _is_json(text: Column) -> Column:
    pair = from_json(_wrap_with_checksum(text), "array<string>", _STRICT_JSON_OPTIONS)
    return get(pair, 1).eqNullSafe(_checksum(text))


def _checksum(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _wrap_with_checksum(text: Column) -> Column:
    return concat(lit("["), text, lit(","), _checksum(text), lit("]"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive expression, evaluating it once however often it is used."""
    return transform(F.array(value), func)[0]
