"""Rewrite valid JSON that Spark's parser would reject or corrupt so that it can be parsed.

JSON has no size limits, but the parser limits nesting depth and the length of numbers, keys and
strings. It also treats all lone surrogates in keys as the same character. Rewriting preserves the
type and position of values. Only parts that exceed the limits are replaced with placeholders, so
values passed downstream must be extracted from the original text instead.
"""

import hashlib
import json
import re

import pyarrow as pa

# Input up to this length cannot exceed any parser limit.
SAFE_LENGTH = 1000
# The parser allows deeper nesting, but schema inference overflows the stack on much deeper values.
MAX_DEPTH = 200
_MAX_KEY_LENGTH = 10_000
_MAX_STRING_LENGTH = 20_000_000
_TOKEN = re.compile(
    r"""(?P<punctuation>[\[\]{},:])
      | (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
      | (?P<scalar>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)
      | (?P<junk>[^ \t\r\n])""",
    re.VERBOSE,
)
_VALUE_START_TOKENS = {"[", "{", "string", "scalar"}


def fit_texts(texts: pa.Array) -> pa.Array:
    """Apply ``fit_to_parser_limits`` to an Arrow batch. Nearly all values are typically null."""
    if texts.null_count == len(texts):
        return texts
    return pa.array(
        [text and fit_to_parser_limits(text) for text in texts.to_pylist()], texts.type
    )


def fit_to_parser_limits(text: str) -> str | None:
    """Rewrite text to fit the parser's limits; None if it isn't strict JSON with unique keys."""
    output_tokens, expected = [], _VALUE_START_TOKENS
    key_stack: list[set[str] | None] = (
        []
    )  # Keys seen in each open object; None for an open array
    for match in _TOKEN.finditer(text):
        token, depth = match[0], len(key_stack)
        kind = token if match.lastgroup == "punctuation" else match.lastgroup
        if kind == "string" and "name" in expected:
            key = json.loads(token)
            if key in key_stack[-1]:
                return None
            key_stack[-1].add(key)
            token, expected = _sanitize_key(key), {":"}
        elif kind not in expected:
            return None
        elif kind in "[{":
            key_stack.append(set() if kind == "{" else None)
            expected = {"name", "}"} if kind == "{" else _VALUE_START_TOKENS | {"]"}
        elif kind in ",:":
            expected = (
                _VALUE_START_TOKENS
                if kind == ":" or key_stack[-1] is None
                else {"name"}
            )
        else:
            if kind in "]}":
                key_stack.pop()
            token = _sanitize_value(kind, token)
            expected = set()
            if key_stack:
                expected = {",", "]" if key_stack[-1] is None else "}"}
        if min(depth, len(key_stack)) < MAX_DEPTH:
            output_tokens.append(token)
    return None if expected else "".join(output_tokens)


def split_raw_elements(text: str) -> list[str]:
    """Split a valid array into elements, or an object into keys and values, as compact JSON."""
    elements, tokens, depth = [], [], 0
    for match in _TOKEN.finditer(text):
        token = match[0]
        depth -= token in "]}"
        if depth > 1 or depth == 1 and token not in ",:":
            tokens.append(token)
        elif tokens:
            elements.append("".join(tokens))
            tokens = []
        depth += token in "[{"
    return elements


def split_raw_members(text: str) -> dict[str, str]:
    """Map each key of a valid object to its value as JSON text, regardless of depth or length."""
    elements = split_raw_elements(text)
    return dict(zip(map(json.loads, elements[::2]), elements[1::2]))


def decode_json_string(token: str) -> str:
    """Decode a JSON string in full. Lone surrogates become ``?``, as UTF-8 cannot encode them."""
    return json.loads(token).encode(errors="replace").decode()


def _sanitize_key(key: str) -> str:
    if len(key) <= _MAX_KEY_LENGTH and not re.search("[\ud800-\udfff]", key):
        return json.dumps(key, ensure_ascii=False)
    return json.dumps(hashlib.sha256(key.encode(errors="surrogatepass")).hexdigest())


def _sanitize_value(kind: str, token: str) -> str:
    if kind == "scalar" and len(token) > SAFE_LENGTH:
        return repr(float(token)).replace("inf", "1e999")
    if kind == "string":
        utf16_bytes = json.loads(token).encode("utf-16-le", "replace")[
            : 2 * _MAX_STRING_LENGTH
        ]
        return json.dumps(utf16_bytes.decode("utf-16-le", "ignore"), ensure_ascii=False)
    return token
