"""Detect and redact personally identifiable information (PII).

Regular expressions find candidate spans, checksums and range checks validate them, and context
words raise or lower their confidence score. Matches from base recognizers are always reported, even
if they overlap. Other recognizers only add spans that cover new text and meet the score threshold.

All patterns run in linear time, so there is no limit on text length. Null text is treated as empty,
duplicate rows are processed independently, and empty input returns an empty result. No shuffle is
required.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from milepost.llm.frames import add_text_columns

MIN_SCORE = 0.5
_SUPPORT, _DOUBT = 0.35, 0.3
_LOOK_BACK, _LOOK_AHEAD = 40, 20

# (positive, negative) context words for each PII type, listed in reporting order.
CONTEXT_WORDS = {
    "email": ("email mail mailto contact correo courriel", "example noreply"),
    "ip": ("ip ipv address host client server login", "version release build section"),
    "card": (
        "card credit debit visa mastercard amex karte carte tarjeta",
        "isbn order tracking",
    ),
    "phone": (
        "phone tel telephone call mobile cell fax telefon teléfono téléphone",
        "isbn part",
    ),
    "iban": ("iban bank account transfer konto compte cuenta", "serial part"),
    "ssn": ("ssn social security taxpayer", "order invoice part"),
    "secret": (
        "token key apikey secret password passwd bearer",
        "commit sha checksum hash digest",
    ),
}
PII_TYPES = tuple(CONTEXT_WORDS)

CandidateFinder = Callable[[str], Iterator[tuple[int, int]]]


class Span(NamedTuple):
    """A PII match. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float
    is_base: bool


@dataclass(frozen=True)
class Recognizer:
    """Finds and validates candidate spans in a line. ``score`` excludes context adjustments."""

    kind: str
    propose: CandidateFinder
    confirm: Callable[[str], bool]
    score: float
    is_base: bool = False


def passes_luhn(number: str) -> bool:
    """Return whether the string has 13 to 19 digits, the last being a valid Luhn check digit."""
    digits = _extract_digits(number)
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN has a plausible length and valid mod-97 check digits."""
    compact = iban.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_ipv4(address: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in address.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_ipv6(address: str) -> bool:
    try:
        # Reject short forms such as 1::2, which are more likely to be slices in source code.
        return int(ipaddress.IPv6Address(address)) >= 1 << 125
    except ValueError:
        return False


def _is_phone(number: str) -> bool:
    return 9 <= len(_extract_digits(number)) <= 15


def _is_ssn(number: str) -> bool:
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_random(key: str) -> bool:
    return len(set(key)) >= 10 and 3 <= len(_extract_digits(key)) < len(key)


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def _make_regex_finder(pattern: str) -> CandidateFinder:
    compiled = re.compile(pattern, re.ASCII)
    return lambda line: (match.span() for match in compiled.finditer(line))


def _find_email_candidates(line: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by expanding from each @; matching from the left would be quadratic."""
    search_start = 0
    for domain in _DOMAIN.finditer(line):
        start = search_start + len(
            line[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start()


def _find_iban_candidates(line: str) -> Iterator[tuple[int, int]]:
    """Yield IBAN candidates longest first, since an uppercase word can match as the last group."""
    for match in _IBAN.finditer(line):
        end = match.end()
        while end > 0:
            yield match.start(), end
            end = line.rfind(" ", match.start(), end)


_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
# Matches a card number adjacent to other numbers, such as its expiry date.
_CARD_AMONG_NUMBERS = r"\b(?<!\d\.)[2-6]\d{3}(?:\d{11,12}|([ -])\d{4}\1\d{4}\1\d{4})\b"
_MARKED_PHONE = r"(?:\+1[ -]?(?:\(\d{3}\)|\d{3})|\(\d{3}\))[ .-]?\d{3}[ .-]\d{4}\b"
_PLAIN_PHONE = r"\b(?:\d{3}[ .-]\d{3}[ .-]\d{4}|0[1-9](?:[ ./-]?\d){7,10})\b"
# Matches access keys with a well-known prefix, which need no context to identify.
_PREFIXED_KEY = r"\b(?:AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36})\b"
# Line prefilter: every span contains a digit, an @ or a key prefix, and none contains a newline.
_CANDIDATE_LINE_SUFFIX = re.compile(r"[0-9@_A](?:(?<!A)|KIA).*")

RECOGNIZERS = (
    Recognizer("email", _find_email_candidates, bool, 0.9, is_base=True),
    Recognizer(
        "ip",
        _make_regex_finder(r"\d(?<!\d\d)\d*+(?:\.\d++){3}"),
        _is_ipv4,
        0.7,
        is_base=True,
    ),
    Recognizer(
        "card", _make_regex_finder(r"\d(?:[ -]?\d)++"), passes_luhn, 0.7, is_base=True
    ),
    Recognizer(
        "phone", _make_regex_finder(r"\+\d[ ().\d-]+\d"), _is_phone, 0.7, is_base=True
    ),
    Recognizer("iban", _find_iban_candidates, passes_mod_97, 0.85),
    Recognizer("card", _make_regex_finder(_CARD_AMONG_NUMBERS), passes_luhn, 0.55),
    Recognizer(
        "ssn", _make_regex_finder(r"\b(?<!-)\d{3}-\d\d-\d{4}\b(?!-)"), _is_ssn, 0.4
    ),
    Recognizer("phone", _make_regex_finder(_MARKED_PHONE), _is_phone, 0.6),
    Recognizer("phone", _make_regex_finder(_PLAIN_PHONE), _is_phone, 0.3),
    Recognizer(
        "ip",
        _make_regex_finder(r"(?i)\b(?<!:)[\da-f]{4}(?::[\da-f]{0,4}){2,7}\b"),
        _is_ipv6,
        0.6,
    ),
    Recognizer("secret", _make_regex_finder(_PREFIXED_KEY), bool, 0.85),
    Recognizer(
        "secret", _make_regex_finder(r"(?<![\w-])[\w-]{20,}+"), _looks_random, 0.25
    ),
)


def detect_pii(
    docs: DataFrame, text: Column | str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Add the PII ``spans`` found in each full text, sorted by ``PII_TYPES`` order, then start."""

    def detect_batch(texts: pa.Array) -> list:
        return [[find_spans(text, min_score) for text in texts.to_pylist()]]

    span_schema = (
        "struct<kind: string, start: int, end: int, score: double, is_base: boolean>"
    )
    return add_text_columns(docs, text, detect_batch, f"spans array<{span_schema}>")


def redact_pii(
    docs: DataFrame, text: Column | str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Add a ``redacted`` column with PII replaced by tags such as ``[EMAIL]``, merging overlaps."""

    def redact_batch(texts: pa.Array) -> list:
        return [
            [
                _redact_spans(text, find_spans(text, min_score))
                for text in texts.to_pylist()
            ]
        ]

    return add_text_columns(docs, text, redact_batch, "redacted string")


def find_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the PII spans in a single text."""
    spans = []
    for line_match in _CANDIDATE_LINE_SUFFIX.finditer(text):
        offset = text.rfind("\n", 0, line_match.start()) + 1
        line = text[offset : line_match.end()]
        covered = bytearray(len(line))
        for recognizer in RECOGNIZERS:
            for start, end in recognizer.propose(line):
                is_eligible = recognizer.is_base or 0 in covered[start:end]
                if is_eligible and recognizer.confirm(line[start:end]):
                    span = _score_span(recognizer, text, offset + start, offset + end)
                    if span.is_base or span.score >= min_score:
                        spans.append(span)
                        covered[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: (PII_TYPES.index(span.kind), span.start))


def _score_span(recognizer: Recognizer, text: str, start: int, end: int) -> Span:
    context = (
        f"{text[max(start - _LOOK_BACK, 0) : start]} {text[end : end + _LOOK_AHEAD]}"
    )
    nearby_words = set(re.findall(r"[^\W\d_]+", context.lower()))
    has_positive, has_negative = (
        not nearby_words.isdisjoint(words.split())
        for words in CONTEXT_WORDS[recognizer.kind]
    )
    score = min(
        max(recognizer.score + _SUPPORT * has_positive - _DOUBT * has_negative, 0), 1
    )
    return Span(recognizer.kind, start, end, round(score, 2), recognizer.is_base)


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
