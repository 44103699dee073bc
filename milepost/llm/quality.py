"""Quality rules: a table of thresholds, compiled into one projection of built-in functions.

Nothing is shuffled and no Python runs on the executors. Words are parted by ASCII white space, and
lines by line feeds; a line without a word does not count. A ratio of nothing is 0, so a null or
blank text has zero of everything and fails any rule on length. Texts may have any length, repeated
rows each get their verdict, and an empty table gives an empty result.
"""

from collections.abc import Callable, Collection, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from milepost.llm.frames import WORD_PATTERN, add_fields, sanitize_text

_LOG2_WINDOW_WORDS = 3
WINDOW_WORDS = 2**_LOG2_WINDOW_WORDS
_CASES = (str.lower, str.title, str.upper)

# The most frequent function words of each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by are this at from have not",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par sur pas au avec",
    "es": "de la que el en y los del se las por un para con no una su al es lo",
}
ALL_STOP_WORDS = frozenset(" ".join(STOP_WORDS.values()).split())

# Each ratio, as the count that it divides and the count that it divides by.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "letter_ratio": ("n_letters", "word_chars"),
    "capital_ratio": ("n_capitals", "n_letters"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


class Rule(NamedTuple):
    """The range in which a count or a ratio must lie, both ends included."""

    measure: str
    low: float | None = None
    high: float | None = None


# After the rules in Rae et al., "Scaling language models", 2021, loosened for short texts and for
# languages with long words.
DEFAULT_RULES = (
    Rule("n_words", low=20),
    Rule("mean_word_length", low=3, high=12),
    Rule("symbol_ratio", high=0.1),
    Rule("letter_ratio", low=0.6),
    Rule("capital_ratio", high=0.5),
    Rule("stop_word_ratio", low=0.02),
    Rule("repeat_word_ratio", high=0.3),
    Rule("dup_line_ratio", high=0.5),
    Rule("bullet_line_ratio", high=0.9),
    Rule("ellipsis_line_ratio", high=0.5),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    text: Column | str = "text",
    stop_words: Collection[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Add the counts, the ``RATIOS``, the ``failed_rules`` and whether a text is ``kept``.

    Among the counts, ``n_dup_lines`` are lines equal to an earlier line, and ``n_repeat_words``
    are the words within any window of ``WINDOW_WORDS`` that the text has twice or more. Windows
    are compared by 64-bit hashes, within their own text only.
    """
    counts = _compute_text_counts(sanitize_text(text), stop_words)
    names = docs.select(counts).schema[0].dataType.names
    ratios = {
        name: coalesce(try_divide(*parts), lit(0.0)) for name, parts in RATIOS.items()
    }
    measures = {name: col(name) for name in names} | ratios
    if unknown := [rule.measure for rule in rules if rule.measure not in measures]:
        raise ValueError(f"There is no measure named {unknown[0]}.")

    def failure(rule: Rule) -> Column:
        # A missing end compares as null, which fails nothing.
        value = measures[rule.measure]
        return when((value < rule.low) | (value > rule.high), rule.measure)

    failed = array_compact(array(*map(failure, rules)).cast("array<string>"))
    verdict = {"failed_rules": failed, "kept": size(failed) == 0}
    return add_fields(docs, counts, names).withColumns(ratios | verdict)


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    spellings = sorted({case(word) for word in stop_words for case in _CASES})

    def count(words: Column, lines: Column, rest: Column) -> Column:
        def n_lines_with(test: Callable[[Column], Column]) -> Column:
            return size(F.filter(lines, lambda line: test(btrim(line, lit(" \t\r")))))

        word_chars = length(array_join(words, ""))
        counts = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": regexp_count(rest, lit("[#*$%&|<>]")),
            "n_letters": word_chars
            - length(regexp_replace(rest, r"[\p{L}\p{M}\s]+", "")),
            "n_capitals": regexp_count(rest, lit(r"\p{Lu}")),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
            "n_repeat_words": _let(_count_repeated_words, _window_hashes(words)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": n_lines_with(
                lambda s: s.substr(1, 2).rlike(r"[-*•‣◦·]\s")
            ),
            "n_ellipsis_lines": n_lines_with(
                lambda s: s.endswith("...") | s.endswith("…")
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def split(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        # Most of a text is small letters and spaces, so other characters are sought in the rest.
        rest = regexp_replace(text, "[a-z ]+", "")
        return _let(count, regexp_extract_all(text, lit(WORD_PATTERN), 0), lines, rest)

    return _let(split, text)


def _window_hashes(words: Column) -> Column:
    """A 64-bit hash of each window, from those of its halves."""

    def doubled(hashes: Column, width: int) -> Column:
        return zip_with(hashes, F.slice(hashes, width + 1, size(hashes)), hash_pair)

    def hash_pair(first: Column, second: Column) -> Column:
        return xxhash64(first, second)

    hashes = transform(words, lambda word: xxhash64(word))
    for step in range(_LOG2_WINDOW_WORDS):
        hashes = _let(partial(doubled, width=2**step), hashes)
    return F.slice(hashes, 1, greatest(size(words) - WINDOW_WORDS + 1, lit(0)))


def _count_repeated_words(windows: Column) -> Column:
    """Sorting puts equal windows side by side, so even a very long text takes O(n log n)."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                get(ordered, i - 1).window, get(ordered, i + 1).window
            )

        return sort_array(F.filter(ordered, has_twin).start)

    def covered(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return aggregate(gaps, lit(0), lambda n, gap: n + least(gap, lit(WINDOW_WORDS)))

    placed = transform(
        windows, lambda w, i: struct(w.alias("window"), i.alias("start"))
    )
    n_covered = _let(covered, _let(repeated_starts, sort_array(placed)))
    return when(size(array_distinct(windows)) < size(windows), n_covered).otherwise(0)


def _let(body: Callable[..., Column], *values: Column) -> Column:
    """The body over the given values, each computed once however often the body uses it."""
    names = [f"value{i}" for i in range(len(values))]
    bound = array(struct(*(value.alias(name) for value, name in zip(values, names))))
    return transform(bound, lambda record: body(*(record[name] for name in names)))[0]
