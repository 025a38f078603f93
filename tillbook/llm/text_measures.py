"""Counts over a whole text, as built-in expressions that take n log n steps at most."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.llm.frames import bind, normalize_whitespace, word_count, split_into_words

_WINDOW_WORDS = 3


def word_chars(text: Column) -> Column:
    """The code points that are part of a word."""
    return F.length(F.replace(normalize_whitespace(text), F.lit(" ")))


def duplicate_lines(text: Column) -> Column:
    """The lines with a word that equal an earlier line."""
    return bind(
        _non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def repeated_words(text: Column) -> Column:
    """The words that lie in a window of three words which occurs twice or more."""

    def covered(words: Column) -> Column:
        starts = bind(_sorted_windows(words), _repeated_starts)
        places = F.transform(
            starts, lambda start: F.sequence(start, start + _WINDOW_WORDS - 1)
        )
        count = F.size(F.array_distinct(F.flatten(places)))
        return F.when(F.size(words) > _WINDOW_WORDS, count).otherwise(0)

    return bind(split_into_words(text), covered)


def _sorted_windows(words: Column) -> Column:
    def window(start: Column) -> Column:
        joined = F.concat_ws(
            " ", *(words[start + step] for step in range(_WINDOW_WORDS))
        )
        return F.struct(joined.alias("words"), start.alias("start"))

    return F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS), window)
    )


def _repeated_starts(windows: Column) -> Column:
    def has_twin(window: Column, index: Column) -> Column:
        before, after = (F.get(windows, index + step)["words"] for step in (-1, 1))
        return (window["words"] == before) | (window["words"] == after)

    return F.filter(windows, has_twin)["start"]


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))


def _match_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda text: F.regexp_count(text, F.lit(pattern))


MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": word_count,
    "word_chars": word_chars,
    "n_symbols": _match_counter(r"[#*$%&|<>]"),
    "n_capitals": _match_counter(r"\p{Lu}"),
    "n_letterless_words": _match_counter(r"(?:^|\s)[^\s\p{L}]++(?!\S)"),
    "n_repeat_words": repeated_words,
    "n_lines": lambda text: F.size(_non_blank_lines(text)),
    "n_dup_lines": duplicate_lines,
    "n_bullet_lines": _match_counter(r"(?dm)^[ \t]*+[-*•‣◦]"),
    "n_ellipsis_lines": _match_counter(r"(?dm)[.…](?<=\.\.\.|…)[ \t\r]*+$"),
}
