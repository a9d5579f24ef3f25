"""Text metrics computed in a single expression using Spark's built-in functions.

Words are split on ASCII whitespace, and lines are split on line feeds.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The most common function words of each supported language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by are this at from",
    "fr": "de la le et les des en un du une pour que est par dans qui pas sur au avec",
    "de": "der die und in den von das zu mit sich für des auf ist im dem nicht eine ein als",
    "es": "de la que el en y los se las del por un con no una para su es al lo",
}

REPEAT_WINDOW = 8

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def bind_sql_variables(body: str, **bindings: str) -> str:
    """Wrap ``body`` in SQL that evaluates each binding once. Bindings can reference earlier ones.

    Lambda arguments are the only names in Spark SQL that the optimizer never inlines. Aliases would
    be inlined into pushed-down filters and re-evaluated there for every word.
    """
    for name, expression in reversed(bindings.items()):
        body = f"transform(array({expression}), {name} -> {body})[0]"
    return body


def _count_stop_words() -> str:
    words = sorted({word for words in STOP_WORDS.values() for word in words.split()})
    literals_sql = ", ".join(
        f"'{variant}'" for word in words for variant in (word, word.capitalize())
    )
    return f"size(filter(words, word -> word IN ({literals_sql})))"


def _count_repeat_words() -> str:
    """Return SQL that counts the words covered by repeated windows.

    A cheap hash check rules out most texts. For the rest, sorting makes equal windows adjacent.
    """
    window_sql = ", ".join(f"words[i + {offset}]" for offset in range(REPEAT_WINDOW))
    coverage_sql = bind_sql_variables(
        f"aggregate(transform(starts, (i, n) -> least({REPEAT_WINDOW}, get(starts, n + 1) - i)),"
        " 0, (total, more) -> total + more)",
        ordered="sort_array(transform(hashes,"
        f" (h, i) -> struct(struct(h, concat_ws(' ', {window_sql})) AS window, i AS start)))",
        starts="sort_array(filter(ordered,"
        " (one, n) -> one.window IN (get(ordered, n - 1).window, get(ordered, n + 1).window)"
        ").start)",
    )
    count_sql = bind_sql_variables(
        f"if(size(array_distinct(hashes)) = size(hashes), 0, {coverage_sql})",
        hashes=f"transform(sequence(0, size(words) - {REPEAT_WINDOW}), i -> xxhash64({window_sql}))",
    )
    return f"if(size(words) <= {REPEAT_WINDOW}, 0, {count_sql})"


METRIC_EXPRS = {
    "n_words": "size(words)",
    "word_chars": "length(concat_ws('', words))",
    "n_symbols": "regexp_count(whole, '[#*$%&|<>]')",
    "n_capitals": r"regexp_count(whole, r'\p{Lu}')",
    "n_non_letters": r"regexp_count(whole, r'[^a-z\x20\x09-\x0D\p{L}\p{M}]')",
    "n_sentences": r"regexp_count(whole, r'[.!?](?!\S)')",
    "n_stop_words": _count_stop_words(),
    "n_distinct_words": "size(array_distinct(words))",
    # Words equal to the previous word.
    "n_echoes": "size(filter(words, (word, i) -> word = get(words, i - 1)))",
    # Words in any window that occurs more than once, including its first occurrence.
    "n_repeat_words": _count_repeat_words(),
    # Non-blank lines, and those that duplicate an earlier line.
    "n_lines": "size(lines)",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
}


def compute_text_metrics(names: Iterable[str]) -> Column:
    """Return a struct of the named ``METRIC_EXPRS`` for the ``text`` column, all 0 if it is null."""
    fields = ", ".join(
        f"bigint({METRIC_EXPRS[name]}) AS {name}" for name in dict.fromkeys(names)
    )
    return F.expr(
        bind_sql_variables(
            f"struct({fields})",
            whole="make_valid_utf8(coalesce(text, ''))",
            words=f"regexp_extract_all(whole, r'{_WORD_CHARACTER}+', 0)",
            lines=rf"filter(split(whole, r'\n'), line -> line RLIKE r'{_WORD_CHARACTER}')",
        )
    )
