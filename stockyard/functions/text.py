"""Regex-based text matching that runs during the scan, without tokenizing the input."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    when,
)

_WORD_CHAR = r"[\p{L}\p{N}_]"


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null so that counts skip them."""
    return nullif(text, lit(""))


def tokens(text: str) -> list[str]:
    """Return the distinct lowercase tokens (runs of letters, digits and underscores) in a string."""
    return list(dict.fromkeys(re.findall(r"\w+", text.lower())))


def tokenize(text: Column) -> Column:
    """Split a column into lowercase tokens, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(f"{_WORD_CHAR}+"), 0)


def allowed_edits(token: str) -> int:
    """Return the maximum edit distance for a fuzzy match. Longer tokens allow more edits."""
    return 0 if len(token) <= 2 else 1 if len(token) <= 5 else 2


def fuzzy_edit_distance(token: Column, word: str) -> Column:
    """Return the edit distance between `token` and `word`, or null if it exceeds `allowed_edits(word)`."""
    distances = range(allowed_edits(word) + 1)
    return coalesce(
        *[
            when(token.rlike(rf"\A{_near(word, distance)}\z"), distance)
            for distance in distances
        ]
    )


def has_any_token(fields: Sequence[str], query: str, fuzzy: bool = False) -> Column:
    """Check whether any field contains a query token. With `fuzzy`, match within the allowed edit distance."""
    patterns = [
        _near(token, allowed_edits(token) if fuzzy else 0) for token in tokens(query)
    ]
    if not patterns:
        return lit(False)
    return lower(concat_ws(" ", *fields)).rlike(
        f"(?<!{_WORD_CHAR})(?:{'|'.join(patterns)})(?!{_WORD_CHAR})"
    )


def has_all_terms(fields: Sequence[str], query: str) -> Column:
    """Check whether every whitespace-separated term is a case-insensitive substring of at least one field."""
    return all_of(
        any_of(contains_ignoring_case(name, term) for name in fields)
        for term in query.split()
    )


def contains_ignoring_case(text: Column | str, substring: str) -> Column:
    return lower(text).contains(lower(lit(substring)))


def _near(word: str, max_edits: int) -> str:
    """Build a regex for words within `max_edits` insertions, deletions, substitutions or adjacent transpositions."""
    if max_edits == 0:
        return word
    if not word:
        return f"{_WORD_CHAR}{{0,{max_edits}}}"
    exact_match = word[0] + _near(word[1:], max_edits)
    insertion = _WORD_CHAR + _near(word, max_edits - 1)
    substitution_or_deletion = f"{_WORD_CHAR}?" + _near(word[1:], max_edits - 1)
    transposition = (
        [word[1] + word[0] + _near(word[2:], max_edits - 1)] if len(word) > 1 else []
    )
    return f"(?:{'|'.join([exact_match, insertion, substitution_or_deletion, *transposition])})"
