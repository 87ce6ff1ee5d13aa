"""Text column expressions, all built from JVM-side Spark SQL functions.

Patterns spell out white space as ``[ \\t\\n\\r\\f]`` instead of ``\\s`` so that
Java, Python and RE2 engines agree on them.
"""

from __future__ import annotations

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Search tokens: maximal runs of Unicode letters and digits, taken from the
# lower-cased text.  Used by term matching, relevance and the index.
SEARCH_TOKEN = r"[\p{L}\p{N}]+"

# Sentences inside a fragment: a run without '!' or '?' plus the marks that
# follow it, or a run of marks alone.
SENTENCE = r"[^!?]+[!?]*|[!?]+"

# Anything that is not blank; a match made only of blanks is not a sentence.
NOT_BLANK = r"[^ \t\n\r\f]"

# Scoring tokens: a letter/digit run with an optional straight-apostrophe
# suffix of letters, or one character that is neither letter, digit nor blank.
SCORING_TOKEN = r"[\p{L}\p{N}]+(?:'\p{L}+)?|[^\p{L}\p{N} \t\n\r\f]"

# Words that negate the next token.  Tokens ending in n't (after at least one
# character) negate too.
NEGATORS = ("no", "not", "never")

_TERM = regex.compile(r"[\p{L}\p{N}]+")


def java_split(col: Column, sep: str) -> Column:
    """Split ``col`` at every ``sep`` character the way Java's ``String.split`` does.

    Trailing empty pieces are dropped, leading and inner ones kept: an empty
    string gives ``[""]``, a string made only of separators gives ``[]``.
    """
    cls = "[" + regex.escape(sep) + "]"
    trimmed = F.regexp_replace(col, F.lit(cls + r"+\z"), F.lit(""))
    return (
        F.when(col == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, cls, -1))
    )


def fragments_of(body: Column) -> Column:
    """Fragments of a body: the pieces between periods, per ``java_split``."""
    return java_split(body, ".")


def words_of(body: Column) -> Column:
    """Raw words of a body: the pieces between single U+0020 spaces."""
    return java_split(body, " ")


def sentences_of(fragment: Column) -> Column:
    """Sentences of a fragment, untrimmed, dropping blank matches."""
    found = F.regexp_extract_all(fragment, F.lit(SENTENCE), 0)
    return F.filter(found, lambda s: s.rlike(NOT_BLANK))


def scoring_tokens_of(sentence: Column) -> Column:
    """Lower-case word and punctuation tokens of a sentence."""
    return F.regexp_extract_all(F.lower(sentence), F.lit(SCORING_TOKEN), 0)


def search_tokens_of(text: Column) -> Column:
    """Search tokens of a text: letter/digit runs of its lower-cased form."""
    return F.regexp_extract_all(F.lower(text), F.lit(SEARCH_TOKEN), 0)


def is_negator(token: Column) -> Column:
    """True for 'no', 'not', 'never' and tokens of 4+ characters ending in n't."""
    return token.isin(*NEGATORS) | ((F.length(token) >= 4) & token.endswith("n't"))


def normalize_term(term: str | None) -> str:
    """Trim and lower-case a search term; reject anything but one letter/digit run."""
    if term is None:
        raise ValueError("search term is missing")
    cleaned = term.strip().lower()
    if not _TERM.fullmatch(cleaned):
        raise ValueError(f"search term {term!r} is not exactly one run of letters or digits")
    return cleaned


def normalized_term_col(term: Column) -> Column:
    """Column form of ``normalize_term``: the cleaned term, or NULL when invalid."""
    cleaned = F.lower(F.regexp_replace(term, r"(?U)^\s+|\s+\z", ""))
    return F.when(cleaned.rlike(r"^[\p{L}\p{N}]+\z"), cleaned)
