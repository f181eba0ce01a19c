"""Text cleaning and tokenising expressions.

Two tokenising rules are used by the comment jobs:

* rule A (``word_tokens``) keeps letters and apostrophes, so ``can't`` stays
  one token; it is used for token sequences.
* rule B (``clean_words``) is the vocabulary rule: it blanks separators and
  control characters, deletes digits and punctuation, and keeps words of four
  or more characters.

Both are built from JVM regular expressions and array functions, so they run
inside Spark without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters: space, tab, newline, vertical tab,
# form feed and carriage return.
ASCII_SPACE_CLASS = r" \t\n\x0B\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(text: Column | str) -> Column:
    """Rule A: lower-case, hyphen and em dash to spaces, keep letters and apostrophes.

    Apostrophes are the straight ``'``, the backtick and the right single
    quote. The result is an array of non-empty tokens.
    """
    s = F.lower(_col(text))
    s = F.regexp_replace(s, "[-—]", " ")
    s = F.regexp_replace(s, "[^\\p{L}'`’" + ASCII_SPACE_CLASS + "]", "")
    tokens = F.split(s, "[" + ASCII_SPACE_CLASS + "]+")
    return F.filter(tokens, lambda t: t != "")


def blank_non_graphic(text: Column | str) -> Column:
    """Turn every separator (Unicode Z) and control character into a space."""
    return F.regexp_replace(_col(text), r"[\p{Z}\p{Cc}]", " ")


def clean_words(text: Column | str, min_length: int = 4) -> Column:
    """Rule B: the vocabulary cleaning, giving words of ``min_length`` or more characters.

    Separators and controls become spaces, ASCII digits are deleted, the text
    is lower-cased, Unicode punctuation is deleted, and the text is split on
    single spaces.
    """
    s = blank_non_graphic(text)
    s = F.regexp_replace(s, "[0-9]", "")
    s = F.lower(s)
    s = F.regexp_replace(s, r"\p{P}", "")
    tokens = F.split(s, " ")
    return F.filter(tokens, lambda t: F.length(t) >= min_length)


def normalized_term(word: Column | str) -> Column:
    """A stop-word list entry as it is matched: trimmed of white space and lower-cased."""
    return F.lower(F.regexp_replace(_col(word), r"^\s+|\s+$", ""))
