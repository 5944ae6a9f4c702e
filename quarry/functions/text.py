"""Tokenizers as JVM-side column expressions.

Three token modes cover the text jobs:

* whitespace: maximal runs of characters other than space, tab, line feed,
  carriage return and form feed; punctuation stays attached.
* boundary: inside one line, maximal runs of Unicode letters, decimal digits
  and underscore are words; each run of other characters between them, with
  white space cut from both ends, is one punctuation token if anything is left.
* stripped: a fixed punctuation set is blanked to spaces first, then whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that delimit whitespace tokens.
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"

# A word (letters, decimal digits, underscore) or a punctuation run trimmed of
# white space at both ends.
WORD_RUN = r"[\p{L}\p{Nd}_]+"
BOUNDARY_TOKEN = WORD_RUN + r"|[^\p{L}\p{Nd}_\s](?:[^\p{L}\p{Nd}_]*[^\p{L}\p{Nd}_\s])?"

# Punctuation blanked to spaces before counting stripped tokens, as listed:
# _ | $ # < > ^ = [ ] * / \ , ; . - : ( ) ? ! " '
BLANKED_PUNCTUATION = "_|$#<>^=[]*/\\,;.-:()?!\"'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(c: Column | str) -> Column:
    """Array of whitespace-separated tokens."""
    return F.regexp_extract_all(_col(c), F.lit(WHITESPACE_TOKEN), 0)


def boundary_tokens(c: Column | str) -> Column:
    """Array of word and punctuation-run tokens of one line of text."""
    return F.regexp_extract_all(_col(c), F.lit(BOUNDARY_TOKEN), 0)


def word_runs(c: Column | str) -> Column:
    """Array of the word tokens only (letters, digits, underscore)."""
    return F.regexp_extract_all(_col(c), F.lit(WORD_RUN), 0)


def stripped_tokens(c: Column | str) -> Column:
    """Whitespace tokens after blanking the fixed punctuation set."""
    blanked = F.translate(_col(c), BLANKED_PUNCTUATION, " " * len(BLANKED_PUNCTUATION))
    return whitespace_tokens(blanked)


def lines(c: Column | str) -> Column:
    """Array of the pieces of a text cut at line feeds (empty pieces kept)."""
    return F.split(_col(c), "\n", -1)
