"""Tokenisation and word matching for free text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

STOP_WORDS = ("na",)

TOKEN_PATTERN = r"\w+"
NON_STOP_WORD_PATTERN = rf"(?<!\w)(?!(?:{'|'.join(STOP_WORDS)})(?!\w)){TOKEN_PATTERN}"

# The only non-ASCII characters whose lowercase form contains an ASCII letter. Mapping them here
# avoids ``lower``, which takes seconds to load the Unicode case tables on every executor.
_NON_ASCII_LOWERCASE_MAP = {
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}": "i\N{COMBINING DOT ABOVE}",
    "\N{KELVIN SIGN}": "k",
}


def words(line: Column) -> Column:
    """Split a line on single spaces without normalising the words.

    Empty strings are kept unless they are trailing. An empty line yields one empty string, and a
    line of only spaces yields an empty array.
    """
    trimmed = F.rtrim(line)
    is_all_spaces = (trimmed == "") & (line != "")
    return F.when(is_all_spaces, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ")
    )


def tokens(text: Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Lowercase and tokenise text, by default into runs of ASCII letters, digits and underscores."""
    for upper, lower in _NON_ASCII_LOWERCASE_MAP.items():
        text = F.replace(text, F.lit(upper), F.lit(lower))
    return F.regexp_extract_all(ascii_lower(text), F.lit(pattern), 0)


def kept_tokens(text: Column) -> Column:
    """Tokenise text and remove stop words, preserving order and duplicates."""
    return tokens(text, NON_STOP_WORD_PATTERN)


def distinct_tokens(text: Column) -> Column:
    """Return the distinct tokens in the text, excluding stop words."""
    return F.array_distinct(kept_tokens(text))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def contains_as_word(text: Column, term: Column) -> Column:
    """Check whether the term occurs with no ASCII letter directly before or after it."""
    escaped = F.regexp_replace(term, r"\p{Punct}", r"\\$0")
    return F.regexp_like(
        text, F.concat(F.lit("(?<![A-Za-z])"), escaped, F.lit("(?![A-Za-z])"))
    )
