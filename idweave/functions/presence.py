"""The presence rule for identifier values and the text-layout character rules.

A value is *missing* when it is null, empty, made only of whitespace, or the
word ``null`` in any letter case with nothing around it. Whitespace is Java's
``Character.isWhitespace``: space, tab, LF, VT, FF, CR, the separators
U+001C-U+001F and the Unicode space, line and paragraph separators, except
the non-breaking spaces U+00A0, U+2007 and U+202F. Values are not trimmed, so
``" null "`` is present. Spark evaluates ``rlike`` with Java regular
expressions, so ``\\p{javaWhitespace}`` is that exact class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value holds at least one character that is not Java whitespace.
NON_WHITESPACE_PATTERN = r"\P{javaWhitespace}"

# The same class spelled for engines without Java classes (RE2, used by DuckDB):
# tab..CR, U+001C..U+001F, space, U+1680, U+2000..U+2006, U+2008..U+200A,
# U+2028, U+2029, U+205F and U+3000.
_RE2_WHITESPACE = (
    r"\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
    r"\x{2028}\x{2029}\x{205F}\x{3000}"
)
JAVA_WHITESPACE_CLASS_RE2 = f"[{_RE2_WHITESPACE}]"
NON_WHITESPACE_CLASS_RE2 = f"[^{_RE2_WHITESPACE}]"

# Characters that split a line into tokens in the old text layouts:
# space, tab, LF, CR and FF.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# Characters an exported value may not hold, because the line would not read
# back as written: the token separators and the ideographic space U+3000.
UNWRITABLE_PATTERN = "[ \t\n\r\f\u3000]"


def is_present(value: Column) -> Column:
    """True when ``value`` is a present identifier, false when it is missing.

    Never null: a null value gives false.
    """
    # Almost all values begin with a visible ASCII character or aren't four bytes long:
    # these need no regular expression and no copy in lower case.
    visible = (value >= F.lit("!")) & (value < F.lit("\x7f"))
    other_word = (F.octet_length(value) != 4) | (F.lower(value) != F.lit("null"))
    return F.coalesce((visible | value.rlike(NON_WHITESPACE_PATTERN)) & other_word, F.lit(False))


def holds_unwritable(value: Column) -> Column:
    """True when a value cannot be written to a space-separated text line."""
    return F.coalesce(value.rlike(UNWRITABLE_PATTERN), F.lit(False))


def split_tokens(line: Column) -> Column:
    """Tokens of a text line split on runs of space, tab, CR, LF and FF.

    Empty tokens never appear; blank lines give an empty array.
    """
    return F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0)


def token_set(line: Column) -> Column:
    """Distinct tokens of a line, sorted ascending in binary order."""
    return F.array_sort(F.array_distinct(split_tokens(line)))
