"""Text clean-up expressions.

Sample metadata and workbook headers arrive with stray blanks, tabs, carriage
returns and no-break spaces around their values. Every identifier and label is
compared after removing that white space from both ends, the way Python's
``str.strip()`` does, so all of these helpers share one character set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space at either end of a value: the ASCII
# controls TAB, LF, VT, FF, CR, the four information separators U+001C-U+001F,
# SPACE, NEXT LINE U+0085, NO-BREAK SPACE U+00A0, OGHAM SPACE MARK U+1680,
# EN QUAD through HAIR SPACE U+2000-U+200A, LINE SEPARATOR U+2028, PARAGRAPH
# SEPARATOR U+2029, NARROW NO-BREAK SPACE U+202F, MEDIUM MATHEMATICAL SPACE
# U+205F and IDEOGRAPHIC SPACE U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_text(c: Column | str) -> Column:
    """Stripped text, with a missing or blank value turned into null."""
    return F.nullif(strip_ws(c), F.lit(""))


def clean_identifier(c: Column | str) -> Column:
    """Stripped text of an identifier; a blank identifier stays an empty string."""
    return strip_ws(_col(c).cast("string"))
