"""Text helpers: Unicode whitespace stripping and missing-value tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts, in code-point order: the ASCII
# controls tab to carriage return, the file/group/record/unit separators, space,
# next line, no-break space, Ogham space mark, the en quad to hair space range,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Field values that CSV readers of the order files treat as missing, in the
# order the pandas reader documents them, after the empty field.
MISSING_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace, keeping case and inner text.

    A blank value becomes the empty string and null stays null.  ``F.trim``
    only removes ASCII spaces, so the full whitespace set is passed as the
    characters to trim.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))
