"""Text cleaning expressions.

Feeds carry text as typed upstream: mixed case, stray blanks and some Unicode.
Categorical columns are normalised with ``capitalize_strip`` (first character
upper-cased, the rest lower-cased, then surrounding white space removed) and
codes such as currency and brand with ``upper_strip``. Case is applied before
stripping, so ``" shipped"`` becomes ``"shipped"`` (its first character is the
blank) while ``"SHIPPED "`` becomes ``"Shipped"``; downstream filters on exact
values depend on that order.

All helpers are built-in Spark expressions, so they run inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() treats as white space, used as the strip set.
WHITESPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def capitalize(c: Column | str) -> Column:
    """First character upper-cased, all later characters lower-cased."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(c.substr(F.lit(2), F.length(c))))


def capitalize_strip(c: Column | str, strip_first: bool = False) -> Column:
    """Capitalize then strip; ``strip_first`` strips before capitalizing."""
    c = _col(c)
    if strip_first:
        return capitalize(strip_ws(c))
    return strip_ws(capitalize(c))


def upper_strip(c: Column | str) -> Column:
    """Upper-case then strip, for codes such as currency and brand."""
    return strip_ws(F.upper(_col(c)))
