"""Text matching and formatting helpers, all built from Spark expressions.

The library system compares text without regard to case and, for equality,
without trailing blanks.  Call-number patterns may carry character classes such as
``[0-9]``, which Spark's own ``like`` treats literally; those are rewritten to
an anchored regular expression.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def like_to_regex(pattern: str) -> str:
    """Translate an SQL LIKE pattern with ``[...]`` classes to a Java regex."""
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch == "[":
            close = pattern.find("]", i + 1)
            if close == -1:
                out.append(re.escape(ch))
            else:
                body = pattern[i + 1:close]
                negate = body.startswith("^")
                if negate:
                    body = body[1:]
                body = body.replace("\\", "\\\\")
                out.append("[" + ("^" if negate else "") + body + "]")
                i = close
        else:
            out.append(re.escape(ch))
        i += 1
    return "(?isu)^" + "".join(out) + "$"


def like_ci(c: Column | str, pattern: str, classes: bool = False) -> Column:
    """Case-insensitive SQL LIKE, exact when the pattern has no wildcard.

    Only ``%`` and ``_`` are special, and with ``classes`` also ``[...]``.
    Patterns without a class use ``ilike``, which Catalyst simplifies to
    prefix, suffix or contains tests.
    """
    if classes and "[" in pattern:
        return _col(c).rlike(like_to_regex(pattern))
    return _col(c).ilike(pattern.replace("\\", "\\\\"))


def like_any(c: Column | str, patterns: list[str], classes: bool = False) -> Column:
    tests = [like_ci(c, p, classes) for p in patterns]
    if not tests:
        return F.lit(False)
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def fold(c: Column | str) -> Column:
    """The comparison form of a text: lower case, trailing blanks removed."""
    return F.lower(F.rtrim(_col(c)))


def equals_ci(c: Column | str, value: str) -> Column:
    return fold(c) == value.rstrip(" ").lower()


def isin_ci(c: Column | str, values: list[str]) -> Column:
    return fold(c).isin(sorted({v.rstrip(" ").lower() for v in values}))


def us_currency(amount: Column | str) -> Column:
    """``$1,234.13`` text: round half up to cents, comma thousands."""
    rounded = F.round(_col(amount), 2)
    sign = F.when(rounded < 0, F.lit("-$")).otherwise(F.lit("$"))
    return F.concat(sign, F.format_number(F.abs(rounded), 2))


def digits_only(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def isbn_key(data: Column | str) -> Column:
    """Index form of an ISBN subfield: the first token between white space,
    upper case.

    NULL data, and data of white space alone, gives NULL, so it never forms an
    index entry.
    """
    return F.nullif(F.upper(F.regexp_extract(_col(data), r"\S+", 0)), F.lit(""))
