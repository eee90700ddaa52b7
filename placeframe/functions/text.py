"""Text keys: folding, widths and wildcard name patterns.

The catalog compares text the way a case-insensitive database does: case is
ignored and trailing spaces do not count, while leading spaces and accents do.
Every group keeps its binary-smallest spelling with trailing spaces removed.
"""

from __future__ import annotations

import re
import sys

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rtrim_spaces(c: Column) -> Column:
    """Remove trailing spaces only (tabs and other blanks are kept)."""
    return F.rtrim(c)


def fold(c: Column) -> Column:
    """Folded comparison key: lower case, trailing spaces removed."""
    return F.lower(F.rtrim(c))


def nullif_empty(c: Column) -> Column:
    """Empty text counts as missing."""
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def width(c: Column) -> Column:
    """Width in characters, ignoring trailing spaces."""
    return F.length(F.rtrim(c))


def count_commas(c: Column) -> Column:
    return (F.length(c) - F.length(F.replace(c, F.lit(","), F.lit("")))).cast("int")


def split_list(c: Column) -> Column:
    """Split a comma list exactly, keeping empty pieces (positions matter)."""
    return F.split(c, ",", -1)


PATTERN_LIMIT = 50


def like_to_regex(pattern: str | None) -> str | None:
    """Translate a name pattern to a Java regular expression.

    Only the first 50 characters count. ``_`` is any one character, ``%`` any
    run, ``[abc]`` / ``[a-c]`` / ``[^abc]`` a character class, and every other
    character (a backslash included) stands for itself. Case is ignored and the
    match may start and end anywhere in the name.
    """
    if pattern is None:
        return None
    p = pattern[:PATTERN_LIMIT]
    out = []
    i = 0
    while i < len(p):
        ch = p[i]
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch == "[":
            j = p.find("]", i + 1)
            if j == -1:
                out.append(re.escape(ch))
            else:
                out.append(_class(p[i + 1:j]))
                i = j + 1
                continue
        else:
            out.append(_literal(ch))
        i += 1
    return "(?isu)" + "".join(out)


def _literal(ch: str) -> str:
    return "\\Q" + ch + "\\E" if ch != "\\" else "\\\\"


def _class(body: str) -> str:
    """The characters between brackets as a regular expression that always compiles.

    A range from a later to an earlier character holds nothing; a lone ``^``
    stands for itself.
    """
    negate = len(body) > 1 and body[0] == "^"
    body = body[negate:]
    parts = []
    k = 0
    while k < len(body):
        if k + 2 < len(body) and body[k + 1] == "-":
            if body[k] <= body[k + 2]:
                parts.append(_class_char(body[k]) + "-" + _class_char(body[k + 2]))
            k += 3
        else:
            parts.append(_class_char(body[k]))
            k += 1
    if not body:
        return re.escape("[]")
    if not parts:
        return "." if negate else "(?!)"
    return "[" + ("^" if negate else "") + "".join(parts) + "]"


def _class_char(ch: str) -> str:
    return "\\" + ch if ch in "\\[]^-&" else ch


def name_matches(name: Column, pattern: str) -> Column:
    """Driver-side pattern (a search parameter) against a name column."""
    return name.isNotNull() & name.rlike(like_to_regex(pattern))


# Ship this module's code with the UDF so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
like_regex_column = F.udf(like_to_regex, T.StringType(), useArrow=False)
