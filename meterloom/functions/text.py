"""Text expressions: delimited-line splitting, provider row filters and SQL LIKE matching."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_delimited(line, separator: str) -> Column:
    """Split a delimited text line into an array of fields.

    Separators inside double quotes do not split. A field's enclosing quotes are removed and a
    doubled quote inside becomes one; empty fields become null; trailing empty fields are kept,
    so k unquoted separators give k + 1 fields. The split is a single regular expression with a
    look-ahead that accepts a separator only when an even number of quotes follows it;
    possessive quantifiers keep it linear in the line length per separator.
    """
    sep = re.escape(separator)
    pattern = sep + '(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
    parts = F.split(_col(line), pattern, -1)

    def clean(field: Column) -> Column:
        quoted = field.rlike('(?s)^".*"$')
        inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
        value = F.when(quoted, inner).otherwise(field)
        return F.when(value == "", F.lit(None).cast("string")).otherwise(value)

    return F.transform(parts, clean)


def regex_filter(column, pattern: str, equal: bool = True) -> Column:
    """A provider row filter: unanchored, case-sensitive regex search on the cell text.

    A null cell reads as the text 'nan', so a negated filter keeps rows with an empty cell.
    """
    hit = F.coalesce(_col(column).cast("string"), F.lit("nan")).rlike(pattern)
    return hit if equal else ~hit


def like_to_regex(pattern) -> Column:
    """Translate a SQL LIKE pattern column into an anchored Java regex.

    '%' is any run of characters, '_' any single character, matching is case-sensitive and
    there is no escape character, so every other character is literal.
    """
    escaped = F.regexp_replace(_col(pattern), r"([\\\[\]{}()*+?.^$|])", r"\\$1")
    wild = F.regexp_replace(F.regexp_replace(escaped, "%", ".*"), "_", ".")
    return F.concat(F.lit("(?s)^"), wild, F.lit("$"))


def like_match(text, pattern) -> Column:
    """`text LIKE pattern` with no escape character, for a per-row pattern."""
    return F.regexp_like(_col(text), like_to_regex(pattern))


def literal_grams(pattern, q: int) -> Column:
    """All q-character substrings of a LIKE pattern that contain no wildcard.

    Every text that matches the pattern contains each of them, which makes them safe keys for
    an equi-join before the exact LIKE check.
    """
    p = _col(pattern)
    grams = text_grams(p, q)
    return F.filter(grams, lambda g: ~g.rlike("[%_]"))


def text_grams(text, q: int) -> Column:
    """All q-character substrings of a text (empty when the text is shorter than q)."""
    t = _col(text)
    n = F.length(t) - q + 1
    idx = F.when(n >= 1, F.sequence(F.lit(1), F.greatest(n, F.lit(1)))).otherwise(
        F.array().cast("array<int>"))
    return F.array_distinct(F.transform(idx, lambda i: F.substring(t, i, q)))
