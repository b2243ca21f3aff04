"""Canonical series file names: `<channel>_<high|low>_resolution.csv`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A canonical file name: lower-case channel of letters, digits and underscores, then the
# resolution. Matching is case-sensitive and must cover the whole name.
CANONICAL_NAME = r"^([a-z0-9_]+)_(high|low)_resolution\.csv\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_canonical_name(name) -> Column:
    return F.coalesce(_col(name).rlike(CANONICAL_NAME), F.lit(False))


def channel_of(name) -> Column:
    """Channel parsed from a canonical name, null when the name is off-pattern."""
    return F.when(is_canonical_name(name), F.regexp_extract(_col(name), CANONICAL_NAME, 1))


def resolution_of(name) -> Column:
    return F.when(is_canonical_name(name), F.regexp_extract(_col(name), CANONICAL_NAME, 2))


def canonical_name(channel, resolution) -> Column:
    return F.concat(_col(channel), F.lit("_"), _col(resolution), F.lit("_resolution.csv"))


def base_name(path) -> Column:
    """Text after the last '/' of a path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)
