"""ASCII-only string column expressions that are independent of locale and Unicode version."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, translate


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def stripped(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace from ``text``."""
    return btrim(text, lit(string.whitespace))
