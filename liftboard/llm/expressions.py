"""Spark SQL expression helpers for text columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it multiple times."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def matches(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    parts = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda part, replacement: F.concat_ws("", part, replacement),
    )
    return F.array_join(parts, "")
