"""Column predicates on landed text.

All of these are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(c: Column) -> Column:
    """True when trimming spaces leaves ''. ``trim`` strips spaces only, so a tab is not blank.

    NULL input gives NULL, which never fires a rule.
    """
    return F.trim(c) == F.lit("")


def is_ascii_digits(c: Column) -> Column:
    """Non-empty and made only of the ASCII digits 0-9 (NULL for NULL input)."""
    return c.rlike(r"^[0-9]+\z")


def first_failure(rules: Sequence[tuple[Column, str]]) -> Column:
    """The reason of the first rule whose condition is TRUE, else NULL.

    Rules are evaluated in order inside one CASE expression; a rule that evaluates to NULL
    does not fire.
    """
    if not rules:
        return F.lit(None).cast("string")
    expr = None
    for cond, reason in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr
