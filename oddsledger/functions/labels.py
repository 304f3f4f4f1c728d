"""Predicates on outcome labels, categories and trade identifiers."""

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

UNCATEGORIZED = "(uncategorized)"


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true if any condition is true, treating null as false."""
    return coalesce(reduce(or_, conditions), lit(False))


def is_side(label: Column, side: str = "yes", whole_label: bool = False) -> Column:
    """Check whether a label matches ``side``, ignoring case.

    The default is a substring match, so ``Hayes`` is YES. ``whole_label`` requires a full match.
    """
    pattern = re.escape(side)
    return label.rlike(rf"(?i)^ *{pattern} *\z" if whole_label else f"(?i){pattern}")


def is_synthetic_mark(external_trade_id: Column, prefix: str) -> Column:
    """Check whether a trade is a synthetic last-price mark. Case-sensitive; false for null ids."""
    return coalesce(external_trade_id.startswith(prefix), lit(False))


def category_name(category: Column) -> Column:
    return coalesce(category, lit(UNCATEGORIZED))


def market_status(resolution: Column) -> Column:
    return when(resolution.isNotNull(), "resolved").otherwise("open")
