"""Code columns: postal regions, session buckets, page categories, group codes."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from finrec.config import (
    CATEGORY_CODES,
    GROUP_CODES,
    LABEL_TO_GROUP_CODE,
    OTHER_CATEGORY,
    OTHER_CATEGORY_ALIASES,
)

# Region of an old-style postal code (six or more characters) by its first
# character.
OLD_POSTAL_REGIONS = {"1": 0, "2": 2, "3": 3, "4": 1, "5": 5, "6": 4, "7": 7}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _map_literal(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def postal_region(postal_code: Column | str) -> Column:
    """Region code of a postal code, or null.

    Five characters starting with a digit 0-7: that digit. Six or more
    characters: the first character through ``OLD_POSTAL_REGIONS``. Anything
    else has no region.
    """
    code = _col(postal_code)
    first = F.substring(code, 1, 1)
    new_style = F.when(first.isin(*"01234567"), first.cast("int"))
    old_style = F.try_element_at(_map_literal(OLD_POSTAL_REGIONS), first)
    length = F.length(code)
    return (
        F.when(length == 5, new_style)
        .when(length >= 6, old_style)
        .cast("int")
    )


def session_bucket(n_sessions: Column | str) -> Column:
    """Activity level of a distinct-session count: 1, 2, 3 (3-4), 4 (5+)."""
    n = _col(n_sessions)
    return (
        F.when(n <= 1, 1).when(n == 2, 2).when(n <= 4, 3).otherwise(4).cast("int")
    )


def relabel_category(category: Column | str) -> Column:
    """Page category with the six 'other'-meaning names folded into other."""
    c = _col(category)
    return F.when(c.isin(*OTHER_CATEGORY_ALIASES), F.lit(OTHER_CATEGORY)).otherwise(c)


def category_code(category: Column | str) -> Column:
    """Feature code of a page category; unknown and null categories are 0."""
    return F.coalesce(
        F.try_element_at(_map_literal(CATEGORY_CODES), _col(category)), F.lit(0)
    ).cast("int")


def group_code(product_group: Column | str) -> Column:
    """Output code ('01'..'10') of a product group name."""
    return F.try_element_at(_map_literal(GROUP_CODES), _col(product_group))


def label_group_code(label_code: Column | str) -> Column:
    """Output group code of a registration label code, null for unknown codes."""
    return F.try_element_at(_map_literal(LABEL_TO_GROUP_CODE), _col(label_code))


def valid_customer(customer_id: Column | str) -> Column:
    """A known customer id: neither null nor the '-' sentinel."""
    c = _col(customer_id)
    return c.isNotNull() & (c != F.lit("-"))
