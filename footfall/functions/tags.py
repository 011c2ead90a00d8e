"""Expressions over the free-form ``tags`` map of a polygon.

A key counts as present even when its value is NULL, and values are compared as
stored: case and trailing spaces matter.  A NULL map has no keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_tags(*keys: str, tags: str = "tags") -> Column:
    """True when the map holds every key, whatever the values (NULL map: false)."""
    checks = [F.coalesce(F.map_contains_key(F.col(tags), F.lit(k)), F.lit(False)) for k in keys]
    return reduce(lambda a, b: a & b, checks)


def tag(key: str, tags: str = "tags") -> Column:
    """The value under ``key``; NULL when the key or the map is missing."""
    return F.try_element_at(F.col(tags), F.lit(key))


def place_type(amenity="amenity", building="building") -> Column:
    """The amenity when it is not NULL, else the building type."""
    a = F.col(amenity) if isinstance(amenity, str) else amenity
    b = F.col(building) if isinstance(building, str) else building
    return F.coalesce(a, b)
