"""Incident classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class names by label index: 0 fires, 1 robbery, 2 accident, 3 crime.
CLASS_NAMES = ["fires", "robbery", "accident", "crime"]


def class_name(label: Column) -> Column:
    """0 fires, 1 robbery, 2 accident; any other value, null included, crime."""
    return (F.when(label == 0, "fires")
            .when(label == 1, "robbery")
            .when(label == 2, "accident")
            .otherwise("crime"))


def typed_class_name(type_incident: Column) -> Column:
    """Hand-typed class name folded to the label's spelling: trimmed,
    lower-cased, one trailing 's' removed (so 'Fires' and ' fire' agree)."""
    return F.regexp_replace(F.lower(F.trim(type_incident)), "s$", "")
