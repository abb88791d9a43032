"""Literals for column expressions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable, element_type: str = "string") -> Column:
    """Build a single array literal, avoiding the per-element expressions that `lit` would create."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
