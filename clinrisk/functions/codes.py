"""Decoding of numeric survey codes into labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode(col: Column, mapping: Mapping[object, str]) -> Column:
    """Label of a code; any code not in ``mapping`` (NULL included) gives NULL."""
    out = None
    for code, label in mapping.items():
        out = F.when(col == F.lit(code), F.lit(label)) if out is None else out.when(col == F.lit(code), F.lit(label))
    return out.otherwise(F.lit(None).cast("string")) if out is not None else F.lit(None).cast("string")
