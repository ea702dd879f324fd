"""Reusable DataFrame operators, independent of the clinical schema."""

from clinrisk.operators import aggregates, conform, joins, quality, scd2, scoring

__all__ = ["aggregates", "conform", "joins", "quality", "scd2", "scoring"]
