"""Weighted rule scoring: points per rule, total, largest factor, bands and main factor.

Rules are data, so the same operators score any table with any rule set. Every
step is a column expression: scoring adds projections to a plan and never
shuffles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One weighted rule.

    ``condition`` is a boolean column; NULL counts as false. ``rank`` orders the
    rules that can name the main factor (1 first); rules without a ``label`` can
    raise the score but never name it.
    """

    name: str
    condition: Column
    points: int
    rank: int | None = None
    label: str | None = None


@dataclass(frozen=True)
class Band:
    """Scores at or above ``minimum`` get ``label``; of several bands the highest wins."""

    minimum: int
    label: str


def points(rule: Rule) -> Column:
    """The rule's points when its condition holds, else 0; never NULL."""
    return F.when(rule.condition, F.lit(rule.points)).otherwise(F.lit(0)).cast("int")


def with_points(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``df`` with one int points column per rule, named after the rule."""
    return df.select("*", *[points(r).alias(r.name) for r in rules])


def total(rules: Sequence[Rule]) -> Column:
    """Sum of the rules' points columns."""
    return reduce(add, [F.col(r.name) for r in rules]).cast("int")


def peak(rules: Sequence[Rule]) -> Column:
    """Largest of the rules' points columns."""
    cols = [F.col(r.name) for r in rules]
    return (F.greatest(*cols) if len(cols) > 1 else cols[0]).cast("int")


def band(score: Column, bands: Sequence[Band], default: str) -> Column:
    """Label of the highest band whose minimum ``score`` reaches, else ``default``."""
    out = None
    for b in sorted(bands, key=lambda b: -b.minimum):
        out = F.when(score >= b.minimum, F.lit(b.label)) if out is None else out.when(score >= b.minimum, F.lit(b.label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def main_factor(rules: Sequence[Rule], none_label: str, other_label: str) -> Column:
    """Label of the best-ranked labelled rule scoring the row's largest points.

    ``none_label`` when no rule scores, ``other_label`` when the largest points
    come only from unlabelled rules.
    """
    top = peak(rules)
    out = F.when(top == 0, F.lit(none_label))
    for r in sorted((r for r in rules if r.label is not None and r.rank is not None), key=lambda r: r.rank):
        out = out.when(F.col(r.name) == top, F.lit(r.label))
    return out.otherwise(F.lit(other_label))


def score(df: DataFrame, rules: Sequence[Rule], bands: Sequence[Band], default_band: str,
          none_label: str, other_label: str, names: tuple[str, str, str] = ("score", "band", "main_factor"),
          keep_points: bool = True) -> DataFrame:
    """Points, total, band and main factor in two projections.

    ``names`` are the output names of the total, band and main-factor columns.
    """
    scored = with_points(df, rules)
    total_name, band_name, factor_name = names
    out = scored.select(
        "*",
        total(rules).alias(total_name),
        main_factor(rules, none_label, other_label).alias(factor_name),
    ).select("*", band(F.col(total_name), bands, default_band).alias(band_name))
    if not keep_points:
        out = out.drop(*[r.name for r in rules])
    return out


def _whole(value: object, what: str) -> int:
    if isinstance(value, bool) or value != int(value):
        raise ValueError(f"{what} must be a whole number, not {value!r}")
    return int(value)


def rules_from_config(items: Sequence[Mapping[str, object]], **params: object) -> list[Rule]:
    """Rules from plain data: ``name``, ``condition`` (Spark SQL text), ``points``, optional ``rank`` and ``label``.

    ``params`` fill ``{placeholders}`` in the conditions, such as a run date.
    """
    return [Rule(str(i["name"]), F.expr(str(i["condition"]).format(**params)), _whole(i["points"], f"points of {i['name']}"),
                 i.get("rank"), i.get("label")) for i in items]


def amended(rules: Sequence[Rule], conditions: Mapping[str, str]) -> list[Rule]:
    """The rules with other conditions (Spark SQL text) for some of them, by name."""
    unknown = set(conditions) - {r.name for r in rules}
    if unknown:
        raise ValueError(f"no such rule: {', '.join(sorted(unknown))}")
    return [replace(r, condition=F.expr(conditions[r.name])) if r.name in conditions else r for r in rules]


def bands_from_config(items: Sequence[tuple[int, str]]) -> list[Band]:
    """Bands from ``(minimum, label)`` pairs in any order."""
    return [Band(_whole(m, f"minimum of {label}"), str(label)) for m, label in items]
