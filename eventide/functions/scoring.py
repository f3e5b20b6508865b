"""The meaningful-action flag and action weight, built from a rules mapping."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.config import Rule


def action_weight(event_type: Column, rules: Mapping[str, Rule]) -> Column:
    """Weight of a normalised event type; 0 for unlisted types and NULL."""
    expr = None
    for name, rule in sorted(rules.items()):
        cond = event_type == F.lit(name)
        expr = F.when(cond, F.lit(int(rule.weight))) if expr is None else expr.when(cond, F.lit(int(rule.weight)))
    if expr is None:
        return F.lit(0).cast("int")
    return expr.otherwise(F.lit(0)).cast("int")


def is_meaningful(event_type: Column, rules: Mapping[str, Rule]) -> Column:
    """True exactly for the types the rules mark meaningful; never NULL."""
    names = sorted(t for t, r in rules.items() if r.meaningful)
    if not names:
        return F.lit(False)
    return F.coalesce(event_type.isin(names), F.lit(False))
