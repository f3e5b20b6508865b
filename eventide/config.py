"""Run parameters and scoring rules shared by every job.

All times are UTC. ``as_of`` replaces the wall clock so that a run is
repeatable: audiences, the fact's build time and the loader's load time
are all taken from it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from types import MappingProxyType
from typing import Mapping

UTC = dt.timezone.utc

DEFAULT_AS_OF = dt.datetime(2026, 11, 2, 6, 0, 0, tzinfo=UTC)

# Landing-zone key prefix that holds the event objects of the hosting source.
DEFAULT_PREFIX = "source=github/"

# Scoring rules: normalised (trimmed, upper-cased) event type -> action weight.
# Every listed type is a meaningful action; any other type (including NULL,
# FORKEVENT and PULLREQUESTREVIEWEVENT) is not meaningful and weighs 0.
DEFAULT_WEIGHTS = {
    "PULLREQUESTEVENT": 5,
    "PUSHEVENT": 3,
    "ISSUESEVENT": 2,
    "ISSUECOMMENTEVENT": 2,
    "PULLREQUESTREVIEWCOMMENTEVENT": 2,
    "CREATEEVENT": 1,
    "WATCHEVENT": 1,
}


@dataclass(frozen=True)
class Rule:
    meaningful: bool
    weight: int


def rules_from_weights(weights: Mapping[str, int]) -> Mapping[str, Rule]:
    return MappingProxyType({t: Rule(True, int(w)) for t, w in weights.items()})


DEFAULT_RULES = rules_from_weights(DEFAULT_WEIGHTS)


def as_utc(ts: dt.datetime | str) -> dt.datetime:
    """Parse or normalise a timestamp to an aware UTC datetime."""
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        return ts.replace(tzinfo=UTC)
    return ts.astimezone(UTC)


@dataclass(frozen=True)
class Params:
    """The five model parameters plus the run clock and scoring rules."""

    as_of: dt.datetime = DEFAULT_AS_OF
    audience_window_days: int = 30
    high_intent_score_threshold: int = 10
    high_intent_meaningful_threshold: int = 5
    newly_engaged_window_days: int = 14
    incremental_backfill_days: int = 1
    rules: Mapping[str, Rule] = field(default_factory=lambda: DEFAULT_RULES)

    def __post_init__(self):
        object.__setattr__(self, "as_of", as_utc(self.as_of))

    def with_(self, **changes) -> "Params":
        return replace(self, **changes)

    @property
    def as_of_naive(self) -> dt.datetime:
        """``as_of`` as a naive UTC datetime, the form Spark literals take in a UTC session."""
        return self.as_of.replace(tzinfo=None)
