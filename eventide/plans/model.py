"""The event model as one lazily composed plan.

``EventModel`` wires the operators together: landed lines -> raw (one row
per event id) -> staged -> enriched -> dimensions and fact -> audiences.
Every stage is a DataFrame built on first use; nothing runs until an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from eventide.config import DEFAULT_PREFIX, Params
from eventide.operators import audiences as aud
from eventide.operators import marts
from eventide.operators.events import (
    enrich_events,
    raw_events,
    stage_events,
    upsert_raw_events,
)
from eventide.sources.suppression import load_suppression_list
from eventide.sources.tables import Inputs


class EventModel:
    """All model tables over one landing zone and checkpoint.

    ``raw`` may be given directly (a raw table kept by the loader); otherwise
    it is the upsert of every landed object, objects missing from
    ``loaded_files`` being loaded at ``params.as_of``.
    """

    def __init__(self, lines: DataFrame | None, loaded_files: DataFrame | None,
                 suppressed_users: DataFrame | None, params: Params = Params(),
                 prefix: str = DEFAULT_PREFIX, raw: DataFrame | None = None,
                 enriched: DataFrame | None = None):
        self.lines = lines
        self.loaded_files = loaded_files
        self.suppressed_users = suppressed_users
        self.params = params
        self.prefix = prefix
        self._raw = raw
        self._enriched = enriched

    @classmethod
    def from_inputs(cls, inputs: Inputs, params: Params = Params(), **kw) -> "EventModel":
        return cls(inputs.landed_lines, inputs.loaded_files, inputs.suppressed_users, params, **kw)

    def with_params(self, params: Params) -> "EventModel":
        return EventModel(self.lines, self.loaded_files, self.suppressed_users, params,
                          self.prefix, self._raw, self._enriched)

    def with_enriched(self, enriched: DataFrame, params: Params | None = None) -> "EventModel":
        return EventModel(self.lines, self.loaded_files, self.suppressed_users,
                          params or self.params, self.prefix, self._raw, enriched)

    # -- events --------------------------------------------------------------
    @cached_property
    def raw_lines(self) -> DataFrame:
        return raw_events(self.lines, self.loaded_files, self.params.as_of, self.prefix)

    @cached_property
    def raw(self) -> DataFrame:
        if self._raw is not None:
            return self._raw
        return upsert_raw_events(self.lines, self.loaded_files, self.params.as_of, self.prefix)

    @cached_property
    def stg(self) -> DataFrame:
        # The upsert itself fails on a NULL id, so only a given raw table needs the filter.
        return stage_events(self.raw, drop_null_ids=self._raw is not None)

    @cached_property
    def enriched(self) -> DataFrame:
        if self._enriched is not None:
            return self._enriched
        return enrich_events(self.stg, self.params.rules, drop_null_ids=False)

    def marts_only(self) -> "EventModel":
        """The same model with the enriched events, without their payload,
        checkpointed to the shared checkpoint folder: queries that read
        several marts then parse and shuffle the landed lines once instead
        of once per mart. Only marts, audiences and reports may be read from
        the returned model."""
        lean = self.enriched.drop("payload").checkpoint(eager=True)
        return EventModel(self.lines, self.loaded_files, self.suppressed_users, self.params,
                          self.prefix, raw=self._raw, enriched=lean)

    def materialized(self) -> "EventModel":
        """The same model with the raw and enriched tables checkpointed to the
        shared checkpoint folder, for jobs that read many tables of the model:
        every table then starts from stored rows instead of re-parsing JSON."""
        raw = self.raw.checkpoint(eager=True)
        enriched = enrich_events(stage_events(raw, drop_null_ids=False), self.params.rules,
                                 drop_null_ids=False).checkpoint(eager=True)
        return EventModel(self.lines, self.loaded_files, self.suppressed_users, self.params,
                          self.prefix, raw=raw, enriched=enriched)

    # -- marts ---------------------------------------------------------------
    @cached_property
    def dim_users(self) -> DataFrame:
        return marts.dim_users(self.enriched)

    @cached_property
    def dim_repos(self) -> DataFrame:
        return marts.dim_repos(self.enriched)

    @cached_property
    def dim_event_types(self) -> DataFrame:
        return marts.dim_event_types(self.enriched)

    @cached_property
    def fact(self) -> DataFrame:
        return marts.fct_user_repo_engagement(self.enriched, self.params.as_of)

    # -- audiences -----------------------------------------------------------
    @cached_property
    def suppression(self) -> DataFrame:
        return load_suppression_list(self.suppressed_users)

    @cached_property
    def window_activity(self) -> DataFrame:
        return aud.user_window_activity(self.fact, self.params.as_of, self.params.audience_window_days)

    @cached_property
    def aud_high_intent_users(self) -> DataFrame:
        return aud.aud_high_intent_users(self.fact, self.dim_users, self.suppression, self.params)

    @cached_property
    def aud_newly_engaged_users(self) -> DataFrame:
        return aud.aud_newly_engaged_users(self.dim_users, self.suppression, self.params)

    def marts(self) -> dict[str, DataFrame]:
        """The six published marts by name."""
        return {
            "dim_users": self.dim_users,
            "dim_repos": self.dim_repos,
            "dim_event_types": self.dim_event_types,
            "fct_user_repo_engagement": self.fact,
            "aud_high_intent_users": self.aud_high_intent_users,
            "aud_newly_engaged_users": self.aud_newly_engaged_users,
        }

    def checked_tables(self) -> dict[str, DataFrame]:
        """Every table the data checks cover, by name."""
        return {
            "raw_events": self.raw,
            "seed_suppressed_users": self.suppression,
            "stg_raw_events": self.stg,
            "int_events_enriched": self.enriched,
            **self.marts(),
        }
