"""Data checks over the model's tables: not-null, unique, unique grain,
relationships and freshness, and the report that gathers them.

Each check is an aggregation: all NULL counts of a table come from one
pass, uniqueness from a group-by on the checked column (partial aggregation
keeps hot keys cheap), and relationships from an anti join of the fact's
distinct keys against the parent's distinct keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.events import STG_COLUMNS, ts_literal
from eventide.operators.marts import FACT_KEYS

# Columns declared never NULL, per table (42 in all).
NOT_NULL_CHECKS = {
    "raw_events": ["event_id", "payload"],
    "seed_suppressed_users": ["user_id"],
    "stg_raw_events": STG_COLUMNS,
    "int_events_enriched": ["event_date", "is_meaningful_action", "action_weight"],
    "dim_users": ["user_id", "user_login", "first_event_ts", "last_event_ts"],
    "dim_repos": ["repo_id", "repo_source"],
    "dim_event_types": ["event_type", "is_meaningful_action", "action_weight"],
    "fct_user_repo_engagement": FACT_KEYS + ["events_count", "meaningful_events_count", "engagement_score"],
    "aud_high_intent_users": ["user_id", "events_last_n_days", "meaningful_actions_last_n_days", "score_last_n_days"],
    "aud_newly_engaged_users": ["user_id", "user_login", "first_event_ts", "first_meaningful_event_ts",
                                "last_event_ts", "audience_generated_at"],
}

# Columns declared unique (7).
UNIQUE_CHECKS = [
    ("raw_events", "event_id"),
    ("stg_raw_events", "event_id"),
    ("dim_users", "user_id"),
    ("dim_repos", "repo_id"),
    ("dim_event_types", "event_type"),
    ("aud_high_intent_users", "user_id"),
    ("aud_newly_engaged_users", "user_id"),
]

# Fact foreign keys and their parent dimension (3).
RELATIONSHIP_CHECKS = [
    ("user_id", "dim_users"),
    ("repo_id", "dim_repos"),
    ("event_type", "dim_event_types"),
]

FACT = "fct_user_repo_engagement"
GRAIN_COLUMN = ",".join(FACT_KEYS)

# Findings of this check are reported as warnings: the audience admits new
# users who have not taken a meaningful action yet.
WARN_CHECKS = {("aud_newly_engaged_users", "not_null", "first_meaningful_event_ts")}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared column: ``table_name, column_name, failures``."""
    parts = []
    for table, columns in NOT_NULL_CHECKS.items():
        counts = tables[table].agg(*[
            F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns
        ])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).alias("failures"))
            for c in columns
        ]))
        parts.append(counts.select(stacked.alias("r")).select("r.*"))
    return _union(parts)


def duplicated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` found in two or more rows, with the count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated values of the unique columns: ``table_name, column_name, value, occurrences``."""
    return _union([
        duplicated_values(tables[t], c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
            F.col(c).cast("string").alias("value"), F.col("occurrences").cast("bigint"))
        for t, c in UNIQUE_CHECKS
    ])


def check_unique_grain(fact: DataFrame) -> DataFrame:
    """Fact grains (date, user, repository, type) found in two or more rows;
    a grain with a NULL part is ignored."""
    complete = F.lit(True)
    for k in FACT_KEYS:
        complete = complete & F.col(k).isNotNull()
    return (
        fact.where(complete).groupBy(*FACT_KEYS)
        .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def orphan_keys(fact: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Non-NULL fact values of ``column`` with no parent row, and their fact rows."""
    keys = fact.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).cast("bigint").alias("orphan_rows"))
    parents = parent.select(column).where(F.col(column).isNotNull()).distinct()
    return keys.join(parents, column, "left_anti")


def check_relationships(tables: dict[str, DataFrame]) -> DataFrame:
    """``column_name, value, orphan_rows`` for fact keys missing from their dimension."""
    fact = tables[FACT]
    return _union([
        orphan_keys(fact, col, tables[parent]).select(
            F.lit(col).alias("column_name"), F.col(col).cast("string").alias("value"), "orphan_rows")
        for col, parent in RELATIONSHIP_CHECKS
    ])


def check_freshness(raw: DataFrame, as_of: dt.datetime, warn_days: int = 2, error_days: int = 7) -> DataFrame:
    """Age of the newest ``loaded_at``: 'pass', 'warn' after ``warn_days``,
    'error' after ``error_days`` or when the table is empty."""
    newest = raw.agg(F.max("loaded_at").alias("max_loaded_at"))
    age = (F.unix_micros(ts_literal(as_of)) - F.unix_micros(F.col("max_loaded_at"))) / F.lit(1_000_000)
    age_seconds = F.floor(age).cast("bigint")
    return newest.select(
        "max_loaded_at",
        age_seconds.alias("age_seconds"),
        F.when(F.col("max_loaded_at").isNull(), F.lit("error"))
        .when(age_seconds > F.lit(error_days * 86400), F.lit("error"))
        .when(age_seconds > F.lit(warn_days * 86400), F.lit("warn"))
        .otherwise(F.lit("pass")).alias("status"),
    )


def _one_row(table: str, check: str, column: str, failures: DataFrame) -> DataFrame:
    return failures.select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
        F.lit(column).alias("column_name"), F.col("failures").cast("bigint").alias("failures"))


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """All 53 checks, one row each: ``table_name, check_name, column_name,
    failures, severity, passed``. Failures count NULL rows, duplicated
    values or grains, and orphan fact rows."""
    not_null = check_not_null(tables).select(
        "table_name", F.lit("not_null").alias("check_name"), "column_name", "failures")
    parts = [not_null]
    for t, c in UNIQUE_CHECKS:
        parts.append(_one_row(t, "unique", c, duplicated_values(tables[t], c).agg(
            F.count(F.lit(1)).alias("failures"))))
    parts.append(_one_row(FACT, "unique_grain", GRAIN_COLUMN, check_unique_grain(tables[FACT]).agg(
        F.count(F.lit(1)).alias("failures"))))
    for col, parent in RELATIONSHIP_CHECKS:
        parts.append(_one_row(FACT, "relationships", col, orphan_keys(tables[FACT], col, tables[parent]).agg(
            F.coalesce(F.sum("orphan_rows"), F.lit(0)).alias("failures"))))
    report = _union(parts)
    warn = F.lit(False)
    for t, chk, c in WARN_CHECKS:
        warn = warn | ((F.col("table_name") == t) & (F.col("check_name") == chk) & (F.col("column_name") == c))
    return report.select(
        "table_name", "check_name", "column_name", "failures",
        F.when(warn, F.lit("warn")).otherwise(F.lit("error")).alias("severity"),
        (F.col("failures") == 0).alias("passed"),
    )


def blocking_failures(report: DataFrame) -> DataFrame:
    """Report rows that should stop a publish: failed checks of severity 'error'."""
    return report.where(~F.col("passed") & (F.col("severity") == "error"))
