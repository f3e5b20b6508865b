"""Behaviour segments of users by recency, frequency and value.

The segments are k-means clusters of three standardised measures. Starting
centroids come from a bounded sample; every round then assigns and averages
all users in Spark. Measures are whole millionths, so sums are exact and the
segments do not depend on how the rows are spread over tasks.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.audiences import suppress_users
from eventide.operators.events import ts_literal

MEASURES = ("recency", "frequency", "value")
SCALE = 1_000_000
#: Distinct points from which the starting centroids are chosen.
SAMPLE = 4000
STARTS = 24


def user_measures(fact: DataFrame, suppression: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``user_id`` and its three measures, standardised over all users and given in millionths."""
    users = suppress_users(fact.groupBy("user_id").agg(
        F.datediff(F.to_date(ts_literal(as_of)), F.max("event_date")).cast("double").alias("recency"),
        F.log1p(F.sum("events_count")).alias("frequency"), F.log1p(F.sum("engagement_score")).alias("value")), suppression)
    facts = users.agg(*[F.struct(F.avg(m).alias("mean"), F.stddev_pop(m).alias("spread"), F.min(m).alias("low"), F.max(m).alias("high")).alias(m)
                        for m in MEASURES])
    scaled = lambda m: F.when(F.col(f"f.{m}.low") == F.col(f"f.{m}.high"), 0.0).otherwise(
        (F.col(f"u.{m}") - F.col(f"f.{m}.mean")) / F.col(f"f.{m}.spread"))
    return users.alias("u").join(F.broadcast(facts).alias("f")).select(  # one row of statistics
        "u.user_id", *[F.round(scaled(m) * SCALE).cast("long").alias(m) for m in MEASURES])


def _starting_centroids(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """The best of several weighted k-means runs over the sampled points."""
    draw, best = np.random.default_rng(0), (np.inf, points[:1])
    for _ in range(STARTS):
        centroids = points[[draw.choice(len(points), p=weights / weights.sum())]]
        while len(centroids) < min(k, len(points)):  # far points are likelier to start a new cluster
            far = weights * ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack([centroids, points[draw.choice(len(points), p=far / far.sum())]])
        for _ in range(30):
            distance = ((points[:, None] - centroids) ** 2).sum(axis=2)
            nearest = distance.argmin(axis=1)
            centroids = np.array([np.average(points[nearest == c], axis=0, weights=weights[nearest == c]) if (nearest == c).any() else centroids[c]
                                  for c in range(len(centroids))])
        best = min(best, ((weights * distance.min(axis=1)).sum(), centroids), key=lambda run: run[0])
    return best[1]


def _distances(centroids: list[tuple[int, ...]]) -> Column:
    return F.array(*[sum((F.col(m) - F.lit(x)).cast("double") * (F.col(m) - F.lit(x)) for m, x in zip(MEASURES, c)) for c in centroids])


def segment_users(measures: DataFrame, k: int = 5, rounds: int = 40) -> DataFrame:
    """``user_id, segment`` (1 to ``k``) from :func:`user_measures`.

    Users with equal measures share a segment. A centroid that loses all its
    users moves to the user farthest from every centroid, so no segment is empty
    while the measures take at least ``k`` different values.
    """
    points = measures.groupBy(*MEASURES).agg(F.count("*").alias("users")).checkpoint()
    sample = np.array(points.orderBy(F.xxhash64(*MEASURES), *MEASURES).limit(SAMPLE).collect(), float).reshape(-1, 4)
    if not len(sample):
        return measures.select("user_id", F.lit(1).alias("segment"))
    centroids = sorted(tuple(int(x) for x in c) for c in _starting_centroids(sample[:, :3], sample[:, 3], k).round())
    for n in range(rounds + k):
        judged = points.withColumn("distances", _distances(centroids)).withColumn("distance", F.array_min("distances"))
        found = judged.groupBy(F.array_position("distances", F.col("distance")).alias("segment")).agg(
            *[F.round(F.sum((F.col(m) * F.col("users")).cast("decimal(38,0)")) / F.sum("users")).cast("long").alias(m) for m in MEASURES],
            F.max(F.struct("distance", *MEASURES)).alias("farthest")).collect()
        means = {row.segment - 1: tuple(row[m] for m in MEASURES) for row in found}
        far = max(row.farthest for row in found)
        empty = [c for c in range(len(centroids)) if c not in means]
        if empty and far.distance:
            centroids[empty[0]] = tuple(far[1:])
            continue
        moved = [means.get(c, old) for c, old in enumerate(centroids)]
        if moved == centroids or n >= rounds:
            break
        centroids = moved
    distances = _distances(centroids)
    return measures.select("user_id", F.array_position(distances, F.array_min(distances)).cast("int").alias("segment"))
