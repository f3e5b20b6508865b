import hashlib
import math
import random

from pyspark.sql import functions as F

from eventide.llm import centroid_clusters, queries


def by_brute_force(rows, dims, k, rounds):
    """{id: (cluster, distance)} by comparing every vector with every centroid."""
    kept = {i: [math.floor(64 * x) for x in v] for i, v, _ in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centroids = [kept[i] for i in first]

    def assigned():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for i, v in kept.items()}

    for _ in range(rounds):
        found = assigned()
        for n in range(len(centroids)):
            own = [kept[i] for i, (_, cluster) in found.items() if cluster == n]
            if own:
                centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    return {i: (cluster, distance) for i, (distance, cluster) in assigned().items()}, centroids


def test_clusters_equal_brute_force(spark, scratch):
    rng = random.Random(5)
    centres = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(9)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in centres[i % 9]], 0) for i in range(700)]
    # Repeated vectors, and coarse ones that give equal distances.
    rows += [(1000 + i, rows[i % 5][1], 1) for i in range(60)]
    rows += [(2000 + i, [float(rng.choice((0, 1)) * (j < 3)) for j in range(64)], None) for i in range(60)]
    rows += [(3000, None, 0), (3001, [], 0), (3002, [0.5] * 63, 0), (3003, [None] + [0.5] * 63, 0),
             (3004, [math.nan] * 64, 0), (3005, [math.inf] + [0.0] * 63, 0), (3006, [0.0] * 64, 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumns({"cluster": F.lit("x"), "id": F.lit(1)})
    df.write.parquet(f"{scratch}/embeddings.parquet")
    stored = [(r.vec_id, r.embedding, r.label) for r in df.collect()]
    want, centroids = by_brute_force(stored, 64, 16, 3)
    got = {r.vec_id: r for r in queries.vector_clusters(spark, scratch).collect()}
    assert {i: (r.cluster, r.distance) for i, r in got.items()} == want
    for r in got.values():
        assert r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster)
        assert r.inertia == sum(d for _, d in want.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0]), (3, [9e9, 0.0])], "v long, e array<double>")
    vectors = centroid_clusters.integer_vectors(df, "v", F.col("e"), 2)
    found, centroids = centroid_clusters.cluster(vectors)
    assert {tuple(r) for r in found.collect()} == {(1, 0, 0), (2, 0, 0)} and len(centroids) == 2
    assert centroid_clusters.cluster(vectors.where("id > 5"))[0].count() == 0
