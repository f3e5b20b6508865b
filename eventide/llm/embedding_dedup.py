"""Finds near-duplicate vectors with navigable small-world graphs, one for each shard.

Vectors of one label are dealt into shards of bounded size. Each shard gets a
hierarchical graph that links every vector to near ones in several directions;
sparser upper layers lead a search close to its goal. Every vector is searched
in every shard of its label; the searches between two shards are one task's
work. A search keeps a beam of the best vectors met; the beam widens until an
audit against a full scan finds enough of the true links and nearest vectors,
and for any vector whose beam holds nothing but links. Cosines are verified in
double precision, and connected vectors form components.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.shared import components, materialise

SHARD_ROWS = 4096
LINKS = 16
BEAM = 32
AUDITED = 64
#: Shares of the audited vectors' links and of their two nearest vectors that a beam must find.
RECALL = 0.99
NEAREST_RECALL = 0.9
#: Float32 cosines below the limit by less than this still reach the exact check.
MARGIN = 1e-4


def top(scores: np.ndarray, ids: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``width`` columns of each row, best first."""
    width = min(width, scores.shape[1])
    at = np.argpartition(-scores, width - 1, axis=1)[:, :width]
    part = np.take_along_axis(scores, at, 1)
    order = np.argsort(-part, axis=1, kind="stable")
    return np.take_along_axis(part, order, 1), np.take_along_axis(np.take_along_axis(ids, at, 1), order, 1)


def beam_search(vectors: np.ndarray, links: np.ndarray, goals: np.ndarray, entries: np.ndarray,
                width: int, step: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """(scores, ids) of the beams of all goals, which move in step; -1 pads the ids.

    In each step every beam opens its best ``step`` unopened vectors. A search
    ends when its whole beam is open.
    """
    rows = np.arange(len(goals))[:, None]
    met = np.zeros((len(goals), len(vectors) + 1), bool)  # the last column takes the padding
    met[rows, entries] = True
    opened = np.zeros_like(met)
    opened[:, -1] = True
    scores = np.einsum("bkd,bd->bk", vectors[entries], goals)
    scores, ids = top(np.where(entries < 0, -2, scores), entries, width)
    while True:
        waiting = np.where(opened[rows, ids], -3, scores)
        _, nodes = top(waiting, np.where(waiting > -2, ids, -1), step)
        live = (nodes >= 0).any(axis=1)
        if not live.any():
            return scores, ids
        at = np.flatnonzero(live)[:, None]
        opened[at, nodes[live]] = True
        near = np.where(nodes[live][:, :, None] >= 0, links[nodes[live]], -1).reshape(len(at), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near = np.where(met[at, near], -1, near)
        met[at, near] = True
        met[:, -1] = False
        found = np.where(near < 0, -2, np.einsum("bkd,bd->bk", vectors[near], goals[live]))
        both, both_ids = np.concatenate([scores[live], found], 1), np.concatenate([ids[live], near], 1)
        best, best_ids = top(both, both_ids, width)
        if best.shape[1] > scores.shape[1]:
            pad = best.shape[1] - scores.shape[1]
            scores = np.pad(scores, ((0, 0), (0, pad)), constant_values=-2)
            ids = np.pad(ids, ((0, 0), (0, pad)), constant_values=-1)
        scores[live], ids[live] = best, best_ids


def spread_links(vectors: np.ndarray, own: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` neighbours for each vector, from candidates sorted best first.

    One that is closer to a chosen neighbour than to the vector is passed over,
    so links lead into all directions; free places then take the best others.
    """
    usable = (ids >= 0) & (ids != own[:, None])
    between = np.einsum("bid,bjd->bij", vectors[ids], vectors[ids])
    chosen = np.zeros(ids.shape, bool)
    for j in range(ids.shape[1]):
        hidden = (chosen & (between[:, j] > scores[:, j, None])).any(axis=1)
        chosen[:, j] = usable[:, j] & ~hidden & (chosen.sum(axis=1) < most)
    rank = np.where(chosen, 0, np.where(usable, 1, 2)) * ids.shape[1] + np.arange(ids.shape[1])
    order = np.argsort(rank, axis=1)[:, :most]
    links = np.take_along_axis(np.where(usable, ids, -1), order, 1)
    return np.pad(links, ((0, 0), (0, most - links.shape[1])), constant_values=-1)


def build_layer(vectors: np.ndarray, nodes: np.ndarray, upper: list, batch: int = 256) -> np.ndarray:
    """Link the layer's nodes, inserted in batches; -1 pads the links of each vector."""
    most = 2 * LINKS
    links = np.full((len(vectors), most), -1)
    for start in range(0, len(nodes), batch):
        new = nodes[start:start + batch]
        scores = vectors[new] @ vectors[new].T
        ids = np.broadcast_to(new, scores.shape)
        if start:
            entries = np.concatenate([descend(vectors, upper, vectors[new]), np.full((len(new), 1), nodes[0])], 1)
            entries[:, 0] = np.where(np.isin(entries[:, 0], nodes[:start]), entries[:, 0], -1)
            old, old_ids = beam_search(vectors, links, vectors[new], entries, BEAM)
            scores, ids = np.concatenate([scores, old], 1), np.concatenate([ids, old_ids], 1)
        near, near_ids = top(np.where(ids == new[:, None], -2, scores), ids, BEAM)
        links[new] = spread_links(vectors, new, near, np.where(near > -2, near_ids, -1), most)
        # The chosen neighbours link back, and choose anew among old and new links.
        source, target = np.repeat(new, most), links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        touched, first, count = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(touched), min(count.max(initial=1), 4 * most)), -1)
        place = np.arange(len(target)) - np.repeat(first, count)
        fits = place < back.shape[1]
        back[np.repeat(np.arange(len(touched)), count)[fits], place[fits]] = source[fits]
        for at in range(0, len(touched), batch):
            part = touched[at:at + batch]
            known = np.sort(np.concatenate([links[part], back[at:at + batch]], 1), axis=1)
            known[:, 1:][known[:, 1:] == known[:, :-1]] = -1
            close = np.where(known < 0, -2, np.einsum("bkd,bd->bk", vectors[known], vectors[part]))
            links[part] = spread_links(vectors, part, *top(close, known, known.shape[1]), most)
    return links


def descend(vectors: np.ndarray, upper: list, goals: np.ndarray) -> np.ndarray:
    """The nearest vector that a narrow search through the upper layers finds, for each goal."""
    at = np.full((len(goals), 1), upper[0][0][0] if upper else -1)
    for _, links in upper:
        at = beam_search(vectors, links, goals, at, 4)[1][:, :1]
    return at


def build_graph(vectors: np.ndarray) -> list:
    """[(nodes, links), ...] from the sparsest layer to the one with all vectors."""
    draw = np.random.default_rng(len(vectors))
    order = draw.permutation(len(vectors))
    sizes = [len(vectors)]
    while sizes[-1] > 4 * LINKS:
        sizes.append(sizes[-1] // LINKS)
    layers: list = []
    for size in reversed(sizes):
        layers.append((order[:size], build_layer(vectors, order[:size], layers)))
    return layers


def audited_width(index: np.ndarray, layers: list, goals: np.ndarray, limit: np.float32) -> int:
    """The narrowest beam that finds enough of what a full scan finds for a sample of the goals.

    Every sampled goal has nearest vectors, so the audit also measures something
    between shards without a link. Goals whose beam is full of links are left
    out, as the search widens those by itself.
    """
    sample = goals[np.unique(np.linspace(0, len(goals) - 1, AUDITED).astype(int))]
    exact = sample @ index.T
    true = (exact >= limit).sum(axis=1)
    nearest = -np.sort(-exact, axis=1)[:, :2]
    width = BEAM
    while width < len(index) // 4:
        scores, _ = beam_search(index, layers[-1][1], sample, descend(index, layers[:-1], sample), width)
        found = (scores >= limit).sum(axis=1)
        part = found < scores.shape[1]
        if (found[part].sum() >= RECALL * true[part].sum()
                and (scores[:, :2] >= nearest - 1e-5).mean() >= NEAREST_RECALL):
            break
        width *= 2
    return width


def find_links(index: np.ndarray, layers: list, goals: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(goal, vector) pairs with a float32 cosine of nearly ``least`` or more."""
    limit = np.float32(least - MARGIN)
    found_goal, found = [], []

    def search(at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Links of the goals, and the goals whose beam had no other vector."""
        if width >= len(index) // 4:  # a beam over the shard is a scan
            row, hit = np.nonzero(goals[at] @ index.T >= limit)
            return at[row], hit, at[:0]
        scores, ids = beam_search(index, layers[-1][1], goals[at], descend(index, layers[:-1], goals[at]), width)
        linked = scores >= limit
        full = linked.all(axis=1)
        row, column = np.nonzero(linked & ~full[:, None])
        return at[row], ids[row, column], at[full]

    at, width = np.arange(len(goals)), audited_width(index, layers, goals, limit)
    while len(at):
        left = []
        for start in range(0, len(at), 512):
            goal, hit, full = search(at[start:start + 512], width)
            found_goal.append(goal)
            found.append(hit)
            left.append(full)
        at, width = np.concatenate(left), 2 * width
    return np.concatenate(found_goal), np.concatenate(found)


def smallest_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes the smallest node that it reaches over the edges (a, b)."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _pack(table: pa.Table) -> pa.Table:
    """One row for a shard: its ids, how often each vector occurs, the vectors and their graph."""
    table = table.sort_by("id")
    flat = table["vector"].combine_chunks().flatten().to_numpy()
    vectors = flat.reshape(table.num_rows, -1).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares of extreme components stay finite
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    held = (table["id"].to_numpy(), table["copies"].to_numpy(), vectors, build_graph(vectors.astype(np.float32)))
    keys = ["label", "dims", "shards", "shard"]
    return pa.table([*[table[c].slice(0, 1) for c in keys], pa.array([pickle.dumps(held)], pa.binary())], names=[*keys, "held"])


def _compare(least: float):
    def run(table: pa.Table) -> pa.Table:
        """(id, links, reached) of two shards searched in each other, or of one in itself."""
        held = [pickle.loads(x.as_py()) for x in table["held"]]
        alone = table["low"][0] == table["high"][0]
        if len(held) == 1 and not alone:  # the other shard got no vector
            return pa.table({"id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "reached": pa.array([], pa.int64())})
        (ids, copies, vectors, graph), (other_ids, other_copies, others, other_graph) = held[0], held[-1]
        near, near_others = vectors.astype(np.float32), others.astype(np.float32)
        a, b = find_links(near_others, other_graph, near, least)
        d, c = (a, b) if alone else find_links(near, graph, near_others, least)
        # A link that either search finds counts at both ends.
        a, b = np.divmod(np.unique(np.concatenate([a * len(others) + b, c * len(others) + d])), len(others))
        true = np.concatenate([np.einsum("ij,ij->i", vectors[a[s:s + 100_000]], others[b[s:s + 100_000]]) >= least
                               for s in range(0, len(a), 100_000)] or [np.zeros(0, bool)])
        true &= ids[a] != other_ids[b]
        a, b = a[true], b[true]
        nodes = np.unique(np.concatenate([ids[a], other_ids[b]]))
        one, other = np.searchsorted(nodes, ids[a]), np.searchsorted(nodes, other_ids[b])
        links = np.zeros(len(nodes), np.int64)
        np.add.at(links, one, other_copies[b])
        if not alone:  # within one shard both directions are listed
            np.add.at(links, other, copies[a])
        reached = nodes[smallest_reached(len(nodes), one, other)]
        return pa.table([pa.array(nodes), pa.array(links), pa.array(reached)], names=["id", "links", "reached"])
    return run


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 least: float = 0.98) -> DataFrame:
    """(id, n_links, component_id, kept): links of every vector to others of its label.

    A link is a cosine of at least ``least``. ``component_id`` is the smallest
    id that links reach. Vectors that are null, empty, zero, or hold a null, NaN
    or infinite component, or whose label is null, have no links; nor have
    vectors of different lengths. Equal vectors are compared once and counted
    as often as they occur, so a vector that fills a third of the table costs
    no more than another. Rows with the same id are separate vectors in one
    component.
    """
    v = F.col("vector")
    usable = F.col("label").isNotNull() & F.coalesce(
        F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    rows = materialise(rows.select("id", "label", F.size("vector").alias("dims"), F.when(usable, v).alias("vector"),
                                   F.when(usable, F.struct(F.xxhash64("label", v), F.xxhash64(F.lit(1), "label", v))).alias("same")), "vectors")
    distinct = materialise(rows.where("same is not null").groupBy("same").agg(
        F.min(F.struct("id", "label", "dims", "vector")).alias("r"), F.count("*").alias("copies")).select("same", "r.*", "copies"), "vectors")
    shards = distinct.groupBy("label", "dims").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
    dealt = distinct.join(shards, ["label", "dims"]).withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")))
    label_type = rows.schema["label"].dataType.simpleString()
    # Dealing by shard must follow the join, which may have gathered whole labels.
    packed = materialise(dealt.select("label", "dims", "shards", "shard", "id", "copies", "vector").repartition("label", "dims", "shard").groupBy(
        "label", "dims", "shard").applyInArrow(_pack, f"label {label_type}, dims int, shards long, shard long, held binary"), "vectors")
    # Every shard goes to each pair that it is part of, and each pair is a group of its own.
    pairs = packed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))).select(
        "label", "dims", F.least("shard", "other").alias("low"), F.greatest("shard", "other").alias("high"), "held")
    found = materialise(pairs.groupBy("label", "dims", "low", "high").applyInArrow(
        _compare(least), "id long, links long, reached long"), "vectors")
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("reached").alias("b"))).withColumnRenamed("id", "c_id")
    facts = distinct.join(linked, "id", "left").join(groups, F.col("id") == F.col("c_id"), "left").select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return rows.select("id", "same").join(facts, "same", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
