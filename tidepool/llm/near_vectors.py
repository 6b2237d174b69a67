"""Link embedding vectors of high cosine, exactly, by cover trees.

Equal vectors are merged first. The top of the tree are cells around a few
leaders that all tasks know; a cell too large for one task is dealt over
several blocks, and every block gets a cover tree of its own. Two blocks meet
in one task unless the radii of their cells leave no room for a link. There,
both trees are gone through at once. A task returns counts and groups, never
pairs, so a crowd of near copies costs no more than its vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.cover_tree import Tree, build, linked_nodes, net
from tidepool.llm.graph import components
from tidepool.llm.rows import pack_rows, stored
from tidepool.llm.vectors import block, entries, usual_length
from tidepool.runtime import read_table

SAMPLE = 4096  # vectors among which the leaders of cells are chosen
CELLS = 256  # at most
BLOCK = 1 << 20  # vector entries of one block, about
TREE = "ids array<long>, weights array<long>, points array<double>, " + ", ".join(
    f"{name} array<{kind}>" for name, kind in (("start", "long"), ("end", "long"), ("radius", "double"), ("child", "long"), ("until", "long"))) + ", tops long"


def unit(points: np.ndarray) -> np.ndarray:
    points = points / np.abs(points).max(axis=1, keepdims=True)  # keeps the squares of tiny and huge entries in range
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def cell_leaders(nodes: DataFrame) -> np.ndarray:
    """Unit vectors of a sample, none within some radius of another: the smallest of 1, 1/2, 1/4 that gives few enough."""
    sample = nodes.orderBy(F.xxhash64("node")).limit(SAMPLE).select("vector").toArrow()
    points = unit(block(sample["vector"].combine_chunks()))
    leaders = points[:1]
    for radius in (1.0, 0.5, 0.25):
        chosen = np.unique(net(points, radius))
        if len(chosen) > CELLS:
            break
        leaders = points[chosen]
    return leaders


def in_cells(nodes: DataFrame, leaders: np.ndarray) -> DataFrame:
    """``nodes`` with the ``cell`` of the nearest leader and the distance from it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = unit(block(batch.column("vector"))) if len(batch) else np.empty((0, leaders.shape[1]))
            cell = (points @ leaders.T).argmax(axis=1)
            far = np.linalg.norm(points - leaders[cell], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(far)], [*batch.schema.names, "cell", "far"])

    return nodes.select("node", "weight", "vector").mapInArrow(run, "node long, weight long, vector array<double>, cell long, far double")


def plan_blocks(spark: SparkSession, placed: DataFrame, leaders: np.ndarray, reach: float) -> DataFrame:
    """Per cell its first block, their number, and the ranges of blocks that may hold a link to it."""
    rows = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("far").alias("radius")).orderBy("cell").collect()
    cell, n, radius = (np.array([r[k] for r in rows]) for k in range(3))
    parts = -(-n * leaders.shape[1] // BLOCK)
    first = parts.cumsum() - parts
    apart = np.linalg.norm(leaders[cell][:, None] - leaders[cell], axis=2)
    meet = apart <= reach + 1e-9 + (radius[:, None] + radius)  # the same both ways
    return spark.createDataFrame(
        [(int(c), int(f), int(p), [(int(first[k]), int(first[k] + parts[k] - 1)) for k in np.flatnonzero(m)])
         for c, f, p, m in zip(cell, first, parts, meet)],
        "cell long, first long, parts long, partners array<struct<lo: long, hi: long>>")


def block_tree(reach: float):
    """The tree of one block's vectors as a row."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        tree = build(unit(block(table["vector"].combine_chunks())), reach)
        columns = {"cell": table["cell"][0].as_py(), "block": table["block"][0].as_py(),
                   "ids": table["node"].to_numpy()[tree.order], "weights": table["weight"].to_numpy()[tree.order], "points": tree.points.ravel(),
                   **{k: getattr(tree, k) for k in ("start", "end", "radius", "child", "until")}, "tops": tree.tops}
        return pa.table({k: pa.array([v]) for k, v in columns.items()})
    return run


def joined(group: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """``group``, the smallest member's number for each point, after linking points ``u`` and ``v``."""
    while True:
        low, high = np.minimum(group[u], group[v]), np.maximum(group[u], group[v])
        new = low < high
        if not new.any():
            return group
        u, v = u[new], v[new]
        np.minimum.at(group, high[new], low[new])
        while (group != group[group]).any():
            group = group[group]


def compare_blocks(cosine: float):
    """Per vector of two blocks, or of one: the number of rows linked to it there and one vector of its group."""
    def tree(row: dict) -> Tree:
        return Tree(np.array(row["points"]).reshape(len(row["ids"]), -1), np.arange(len(row["ids"])),
                    *(np.array(row[k]) for k in ("start", "end", "radius", "child", "until")), row["tops"])

    def run(table: pa.Table) -> pa.Table:
        rows = [{c: table[c][k].values.to_numpy() if isinstance(table[c][k], pa.ListScalar) else table[c][k].as_py()
                 for c in table.column_names} for k in range(len(table))]
        trees, ids = [tree(r) for r in rows], np.concatenate([r["ids"] for r in rows])
        a, b = trees[0], trees[-1]
        sides = [(a, 0, np.append(0, rows[-1]["weights"].cumsum()), b)] + [(b, len(a.points), np.append(0, rows[0]["weights"].cumsum()), a)] * (len(rows) - 1)
        links, group = np.zeros(len(ids) + 1, np.int64), np.arange(len(ids))
        whole = [np.zeros(len(t.start), bool) for t in trees]
        for pair in linked_nodes(a, b, cosine):
            for (own, shift, weight, other), mine, theirs in zip(sides, pair, pair[::-1]):
                n = weight[other.end[theirs]] - weight[other.start[theirs]]
                np.add.at(links, own.start[mine] + shift, n)
                np.add.at(links, own.end[mine] + shift, -n)
            whole[0][pair[0]] = whole[-1][pair[1]] = True
            group = joined(group, a.start[pair[0]], b.start[pair[1]] + len(ids) - len(b.points))
        for t, shift, nodes in zip(trees, (0, len(a.points)), whole):
            for k in np.flatnonzero(nodes & (t.end - t.start > 1)):
                members = np.arange(t.start[k], t.end[k]) + shift
                group = joined(group, np.full(len(members), members[0]), members)
        n = links.cumsum()[:-1]
        return pa.table({"node": ids[n > 0], "links": n[n > 0], "root": ids[group][n > 0]})
    return run


def link_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``row`` (the input columns), ``n_links``, ``component_id`` and ``kept`` for every row.

    Rows are linked where their vectors' cosine is ``cosine`` or more, which
    must be above 0. ``n_links`` counts the other rows linked to a row, copies
    included; ``component_id`` is the smallest ``vec_id`` reachable by links,
    and the row that bears it is ``kept``. Vectors that are NULL, empty or all
    zero, hold a NULL or non-finite entry, or have another length than most
    are linked to nothing. Rows without a ``vec_id`` count as links, but name
    no component unless all its rows lack one.
    """
    spark, reach = vectors.sparkSession, float(np.sqrt(2 - 2 * cosine))
    v = entries()
    rows = pack_rows(vectors, "vec_id").select("row", F.col("row.vec_id").alias("id"), F.col("row.embedding").alias("embedding"))
    rows = rows.select("row", "id", F.when(F.exists(v, lambda c: c != 0), v).alias("vector"))
    merged = rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("weight"))
    merged = stored(merged.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    nodes = merged.where(F.size("vector") == usual_length(merged, "vector"))
    alone = F.struct(F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if nodes.isEmpty():
        return rows.select("row", alone.alias("found")).select("row", "found.*", F.lit(True).alias("kept"))
    leaders = cell_leaders(nodes)
    placed = in_cells(nodes, leaders)
    plan = F.broadcast(plan_blocks(spark, placed, leaders, reach))  # one row per cell
    dealt = placed.join(plan, "cell").select("node", "weight", "vector", "cell", (F.col("first") + F.pmod(F.xxhash64("node"), "parts")).alias("block"))
    trees = stored(dealt.groupBy("block").applyInArrow(block_tree(reach), f"cell long, block long, {TREE}"), "trees")
    other = trees.join(plan, "cell").drop("first", "parts").withColumn("p", F.explode("partners")).withColumn("other", F.explode(F.expr("sequence(p.lo, p.hi)")))
    pairs = other.select(F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"), *trees.columns[2:])
    found = stored(pairs.groupBy("lo", "hi").applyInArrow(compare_blocks(cosine), "node long, links long, root long"), "links")
    groups = components(found.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg((F.sum("links") - 1).alias("n_links"))
    known = stored(merged.join(counts, "node").join(groups, "node", "left").select(
        "vector", "id", "n_links", F.coalesce("root", "node").alias("root")), "linked-vectors")
    least = known.groupBy("root").agg(F.min("id").alias("component_id"))
    known = known.join(least, "root").select(F.col("vector").alias("same"), F.struct("n_links", "component_id").alias("found"))
    out = rows.join(known, F.col("vector") == F.col("same"), "left").select("row", "id", F.coalesce("found", alone).alias("found"))
    return out.select("row", "found.*", F.col("id").eqNullSafe(F.col("found.component_id")).alias("kept"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many others each embedding is linked to, and the group it belongs to."""
    return link_vectors(read_table(spark, data_dir, "embeddings")).select("row.vec_id", "n_links", "component_id", "kept")
