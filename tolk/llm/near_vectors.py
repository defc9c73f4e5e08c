"""All pairs of near vectors by dual traversal of cover trees.

On unit vectors a cosine bound is a distance bound. Vectors are dealt into cells around anchors, and
cells into blocks of bounded size. Each block gets a cover tree: nested nodes whose radii halve
from level to level, each with a centre and the radius that covers its vectors. Trees are built once
and walked in pairs. Two nodes are dropped if their centres are too far apart for any link, counted
as a whole if they are so near that all their vectors are linked, and otherwise opened. What is left
are vectors of small nodes, whose cosine is taken exactly in double precision.

Cells, then blocks, then nodes are all pruned by their covering radii. Equal vectors are handled as
one with a weight, so copies don't multiply the work.
"""

from __future__ import annotations

import functools
import pickle
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tolk.llm.common import read_table, stored
from tolk.llm.components import connected_components

BLOCK = 4096
# Blocks on each side of a tile, about.
TILE = 4
MOST_ANCHORS = 1024
# Distances this near to a bound are not trusted to prune or accept.
SLACK = 1e-7
# Error of a cosine in single precision, with room to spare.
ROUGH = 1e-4
# A node with so few vectors isn't divided any more.
LEAF = 64


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


class CoverTree:
    """Nodes over the rows of ``x``: row ``order[start]`` is a node's centre, ``order[start:end]`` are its rows."""

    def __init__(self, x: np.ndarray):
        self.order = np.arange(len(x))
        self.nodes: list[tuple[int, int, float]] = []  # start, end, covering radius
        self.children: list[np.ndarray | None] = []
        self._grow(x, 0, len(x), 2.0)
        self.x = x[self.order]
        self.start, self.end = (np.array([n[k] for n in self.nodes]) for k in (0, 1))
        self.size, self.radius = self.end - self.start, np.array([n[2] for n in self.nodes])
        self.leaf = np.array([c is None for c in self.children])

    def rows(self, nodes: Sequence[int]) -> np.ndarray:
        """The rows of several nodes."""
        size = self.size[nodes]
        return np.repeat(self.start[nodes] - np.cumsum(size) + size, size) + np.arange(size.sum())

    @functools.cached_property
    def rough(self) -> np.ndarray:
        """The rows in single precision."""
        return self.x.astype(np.float32)

    def _grow(self, x: np.ndarray, start: int, end: int, reach: float) -> int:
        own = self.order[start:end]
        away = _distances(x[own], x[own[:1]])[:, 0]
        away[0] = 0
        node = len(self.nodes)
        radius = float(away.max())
        self.nodes.append((start, end, radius))
        self.children.append(None)
        if end - start <= LEAF or radius < SLACK:
            return node
        while reach >= radius:  # a level with the same rows is passed over
            reach /= 2
        # Every row joins the first centre within reach; what is left starts new ones.
        rows, left, groups = x[own], np.ones(len(own), bool), []
        near = np.concatenate([rows[k:k + 512] @ rows.T >= 1 - reach * reach / 2 for k in range(0, len(own), 512)])
        for k in range(len(own)):
            if left[k]:
                group = np.flatnonzero(near[k] & left)
                group = np.concatenate([[k], group[group != k]])
                left[group] = False
                groups.append(own[group])
        self.order[start:end] = np.concatenate(groups)
        children, at = [], start
        for group in groups:
            children.append(self._grow(x, at, at + len(group), reach))
            at += len(group)
        self.children[node] = np.array(children)
        return node


class Links:
    """Links between the rows of two trees: weighted counts, and pairs enough to connect what is linked."""

    def __init__(self, a: CoverTree, b: CoverTree, weight_a: np.ndarray, weight_b: np.ndarray):
        self.weight_a, self.weight_b = weight_a[a.order], weight_b[b.order]
        self.count_a, self.count_b = np.zeros(len(a.x), np.int64), np.zeros(len(b.x), np.int64)
        self.pairs: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, i: np.ndarray, j: np.ndarray) -> None:
        self.count_a += np.bincount(i, self.weight_b[j], len(self.count_a)).astype(np.int64)
        self.count_b += np.bincount(j, self.weight_a[i], len(self.count_b)).astype(np.int64)
        self.pairs.append((i, j))

    def add_all(self, a: slice, b: slice) -> None:
        """Every row of ``a`` with every row of ``b``; a star connects them."""
        self.count_a[a] += self.weight_b[b].sum()
        self.count_b[b] += self.weight_a[a].sum()
        rows, others = np.arange(a.start, a.stop), np.arange(b.start, b.stop)
        self.pairs += [(rows, np.full(len(rows), b.start)), (np.full(len(others), a.start), others)]


class Walk:
    """Walks two trees together and adds all pairs of different rows with a cosine of at least ``least``.

    A step takes several nodes of both trees at once. Cosines are first taken in single precision, which
    rules nearly all pairs out; what is left is confirmed in double precision.
    """

    def __init__(self, a: CoverTree, b: CoverTree, links: Links, least: float):
        self.a, self.b, self.links, self.least, self.bound = a, b, links, least, np.sqrt(2 - 2 * least)
        self.steps = [(np.array([0]), np.array([0]), a is b)]
        while self.steps:
            self._step(*self.steps.pop())

    def _compare(self, rows: np.ndarray, others: np.ndarray, itself: bool = False) -> None:
        """Link rows of both trees one by one; ``itself``: they are the same rows, and each pair counts once."""
        for k in range(0, len(rows), 1024):
            cosine = self.a.rough[rows[k:k + 1024]] @ self.b.rough[others].T
            i, j = np.divmod(np.flatnonzero(cosine >= self.least - ROUGH), max(1, len(others)))
            i, j = rows[i + k], others[j]
            linked = np.einsum("ij,ij->i", self.a.x[i], self.b.x[j]) >= self.least
            if itself:
                linked &= i < j
            self.links.add(i[linked], j[linked])

    def _near(self, node: int, tree: CoverTree, others: np.ndarray, other: CoverTree) -> np.ndarray:
        """Those of ``others`` whose vectors may be linked with some of the node's."""
        reach = np.minimum(self.bound + tree.radius[node] + other.radius[others] + SLACK, 2)
        return others[other.rough[other.start[others]] @ tree.rough[tree.start[node]] >= 1 - reach * reach / 2 - ROUGH]

    def _step(self, nodes: np.ndarray, others: np.ndarray, same: bool) -> None:
        """All pairs of ``nodes`` and ``others``; ``same``: these are equal, and each pair counts once."""
        a, b = self.a, self.b
        single, other_single = a.size[nodes] == 1, b.size[others] == 1
        alone = nodes[single]
        self._compare(a.start[alone], b.start[others[other_single]], same)
        for node in nodes[~single].tolist():
            near = self._near(node, a, others[other_single | (others > node)] if same else others, b)
            leaves, inner = near[b.leaf[near]], near[~b.leaf[near]].tolist()
            if a.leaf[node]:
                self._compare(a.rows([node]), b.rows(leaves))
                if same:
                    self._compare(a.rows([node]), a.rows([node]), True)
                self.steps += [(np.array([node]), b.children[m], False) for m in inner]
                continue
            self.steps.append((a.children[node], leaves, False))
            for m in inner:
                away = _distances(a.x[a.start[node]][None], b.x[b.start[m]][None])[0, 0]
                if away + a.radius[node] + b.radius[m] <= self.bound - SLACK:
                    self.links.add_all(slice(a.start[node], a.end[node]), slice(b.start[m], b.end[m]))
                else:
                    self.steps.append((a.children[node], b.children[m], False))
            if same:
                self.steps.append((a.children[node], a.children[node], True))
        for node in [] if same else others[~other_single].tolist():
            near = self._near(node, b, alone, a)
            if b.leaf[node]:
                self._compare(a.start[near], b.rows([node]))
            elif len(near):
                self.steps.append((near, b.children[node], False))


def roots(n: int, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest number connected with each of 0..n-1."""
    root = np.arange(n)
    i, j = (np.concatenate([p[k] for p in pairs]) if pairs else np.zeros(0, int) for k in (0, 1))
    while len(i):
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, root[i], low)
        np.minimum.at(root, root[j], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[i] != root[j]
        i, j = i[apart], j[apart]
    return root


def _to_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _cells(anchors: np.ndarray):
    """The nearest anchor of each vector and the distance to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _distances(unit_rows(_to_matrix(batch.column("v"))), anchors)
            yield pa.record_batch({**{c: batch.column(c) for c in ("id", "weight", "v")},
                                   "cell": away.argmin(axis=1).astype(np.int32), "away": away.min(axis=1)})
    return run


def _linked(least: float):
    """Links of the wanted pairs of blocks in a tile, from a table of its blocks."""
    def run(table: pa.Table) -> pa.Table:
        trees = {block: pickle.loads(tree) for block, tree in zip(table.column("block").to_pylist(), table.column("tree").to_pylist())}
        found = [(np.zeros(0, np.int64),) * 3]
        for pair in table.column("pairs")[0].as_py():
            (a, ids, weights), (b, ids2, weights2) = trees[pair["block_a"]], trees[pair["block_b"]]
            links = Links(a, b, weights, weights2)
            Walk(a, b, links, least)
            if a is b:
                count, names, shift = links.count_a + links.count_b, ids[a.order], 0
            else:
                count, names, shift = (np.concatenate([links.count_a, links.count_b]),
                                       np.concatenate([ids[a.order], ids2[b.order]]), len(ids))
            root = roots(len(names), [(i, j + shift) for i, j in links.pairs])
            own = np.flatnonzero(count)
            found.append((names[own], count[own], names[root[own]]))
        return pa.table({name: np.concatenate([f[k] for f in found]) for k, name in enumerate(("id", "n", "root"))})
    return run


def _packed(key: tuple, table: pa.Table) -> pa.Table:
    """A block as one row: its cover tree with ids and weights, its centre and covering radius."""
    x = unit_rows(_to_matrix(table.column("v").combine_chunks()))
    away = _distances(x, x[:1])[:, 0]
    tree = CoverTree(x), table.column("id").to_numpy(), table.column("weight").to_numpy()
    return pa.table({"cell": pa.array([key[0].as_py()], pa.int32()), "block": pa.array([key[1].as_py()], pa.int64()),
                     "centre": pa.array([x[0].tolist()], pa.list_(pa.float64())), "radius": [float(away.max())],
                     "tree": [pickle.dumps(tree)]})


def near_vector_groups(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                       least: float = 0.9, block: int = BLOCK) -> DataFrame:
    """Link all vectors whose cosine is at least ``least`` and group what is connected.

    Returns, for every row with an id, the id column, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id of its group) and ``kept`` (whether that is its own). Vectors that
    are null, empty, zero or hold null or non-finite numbers are linked with nothing, as are vectors
    of another length. Ids are whole numbers without repeats. Other columns are not looked at.
    """
    numbers = F.col(vector_column).cast("array<double>")
    rows = vectors.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), numbers.alias("v"))
    largest = F.array_max(F.transform("v", F.abs))
    usable = F.forall("v", lambda x: F.abs(x) < float("inf")) & (largest > 0)
    # By a power of two, which is exact: the squares of very large or small numbers would leave the range.
    scale = F.pow(F.lit(2.0), -F.floor(F.log2(largest)))
    rows = rows.withColumn("scale", F.when(usable, scale))
    rows = stored(rows.select("id", F.transform("v", lambda x: x * F.col("scale")).alias("v"), "scale")
                  .select("id", F.when(F.col("scale").isNotNull(), F.col("v")).alias("v")))
    copies = rows.where("v IS NOT NULL").groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("weight"))
    lengths = [r["n"] for r in rows.where("v IS NOT NULL").select(F.size("v").alias("n")).distinct().collect()]
    copies = stored(copies)
    found = [_links_of_length(copies.where(F.size("v") == n), least, block) for n in sorted(lengths)]
    empty = vectors.sparkSession.createDataFrame([], "id long, n long, root long")
    linked = stored(_union(empty, found))

    component = connected_components(linked.select(F.col("id").alias("a"), F.col("root").alias("b")))
    sums = linked.groupBy("id").agg(F.sum("n").alias("n"))
    classes = (copies.join(sums, "id", "left").join(component, F.col("id") == component.node, "left")
               .select("v", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return (rows.join(classes, "v", "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))


def _union(first: DataFrame, others: list[DataFrame]) -> DataFrame:
    for other in others:
        first = first.unionByName(other)
    return first


def _links_of_length(vectors: DataFrame, least: float, block: int) -> DataFrame:
    """``id``, ``n`` and ``root`` from each pair of blocks in which a vector has links."""
    spark = vectors.sparkSession
    wanted = min(MOST_ANCHORS, -(-vectors.count() // block))
    sample = vectors.orderBy(F.xxhash64("id"), "id").select("v").limit(wanted).collect()  # bounded by MOST_ANCHORS
    anchors = unit_rows(np.array([r["v"] for r in sample], np.float64))
    celled = stored(vectors.mapInArrow(_cells(anchors), "id long, weight long, v array<double>, cell int, away double"))
    sizes = {r["cell"]: r for r in celled.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect()}

    blocks_of = F.create_map(*[F.lit(x) for c, r in sizes.items() for x in (c, -(-r["n"] // block))])
    number = (F.col("cell").cast("long") * F.lit(1 << 32)) + F.pmod(F.xxhash64("id"), blocks_of[F.col("cell")])
    packed = stored(celled.select("cell", number.alias("block"), "id", "weight", "v").groupBy("cell", "block")
                    .applyInArrow(_packed, "cell int, block long, centre array<double>, radius double, tree binary"))

    bound = float(np.sqrt(2 - 2 * least)) + SLACK
    between = _distances(anchors, anchors)
    near = [(a, b) for a in sizes for b in sizes if a <= b and between[a, b] <= bound + sizes[a]["radius"] + sizes[b]["radius"]]
    cells = spark.createDataFrame(near, "cell_a int, cell_b int")
    side = lambda s: packed.select(*[F.col(c).alias(f"{c}_{s}") for c in ("cell", "block", "centre", "radius")])
    cosine = F.aggregate(F.zip_with("centre_a", "centre_b", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    away = F.sqrt(F.greatest(2 - 2 * cosine, F.lit(0.0)))
    pairs = (cells.join(side("a"), "cell_a").join(side("b"), "cell_b").where("block_a <= block_b OR cell_a < cell_b")
             .where(away <= F.lit(bound) + F.col("radius_a") + F.col("radius_b")).select("block_a", "block_b"))

    # Pairs are dealt in tiles, so that a task reads a few blocks for many pairs.
    groups = -(-packed.count() // TILE)
    group = lambda c: F.pmod(F.xxhash64(c), F.lit(groups))
    tile = [F.least(group("block_a"), group("block_b")).alias("t"), F.greatest(group("block_a"), group("block_b")).alias("u")]
    tiles = stored(pairs.select(*tile, F.struct("block_a", "block_b").alias("pair")).groupBy("t", "u").agg(F.collect_list("pair").alias("pairs")))
    blocks = tiles.select("t", "u", "pairs", F.explode(F.expr(
        "array_distinct(concat(transform(pairs, p -> p.block_a), transform(pairs, p -> p.block_b)))")).alias("block"))
    return (blocks.join(packed.select("block", "tree"), "block").groupBy("t", "u")
            .applyInArrow(_linked(least), "id long, n long, root long"))


def embedding_groups(spark: SparkSession, location: str) -> DataFrame:
    """Groups of all ``embeddings`` with a cosine of 0.9 or more."""
    return near_vector_groups(read_table(spark, location, "embeddings"))
