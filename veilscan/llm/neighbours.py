"""Approximate nearest neighbours: random projections in kd-trees, searched until a chi-square test holds."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, exp, factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilscan.llm.storage import Workspace, ship_package

DIMENSIONS = 8
CONFIDENCE = 0.95
CELL_ROWS = 20_000
QUERY_ROWS = 5_000
SAMPLE_ROWS = 20_000
LEAF_ROWS = 64


def chi_square_quantile(share: float, dimensions: int) -> float:
    """The value that a chi-square variable with an even number of degrees stays below this often."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 4
        below = 1 - exp(-x) * sum(x**i / factorial(i) for i in range(dimensions // 2))
        low, high = (low, 2 * x) if below > share else (2 * x, high)
    return high


@dataclass
class KdTree:
    """Boxes of about equal numbers of points, cut at medians; outer boxes reach to infinity."""

    low: np.ndarray
    high: np.ndarray
    rows: list[np.ndarray]

    @classmethod
    def build(cls, points: np.ndarray, leaves: int) -> KdTree:
        done, todo = [], [(np.arange(len(points)), leaves, np.full(points.shape[1], -np.inf), np.full(points.shape[1], np.inf))]
        while todo:
            rows, share, low, high = todo.pop()
            own = points[rows]
            spread = own.max(axis=0) - own.min(axis=0) if len(rows) else np.zeros(1)
            if share <= 1 or len(rows) < 2 or not spread.max():
                done.append((low, high, rows))
                continue
            axis = int(spread.argmax())
            cut = np.quantile(own[:, axis], (share // 2) / share)
            left = own[:, axis] < cut
            if not left.any():
                cut = np.nextafter(own[:, axis].min(), np.inf)
                left = own[:, axis] < cut
            upper, lower = high.copy(), low.copy()
            upper[axis] = lower[axis] = cut
            todo += [(rows[left], share // 2, low, upper), (rows[~left], share - share // 2, lower, high)]
        return cls(np.array([d[0] for d in done]), np.array([d[1] for d in done]), [d[2] for d in done])

    def squared_distances(self, point: np.ndarray) -> np.ndarray:
        """From a point to each box; 0 for the box that holds it."""
        return (np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2).sum(axis=1)

    def locate(self, points: np.ndarray) -> np.ndarray:
        found = np.zeros(len(points), dtype=np.int64)
        for box in range(len(self.rows)):
            found[((points >= self.low[box]) & (points < self.high[box])).all(axis=1)] = box
        return found


def usable(vector: Column) -> Column:
    """Whether a vector can take part: not null or all zero, every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _each(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _search(k: int, directions: np.ndarray, stop: float):
    def search(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(points) and len(queries):
            points = points.drop_duplicates("vec_id")
            ids, vectors = points["vec_id"].to_numpy(), np.stack(points["embedding"].to_list()).astype(float)
            tree = KdTree.build(vectors @ directions, ceil(len(ids) / LEAF_ROWS))
            for query_id, vector, bound in zip(queries["query_id"], queries["vector"], queries["bound"], strict=True):
                vector = np.asarray(vector, dtype=float)
                boxes = tree.squared_distances(vector @ directions)
                near_ids, near = np.zeros(0, ids.dtype), np.zeros(0)
                for box in np.argsort(boxes, kind="stable"):
                    worst = min(bound, near[k - 1] if len(near) >= k else np.inf)
                    # An unseen neighbour closer than this would have been projected nearer, at the given confidence.
                    if boxes[box] > stop * worst**2:
                        break
                    rows = tree.rows[box]
                    rows = rows[ids[rows] != query_id]
                    distances = np.sqrt(((vectors[rows] - vector) ** 2).sum(axis=1))
                    near_ids, near = np.concatenate([near_ids, ids[rows]]), np.concatenate([near, distances])
                    best = np.lexsort((near_ids, near))[:k]
                    near_ids, near = near_ids[best], near[best]
                out["query_id"] += [query_id] * len(near)
                out["vec_id"] += near_ids.tolist()
                out["score"] += near.tolist()
        return pd.DataFrame(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return search


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    workspace: Workspace,
    k: int = 10,
    dimensions: int = DIMENSIONS,
    confidence: float = CONFIDENCE,
    seed: int = 23,
) -> DataFrame:
    """Find the ``k`` rows closest to each query row by Euclidean distance, itself excluded.

    ``vectors`` has vec_id and embedding. Vectors are projected on a few Gaussian directions. There
    the squared distance of two points is their true one times a chi-square variable, which tells
    when no closer neighbour is likely to be left. A coarse kd-tree, fitted on up to 20,000 rows,
    deals all rows into cells; cells with many equal vectors are split further by hash, and
    each holds its own kd-tree. A query first searches its own cell, then those other cells
    that the test does not rule out at the distance reached.

    Returns query_id, rank (from 1, ties to the smaller vec_id), vec_id and score, the exact
    distance in double precision. Vectors that are null, zero, hold a null or non-finite
    component, or differ in length from most, take no part. Rows that repeat an id count once.
    Other columns are ignored; without two usable vectors the result is empty.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    columns = "query_id long, vec_id long, score double"
    asked = F.coalesce(is_query, F.lit(False)).alias("asked")
    valid = vectors.select(F.col("vec_id").cast("long"), "embedding", asked).filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    lengths = valid.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length, n = lengths
    valid = valid.filter(F.size("embedding") == length)
    sample = valid.select("embedding").orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).toPandas()
    directions = np.random.default_rng(seed).normal(size=(length, dimensions))
    cells = KdTree.build(np.stack(sample["embedding"].to_list()).astype(float) @ directions, min(ceil(n / CELL_ROWS), len(sample)))
    cells.rows = [np.zeros(0, np.int64)] * len(cells.rows)
    stop = chi_square_quantile(confidence, dimensions)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                yield b.assign(cell=cells.locate(np.stack(b["embedding"].to_list()).astype(float) @ directions))

    placed = workspace.keep(
        "placed", valid.mapInPandas(place, "vec_id long, embedding array<float>, asked boolean, cell long")
    )
    sizes = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / CELL_ROWS).alias("shards"))

    def search(queries: DataFrame) -> DataFrame:
        """Search (query_id, vector, bound, cell) rows in every shard of their cell, in bounded blocks of queries."""
        blocks = queries.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / QUERY_ROWS).alias("blocks")).join(sizes, "cell")
        left = placed.join(blocks, "cell").select(
            "vec_id", "embedding", "cell", F.pmod(F.xxhash64("vec_id"), "shards").alias("shard"), _each("blocks").alias("block")
        ).toDF("vec_id", "embedding", "cell", "shard", "block")
        right = queries.join(blocks, "cell").select(
            "query_id", "vector", "bound", "cell", F.pmod(F.xxhash64("query_id"), "blocks").alias("block"), _each("shards").alias("shard")
        ).toDF("query_id", "vector", "bound", "cell", "block", "shard")
        key = ["cell", "shard", "block"]
        return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(_search(k, directions, stop), columns)

    own = placed.filter("asked").dropDuplicates(["vec_id"]).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("vector"), "cell")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    near = workspace.keep("near", search(own.withColumn("bound", F.lit(float("inf")))))
    bounds = (
        near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") == k)
        .select("query_id", F.col("score").alias("bound"))
    )
    reached = own.join(bounds, "query_id", "left").fillna(float("inf"), ["bound"])

    def open_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = []
            for vector, home, bound in zip(b["vector"], b["cell"], b["bound"], strict=True):
                open_ = cells.squared_distances(np.asarray(vector, dtype=float) @ directions) <= stop * bound**2
                found.append([c for c in np.flatnonzero(open_).tolist() if c != home])
            yield b.assign(cell=found).explode("cell").dropna(subset=["cell"]).astype({"cell": "int64"})

    others = reached.select("query_id", "vector", "bound", "cell").mapInPandas(
        open_cells, "query_id long, vector array<float>, bound double, cell long"
    )
    both = near.unionByName(search(workspace.keep("open", others)))
    return (
        both.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
