"""Near-duplicate embeddings by tiles of int8 products with exact error bounds.

Distinct vectors are dealt into tiles, and every pair of tiles is one task of
bounded size.  A task multiplies 8-bit codes.  Each vector's distance to its code
bounds how far the true cosine can lie from the product, so only pairs whose
bounds enclose the threshold are computed again in double precision.  Tasks
return counts and a spanning forest, never the pairs.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.common import read_table, staged
from tickframe.llm.components import connected_components

MIN_COSINE = 0.95
TILE_ROWS = 4096
#: Rows of a tile multiplied at once, and doubtful pairs computed at once.
STRIP_ROWS, EXACT_PAIRS = 512, 100_000


class Tile:
    """Unit vectors in double precision, their 8-bit codes, scales and distances to the codes."""

    def __init__(self, row):
        self.nodes = np.frombuffer(row.nodes, np.int64)
        self.sizes = np.frombuffer(row.sizes, np.int64).astype(np.float64)
        vectors = np.frombuffer(row.vectors, np.float64).reshape(len(self.nodes), -1)
        vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # no overflow in the norm
        self.units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.scales = np.abs(self.units).max(1) / 127
        codes = np.rint(self.units / self.scales[:, None])
        self.errors = np.linalg.norm(self.units - codes * self.scales[:, None], axis=1) + 1e-9
        self.codes = codes.astype(np.float32 if codes.shape[1] <= 1000 else np.float64)  # whole numbers stay exact


def code_products(a: Tile, b: Tile, rows: slice) -> np.ndarray:
    """Products of the codes of ``rows`` of ``a`` with those of ``b``: exact sums of whole numbers, then scaled."""
    product = a.codes[rows] @ b.codes.T
    product *= a.scales[rows, None].astype(product.dtype)
    product *= b.scales.astype(product.dtype)
    return product


def linked_pairs(a: Tile, b: Tile, min_cosine: float) -> np.ndarray:
    """Whether the cosine of each row of ``a`` with each row of ``b`` is at least ``min_cosine``."""
    linked = np.zeros((len(a.nodes), len(b.nodes)), bool)
    for start in range(0, len(linked), STRIP_ROWS):
        rows = slice(start, start + STRIP_ROWS)
        # |u.v - u'.v'| <= |u-u'| + |v-v'| + |u-u'||v-v'| for unit u, v and codes u', v'; 1e-5 covers the scaling.
        product = code_products(a, b, rows)
        widest = a.errors[rows].max() + b.errors.max() + a.errors[rows].max() * b.errors.max() + 1e-5
        i, j = np.nonzero(product >= min_cosine - widest)
        near = product[i, j]
        ei, ej = a.errors[rows][i], b.errors[j]
        bound = ei + ej + ei * ej + 1e-5
        sure = near - bound >= min_cosine
        linked[start + i[sure], j[sure]] = True
        open_ = np.flatnonzero(~sure & (near + bound >= min_cosine))
        for part in np.array_split(open_, len(open_) // EXACT_PAIRS + 1):
            exact = np.einsum("ij,ij->i", a.units[start + i[part]], b.units[j[part]]) >= min_cosine
            linked[start + i[part][exact], j[part][exact]] = True
    return linked


def forest(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Links between nodes ``a`` (rows) and ``b`` (columns) that connect what all links connect."""
    sides = ((linked, b), (linked.T, a))
    fresh = [linked.any(1), linked.any(0)]
    links = []
    for first in np.flatnonzero(fresh[0]):
        if not fresh[0][first]:
            continue
        fresh[0][first] = False
        queue = deque([(0, first)])
        while queue:
            side, at = queue.popleft()
            matrix, others = sides[side]
            found = np.flatnonzero(matrix[at] & fresh[1 - side])
            fresh[1 - side][found] = False
            links += [((a, b)[side][at], others[x]) for x in found]
            queue.extend((1 - side, x) for x in found)
    return links


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    return pd.DataFrame({"dim": [vectors.shape[1]], "tile": [rows["tile"].iloc[0]],
                         "nodes": [rows["node"].to_numpy(np.int64).tobytes()],
                         "sizes": [rows["size"].to_numpy(np.int64).tobytes()], "vectors": [vectors.tobytes()]})


def _compare(min_cosine: float):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, i, j = key
        out = pd.DataFrame({"node": pd.Series(dtype="int64"), "other": pd.Series(dtype="int64"), "n": pd.Series(dtype="int64")})
        if i != j and len(rows) < 2:
            return out
        a, b = Tile(rows.iloc[0]), Tile(rows.iloc[-1])
        linked = linked_pairs(a, b, min_cosine)
        if i == j:
            np.fill_diagonal(linked, False)
        parts = [out]
        for matrix, own, other in ((linked, a, b), (linked.T, b, a))[:1 if i == j else 2]:
            rows_ = np.flatnonzero(matrix.any(1))
            parts.append(pd.DataFrame({"node": own.nodes[rows_], "other": own.nodes[rows_],
                                       "n": (matrix[rows_] @ other.sizes).astype(np.int64)}))
        links = np.array(forest(linked, a.nodes, b.nodes), np.int64).reshape(-1, 2)
        parts.append(pd.DataFrame({"node": links[:, 0], "other": links[:, 1], "n": np.zeros(len(links), np.int64)}))
        return pd.concat(parts, ignore_index=True)
    return run


def link_vectors(spark: SparkSession, vectors: DataFrame, min_cosine: float = MIN_COSINE,
                 tile_rows: int = TILE_ROWS) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Vectors link at a cosine of ``min_cosine`` or more.  Null and zero vectors and
    those with null or non-finite components link with nothing, vectors of
    different lengths not with each other.  Equal vectors are compared once and
    count as linked; rows that repeat a ``vec_id`` keep a row each.
    """
    vectors = vectors.select("vec_id", F.col("embedding").alias("vector"))
    usable = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists("vector", lambda x: x != 0), F.lit(False))
    classes = staged(spark, vectors.where(usable).groupBy("vector")
                     .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("size"))
                     .withColumn("node", F.monotonically_increasing_id()), "vectors")
    tiles = max(1, -(-classes.count() // tile_rows))
    packed = (classes.withColumn("tile", F.pmod(F.xxhash64("node"), F.lit(tiles)).cast("int"))
              .withColumn("dim", F.size("vector")).groupBy("dim", "tile")
              .applyInPandas(_pack, "dim int, tile int, nodes binary, sizes binary, vectors binary"))
    met = (packed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
           .withColumns({"i": F.least("tile", "other"), "j": F.greatest("tile", "other")}))
    found = staged(spark, met.groupBy("dim", "i", "j").applyInPandas(_compare(min_cosine), "node long, other long, n long"),
                   "vector-links")
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    roots = connected_components(spark, found.where("node != other").select("node", "other"))
    named = (classes.join(counts, "node", "left").join(roots, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    firsts = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = named.join(firsts, "root").select("vector", (F.coalesce("n", F.lit(0)) + F.col("size") - 1).alias("n_links"),
                                              "component_id")
    linked = vectors.where(usable).join(named, "vector").select("vec_id", "n_links", "component_id")
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return link_vectors(spark, read_table(spark, root, "embeddings"))
