"""Near-duplicate embeddings: all pairs of vectors above a cosine, by tiles of int8 products.

Vectors are scaled to length 1 and rounded to int8 with one scale each; the
length of what rounding lost is kept.  For two vectors it bounds how far the
int8 product can be from their cosine, so most pairs are decided by the int8
product alone and only those within the bound of the threshold are computed
again in double precision.

Vectors are dealt into blocks of near ones, and each pair of blocks is a tile of
its own.  Tiles whose blocks are too far apart for any link, by their centres and
radii, are left out.  A tile returns one row per linked vector: how many links it
has there, and one vector of the same cluster, which is enough for the
components.  It never returns its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.llm.components import components, local_roots
from cartflow.llm.store import stored

BLOCK = 4096
PIVOTS = 64
#: Covers the rounding of double and single precision sums.
_SLACK = 1e-6


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of unit vectors, their scales, and the length that rounding lost."""
    scale = np.abs(unit).max(1) / 127
    codes = np.rint(unit / scale[:, None])
    return codes.astype(np.int8), scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def tile_links(a: np.ndarray, b: np.ndarray, least: float, rows: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of unit vectors from ``a`` and ``b`` with a cosine of at least ``least``."""
    codes_a, scale_a, lost_a = quantise(a)
    codes_b, scale_b, lost_b = quantise(b)
    # Products of int8 codes stay whole in single precision up to 1040 dimensions at a time.
    right = codes_b.astype(np.float32).T
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(a), rows):
        left = codes_a[at:at + rows].astype(np.float32)
        product = sum(left[:, d:d + 1024] @ right[d:d + 1024] for d in range(0, left.shape[1], 1024))
        product *= (scale_a[at:at + rows, None] * scale_b[None, :]).astype(np.float32)
        # |x.y - x'.y'| <= |x'| |y - y'| + |x - x'| |y|, and |x'| <= 1 + |x - x'|.
        bound = (1 + lost_a[at:at + rows, None]) * lost_b[None, :] + lost_a[at:at + rows, None] + _SLACK
        i, j = np.nonzero(product >= least - bound)
        sure = product[i, j] >= least + bound[i, j]
        doubtful = np.flatnonzero(~sure)
        for k in range(0, len(doubtful), 1 << 16):
            some = doubtful[k:k + (1 << 16)]
            sure[some] = np.einsum("ij,ij->i", a[at + i[some]], b[j[some]]) >= least
        found_a.append(at + i[sure])
        found_b.append(j[sure])
    return np.concatenate(found_a), np.concatenate(found_b)


def _usable(vectors: pd.Series) -> list[np.ndarray | None]:
    """Unit vectors in double precision; None for those that link with nothing."""
    out = []
    for v in vectors:
        v = None if v is None else np.asarray(v, dtype=float)
        size = 0.0 if v is None or not len(v) or not np.isfinite(v).all() else np.abs(v).max()
        if size:
            v = v / size  # keeps squares of very large or small components in range
            out.append(v / np.linalg.norm(v))
        else:
            out.append(None)
    return out


def _blocks(vectors: DataFrame, n_blocks: int) -> DataFrame:
    """Packed blocks of near vectors: ``block``, ``dim``, ``rows``, ``data``, ``centre``, ``radius``."""
    # PIVOTS vectors only split the data into regions; any choice gives the same links.
    drawn = [np.array(r["unit"]) for r in vectors.orderBy(F.xxhash64("row")).limit(PIVOTS).collect()]
    pivots = {d: np.stack([p for p in drawn if len(p) == d]) for d in {len(p) for p in drawn}}

    def region(units: pd.Series) -> pd.Series:
        return pd.Series([int((pivots[len(u)] @ u).argmax()) if len(u) in pivots else -1 for u in units])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list] = {}

        def block(dim: int) -> pd.DataFrame:
            rows, units = zip(*waiting.pop(dim))
            data = np.stack(units)
            centre = data.mean(0)
            centre /= np.linalg.norm(centre) or 1.0
            radius = np.arccos(np.clip(data @ centre, -1, 1)).max()
            return pd.DataFrame({"dim": [dim], "rows": [np.array(rows, np.int64).tobytes()], "data": [data.tobytes()],
                                 "centre": [centre], "radius": [radius]})

        for batch in batches:
            for row, unit in zip(batch["row"], batch["unit"]):
                waiting.setdefault(len(unit), []).append((row, unit))
                if len(waiting[len(unit)]) == BLOCK:
                    yield block(len(unit))
        for dim in list(waiting):
            yield block(dim)

    dealt = (vectors.withColumn("region", F.pandas_udf(region, "int")("unit"))
             .repartitionByRange(n_blocks, "region", "row").sortWithinPartitions("region", "row"))
    packed = stored(dealt.select("row", "unit").mapInPandas(
        pack, "dim int, rows binary, data binary, centre array<double>, radius double")
        .withColumn("id", F.monotonically_increasing_id()), "vector-blocks")
    numbers = packed.select("id", F.row_number().over(Window.orderBy("id")).alias("block"))
    return packed.join(numbers, "id").drop("id")


def linked_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Links and clusters of ``vectors`` (``vec_id``, ``embedding``) with a cosine of at least ``least``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (smallest ``vec_id`` reachable
    by links) and ``kept`` (whether that is the row's own).  Vectors that are null,
    empty or zero, or hold null or non-finite components, link with nothing, nor do
    vectors of different lengths.  Rows that repeat a ``vec_id`` are vectors of their own.
    """
    rows = stored(vectors.select("vec_id", "embedding").withColumn("row", F.monotonically_increasing_id()), "vectors")

    def units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ready = [(r, u) for r, u in zip(batch["row"], _usable(batch["embedding"])) if u is not None]
            yield pd.DataFrame(ready, columns=["row", "unit"])

    usable = stored(rows.select("row", "embedding").mapInPandas(units, "row long, unit array<double>"), "vector-units")
    n_blocks = max(1, -(-usable.count() // BLOCK))
    blocks = stored(_blocks(usable, n_blocks), "vector-tiles")
    places = blocks.select("block", "dim", "centre", "radius")
    last = blocks.count()
    there = places.select(*[F.col(c).alias(f"{c}_b") for c in places.columns])
    angle = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.aggregate(
        F.zip_with("centre", "centre_b", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x))))
    tiles = (places.withColumn("block_b", F.explode(F.sequence(F.col("block"), F.lit(max(last, 1)))))
             .join(there, "block_b").filter(F.col("dim") == F.col("dim_b"))
             .filter((F.col("block") == F.col("block_b"))
                     | (angle - F.col("radius") - F.col("radius_b") <= float(np.arccos(least)) + 1e-6))
             .select("block", "block_b", "dim"))
    data = blocks.select("block", "rows", "data")
    tiles = (tiles.join(data, "block")
             .join(data.select(*[F.col(c).alias(f"{c}_b") for c in data.columns]), "block_b"))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for t in batch.itertuples():
                rows_a, rows_b = np.frombuffer(t.rows, np.int64), np.frombuffer(t.rows_b, np.int64)
                a, b = (np.frombuffer(d, float).reshape(-1, t.dim) for d in (t.data, t.data_b))
                i, j = tile_links(a, b, least)
                if t.block == t.block_b:
                    i, j = i[i != j], j[i != j]
                    count = np.bincount(i, minlength=len(a))
                    root, ids = local_roots(len(a), i, j), rows_a
                else:
                    count = np.concatenate([np.bincount(i, minlength=len(a)), np.bincount(j, minlength=len(b))])
                    root, ids = local_roots(len(a) + len(b), i, j + len(a)), np.concatenate([rows_a, rows_b])
                some = np.flatnonzero(count)
                yield pd.DataFrame({"row": ids[some], "n": count[some], "other": ids[root[some]]})

    found = stored(tiles.mapInPandas(links, "row long, n long, other long"), "vector-links")
    counts = found.groupBy("row").agg(F.sum("n").alias("n_links"))
    cluster = components(found.select(F.col("row").alias("a"), F.col("other").alias("b")), "vector-components")
    cluster = cluster.withColumnsRenamed({"node": "row", "component": "cluster"})
    joined = rows.select("vec_id", "row").join(counts, "row", "left").join(cluster, "row", "left")
    joined = joined.withColumn("cluster", F.coalesce("cluster", "row"))
    smallest = joined.groupBy("cluster").agg(F.min("vec_id").alias("component_id"))
    return joined.join(smallest, "cluster").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
