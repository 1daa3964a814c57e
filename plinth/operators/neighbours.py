"""The most similar vectors of every vector, by a partitioned index.

Sampled vectors (pivots) divide the space into cells, and each vector is compared with those of
the cells whose pivots are nearest to it.  How many cells it visits is measured: for a sample of
vectors the true neighbours are found among all others, and the visits are chosen so that they
would reach the wanted share of these.  Equal vectors are compared once.

Cells that lie together form a region.  A vector is sent once to each region with cells that it visits,
and only its best neighbours there come back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plinth.workspace import shared_root

CELL_ROWS = 4_096        # aim for the members of a cell
REGION_CELLS = 16        # aim for the cells of a region, once there are enough for LEAST_REGIONS
LEAST_REGIONS = 8
REGION_NUMBERS = 1 << 22    # components that the members of a region hold; long vectors have smaller regions
MOST_PIVOTS = 4_096      # per vector length; cells grow beyond it
LANE_ROWS = 32_768       # visitors that one task compares with the members
PROBED = 256             # vectors whose true neighbours are looked up, per vector length
WANTED_RECALL = 0.97     # of the probed vectors' neighbours

_BLOCK = 1_024


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers and at least one not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _directions(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length 1."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)   # keeps squares of huge and tiny numbers in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    sizes = batch.column("size").to_numpy()
    for size in np.unique(sizes):
        yield int(size), batch.filter(pa.array(sizes == size))


def _best(near: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest numbers of each row, in any order."""
    return np.argpartition(-near, k - 1, axis=1)[:, :k] if k < near.shape[1] \
        else np.tile(np.arange(near.shape[1]), (len(near), 1))


def _pivots(values: DataFrame, counts: dict[int, int]) -> dict[int, np.ndarray]:
    """Directions of the sampled vectors per vector length, the first ones by a hash of their id."""
    order = Window.partitionBy("size").orderBy(F.xxhash64("value"), "value")
    most = min(MOST_PIVOTS, -(-max(counts.values()) // CELL_ROWS))
    found: dict[int, list] = {}
    for row in (values.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most)
                .orderBy("size", "place").collect()):
        own = found.setdefault(row["size"], [])
        if len(own) < -(-counts[row["size"]] // CELL_ROWS):
            own.append(row["vector"])
    return {size: _directions(pa.array(rows)) for size, rows in found.items()}


def _visits_needed(values: DataFrame, pivots: dict[int, np.ndarray], k: int) -> dict[int, int]:
    """Cells to visit per vector length, so that probed vectors meet the wanted share of neighbours."""
    order = Window.partitionBy("size").orderBy(F.xxhash64("value", F.lit("probe")), "value")
    split = [size for size, own in pivots.items() if len(own) > 1]
    visits = {size: 1 for size in pivots}
    if not split:
        return visits
    probes: dict[int, list] = {}
    for row in (values.filter(F.col("size").isin(split)).withColumn("place", F.row_number().over(order))
                .filter(F.col("place") <= PROBED).collect()):
        probes.setdefault(row["size"], []).append((row["value"], row["vector"]))
    asked = {size: (np.array([i for i, _ in rows]), _directions(pa.array([v for _, v in rows])))
             for size, rows in probes.items()}

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, own in _by_length(batch):
                ids, wanted = asked[size]
                rows = _directions(own.column("vector"))
                cells = (rows @ pivots[size].T).argmax(axis=1)
                near = wanted @ rows.T
                near[ids[:, None] == own.column("value").to_numpy()[None, :]] = -2
                best = _best(near, k)
                # How many pivots are nearer to the probe than the pivot of the neighbour's cell.
                to_pivots = wanted @ pivots[size].T
                rank = np.argsort(np.argsort(-to_pivots, axis=1), axis=1)
                yield pa.RecordBatch.from_pydict({
                    "size": pa.array(np.full(best.size, size), pa.int32()),
                    "probe": np.repeat(ids, best.shape[1]),
                    "near": np.take_along_axis(near, best, axis=1).ravel(),
                    "rank": np.take_along_axis(rank, cells[best], axis=1).ravel()})

    first = Window.partitionBy("size", "probe").orderBy(F.desc("near"))
    ranks = (values.filter(F.col("size").isin(split)).select("size", "value", "vector")
             .mapInArrow(nearest, "size int, probe bigint, near double, rank bigint")
             .filter("near >= -1.5").withColumn("place", F.row_number().over(first)).filter(F.col("place") <= k)
             .groupBy("size").agg(F.percentile("rank", F.lit(WANTED_RECALL)).alias("rank")))
    return visits | {row["size"]: int(np.ceil(row["rank"])) + 1 for row in ranks.collect()}


def _region_cells(size: int) -> int:
    return max(1, min(REGION_CELLS, REGION_NUMBERS // (CELL_ROWS * size)))


def _regions(pivots: np.ndarray) -> np.ndarray:
    """The region of each cell: the nearest of the first pivots."""
    count = max(-(-len(pivots) // _region_cells(pivots.shape[1])), min(len(pivots), LEAST_REGIONS))
    return (pivots @ pivots[:count].T).argmax(axis=1)


def _visited(rows: np.ndarray, pivots: np.ndarray, visits: int) -> np.ndarray:
    """The cells that each row visits, its own first."""
    return np.argsort(-(rows @ pivots.T), axis=1, kind="stable")[:, :visits]


def _compare(k: int, pivots: dict[int, np.ndarray], visits: dict[int, int]):
    def compare(visitors: pa.Table, members: pa.Table) -> pa.Table:
        """The k most similar members of one part of a region for each of its visitors."""
        found: dict[str, list] = {"value": [], "other": [], "near": []}
        if len(visitors) and len(members):
            size = members["size"][0].as_py()
            rows, ids, homes = _directions(members["vector"]), members["value"].to_numpy(), members["home"].to_numpy()
            cells = [(cell, rows[homes == cell], ids[homes == cell]) for cell in np.unique(homes)]
            for start in range(0, len(visitors), _BLOCK):
                block = visitors.slice(start, _BLOCK)
                own, asking = block["value"].to_numpy(), _directions(block["vector"])
                visited = _visited(asking, pivots[size], visits[size])
                top, others = np.full((len(own), k), -2.0), np.zeros((len(own), k), np.int64)
                for cell, there, names in cells:
                    who = np.flatnonzero((visited == cell).any(axis=1))
                    near = asking[who] @ there.T
                    near[own[who, None] == names[None, :]] = -2
                    best = _best(near, k)
                    near = np.hstack([top[who], np.take_along_axis(near, best, axis=1)])
                    other = np.hstack([others[who], names[best]])
                    best = _best(near, k)
                    top[who] = np.take_along_axis(near, best, axis=1)
                    others[who] = np.take_along_axis(other, best, axis=1)
                real = top >= -1.5
                found["value"].append(np.repeat(own, real.sum(axis=1)))
                found["other"].append(others[real])
                found["near"].append(top[real])
        return pa.table({name: np.concatenate([np.zeros(0, np.float64 if name == "near" else np.int64), *parts])
                         for name, parts in found.items()})
    return compare


def nearest_neighbours(vectors: DataFrame, k: int = 10, row_id: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """(row_id, position, neighbour_id, similarity): the ``k`` most similar rows of every row.

    Similarity is the cosine of the angle between two vectors of equal length.  Rows whose vector is
    null, empty, all zeros or holds a null or non-finite number take no part.  ``row_id`` must be a
    unique whole number.  Similarities are exact; of the true neighbours a few may be missing (see
    ``WANTED_RECALL``), none if a vector length has at most ``CELL_ROWS`` different vectors.

    Crowded regions are split: no task holds more than about ``REGION_CELLS`` times ``CELL_ROWS`` members
    and ``LANE_ROWS`` visitors.  Of equal vectors only ``k + 1`` ids are ever listed as neighbours.
    """
    shared_root(vectors.sparkSession)   # makes sure that there is a checkpoint folder
    number = "float" if vectors.schema[vector].dataType.elementType.typeName() == "float" else "double"
    # Adding zero turns -0.0 into 0.0, so that equal vectors are equal in every bit.
    rows = vectors.filter(usable(F.col(f"`{vector}`"))).select(
        F.col(f"`{row_id}`").cast("long").alias("id"),
        F.transform(f"`{vector}`", lambda x: x.cast(number) + F.lit(0.0).cast(number)).alias("vector"))
    values = (rows.groupBy("vector").agg(F.min("id").alias("value"))
              .withColumn("size", F.size("vector")).checkpoint())
    named = rows.join(values, "vector").select("id", "value").checkpoint()
    counts = {row["size"]: row["count"] for row in values.groupBy("size").count().collect()}
    pivots = _pivots(values, counts) if counts else {}
    visits = _visits_needed(values, pivots, k)

    regions = {size: _regions(own) for size, own in pivots.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, own in _by_length(batch):
                cells = _visited(_directions(own.column("vector")), pivots[size], visits[size])
                reached = [np.unique(row) for row in regions[size][cells]]
                yield pa.RecordBatch.from_arrays(
                    [*(own.column(c) for c in ("size", "value", "vector")), pa.array(cells[:, 0]),
                     pa.array(regions[size][cells[:, 0]]), pa.array(reached, pa.list_(pa.int64()))],
                    ["size", "value", "vector", "home", "region", "reached"])

    placed = values.select("size", "value", "vector").mapInArrow(
        place, f"size int, value bigint, vector array<{number}>, home bigint, region bigint, reached array<bigint>"
    ).checkpoint()
    region = ["size", "region"]
    visitors = placed.select("size", "value", "vector", "home", F.explode("reached").alias("region"))
    members = placed.select("size", "value", "vector", "home", "region")
    held = F.greatest(F.lit(1), F.least(F.lit(REGION_CELLS), F.floor(F.lit(REGION_NUMBERS / CELL_ROWS) / F.col("size"))))
    # Each member goes to one part of its region and all lanes, each visitor to one lane and all parts.
    shape = F.broadcast(    # a row per region
        visitors.groupBy(region).agg(F.ceil(F.count("*") / LANE_ROWS).alias("lanes"))
        .join(members.groupBy(region).agg(F.ceil(F.count("*") / (held * CELL_ROWS)).alias("parts")), region))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    one = lambda n: F.pmod(F.xxhash64("value"), F.col(n))
    unit = [*region, "part", "lane"]
    asking = visitors.join(shape, region).withColumn("lane", one("lanes")).withColumn("part", each("parts"))
    asked = members.join(shape, region).withColumn("part", one("parts")).withColumn("lane", each("lanes"))
    columns = [*unit, "value", "vector", "home"]
    asking, asked = (side.select(columns).toDF(*columns) for side in (asking, asked))
    pairs = (asking.groupBy(unit).cogroup(asked.groupBy(unit))
             .applyInArrow(_compare(k, pivots, visits), "value bigint, other bigint, near double"))

    by_value = Window.partitionBy("value").orderBy(F.desc("near"), "other")
    best = pairs.withColumn("place", F.row_number().over(by_value)).filter(F.col("place") <= k)
    listed = (named.withColumn("place", F.row_number().over(Window.partitionBy("value").orderBy("id")))
              .filter(F.col("place") <= k + 1).select(F.col("value").alias("other"), F.col("id").alias("neighbour")))
    near = best.select("value", "other", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "near")).alias("near"))
    everyone = near.unionByName(values.select("value", F.col("value").alias("other"), F.lit(1.0).alias("near")))
    entry = F.struct((-F.col("near")).alias("far"), F.col("neighbour"))
    lists = (everyone.join(listed, "other").groupBy("value")
             .agg(F.slice(F.sort_array(F.collect_list(entry)), 1, k + 1 + k).alias("near")))
    others = F.slice(F.filter("near", lambda n: n["neighbour"] != F.col("id")), 1, k)
    return (named.join(lists, "value").select("id", F.posexplode(others).alias("place", "other"))
            .select(F.col("id").alias(row_id), (F.col("place") + 1).alias("position"),
                    F.col("other.neighbour").alias("neighbour_id"), (-F.col("other.far")).alias("similarity")))
