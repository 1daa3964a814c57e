"""Sums over everything near a place, for places given as points of a space of three dimensions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_ROWS = 65_536     # places, and neighbours to compare them with, that one task holds at a time

_BLOCK = 64
_AXES = ["x", "y", "z"]
_CUBE = [f"cube_{a}" for a in _AXES]
_LOW = np.int64(0xFFFFFFFF)


def _add_near(reach: float):
    def add(asking: pa.Table, there: pa.Table) -> pa.Table:
        """Number and sum of what is near each asking place, for one part of a cube."""
        asking, there = asking.sort_by("z"), there.sort_by("z")
        own, other = ([side[a].to_numpy() for a in _AXES] for side in (asking, there))
        sums = there["total"].to_numpy()
        # Halves of the sums, so that adding them up as floating-point numbers is exact.
        parts = np.stack([there["number"].to_numpy(), sums >> 32, sums & _LOW], axis=1).astype(np.float64)
        found = np.zeros((len(asking), 3), np.int64)
        for start in range(0, len(asking) if len(there) else 0, _BLOCK):
            x, y, z = (a[start:start + _BLOCK, None] for a in own)
            first, last = np.searchsorted(other[2], [z[0, 0] - 1.001 * reach, z[-1, 0] + 1.001 * reach])
            for begin in range(first, last, _BLOCK ** 2):
                some = slice(begin, min(begin + _BLOCK ** 2, last))
                apart = (x - other[0][some]) ** 2 + (y - other[1][some]) ** 2 + (z - other[2][some]) ** 2
                found[start:start + _BLOCK] += ((apart <= reach ** 2).astype(np.float64) @ parts[some]).astype(np.int64)
        return pa.table({"place": asking["place"], "near": found[:, 0], "near_total": (found[:, 1] << 32) + found[:, 2]})
    return add


def shown(places: DataFrame, reach: float, side: float) -> DataFrame:
    """Every place once for each cube, ``side`` wide, from which it is at most ``reach`` away."""
    at = lambda value: F.floor(value / F.lit(side))
    far = 1.001 * reach     # leaves room for rounding
    for a, c in zip(_AXES, _CUBE):
        places = places.select("*", F.explode(F.sequence(at(F.col(a) - far), at(F.col(a) + far))).alias(c))
    gap = lambda a, c: F.greatest(F.lit(0.0), F.col(c) * side - F.col(a), F.col(a) - (F.col(c) + 1) * side)
    return places.filter(sum(gap(a, c) ** 2 for a, c in zip(_AXES, _CUBE)) <= far ** 2)


def sums_nearby(places: DataFrame, reach: float, width: float) -> DataFrame:
    """(place, near, near_total): ``number`` and ``total`` added up over all places at most ``reach`` away.

    ``places`` has a unique ``place`` of any type, the point ``x``, ``y``, ``z``, and the whole numbers
    ``number`` and ``total``.  A place counts as near itself.

    Space is cut into cubes at least ``width`` and four times the reach wide; choose ``width`` so that the
    places lie in some thousand cubes at most.  A place looks around in its own cube only, and is shown
    in every cube that it can be seen from, three on average.  Crowded cubes are split, so that no
    task holds more than about ``GROUP_ROWS`` places of either kind.
    """
    side = max(width, 4 * reach)
    asking = places.select("place", *_AXES, *(F.floor(F.col(a) / F.lit(side)).alias(c) for a, c in zip(_AXES, _CUBE)))
    there = shown(places.select(*_AXES, "number", "total"), reach, side)

    pieces = lambda rows, name: rows.groupBy(_CUBE).agg(F.ceil(F.count("*") / GROUP_ROWS).alias(name))
    shape = F.broadcast(pieces(asking, "lanes").join(pieces(there, "parts"), _CUBE))    # a row per cube
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    one = lambda n: F.pmod(F.xxhash64(*_AXES), F.col(n))
    unit = [*_CUBE, "part", "lane"]
    # Each asking place goes to one lane and all parts of its cube, each shown one to one part and all lanes.
    asking = asking.join(shape, _CUBE).withColumn("lane", one("lanes")).withColumn("part", each("parts"))
    there = there.join(shape, _CUBE).withColumn("part", one("parts")).withColumn("lane", each("lanes"))
    columns = ([*unit, "place", *_AXES], [*unit, *_AXES, "number", "total"])
    asking, there = (rows.select(names).toDF(*names) for rows, names in zip((asking, there), columns))
    kind = places.schema["place"].dataType.simpleString()
    return (asking.groupBy(unit).cogroup(there.groupBy(unit))
            .applyInArrow(_add_near(reach), f"place {kind}, near bigint, near_total bigint")
            .groupBy("place").agg(F.sum("near").alias("near"), F.sum("near_total").alias("near_total")))
