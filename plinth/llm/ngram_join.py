"""Joining documents whose word shingles overlap, and the groups that the links form.

Documents with the same shingle set count once.  Each distinct set is put beside every set it
may resemble: sets that agree in a band of MinHash values meet at the band's hub, the least of
them.  Around each hub a signature tree finds the similar sets and checks them exactly, and
links are joined into components.  Large hubs are split over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.llm.components import connected_components
from plinth.llm.signature_tree import link_similar
from plinth.llm.storage import stored
from plinth.llm.words import batch_shingles, mix, word_hashes
from plinth.operators.parallelism import spread_input
from plinth.sources.tables import load_table

SIMILAR_PERCENT = 75
# Two sets that share 75 % of their shingles agree in a band with 0.75**5; all 48 bands miss
# them about twice in a million pairs, and more similar ones practically never.
BANDS, BAND_ROWS = 48, 5
LANE_SETS = 2_048        # sets around a hub that one task compares
_BLOCK_SHINGLES = 1 << 14


def band_keys(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of band keys per non-empty set; ``starts`` are where the sets begin."""
    factors = mix(np.arange(1, BANDS * BAND_ROWS + 1)) | np.uint64(1)
    least = np.empty((len(factors), len(starts)), dtype=np.uint64)
    ends = np.append(starts[1:], len(shingles))
    first = 0
    while first < len(starts):   # in blocks that stay in the processor's cache
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _BLOCK_SHINGLES, side="right")))
        block, cuts = shingles[starts[first]:ends[last - 1]], starts[first:last] - starts[first]
        product = np.empty_like(block)
        for row, factor in enumerate(factors):
            np.multiply(block, factor, out=product)
            least[row, first:last] = np.minimum.reduceat(product, cuts)
        first = last
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(starts), axis=1)
    for row in range(BAND_ROWS):
        keys = mix(keys ^ least[row::BAND_ROWS])
    return keys.T


def _digest(members: np.ndarray) -> bytes:
    return hashlib.blake2b(members.tobytes(), digest_size=16).digest()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: size and digest of its shingle set, and the band keys."""
    for batch in batches:
        shingles, owners = batch_shingles(*word_hashes(batch.column("text")))
        ends = np.searchsorted(owners, np.arange(len(batch) + 1))
        sets = [np.unique(shingles[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        filled = np.flatnonzero(np.diff(ends))
        bands = np.zeros((len(batch), BANDS), dtype=np.uint64)
        bands[filled] = band_keys(shingles, ends[:-1][filled])
        bounds = np.zeros(len(batch) + 1, dtype=np.int32)
        bounds[1:] = np.cumsum(np.where(np.diff(ends), BANDS, 0))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "text_hash": batch.column("text_hash"),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "node": pa.array([_digest(s) if len(s) else None for s in sets], pa.binary()),
            "bands": pa.ListArray.from_arrays(pa.array(bounds), pa.array(
                bands[filled].ravel().view(np.int64)))})


def _sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle sets of the texts that stand for a node."""
    for batch in batches:
        shingles, owners = batch_shingles(*word_hashes(batch.column("text")))
        ends = np.searchsorted(owners, np.arange(len(batch) + 1))
        sets = [np.unique(shingles[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        right = [_digest(s) == n for s, n in zip(sets, batch.column("node").to_pylist())]
        yield pa.RecordBatch.from_pydict({
            "node": batch.column("node").filter(pa.array(right)),
            "members": pa.array([s.tobytes() for s, r in zip(sets, right) if r], pa.binary())})


def _link_lane(keys: tuple, table: pa.Table) -> pa.Table:
    """Link the sets of one lane; a link leads from each set to the first of its group.

    Guests (sets that found no way to the hub in their own lane) are compared with everything,
    the lane's own sets only with guests.
    """
    table = table.sort_by([("node", "ascending")])
    nodes, guest = table["node"].to_pylist(), table["guest"].to_numpy()
    sets = [np.frombuffer(blob, dtype=np.uint64) for blob in table["members"].to_pylist()]
    group = link_similar(sets, SIMILAR_PERCENT, guest if guest.any() else None)
    return pa.table({"hub": pa.array([keys[0].as_py()] * len(nodes), pa.binary()),
                     "lanes": pa.array([keys[2].as_py()] * len(nodes), pa.int64()),
                     "lane": pa.array([keys[1].as_py()] * len(nodes), pa.int64()),
                     "a": pa.array(nodes, pa.binary()),
                     "b": pa.array([nodes[g] for g in group], pa.binary())})


_LINKS = "hub binary, lanes bigint, lane bigint, a binary, b binary"


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) among the sets around each hub; ``pairs`` holds (hub, node)."""
    lanes = pairs.groupBy("hub").agg(F.count("*").alias("n")).select(
        F.col("hub").alias("of"), F.ceil(F.col("n") / LANE_SETS).alias("lanes"))
    dealt = pairs.join(lanes, F.col("hub") == F.col("of")).select(
        "hub", "node", "lanes", F.pmod(F.xxhash64("node"), F.col("lanes")).alias("lane"))
    # The hub itself takes part in every lane.
    every = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    hubs = lanes.select(F.col("of").alias("hub"), F.col("of").alias("node"), "lanes", every.alias("lane"))
    own = dealt.filter("hub != node").unionAll(hubs)

    def linked(members: DataFrame) -> DataFrame:
        return (members.join(sets, "node").select("hub", "lane", "lanes", "party", "node", "members", "guest")
                .groupBy("hub", "lane", "lanes", "party").applyInArrow(_link_lane, _LINKS))

    found = stored(linked(own.withColumn("party", F.lit(0).cast("long")).withColumn("guest", F.lit(False))), "hub-links")
    return found.select("a", "b").unionAll(linked(_visits(found, own)).select("a", "b"))


def _visits(found: DataFrame, own: DataFrame) -> DataFrame:
    """Who meets whom after the first comparison: sets without a way to the hub visit the other lanes.

    ``found`` are the links within the lanes, ``own`` the members of each lane.  The guests of a hub
    are dealt into parties no larger than a lane.  A lane receives one party at a time, so a group
    (hub, lane, party) holds two lanes' worth of sets at most, however many guests there are.
    """
    wide = found.filter("lanes > 1")
    at_hub = wide.filter("a = hub").select("hub", "lane", F.col("b").alias("home"))
    strays = wide.join(at_hub, ["hub", "lane"]).filter("b != home").select("hub", F.col("a").alias("node"), "lanes", "lane")
    parties = strays.groupBy("hub").agg(F.ceil(F.count("*") / LANE_SETS).alias("parties"))
    guests = (strays.join(parties, "hub")
              .withColumn("party", F.pmod(F.xxhash64("node", F.lit("party")), F.col("parties")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("lanes") - 1)))
              .filter("other != lane").select("hub", "node", "lanes", F.col("other").alias("lane"), "party"))
    visited = guests.select("hub", "lane", "party").distinct()
    return guests.withColumn("guest", F.lit(True)).unionByName(
        own.join(visited, ["hub", "lane"]).withColumn("guest", F.lit(False)))


def link_documents(docs: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Documents are linked when they share at least 75 % of all their distinct five-word shingles
    (a shorter text is one shingle).  ``component_id`` is the least id reachable over links, the
    row's own included.  Texts without words have no shingles and no links.  Rows with a null id
    take part; their component has a null id only if no other row is in it.
    """
    named = spread_input(docs.select(F.col(f"`{row_id}`").alias("doc_id"),
                                     F.col(f"`{text}`").cast("string").alias("text"))
                         .withColumn("text_hash", F.xxhash64("text")))
    kind = named.schema["doc_id"].dataType.simpleString()
    described = stored(named.mapInArrow(
        _describe, f"doc_id {kind}, text_hash bigint, n_shingles bigint, node binary, bands array<bigint>"), "shingle-sets")
    row = F.struct("doc_id", "text_hash")   # equal structs match, null ids in them too
    nodes = described.filter("node is not null").groupBy("node").agg(
        F.first("bands").alias("bands"), F.min(row).alias("row"))
    cells = stored(nodes.select("node", F.explode("bands").alias("band")), "bands")
    hubs = (cells.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
            .filter("hub != last").select("band", "hub"))
    pairs = stored(cells.join(hubs, "band").select("hub", "node").distinct(), "hub-members")
    wanted = pairs.select("node").distinct().join(nodes.select("node", "row"), "node")
    texts = named.withColumn("row", row).join(wanted, "row").select("node", "text")
    sets = stored(texts.mapInArrow(_sets_of, "node binary, members binary")
                  .dropDuplicates(["node"]), "compared-sets")
    components = connected_components(_links(pairs, sets))
    placed = described.select("doc_id", "n_shingles", "node").join(components, "node", "left")
    # Texts without words stay alone: each row of them is its own component.
    groups = placed.withColumn("component", F.coalesce("component", "node"))
    least = groups.filter("component is not null").groupBy("component").agg(
        F.min("doc_id").alias("component_id"))
    return groups.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def first_of_similar(docs: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of linked documents, the one with the least id.

    Of equal rows with this id one stays.  Rows without words are all kept.
    """
    own = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    body = F.col(f"c{docs.columns.index(text)}").cast("string")
    own = own.withColumn("row", F.struct(F.col(f"c{docs.columns.index(row_id)}").alias("id"),
                                         F.xxhash64(body).alias("text")))
    linked = link_documents(own.select("row", body.alias("text")), "row", "text")
    first = linked.filter("doc_id = component_id").select(F.col("doc_id").alias("kept"),
                                                          "n_shingles").distinct()
    place = F.row_number().over(Window.partitionBy("row").orderBy(F.lit(1)))
    return (own.join(first, F.col("row") == F.col("kept")).withColumn("place", place)
            .filter("place = 1 or n_shingles = 0")
            .select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns))))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return link_documents(load_table(spark, data_dir, "documents"))
