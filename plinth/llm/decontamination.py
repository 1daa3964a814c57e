"""Finding short test items inside long training documents.

Shingles are hashed and every item's are sorted.  With a wanted containment of three quarters, a
document that holds the item must hold at least one of the smallest quarter (plus one) of its
shingles.  One pass over the documents looks for these few keys and counts the shared shingles
exactly wherever one is found, so nothing is missed and documents are neither shuffled nor
sketched.  Items of fewer than five words are looked up in the same pass, as one shingle of
their own length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.storage import stored
from plinth.llm.words import SHINGLE_WORDS, batch_shingles, shingle_set, word_hashes
from plinth.operators.parallelism import spread_input
from plinth.sources.tables import load_table

CONTAINMENT_PERCENT = 75
EVIDENCE_WORDS = 3        # an answer such as "yes" gives no document away
BLOCK_SHINGLES = 1 << 20  # test-set shingles that one pass over the documents looks for (8 MB)


@dataclass
class ItemBlock:
    """Test items that fit in every task's memory: their shingles and their signatures."""

    ids: list
    sets: list[np.ndarray]
    widths: np.ndarray    # words in the shingles of each item
    keys: np.ndarray      # signature shingles, sorted
    owners: np.ndarray    # the item of each key

    @classmethod
    def build(cls, rows: list[tuple[object, int, bytes]], percent: int) -> "ItemBlock":
        sets = [np.frombuffer(blob, dtype=np.uint64) for _, _, blob in rows]
        # Sets are sorted by hash, so the signature is the head of each.
        heads = [len(s) - -(-percent * len(s) // 100) + 1 for s in sets]
        keys = np.concatenate([s[:n] for s, n in zip(sets, heads)])
        owners = np.repeat(np.arange(len(sets)), heads)
        order = np.argsort(keys, kind="stable")
        return cls([i for i, _, _ in rows], sets, np.array([w for _, w, _ in rows]), keys[order], owners[order])

    def found_in(self, texts: pa.Array, percent: int) -> list[tuple[int, int, int]]:
        """(text number, item number, shared shingles) of every contained item."""
        words = word_hashes(texts)
        return [match for width in np.unique(self.widths) for match in self._found(*batch_shingles(*words, width), width, percent)]

    def _found(self, shingles: np.ndarray, texts_of: np.ndarray, width: int,
               percent: int) -> Iterator[tuple[int, int, int]]:
        at = np.searchsorted(self.keys, shingles)
        at[at == len(self.keys)] = 0
        hits = np.flatnonzero(self.keys[at] == shingles)
        for text in np.unique(texts_of[hits]):
            first, last = np.searchsorted(texts_of, [text, text + 1])
            own = np.unique(shingles[first:last])
            items = np.unique(self.owners[np.isin(self.keys, own)])
            for item in items[self.widths[items] == width]:
                wanted = self.sets[item]
                shared = int(np.isin(wanted, own, assume_unique=True).sum())
                if 100 * shared >= percent * len(wanted):
                    yield int(text), int(item), shared


def _item_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, bounds = word_hashes(batch.column("text"))
        sets = [shingle_set(words[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_pydict({
            "item_id": batch.column("item_id"),
            "words": pa.array(np.diff(bounds), pa.int64()),
            "size": pa.array([len(s) for s in sets], pa.int64()),
            "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})


def item_blocks(items: DataFrame, item_id: str, item_text: str,
                percent: int = CONTAINMENT_PERCENT, least_words: int = 1) -> Iterator[ItemBlock]:
    """The test items of ``least_words`` or more, in blocks of about ``BLOCK_SHINGLES``; a test set of any size is covered."""
    named = items.select(F.col(f"`{item_id}`").alias("item_id"),
                         F.col(f"`{item_text}`").cast("string").alias("text"))
    kind = named.schema["item_id"].dataType.simpleString()
    sets = stored(named.mapInArrow(_item_sets, f"item_id {kind}, words bigint, size bigint, shingles binary")
                  .filter(F.col("words") >= least_words), "item-shingles")
    blocks = -(-(sets.agg(F.sum("size")).first()[0] or 0) // BLOCK_SHINGLES)
    for block in range(blocks):
        rows = sets.filter(F.pmod(F.xxhash64("shingles", "item_id"), F.lit(blocks)) == block).collect()
        if rows:
            yield ItemBlock.build([(r["item_id"], min(r["words"], SHINGLE_WORDS), bytes(r["shingles"])) for r in rows],
                                  percent)


def _pairs(block: ItemBlock, percent: int, kind: pa.DataType) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = block.found_in(batch.column("text"), percent)
            sizes = [len(block.sets[i]) for _, i, _ in found]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array([t for t, _, _ in found], pa.int64())),
                "item_id": pa.array([block.ids[i] for _, i, _ in found], kind),
                "shared": pa.array([s for _, _, s in found], pa.int64()),
                "item_shingles": pa.array(sizes, pa.int64()),
                "containment": pa.array([s / n for (_, _, s), n in zip(found, sizes)], pa.float64())})
    return search


def find_contained_items(docs: DataFrame, items: DataFrame, row_id: str = "doc_id",
                         text: str = "text", item_id: str = "item_id", item_text: str = "text",
                         percent: int = CONTAINMENT_PERCENT) -> DataFrame:
    """One row per document and test item whose five-word shingles it holds to ``percent``.

    Columns: doc_id, item_id, shared (shingles found), item_shingles, containment.  An item of
    fewer than five words is found wherever its words stand in a row.  Null and empty texts match nothing; repeated rows each give their own
    result; without documents or items the result is empty.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    named = spread_input(docs.select(F.col(f"`{row_id}`").alias("doc_id"),
                                     F.col(f"`{text}`").cast("string").alias("text")))
    doc_kind, item_kind = named.schema["doc_id"].dataType, items.schema[item_id].dataType
    schema = (f"doc_id {doc_kind.simpleString()}, item_id {item_kind.simpleString()}, "
              "shared bigint, item_shingles bigint, containment double")
    result = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items, item_id, item_text, percent):
        result = result.unionAll(
            named.mapInArrow(_pairs(block, percent, to_arrow_type(item_kind)), schema))
    return result


def _clean(block: ItemBlock, percent: int) -> Callable:
    def search(texts: pa.Array) -> pa.Array:
        clean = np.ones(len(texts), dtype=bool)
        clean[[t for t, _, _ in block.found_in(texts, percent)]] = False
        return pa.array(clean)
    return search


def without_contained_items(docs: DataFrame, items: DataFrame, text: str = "text",
                            item_id: str = "item_id", item_text: str = "text",
                            percent: int = CONTAINMENT_PERCENT, least_words: int = EVIDENCE_WORDS) -> DataFrame:
    """``docs`` less every document that holds a test item (see ``find_contained_items``).

    Items of fewer than ``least_words`` words stand in many documents by chance and count for nothing.
    """
    for block in item_blocks(items, item_id, item_text, percent, least_words):
        clean = F.arrow_udf(_clean(block, percent), "boolean")
        docs = docs.filter(clean(F.col(f"`{text}`").cast("string")))
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item and the containment."""
    return find_contained_items(load_table(spark, data_dir, "documents"),
                                load_table(spark, data_dir, "benchmark"))
