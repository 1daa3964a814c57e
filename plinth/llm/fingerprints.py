"""Document fingerprints: bottom-k sketches of hashed word shingles.

A fingerprint keeps the k smallest hashes of a text's distinct five-word shingles.  Two
fingerprints estimate how alike the texts are and how much of one is in the other; one alone
estimates the number of distinct shingles.  The k smallest of several fingerprints are the
fingerprint of all their texts together, so parts of a long document or of a source can be
sketched apart and merged.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.words import batch_shingles, word_hashes
from plinth.operators.parallelism import spread_input
from plinth.sources.tables import load_table

SKETCH_SIZE = 128
GROUP_ROWS = 1_000   # documents that one call compares with their successors
MERGE_LANES = 64


def sketch_texts(texts: pa.Array, k: int = SKETCH_SIZE) -> list[np.ndarray]:
    """The sketch of each text, ascending; a text without words has an empty one."""
    shingles, owners = batch_shingles(*word_hashes(texts))
    ends = np.searchsorted(owners, np.arange(len(texts) + 1))
    return [np.unique(shingles[a:b])[:k] for a, b in zip(ends[:-1], ends[1:])]


def encode_sketch(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u8").tobytes()).decode("ascii")


def decode_sketch(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), dtype="<u8").astype(np.uint64)


def merge_sketches(sketches: list[np.ndarray], k: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of all texts together."""
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *sketches]))[:k]


def resemblance(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated share of common shingles (0 to 1); exact if both texts have at most k.

    Two texts without words are alike (1); one without words is unlike any other (0).
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = merge_sketches([a, b], k)
    return float((np.isin(both, a) & np.isin(both, b)).mean())


def distinct_shingles(sketch: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles; exact below k."""
    return float(len(sketch)) if len(sketch) < k else (k - 1) * 2.0 ** 64 / float(sketch[-1])


def containment(part: np.ndarray, whole: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated share of the first text's shingles that the second one has."""
    if not len(part):
        return 1.0
    union = distinct_shingles(merge_sketches([part, whole], k), k)
    return min(1.0, resemblance(part, whole, k) * union / distinct_shingles(part, k))


def fingerprint_documents(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with a fingerprint column (replaced if there is one); null texts count as empty."""
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array([encode_sketch(s) for s in sketch_texts(texts)], pa.string())
    return docs.withColumn(name, F.arrow_udf(encoded, "string")(F.col(f"`{text}`").cast("string")))


def merge_fingerprints(parts: DataFrame, key: str, fingerprint: str = "fingerprint") -> DataFrame:
    """One fingerprint per ``key`` over all its rows, merged in lanes first so no key is one task's."""
    def merged(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch, own = np.zeros(0, np.uint64), None
        for batch in groups:
            own = batch.column("key")[:1]
            sketch = merge_sketches([sketch, *map(decode_sketch, batch.column("sketch").drop_null().to_pylist())])
        yield pa.RecordBatch.from_pydict({"key": own, "sketch": pa.array([encode_sketch(sketch)])})

    kind = parts.schema[key].dataType.simpleString()
    rows = parts.select(F.col(f"`{key}`").alias("key"), F.col(f"`{fingerprint}`").alias("sketch"))
    lanes = rows.groupBy("key", F.pmod(F.xxhash64("sketch"), F.lit(MERGE_LANES)))
    schema = f"key {kind}, sketch string"
    return (lanes.applyInArrow(_whole(merged), schema).groupBy("key")
            .applyInArrow(_whole(merged), schema).toDF(key, fingerprint))


def _whole(function: Callable) -> Callable:
    """Apply a batch-wise function to a group given as one table."""
    def apply(keys: tuple, table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(function(table.to_batches()))
    return apply


def with_successors(docs: DataFrame, row_id: str = "doc_id") -> DataFrame:
    """Cut ``docs`` into runs of neighbours by id, each closed by the row that follows it.

    Adds ``run`` and ``extra``; a row with ``extra`` only serves the run before its own.  The
    last run is closed by the very first row.  Rows are copied once per run, not per row, and
    no task sees more than a run.  Null ids come last.
    """
    key = F.coalesce(F.col(f"`{row_id}`"), F.lit((1 << 63) - 1))
    ids = docs.select(key.alias("id"))
    runs = max(1, ids.count() // GROUP_ROWS)
    cuts = ids.agg(F.percentile_approx("id", F.array(*(F.lit(i / runs) for i in range(1, runs))),
                                       F.lit(runs * 20))).first()[0] if runs > 1 else []
    cuts = np.unique(np.array(cuts or [], dtype=np.int64))

    def run_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, keys.to_numpy(zero_copy_only=False)), pa.int64())

    run = F.arrow_udf(run_of, "bigint")
    heads = sorted((r["id"], r["run"]) for r in ids.select("id", run("id").alias("run"))
                   .groupBy("run").agg(F.min("id").alias("id")).collect())
    before = dict(zip([i for i, _ in heads], [r for _, r in heads[-1:] + heads[:-1]]))

    def closed_run(keys: pa.Array) -> pa.Array:
        return pa.array([before.get(k) for k in keys.to_pylist()], pa.int64())

    placed = docs.withColumn("run", run(key)).withColumn("closes", F.arrow_udf(closed_run, "bigint")(key))
    places = F.filter(F.array(F.struct(F.col("run"), F.lit(False).alias("extra")),
                              F.struct(F.col("closes").alias("run"), F.lit(True).alias("extra"))),
                      lambda p: p["run"].isNotNull())
    return (placed.withColumn("place", F.explode(places)).drop("run", "closes")
            .select("*", "place.run", "place.extra").drop("place"))


EDITED_SCHEMA = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def _compare_run(keys: tuple, table: pa.Table) -> pa.Table:
    """Fingerprint one run of documents, their edited texts and their successors."""
    rows = sorted(zip(table["extra"].to_pylist(),
                      [(i is None, i or 0) for i in table["doc_id"].to_pylist()],
                      table["text"].fill_null("").to_pylist()))
    # Of the rows that close the run only the first is the successor of its last document.
    own = [r for r in rows if not r[0]]
    texts = [r[2] for r in own] + [r[2] for r in rows if r[0]][:1]
    edited = [a[:len(a) - len(a) // 4] + b[:len(a) // 4] for a, b in zip(texts, texts[1:])]
    plain, changed = sketch_texts(pa.array(texts)), sketch_texts(pa.array(edited, pa.string()))
    ids = [None if i[0] else i[1] for _, i, _ in own]
    return pa.table({
        "doc_id": pa.array(ids, pa.int64()),
        "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        "fingerprint": pa.array([encode_sketch(s) for s in plain[:-1]], pa.string()),
        "edited_fingerprint": pa.array([encode_sketch(s) for s in changed], pa.string()),
        "near_edited": pa.array([resemblance(a, b) for a, b in zip(plain, changed)], pa.float64()),
        "near_next": pa.array([resemblance(a, b) for a, b in zip(plain, plain[1:])], pa.float64())})


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of (doc_id, text) documents against an edited text and the next document.

    The edited text has the last quarter of its characters replaced by the beginning of the next
    document in order of id (of the first one after the last); a single document follows itself.
    Repeated ids are ordered by text, null ids come last, null texts are empty.
    """
    runs = with_successors(spread_input(docs.select("doc_id", F.col("text").cast("string").alias("text"))))
    return runs.groupBy("run").applyInArrow(_compare_run, EDITED_SCHEMA)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how near each is to its edited text and its successor."""
    return compare_with_edits(load_table(spark, data_dir, "documents"))
