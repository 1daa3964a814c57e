"""A word bigram model with deleted interpolation, and the score of every document under it.

The chance of a word after another mixes three estimates: the bigram's relative frequency, the
word's, and an equal share for every known word and one unknown.  The weights depend on how
often the context occurs, and are learned by expectation-maximisation on a part of the training
documents whose counts are left out of the estimates meanwhile.

Counting and scoring need the corpus-wide count of every n-gram in every document.  Documents
are encoded once in blocks.  Each block asks for the counts of its distinct words and bigrams,
in sorted order and cut by key range; each range is counted by one task, which answers every
block.  Only distinct keys travel, however often they occur, and nothing grows with the corpus
but the number of blocks and ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.packing import pack, unpack
from plinth.llm.storage import stored
from plinth.llm.words import mix, word_hashes
from plinth.operators.parallelism import spread_input
from plinth.sources.tables import load_table

HELD_OUT_REMAINDER, DELETED_REMAINDER, FOLDS = 2, 3, 7
FITTED, DELETED, HELD_OUT = 0, 1, 2     # parts of the corpus
BLOCK_BYTES = 8 << 20                   # text of one block
RANGE_TOKENS = 2_000_000                # tokens per key range
CONTEXT_CLASSES = 24                    # by the power of two of the context's count
EM_ROUNDS = 50
_CELLS_PER_OCTAVE = 4
_END = np.uint64(0x5851F42D4C957F2D)    # stands for the end of a text


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents of one part: distinct words, and each token's place among them."""
    for batch in batches:
        for part in (FITTED, DELETED, HELD_OUT):
            rows = batch.filter(pa.compute.equal(batch.column("part"), part))
            pieces = max(1, -(-rows.column("text").nbytes // BLOCK_BYTES))
            step = max(1, -(-len(rows) // pieces))
            for start in range(0, len(rows), step):
                own = rows.slice(start, step)
                words, bounds = word_hashes(own.column("text"))
                types, tokens = np.unique(np.insert(words, bounds[1:], _END), return_inverse=True)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()),
                    "doc_ids": pa.array([own.column("doc_id").to_pylist()],
                                        pa.list_(own.column("doc_id").type)),
                    "n_tokens": pa.array([len(tokens)], pa.int64()),
                    "lengths": pa.array([pack((np.diff(bounds) + 1).astype(np.uint32))], pa.binary()),
                    "types": pa.array([pack(types)], pa.binary()),
                    "tokens": pa.array([pack(tokens.astype(np.uint32))], pa.binary())})


@dataclass
class Block:
    """A decoded block: token places, those before them, and its distinct bigrams in key order."""

    types: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray
    before: np.ndarray
    pairs: np.ndarray      # distinct bigram keys, ascending
    pair_of: np.ndarray    # each token's bigram among them

    @classmethod
    def read(cls, row: dict) -> "Block":
        types = unpack(row["types"], np.uint64)
        tokens = unpack(row["tokens"], np.uint32).astype(np.int64)
        # A text starts after the end of another, so the end mark is also the first context.
        before = np.empty_like(tokens)
        before[1:], before[:1] = tokens[:-1], np.searchsorted(types, _END)
        keys = mix(types[before] * np.uint64(31) + types[tokens])
        # 48 bits tell bigrams apart; words keep all 64.
        pairs, pair_of = np.unique(keys >> np.uint64(16), return_inverse=True)
        return cls(types, unpack(row["lengths"], np.uint32).astype(np.int64), tokens, before, pairs, pair_of)


def _requests(bits: int) -> callable:
    """Cut each block's distinct words and bigrams, with their counts there, into key ranges."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block.read(row)
                word_range = block.types >> np.uint64(64 - bits)
                pair_range = block.pairs >> np.uint64(48 - bits)
                # Only ranges in which the block has keys, so requests never outnumber the keys.
                ranges = np.union1d(word_range, pair_range)
                columns = {}
                for name, keys, places, own in (("words", block.types, block.tokens, word_range),
                                                ("pairs", block.pairs, block.pair_of, pair_range)):
                    cuts = list(zip(np.searchsorted(own, ranges), np.searchsorted(own, ranges, "right")))
                    counts = np.bincount(places, minlength=len(keys)).astype(np.uint32)
                    columns[name] = [pack(keys[a:b]) for a, b in cuts]
                    columns[name[:-1] + "_counts"] = [pack(counts[a:b]) for a, b in cuts]
                yield pa.RecordBatch.from_pydict({
                    "range": pa.array(ranges.astype(np.int32)),
                    "block": pa.array([row["block"]] * len(ranges), pa.int64()),
                    "part": pa.array([row["part"]] * len(ranges), pa.int32()),
                    **{name: pa.array(blobs, pa.binary()) for name, blobs in columns.items()}})
    return ask


_REQUEST = ("range int, block bigint, part int, words binary, word_counts binary, "
            "pairs binary, pair_counts binary")
_ANSWER = ("range int, block bigint, part int, words binary, pairs binary, fitted_words binary, "
           "fitted_pairs binary, types bigint, tokens bigint, fitted_types bigint, fitted_tokens bigint")


def _answer(keys: tuple, table: pa.Table) -> pa.Table:
    """Count a key range over all blocks and answer each with the counts of its own keys.

    Held-out documents ask but do not count.  Deleted ones also learn the counts without them.
    """
    parts = table["part"].to_pylist()
    columns: dict[str, list] = {}
    sums: dict[str, int] = {}
    for name in ("words", "pairs"):
        asked = [unpack(b, np.uint64) for b in table[name].to_pylist()]
        counts = np.concatenate([unpack(b, np.uint32) for b in table[name[:-1] + "_counts"].to_pylist()])
        part = np.repeat(parts, [len(a) for a in asked])
        known, place = np.unique(np.concatenate(asked), return_inverse=True)
        fitted = np.bincount(place, counts * (part == FITTED), len(known))
        trained = fitted + np.bincount(place, counts * (part == DELETED), len(known))
        stops = np.cumsum([0] + [len(a) for a in asked])
        columns[name] = [pack(trained[place[a:b]].astype(np.uint64)) for a, b in zip(stops, stops[1:])]
        columns["fitted_" + name] = [pack(fitted[place[a:b]].astype(np.uint64)) if p == DELETED else None
                                     for a, b, p in zip(stops, stops[1:], parts)]
        if name == "words":
            sums = {"types": int((trained > 0).sum()), "tokens": int(trained.sum()),
                    "fitted_types": int((fitted > 0).sum()), "fitted_tokens": int(fitted.sum())}
    rest = [0] * (len(parts) - 1)   # totals of the range stand in its first row
    return pa.table({
        "range": table["range"], "block": table["block"], "part": table["part"],
        **{name: pa.array(blobs, pa.binary()) for name, blobs in columns.items()},
        **{name: pa.array([total, *rest], pa.int64()) for name, total in sums.items()},
    }).select(["range", "block", "part", "words", "pairs", "fitted_words", "fitted_pairs",
               "types", "tokens", "fitted_types", "fitted_tokens"])


@dataclass
class Estimates:
    """Per token: context class, bigram and word estimates, and the equal share."""

    context: np.ndarray
    bigram: np.ndarray
    word: np.ndarray
    equal: float

    @classmethod
    def of(cls, block: Block, words: np.ndarray, pairs: np.ndarray, types: int, tokens: int) -> "Estimates":
        context = words[block.before].astype(float)
        return cls(np.minimum(np.where(context > 0, np.log2(np.maximum(context, 1)).astype(int) + 1, 0),
                              CONTEXT_CLASSES - 1),
                   pairs[block.pair_of] / np.maximum(context, 1), words[block.tokens] / max(tokens, 1),
                   1 / (types + 1))


def _counts(answers: pa.Table, name: str) -> np.ndarray:
    """Counts of a block's keys in their order, put together from the answers of all ranges."""
    return np.concatenate([unpack(b, np.uint64) for b in answers[name].to_pylist()])


def _held_out_cells(types: int, tokens: int) -> callable:
    """Sum up how the estimates judge the deleted tokens, in fine cells of near-equal estimates."""
    def cells(keys: tuple, blocks: pa.Table, answers: pa.Table) -> pa.Table:
        answers, block = answers.sort_by("range"), Block.read(blocks.to_pylist()[0])
        e = Estimates.of(block, _counts(answers, "fitted_words"), _counts(answers, "fitted_pairs"),
                         types, tokens)
        octave = [np.where(p > 0, np.round(-np.log2(np.maximum(p, 1e-18)) * _CELLS_PER_OCTAVE), -1)
                  for p in (e.bigram, e.word)]
        cell, place = np.unique((e.context * 1000 + octave[0] + 1) * 1000 + octave[1] + 1,
                                return_inverse=True)
        return pa.table({"cell": cell.astype(np.int64), "n": np.bincount(place),
                         "bigram": np.bincount(place, e.bigram), "word": np.bincount(place, e.word)})
    return cells


def learn_weights(context: np.ndarray, counts: np.ndarray, bigram: np.ndarray, word: np.ndarray,
                  equal: float, rounds: int = EM_ROUNDS) -> np.ndarray:
    """Mixture weights (class, estimate) that maximise the likelihood of held-out counts.

    Each round shares every count among the estimates by what they contribute to its chance,
    and takes the shares as the new weights.  A class without counts uses those of all classes.
    """
    chances = np.column_stack([bigram, word, np.full(len(word), equal)])
    weights = np.full((CONTEXT_CLASSES, 3), 1 / 3)
    for _ in range(rounds):
        share = weights[context] * chances
        share *= (counts / np.maximum(share.sum(axis=1), 1e-300))[:, None]
        sums = np.column_stack([np.bincount(context, s, CONTEXT_CLASSES) for s in share.T])
        sums = sums + (sums.sum(axis=0) + 1e-3) / (sums.sum() + 3e-3)   # one count's worth of the average
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


_SCORES = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def _scores(types: int, tokens: int, weights: np.ndarray) -> callable:
    def score(keys: tuple, blocks: pa.Table, answers: pa.Table) -> pa.Table:
        answers, row = answers.sort_by("range"), blocks.to_pylist()[0]
        block = Block.read(row)
        words, pairs = _counts(answers, "words"), _counts(answers, "pairs")
        e = Estimates.of(block, words, pairs, types, tokens)
        by_bigram, by_word, by_none = (w[e.context] for w in weights.T)
        mixed = by_bigram * e.bigram + by_word * e.word + by_none * e.equal
        own = words[block.tokens].astype(float)
        owner = np.repeat(np.arange(len(block.lengths)), block.lengths)
        total = lambda values: np.bincount(owner, values, len(block.lengths))
        return pa.table({
            "doc_id": blocks["doc_ids"].combine_chunks().flatten(),
            "held_out": pa.array([row["part"] == HELD_OUT] * len(block.lengths)),
            "n_tokens": block.lengths, "n_known": total(own > 0).astype(np.int64),
            "train_tokens": np.full(len(block.lengths), tokens),
            "base_score": total(np.log10((own + 1) / (tokens + types + 1))),
            "score": total(np.log10(mixed))})
    return score


def score_documents(docs: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a model learned from six in seven documents.

    Returns per row doc_id, held_out (crc32 of the id as text leaves 2 modulo 7: not learned
    from), n_tokens (words and one end), n_known (seen in training), train_tokens, base_score
    (single words with one added to each count) and score.  Null texts are empty: just an end.
    Rows with a null id are learned from.  An empty table gives no rows.
    """
    fold = F.crc32(F.col(f"`{row_id}`").cast("string").cast("binary")) % FOLDS
    part = F.when(fold == HELD_OUT_REMAINDER, HELD_OUT).when(fold == DELETED_REMAINDER, DELETED).otherwise(FITTED)
    named = spread_input(docs.select(F.col(f"`{row_id}`").alias("doc_id"),
                                     F.col(f"`{text}`").cast("string").alias("text"), part.alias("part")))
    kind = named.schema["doc_id"].dataType.simpleString()
    blocks = stored(named.mapInArrow(_encode, f"part int, doc_ids array<{kind}>, n_tokens bigint, "
                                     "lengths binary, types binary, tokens binary")
                    .withColumn("block", F.monotonically_increasing_id()), "token-blocks")
    n_tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    bits = max(3, int(np.ceil(np.log2(n_tokens / RANGE_TOKENS + 1))))
    answers = stored(blocks.mapInArrow(_requests(bits), _REQUEST)
                     .groupBy("range").applyInArrow(_answer, _ANSWER), "n-gram-counts")
    types, tokens, fitted_types, fitted_tokens = (n or 0 for n in answers.agg(
        *(F.sum(c) for c in ("types", "tokens", "fitted_types", "fitted_tokens"))).first())

    def met(part: int | None) -> tuple:
        some = [df if part is None else df.filter(F.col("part") == part) for df in (blocks, answers)]
        return some[0].groupBy("block").cogroup(some[1].groupBy("block"))

    cells = met(DELETED).applyInArrow(_held_out_cells(fitted_types, fitted_tokens),
                                      "cell bigint, n bigint, bigram double, word double")
    # At most a few hundred cells per class and estimate, whatever the size of the corpus.
    rows = cells.groupBy("cell").agg(*(F.sum(c).alias(c) for c in ("n", "bigram", "word"))).toPandas()
    counts = rows["n"].to_numpy(dtype=float)
    weights = learn_weights(rows["cell"].to_numpy(dtype=np.int64) // 1_000_000, counts, rows["bigram"] / counts,
                            rows["word"] / counts, 1 / (fitted_types + 1))
    return met(None).applyInArrow(_scores(types, tokens, weights),
                                  f"doc_id {kind}, held_out boolean, {_SCORES}")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is under a model of the corpus."""
    return score_documents(load_table(spark, data_dir, "documents"))
