"""Exact token counts of whole texts under a sentence-piece vocabulary.

Tokens never cross from a word to the following space, nor over a line feed, when the
vocabulary has no piece that does.  A text then falls into pre-tokens whose token counts add
up, and most pre-tokens are frequent.  A first pass ranks them by frequency; the counts of the
most frequent are looked up in a small broadcast table, and the rest in a cache that each task
fills by encoding every new pre-token once.  Pre-tokens are never shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.words import span_hashes, text_slices, utf8_buffer
from plinth.operators.parallelism import spread_input
from plinth.sources.tables import load_table

FREQUENT = 32_768           # pre-tokens in the broadcast table (under 400 KB)
RANKED_PER_TASK = 4_096     # most frequent pre-tokens that each task reports
CACHED = 1 << 20            # pre-tokens that a task remembers before it starts afresh
TOKEN_LIMIT = 4096
_MARK = "▁"            # stands for a space in the vocabulary
_PROBES = (" a", "a  b ", "a\n b\nc", "\n", " \t　x ", "ﬁn Á ​z", "<s> </s>")


def pretokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Raw bytes with one space put before every text, and where pre-tokens begin and end.

    The fourth array holds the text of each.  A pre-token is a line feed, or a run of spaces
    with what follows up to the next space or line feed.
    """
    filled = pc.fill_null(texts, "")
    raw, starts = utf8_buffer(pc.if_else(pc.equal(filled, ""), filled,
                                         pc.binary_join_element_wise(" ", filled, "")))
    space, line = raw == 0x20, raw == 0x0A
    cut = np.zeros(len(raw), dtype=bool)
    cut[1:] = (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
    cut[starts[:-1][np.diff(starts) > 0]] = True
    begins = np.flatnonzero(cut)
    ends = np.append(begins[1:], len(raw)) if len(begins) else begins
    return raw, begins, ends, np.searchsorted(starts, begins, side="right") - 1


def _count_pretokens(model: sentencepiece.SentencePieceProcessor, pieces: list[str]) -> np.ndarray:
    """Tokens of each pre-token, as inside a text.

    The library puts a space before what it encodes, so a leading space is left to it; a
    pre-token without one is encoded after a line feed, and those two tokens are taken off.
    """
    texts = [p[1:] if p[0] == " " else "\n" + p for p in pieces]
    counts = [len(ids) for ids in model.encode(texts, num_threads=1)]
    return np.array([1 if p == " " else n if p[0] == " " else n - 2
                     for p, n in zip(pieces, counts)], dtype=np.int64)


def splits_exactly(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether counts of pre-tokens add up under this vocabulary and its text rules."""
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    if any("\n" in p or _MARK in p.lstrip(_MARK) for p in pieces):
        return False
    raw, begins, ends, owners = pretokens(pa.array(_PROBES))
    parts = _count_pretokens(model, [raw[a:b].tobytes().decode() for a, b in zip(begins, ends)])
    sums = np.bincount(owners, parts, len(_PROBES))
    return all(s == len(model.encode(t)) for s, t in zip(sums, _PROBES))


class CountCache:
    """Sorted pre-token fingerprints with their token counts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys, self.counts = keys[order], counts[order]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Token counts, with -1 for unknown keys."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.counts[at], -1)

    def with_more(self, keys: np.ndarray, counts: np.ndarray) -> "CountCache":
        if len(self.keys) + len(keys) > CACHED:
            return CountCache(keys, counts)
        return CountCache(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))


def _frequent_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most frequent pre-tokens of the task's rows, kept batch by batch."""
    keys, counts, pieces = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, object)
    for texts in (b.column("text")[part] for b in batches for part in text_slices(b.column("text"))):
        raw, begins, ends, _ = pretokens(texts)
        own, first, number = np.unique(span_hashes(raw, begins, ends), return_index=True,
                                       return_counts=True)
        top = np.argsort(-number, kind="stable")[:2 * RANKED_PER_TASK]
        found = np.array([raw[begins[i]:ends[i]].tobytes() for i in first[top]], dtype=object)
        joined = np.concatenate([keys, own[top]])
        keys, at, back = np.unique(joined, return_index=True, return_inverse=True)
        counts = np.bincount(back, np.concatenate([counts, number[top]]), len(keys)).astype(np.int64)
        pieces = np.concatenate([pieces, found])[at]
        top = np.argsort(-counts, kind="stable")[:2 * RANKED_PER_TASK]
        keys, counts, pieces = keys[top], counts[top], pieces[top]
    yield pa.RecordBatch.from_pydict({
        "piece": pa.array([bytes(p).decode() for p in pieces[:RANKED_PER_TASK]], pa.string()),
        "n": pa.array(counts[:RANKED_PER_TASK], pa.int64())})


def frequent_pretokens(texts: DataFrame, most: int = FREQUENT) -> list[str]:
    """The ``most`` most frequent pre-tokens by the tasks' reports over all texts."""
    ranked = texts.mapInArrow(_frequent_in_task, "piece string, n bigint")
    return [r["piece"] for r in ranked.groupBy("piece").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "piece").limit(most).collect()]


def _counter(model_bytes: bytes, keys: np.ndarray, counts: np.ndarray, exact: bool) -> Callable:
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        frequent, seen = CountCache(keys, counts), CountCache(keys[:0], counts[:0])

        def totals_of(texts: pa.Array) -> np.ndarray:
            nonlocal seen
            # The vocabulary's own space mark reads as a space; such texts are encoded whole.
            whole = pc.fill_null(pc.match_substring(texts, _MARK), False) if exact \
                else pa.array([True] * len(texts))
            raw, begins, ends, owners = pretokens(pc.if_else(whole, "", texts))
            hashes = span_hashes(raw, begins, ends)
            found = frequent.find(hashes)
            missed = np.flatnonzero(found < 0)
            found[missed] = seen.find(hashes[missed])
            new, first, back = np.unique(hashes[still := missed[found[missed] < 0]],
                                         return_index=True, return_inverse=True)
            if len(new):
                places = still[first]
                fresh = _count_pretokens(model, [raw[begins[i]:ends[i]].tobytes().decode()
                                                 for i in places])
                found[still] = fresh[back]
                seen = seen.with_more(new, fresh)
            totals = np.bincount(owners, found, len(texts)).astype(np.int64)
            for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
                totals[i] = len(model.encode(texts[int(i)].as_py() or ""))
            return totals

        for texts in batches:
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *(
                totals_of(texts[part]) for part in text_slices(texts))]))
    return count


def count_tokens(docs: DataFrame, model_path: str, text: str = "text",
                 name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of the whole text (null and empty: 0).

    Begin, end and other special tokens are not added, and their names inside a text are
    ordinary text.  An existing column ``name`` is replaced.  The vocabulary file is read here
    and sent along, so executors need no copy.
    """
    with open(model_path, "rb") as file:
        model_bytes = file.read()
    model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
    body, exact = F.col(f"`{text}`").cast("string"), splits_exactly(model)
    frequent = frequent_pretokens(docs.select(body.alias("text"))) if exact else []
    raw, begins, ends = (np.frombuffer("".join(frequent).encode(), np.uint8),
                         *_bounds([len(p.encode()) for p in frequent]))
    counts = _count_pretokens(model, frequent) if frequent else np.zeros(0, np.int64)
    counter = _counter(model_bytes, span_hashes(raw, begins, ends), counts, exact)
    return docs.withColumn(name, _iterating_udf(counter)(body))


def _bounds(lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    ends = np.cumsum(np.array(lengths, dtype=np.int64))
    return ends - np.array(lengths, dtype=np.int64), ends


def _iterating_udf(function: Callable) -> Callable:
    from pyspark.sql.functions import ArrowUDFType
    return F.arrow_udf(function, "bigint", ArrowUDFType.SCALAR_ITER)


def document_tokens(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4,096 tokens.

    The vocabulary defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spread_input(load_table(spark, data_dir, "documents").select("doc_id", "text"))
    return count_tokens(docs, model_path).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
