"""Removing passages that documents share, found by runs of consecutive sentences.

Every run of a few sentences is hashed, in all documents; the shorter they are, the more of them
make a run.  Where the same run occurs more than once, the first occurrence (least document, then
least place) stays, and the sentences of all others are removed.  A single sentence that documents
share stays, since only whole runs count.

A sentence of more than 40 words, such as text without full stops, is taken in parts, so that a
passage inside it is found too.  Parts count as one sentence for every 15 words.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.storage import stored
from plinth.llm.words import (BASE, BASE_INVERSE, mix, powers, span_hashes, text_slices,
                              utf8_buffer, word_spans)
from plinth.operators.parallelism import spread_input
from plinth.sources.tables import load_table

RUN_SENTENCES = 2
RUN_WORDS = 12      # fewer words are a common phrase, so the run goes on
LONG_SENTENCE = 40  # words; longer sentences are taken clause by clause, longer clauses in parts
PART_WORDS = 15     # of a part at most; so many words of parts count as one sentence
_STOPS = np.frombuffer(b".!?", dtype=np.uint8)
_CUT = pa.struct([("text", pa.string()), ("removed", pa.int32())])
_PAUSES = np.frombuffer(b",;:", dtype=np.uint8)


def chosen_words(words: np.ndarray, pieces: np.ndarray, width: int = PART_WORDS) -> np.ndarray:
    """Whether each word has the least hash of some ``width`` neighbours in the same piece.

    ``pieces`` numbers the piece of each word.  The choice depends on near words only, so equal
    passages have equal choices inside, and no ``width`` words without repeats go without one.
    Where one word is repeated at length, every ``width``-th is chosen.
    """
    chosen = np.zeros(len(words), dtype=bool)
    count = max(len(words) - width + 1, 0)
    least, place = words[:count].copy(), np.arange(count)
    for step in range(1, width):
        less = np.flatnonzero(words[step:step + count] < least)
        least[less] = words[less + step]
        place[less] = less + step
    chosen[place[pieces[:count] == pieces[width - 1:]]] = True
    fresh = np.append(True, (words[1:] != words[:-1]) | (pieces[1:] != pieces[:-1]))[:len(words)]
    numbers = np.arange(len(words))
    return chosen & ((numbers - np.maximum.accumulate(np.where(fresh, numbers, 0))) % width == 0)


@dataclass
class Sentences:
    """Texts cut into sentences, and long sentences into parts."""

    raw: np.ndarray         # bytes of all texts
    bounds: np.ndarray      # where each text begins, and the end
    begins: np.ndarray      # where each word begins
    words: np.ndarray       # hash of each word
    starts: np.ndarray      # the word that begins each sentence or part
    weights: np.ndarray     # PART_WORDS for a sentence, the number of words for a part


def cut_sentences(texts: pa.Array) -> Sentences:
    """Sentences of all texts.

    A sentence ends with a word that ends in a full stop, exclamation or question mark, with a
    line, and with the text.  One of more than ``LONG_SENTENCE`` words falls into its clauses,
    and a clause of more than ``PART_WORDS`` is cut before words chosen by their hash.
    """
    raw, bounds = utf8_buffer(texts)
    begins, ends = word_spans(raw, bounds)
    words = span_hashes(raw, begins, ends, fold=True)
    lines = np.flatnonzero(raw == 0x0A)
    first = np.ones(len(begins), dtype=bool)
    if len(begins):
        first[1:] = (np.isin(raw[ends[:-1] - 1], _STOPS) | (np.searchsorted(lines, begins[1:]) > np.searchsorted(lines, ends[:-1]))
                     | (np.searchsorted(bounds, begins[1:], "right") > np.searchsorted(bounds, begins[:-1], "right")))
        lengths = np.diff(np.append(np.flatnonzero(first), len(begins)))
        long = np.repeat(lengths > LONG_SENTENCE, lengths)
        first[1:] |= np.isin(raw[ends[:-1] - 1], _PAUSES) & long[1:]
        clauses = np.diff(np.append(np.flatnonzero(first), len(begins)))
        cut = np.flatnonzero(long & np.repeat(clauses > PART_WORDS, clauses))
        first[cut] |= chosen_words(words[cut], np.repeat(np.arange(len(clauses)), clauses)[cut])
    else:
        long = first
    starts = np.flatnonzero(first)
    weights = np.where(long[starts], np.diff(np.append(starts, len(begins))), PART_WORDS)
    return Sentences(raw, bounds, begins, words, starts, weights)


def run_ends(found: Sentences, sentences: int = RUN_SENTENCES,
             least_words: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """For each sentence the one after the run that starts there, 0 where the text ends before.

    Also returns the first sentence of each text, plus their number.  A run goes on until it has
    both ``sentences`` and ``least_words``.  A text of fewer sentences is one run if it has the words.
    """
    own = np.searchsorted(found.begins[found.starts], found.bounds)
    text_start, text_end = np.repeat(own[:-1], np.diff(own)), np.repeat(own[1:], np.diff(own))
    weight = np.append(0, np.cumsum(found.weights))
    wanted = np.minimum(sentences * PART_WORDS, weight[text_end] - weight[text_start])
    places = np.append(found.starts, len(found.words))
    ends = np.maximum(np.searchsorted(weight, weight[:-1] + wanted), np.searchsorted(places, places[:-1] + least_words))
    return np.where(ends <= text_end, ends, 0), own


def run_hashes(texts: pa.Array, sentences: int = RUN_SENTENCES,
               least_words: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the run that starts at each sentence, 0 where none does, and the bounds of texts.

    Runs compare words, with A-Z folded and any white space between.
    """
    found = cut_sentences(texts)
    words, starts = found.words, found.starts
    places = np.append(starts, len(words))
    up, down = powers(BASE, len(words) + 1), powers(BASE_INVERSE, len(words) + 1)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[:-1], out=sums[1:])
    stops, own = run_ends(found, sentences, least_words)
    # Dividing by the power of the first word makes equal runs equal wherever they stand.
    hashes = mix((sums[places[stops]] - sums[starts]) * down[starts]) | np.uint64(1)
    return np.where(stops > 0, hashes, np.uint64(0)), own


def _listed(sentences: int, least_words: int) -> Callable:
    def hashes(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.list_(pa.int64()))] + [
            pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(runs.view(np.int64)))
            for runs, bounds in (run_hashes(texts[part], sentences, least_words) for part in text_slices(texts))])
    return hashes


def _without(sentences: int, least_words: int) -> Callable:
    """Cut the sentences that the given runs cover out of each text.

    A run comes with the earlier equal run of the same text, if that is the one to stay: where
    they overlap, the sentences stay.
    """
    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], _CUT)] + [
            cut_part(texts[part], repeated[part]) for part in text_slices(texts)])

    def cut_part(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        found = cut_sentences(texts)
        raw, bounds, at = found.raw, found.bounds, found.begins[found.starts]
        stops, own = run_ends(found, sentences, least_words)
        result = []
        for text, runs in enumerate(repeated.to_pylist()):
            a, b = own[text], own[text + 1]
            covered = np.zeros(b - a, dtype=bool)
            for run in runs or ():
                free = 0 if run["kept"] is None else stops[a + run["kept"]] - a
                covered[max(run["place"], free):stops[a + run["place"]] - a] = True
            edges = np.append(at[a:b], bounds[text + 1])
            head = raw[bounds[text]:edges[0]].tobytes()
            kept = b"".join(raw[edges[i]:edges[i + 1]].tobytes() for i in np.flatnonzero(~covered))
            result.append({"text": (head + kept).decode(), "removed": int(covered.sum())})
        return pa.array(result, _CUT)
    return cut


def remove_repeated_runs(docs: DataFrame, row_id: str = "doc_id", text: str = "text",
                         sentences: int = RUN_SENTENCES, least_words: int = RUN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``removed_sentences``.

    A text without repeated runs stays as it is, byte for byte; null stays null.  A later copy
    of a whole document becomes empty.  Rows equal in id and text count as one document.  A
    column named ``removed_sentences`` is replaced.
    """
    own = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    body = F.col(f"c{docs.columns.index(text)}").cast("string")
    own = own.withColumn("row", F.struct(F.col(f"c{docs.columns.index(row_id)}").alias("id"),
                                         F.xxhash64(body).alias("hash")))
    runs = stored(spread_input(own.select("row", body.alias("body"))).select(
        "row", F.arrow_udf(_listed(sentences, least_words), "array<bigint>")("body").alias("runs")), "sentence-runs")
    # A common run is reduced before it is grouped, and the join leaves its rows to several tasks.
    placed = runs.select("row", F.posexplode("runs").alias("place", "run")).filter("run != 0 and row is not null")
    repeated = (placed.groupBy("run").agg(F.min(F.struct("row", "place")).alias("first"), F.count("*").alias("times"))
                .filter("times > 1").select(F.col("run").alias("again"), "first"))
    kept = F.when(F.col("row") == F.col("first.row"), F.col("first.place"))
    later = (placed.join(repeated, F.col("run") == F.col("again"))
             .filter(F.struct("row", "place") != F.col("first"))
             .groupBy(F.col("row").alias("in_row"))
             .agg(F.collect_set(F.struct("place", kept.alias("kept"))).alias("places")))
    joined = own.join(later, F.col("row") == F.col("in_row"), "left")
    result = F.when(F.col("places").isNotNull(), F.arrow_udf(
        _without(sentences, least_words), "text string, removed int")(body, F.col("places")))
    changed = joined.withColumn("result", result)
    columns = [F.coalesce("result.text", body).alias(c) if c == text else F.col(f"c{i}").alias(c)
               for i, c in enumerate(docs.columns) if c != "removed_sentences"]
    return changed.select(*columns, F.coalesce("result.removed", F.lit(0)).alias("removed_sentences"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents less the passages that an earlier document already has."""
    return remove_repeated_runs(load_table(spark, data_dir, "documents").select("doc_id", "text"))
