"""Tell the language of a text by how few phrases of known text it takes to spell it.

For each language a suffix automaton holds every piece of a sample of its text.  A new text is read
from left to right in phrases, each the longest piece that the sample has.  The share of phrases per
letter, scaled by the size of the sample, estimates the cross entropy between text and language; the
language with the least wins.

A language's automaton becomes one table from (state, letter) to the next state, so that many pieces
of text advance together with a few numpy operations per letter.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.llm.words import text_slices, utf8_buffer
from plinth.operators.parallelism import spread_input
from plinth.sources.tables import load_table

LANGUAGES = 300         # learned at most, the most frequent labels first
SAMPLE_TEXTS = 100      # labelled texts that are read for each language
SAMPLE_LETTERS = 500    # of the excerpt taken from each of them
PIECE_BYTES = 1024      # longer texts are read in pieces of this size, all of them
UNKNOWN = "und"

_LETTER = np.ones(256, dtype=bool)      # bytes of UTF-8 that belong to letters, after lower-casing
_LETTER[:128] = [chr(b).isalpha() for b in range(128)]


def folded(raw: np.ndarray) -> np.ndarray:
    """Bytes with everything in ASCII that is no letter turned into spaces."""
    return np.where(_LETTER[raw], raw, np.uint8(0x20))


def suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Transitions of the least automaton that accepts every piece of ``sample``; state 0 is the start."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for letter in sample:
        state = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and letter not in following[at]:
            following[at][letter] = state
            at = link[at]
        if at >= 0:
            target = following[at][letter]
            if length[target] > length[at] + 1:         # the target also ends longer pieces: split it
                shorter = len(following)
                following.append(dict(following[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = shorter
                while at >= 0 and following[at].get(letter) == target:
                    following[at][letter] = shorter
                    at = link[at]
                target = shorter
            link[state] = target
        last = state
    return following


@dataclass
class PhraseTable:
    """A language's automaton as a list of its transitions, and what a phrase costs in bits."""

    language: str
    cost: float
    states: int
    moves: np.ndarray       # rows of state, letter, next state

    def steps(self) -> tuple[np.ndarray, np.ndarray]:
        """Class of each byte, and for state and class the next: twice its row, plus 1 for a new phrase.

        Where no known piece goes on, the next phrase begins with the letter at hand.
        """
        seen = np.unique(self.moves[:, 1])
        classes = np.full(256, len(seen), dtype=np.int32)
        classes[seen] = np.arange(len(seen))
        width = len(seen) + 1
        first = np.zeros(width, dtype=np.int32)
        start = self.moves[self.moves[:, 0] == 0]
        first[classes[start[:, 1]]] = start[:, 2]
        table = np.tile(2 * width * first + 1, (self.states, 1))
        table[self.moves[:, 0], classes[self.moves[:, 1]]] = 2 * width * self.moves[:, 2]
        table[0] |= 1
        return classes, table.ravel()


def learn_language(language: str, sample: bytes) -> PhraseTable:
    """Phrase table of a language from a sample of its text."""
    following = suffix_automaton(folded(np.frombuffer(sample, dtype=np.uint8)).tobytes())
    moves = np.array([(state, letter, to) for state, row in enumerate(following) for letter, to in row.items()],
                     dtype=np.int32).reshape(-1, 3)
    return PhraseTable(language, float(np.log2(len(sample) + 2)), len(following), moves)


def count_phrases(raw: np.ndarray, bounds: np.ndarray, table: PhraseTable) -> np.ndarray:
    """Phrases of each text that the sample of a language needs; a phrase also ends where a piece does."""
    sizes = np.diff(bounds)
    pieces = -(-sizes // PIECE_BYTES)
    owners = np.repeat(np.arange(len(sizes)), pieces)
    place = np.arange(len(owners)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = bounds[:-1][owners] + place * PIECE_BYTES
    lengths = np.minimum(PIECE_BYTES, bounds[1:][owners] - starts)
    order = np.argsort(-lengths, kind="stable")
    starts, active = starts[order], np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    classes, steps = table.steps()
    letters = classes[raw]
    state, phrases = np.zeros(len(order), dtype=np.int32), np.zeros(len(order), dtype=np.int32)
    for at, count in enumerate(active):
        move = steps[(state[:count] >> 1) + letters[starts[:count] + at]]
        phrases[:count] += move & 1
        state[:count] = move
    return np.bincount(owners[order], phrases, len(sizes))


def _recognise(tables: list[PhraseTable]) -> Callable[[pa.Array], pa.Array]:
    def recognise(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in text_slices(texts):
            raw, bounds = utf8_buffer(texts[part])
            raw = folded(raw)
            bits = np.array([count_phrases(raw, bounds, table) * table.cost for table in tables])
            order = np.argsort(bits, axis=0, kind="stable")
            every = np.arange(bits.shape[1])
            best, second = bits[order[0], every], bits[order[min(1, len(tables) - 1)], every]
            names += [tables[i].language for i in order[0]]
            scores += (1 - best / np.maximum(second, 1) if len(tables) > 1 else np.ones(len(every))).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang_pred", "score"])
    return recognise


def held_out(row_id: Column) -> Column:
    """Whether a document is kept from learning: one in four, by a checksum of its id."""
    return F.coalesce(F.crc32(row_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_languages(docs: DataFrame, languages: int = LANGUAGES, texts: int = SAMPLE_TEXTS) -> list[PhraseTable]:
    """Learn the languages that label ``docs`` (doc_id, text, lang) from a bounded sample.

    The sample holds, for each of the ``languages`` most frequent labels, an excerpt of the ``texts``
    documents with the smallest hash of their id.  Held-out documents, null labels and texts without
    a letter are not read.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & ~held_out(F.col("doc_id")))
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages)
    place = F.xxhash64("doc_id")
    # Thin each label out to about four times the wanted texts before putting its rows in order.
    share = F.pmod(place, F.lit(1 << 40)) * F.col("count") < 4 * texts * (1 << 40)
    few = labelled.join(F.broadcast(counts), "lang").filter(share & F.col("text").rlike(r"\p{L}"))
    start = 1 + F.pmod(place, F.greatest(F.lit(1), F.length("text") - SAMPLE_LETTERS))
    excerpts = few.select("lang", place.alias("place"), F.lower(F.substring(
        "text", start.cast("int"), F.lit(SAMPLE_LETTERS))).alias("excerpt"))
    chosen = excerpts.withColumn("number", F.row_number().over(
        Window.partitionBy("lang").orderBy("place", "excerpt"))).filter(F.col("number") <= texts)
    samples = chosen.groupBy("lang").agg(F.concat_ws(" ", F.sort_array(F.collect_list("excerpt"))).alias("sample"))
    return [learn_language(row.lang, row["sample"].encode()) for row in samples.orderBy("lang").collect()]


def recognised_language(tables: list[PhraseTable], text: Column) -> Column:
    """(lang_pred, score) of a text; the score is the share of phrases saved against the next best language.

    A text that is null or has no letter gets ``und`` and 0, as does every text if no language was
    learned.  With one language the score is 1.  Ties go to the language first by name.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not tables:
        return unknown
    known = F.arrow_udf(_recognise(tables), "struct<lang_pred: string, score: double>")(F.lower(text))
    return F.when(text.rlike(r"\p{L}"), known).otherwise(unknown)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of those not held out."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    tables = learn_languages(docs)
    return spread_input(docs.select("doc_id", "text")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"),
        recognised_language(tables, F.col("text")).alias("found")).select("doc_id", "held_out", "found.*")
