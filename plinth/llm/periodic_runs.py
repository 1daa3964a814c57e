"""Stretches of text that repeat themselves: word sequences that come four times or more in a row.

Pages with stuck templates and texts from models caught in a loop hold such runs.  They are found
with an enhanced suffix array over the words of each text.  Two suffixes that agree on exactly as
many words as they lie apart mark a square, a sequence that follows itself at once.  Every boundary
in the suffix array splits an interval of suffixes with a common beginning in two; only the smaller
side is walked, and the inverse array tells whether a suffix that many words before or behind is on
the other side.  Each square is then moved left as far as it goes, which gives the whole run.

A word is a run of bytes other than space and the control characters tab to carriage return; words
are compared exactly, by 64-bit fingerprints.  Work on a batch grows as n log n with its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm.words import mix, span_hashes, text_slices, utf8_buffer, word_spans
from plinth.operators.parallelism import spread_input

LEAST_REPEATS = 4       # a run holds its period at least this often
LEAST_WORDS = 6
_SLICE_BYTES = 1 << 20  # texts handled at once, so that their arrays fit in a core's cache
_WALKED = 1 << 20       # suffixes walked at once

RUNS_TYPE = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def suffix_ranks(symbols: np.ndarray, text_ends: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... symbols, until all ranks differ.

    ``text_ends`` holds for each symbol where its text ends; texts share no symbols.  Two suffixes
    have the same rank in entry k if they agree on 2**k symbols.  One entry -1 follows the last.
    """
    count = len(symbols)
    active, keys, levels = np.arange(count), symbols, []
    base = np.zeros(count, dtype=np.int64)      # first place of each active suffix's group
    ranks = np.full(count + 1, -1, dtype=np.int64)
    while True:
        order = np.argsort(keys)
        active, keys, base = active[order], keys[order], base[order]
        new = np.ones(len(active), dtype=bool)
        new[1:] = keys[1:] != keys[:-1]
        firsts = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        if levels:      # groups keep their places: count from the start of the group that was split
            split = np.ones(len(firsts), dtype=bool)
            split[1:] = base[firsts[1:]] != base[firsts[:-1]]
            origin = firsts[split][np.cumsum(split) - 1]
            places = base[firsts] + firsts - origin
        else:
            places = firsts
        ranks = ranks.copy()
        ranks[active] = base = places[group]
        levels.append(ranks)
        shared = np.diff(np.append(firsts, len(active)))[group] > 1
        active, base = active[shared], base[shared]
        if not len(active):
            return levels
        behind = active + (1 << (len(levels) - 1))
        follow = np.where(behind < text_ends[active], ranks[np.minimum(behind, count)], -1)
        keys = base * (count + 1) + follow + 1


def common_lengths(levels: list[np.ndarray], suffixes: np.ndarray) -> np.ndarray:
    """How many symbols each suffix in sorted order shares with the one before it."""
    lengths = np.zeros(len(suffixes), dtype=np.int64)
    at = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]]) + 1
    one, other = suffixes[at - 1], suffixes[at]
    shared, going = np.zeros(len(at), dtype=np.int64), np.arange(len(at))
    alike = [going]                 # pairs that agree on 1, 2, 4, ... symbols
    for ranks in levels[1:]:
        going = going[ranks[one[going]] == ranks[other[going]]]
        alike.append(going)
    for level in range(len(levels) - 1, -1, -1):
        going = alike[level]
        ranks, so_far = levels[level], shared[going]
        same = ranks[one[going] + so_far] == ranks[other[going] + so_far]
        shared[going[same]] += 1 << level
    lengths[at] = shared
    return lengths


def _reach(values: np.ndarray, starts: np.ndarray, floors: np.ndarray) -> np.ndarray:
    """From each start, how many values in a row are greater than the floor."""
    lows = [np.append(values, -1)]      # least of 1, 2, 4, ... values from each place on
    at, going = starts.copy(), np.arange(len(starts))
    tops = np.zeros(len(starts), dtype=np.int64)
    while len(going):
        level = len(lows) - 1
        passed = lows[level][at[going]] > floors[going]
        tops[going[~passed]] = level
        going = going[passed]
        at[going] += 1 << level
        low, step = lows[level], 1 << level
        lows.append(np.concatenate([np.minimum(low[:-step], low[step:]), np.full(min(step, len(low)), -1)]))
    for level in range(int(tops.max(initial=0)) - 1, -1, -1):
        going = np.flatnonzero(tops > level)
        passed = going[lows[level][at[going]] > floors[going]]
        at[passed] += 1 << level
    return at - starts


def _squares(ranks: np.ndarray, suffixes: np.ndarray, lengths: np.ndarray,
             texts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods of all squares that the next word does not continue."""
    cuts = np.flatnonzero(lengths)
    periods, last = lengths[cuts], len(lengths) - 1
    left = _reach(lengths[::-1], last - cuts + 1, periods - 1) + 1
    right = _reach(lengths, cuts + 1, periods) + 1
    sizes = np.minimum(left, right)
    walked = np.cumsum(sizes)
    begin = 0
    while begin < len(cuts):
        end = max(begin + 1, int(np.searchsorted(walked, walked[begin] + _WALKED)))
        part = slice(begin, end)
        own = np.repeat(np.arange(begin, end), sizes[part])
        step = np.arange(len(own)) - np.repeat(np.cumsum(sizes[part]) - sizes[part], sizes[part])
        on_left = (left <= right)[own]
        here = suffixes[np.where(on_left, cuts[own] - 1 - step, cuts[own] + step)]
        low = np.where(on_left, cuts[own], cuts[own] - left[own])
        high = np.where(on_left, cuts[own] + right[own], cuts[own])
        for sign in (1, -1):
            there = here + sign * periods[own]
            inside = np.flatnonzero((there >= 0) & (there < len(suffixes)))
            rank = ranks[there[inside]]
            found = inside[(rank >= low[inside]) & (rank < high[inside])]
            found = found[texts[here[found]] == texts[there[found]]]
            yield np.minimum(here, there)[found], periods[own[found]]
        begin = end


def find_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and shortest period of every run in many texts, in order.

    ``words`` are fingerprints of all words, text i having those from ``bounds[i]`` to
    ``bounds[i + 1]``.  No run reaches from one text into the next.
    """
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    if not len(words):
        return (np.zeros(0, dtype=np.int64),) * 3
    levels = suffix_ranks(mix(words + mix(texts)), bounds[1:][texts])
    ranks = levels[-1]
    suffixes = np.empty(len(words), dtype=np.int64)
    suffixes[ranks[:-1]] = np.arange(len(words))
    found = list(_squares(ranks, suffixes, common_lengths(levels, suffixes), texts))
    starts, periods = (np.concatenate([np.zeros(0, dtype=np.int64), *part]) for part in zip(*found)) \
        if found else (np.zeros(0, dtype=np.int64),) * 2
    ends = starts + 2 * periods
    for level in range(len(levels) - 1, -1, -1):
        step = np.minimum(1 << level, starts - bounds[texts[starts]])
        before = starts - step
        same = (step == 1 << level) & (levels[level][before] == levels[level][before + periods])
        starts = np.where(same, before, starts)
    long = ends - starts >= np.maximum(LEAST_WORDS, LEAST_REPEATS * periods)
    starts, ends, periods = starts[long], ends[long], periods[long]
    order = np.lexsort((periods, ends, starts))
    starts, ends, periods = starts[order], ends[order], periods[order]
    # A run of period q also has the periods 2q, 3q, ...; the least one comes first.
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (starts[1:] != starts[:-1]) | (ends[1:] != ends[:-1])
    starts, ends, periods = starts[new], ends[new], periods[new]
    order = np.lexsort((periods, starts))
    return starts[order], ends[order], periods[order]


def _collapse(texts: pa.Array) -> pa.Array:
    runs, collapsed = [], []
    for part in text_slices(texts, _SLICE_BYTES):
        raw, bytes_at = utf8_buffer(texts[part])
        begins, ends = word_spans(raw, bytes_at)
        bounds = np.searchsorted(begins, bytes_at, side="left")
        first, last, period = find_runs(span_hashes(raw, begins, ends), bounds)
        repeated = np.zeros(len(begins) + 1, dtype=np.int64)
        np.add.at(repeated, first + period, 1)
        np.add.at(repeated, last, -1)
        kept = np.cumsum(repeated[:-1]) == 0
        edges = np.searchsorted(first, bounds)
        for i in range(len(bounds) - 1):
            words = raw[bytes_at[i]:bytes_at[i + 1]].tobytes().split()
            own = slice(edges[i], edges[i + 1])
            if own.start < own.stop:
                words = compress(words, kept[bounds[i]:bounds[i + 1]].tolist())
            collapsed.append(b" ".join(words).decode())
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in zip(
                (first[own] - bounds[i]).tolist(), (last[own] - first[own]).tolist(), period[own].tolist())])
    number = pa.int64()
    run = pa.struct([("start", number), ("length", number), ("period", number)])
    return pa.StructArray.from_arrays([pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.string())],
                                      ["runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """The runs of a text and the text without their repeats, as (runs, collapsed).

    ``runs`` lists start (a word number from 0), length and shortest period, all in words, by start
    and then period.  ``collapsed`` keeps the first period of each run and every word outside runs,
    joined by single spaces.  A null or empty text has no runs and an empty ``collapsed``.
    """
    return F.arrow_udf(_collapse, RUNS_TYPE)(text.cast("string"))


def most_repeated(runs: Column) -> Column:
    """The run that repeats its period most often; ties go to the earliest, then shortest period.

    Null without runs.  Ratios are compared exactly, as products.
    """
    def better(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]),
                      run).otherwise(best)
    nothing = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    return F.aggregate(runs, nothing, better)


def document_runs(docs: DataFrame) -> DataFrame:
    """Number of runs, the most repeated one and digests of all runs and of the collapsed text.

    ``docs`` has doc_id and text; repeated rows and null ids give a row each.
    """
    found = spread_input(docs.select("doc_id", "text")).select("doc_id", periodic_runs(F.col("text")).alias("found"))
    ranked = found.select("doc_id", "found.*", most_repeated(F.col("found.runs")).alias("best"))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(
        ",", run["start"].cast("string"), run["length"].cast("string"), run["period"].cast("string")), F.lit("\n")))
    return ranked.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.call_function("div", 1000 * F.col("best.length"), F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
