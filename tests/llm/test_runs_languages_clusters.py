"""Periodic runs, languages and vector clusters against plain versions, on small tables with odd rows."""

import hashlib
import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from plinth.llm import language_id, periodic_runs, vector_clusters
from tests.llm.samples import SCHEMA, WORD, documents


def runs_of(words):
    """All (start, length, period), by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda run: (run[0], run[2]))


def looping_text(rng):
    words = [str(rng.randrange(rng.randint(1, 4))) for _ in range(rng.randint(0, 50))]
    if words and rng.random() < 0.6:
        start, period = rng.randrange(len(words)), rng.randint(1, 9)
        words = [w if i < start else words[start + (i - start) % period] if start + (i - start) % period < i else w
                 for i, w in enumerate(words)]
    return " ".join(words)


def test_runs_match_brute_force():
    rng = random.Random(5)
    for _ in range(300):
        texts = [looping_text(rng) for _ in range(rng.randint(1, 5))]
        for text, found in zip(texts, periodic_runs._collapse(pa.array(texts)).to_pylist()):
            words = text.split()
            expected = runs_of(words)
            assert [(r["start"], r["length"], r["period"]) for r in found["runs"]] == expected
            dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
            assert found["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_document_runs(spark):
    rng = random.Random(6)
    rows = documents() + [(900 + i, looping_text(rng), None, None, None) for i in range(60)]
    rows += [(990, "a b " * 30_000, None, None, None), (991, "é É " + "\t".join(["é"] * 9), None, None, None)]
    found = periodic_runs.document_runs(spark.createDataFrame(rows, SCHEMA)).collect()

    def expected(doc_id, text):
        words = WORD.findall(text or "")
        runs = [(0, 60_000, 2)] if doc_id == 990 else runs_of(words) if len(words) < 5000 else []
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        return (doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest())
    assert sorted(map(tuple, found), key=repr) == sorted((expected(*row[:2]) for row in rows), key=repr)
    assert periodic_runs.document_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def longest_phrases(text, sample):
    """Number of phrases, each the longest piece that the sample holds."""
    at = count = 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at:at + size + 1] in sample:
            size += 1
        at, count = at + size, count + 1
    return count


def test_phrases_match_a_plain_search():
    rng = random.Random(7)
    letters = lambda size: "".join(rng.choice("abcé ") for _ in range(size)).encode()
    texts = [letters(rng.randint(0, 300)) + b"xy" * rng.randint(0, 2) for _ in range(40)]
    sample = letters(500)
    raw = np.frombuffer(b"".join(texts), dtype=np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    counted = language_id.count_phrases(raw, bounds, language_id.learn_language("any", sample))
    assert counted.tolist() == [longest_phrases(text, sample) for text in texts]


LANGUAGES = {"aa": "ba ke lo mi tu ne".split(), "bb": "schr ung öl cht ver ei".split(), "cc": "ção est ñu que ll ais".split()}


def spoken(rng, language, size):
    return " ".join("".join(rng.choices(LANGUAGES[language], k=rng.randint(1, 4))) for _ in range(size)).capitalize()


def test_held_out_languages_are_recognised(spark):
    rng = random.Random(8)
    rows = [(i, spoken(rng, lang, rng.choice([5, 40, 900])), lang, "own") for i in range(240)
            for lang in [rng.choice("aaaabc") * 2]]
    odd = [(900, None, "aa", None), (901, "", "bb", None), (902, "12 !? \n", "cc", ""), (None, rows[0][1], None, ""),
           (903, "Ωμέγα", None, ""), rows[5], rows[5]]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    tables = language_id.learn_languages(docs)
    assert [table.language for table in tables] == ["aa", "bb", "cc"]
    found = docs.select("doc_id", "lang", language_id.recognised_language(tables, docs.text).alias("found"),
                        language_id.held_out(docs.doc_id).alias("held_out")).collect()
    assert len(found) == len(rows) + len(odd)
    assert {r.found.lang_pred for r in found if r.doc_id in (900, 901, 902)} == {"und"}
    right = [r.found.lang_pred == r.lang for r in found if r.held_out and (r.doc_id or 999) < 900]
    assert len(right) > 30 and all(right)
    assert all(0 <= r.found.score <= 1 for r in found)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language_id.learn_languages(docs) == []
    assert docs.select(language_id.recognised_language([], docs.text)["lang_pred"]).first()[0] == "und"


def test_hilbert_curve_visits_neighbours():
    points = np.array(list(itertools.product(range(8), repeat=3)))
    keys = np.array([key.tobytes() for key in vector_clusters.hilbert_keys(points, 3)], dtype=object)
    assert len(set(keys)) == len(points)
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_boxes_rule_out_only_far_centroids():
    rng = np.random.default_rng(9)
    kept = []
    for _ in range(200):
        rows = rng.integers(-40, 40, 3) + rng.integers(0, 12, (50, 3))
        centroids = rng.integers(-60, 60, (12, 3))
        near = vector_clusters.candidates(rows.min(axis=0), rows.max(axis=0), centroids)
        exact = ((rows[:, None] - centroids) ** 2).sum(axis=2)
        chosen, distances = vector_clusters.assign(rows, rows.min(axis=0), rows.max(axis=0), centroids)
        assert (chosen == exact.argmin(axis=1)).all() and (distances == exact.min(axis=1)).all()
        kept.append(len(near))
    assert np.mean(kept) < 5


@pytest.mark.parametrize("count", [5, 400])
def test_clusters_match_plain_rounds(spark, count):
    rng = np.random.default_rng(count)
    centres = rng.normal(size=(6, 4))
    rows = [(i, (centres[i % 6] + rng.normal(size=4) / 8).tolist(), "own") for i in range(count)]
    rows += [(1000 + i, rows[0][1], "copy") for i in range(count // 3)]
    odd = [(2000, None, ""), (2001, [1.0], ""), (2002, [1.0, None, 0.0, 0.0], ""), (2003, [float("nan")] * 4, ""),
           (2004, [float("inf"), 0.0, 0.0, 0.0], ""), (2005, [], "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster string")
    found = vector_clusters.cluster_vectors(table, dimensions=4).collect()
    cells = np.floor(np.array([r[1] for r in rows]) * 64).astype(int)
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest())
    centroids = cells[order[:16]].copy()
    for step in range(4):
        distances = ((cells[:, None] - centroids) ** 2).sum(axis=2)
        chosen = distances.argmin(axis=1)
        for c in set(chosen.tolist()) if step < 3 else ():
            centroids[c] = cells[chosen == c].sum(axis=0) // (chosen == c).sum()
    least = distances.min(axis=1)
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    expected = {(row[0], c, d, least[chosen == c].sum(), least.sum(), digest(c))
                for row, c, d in zip(rows, chosen.tolist(), least.tolist())}
    assert {tuple(r) for r in found} == expected and len(found) == len(rows)


def test_no_whole_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    found = vector_clusters.cluster_vectors(table)
    assert found.count() == 0 and found.columns[-1] == "centroid_sha256"
