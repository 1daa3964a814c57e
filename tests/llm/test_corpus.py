"""Corpus operators against plain brute-force versions, on small tables with odd rows."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from plinth.llm import (components, decontamination, fingerprints, language_model, ngram_join,
                        quality, sentence_spans, sharding, signature_tree, token_counts, tool_calls)
from plinth.llm.packing import pack, unpack
from plinth.llm.words import batch_shingles, shingle_hashes, text_slices, word_hashes
from tests.llm.samples import SCHEMA, documents, sentences, shingles, words


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_word_hashes_agree_with_words():
    texts = [r[1] for r in documents(seed=3)]
    hashes, bounds = word_hashes(pa.array(texts))
    assert np.diff(bounds).tolist() == [len(words(t)) for t in texts]
    flat = [w for t in texts for w in words(t)]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))
    whole, owners = batch_shingles(hashes, bounds)
    for i in range(len(texts)):
        assert (whole[owners == i] == shingle_hashes(hashes[bounds[i]:bounds[i + 1]])).all()
    parts = list(text_slices(pa.array(texts), 1000))
    assert [i for p in parts for i in range(p.start, p.stop)] == list(range(len(texts)))


@pytest.mark.parametrize("values", [[], [0], [1, 2**40, 7, 2**64 - 1]])
def test_packing_round_trip(values):
    array = np.array(values, dtype=np.uint64)
    assert (unpack(pack(array), np.uint64) == array).all()


def test_shards_are_equal_gapless_and_complete(spark, docs, none):
    rows = spark.createDataFrame([(i, f"text {i % 700} " * 20) for i in range(4000)], "doc_id long, text string")
    shards = sharding.shard_documents(rows, 8, whole_texts=0).toPandas()
    sizes = shards.groupby("shard")["size"].sum()
    assert len(shards) == 4000 and sizes.max() - sizes.min() <= 2 * shards["size"].max() + 0.01 * sizes.mean()
    for _, own in shards.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    assert (shards.groupby("text").shard.nunique() > 1).sum() <= 7
    odd = sharding.shard_documents(docs, 4).toPandas()
    assert len(odd) == docs.count() and list(odd.columns) == ["doc_id", "text", "source", "row", "size", "shard", "slot"]
    assert (odd["size"] == odd.text.map(lambda t: 16 + len((t or "").encode()))).all()
    assert sharding.shard_documents(none, 4).count() == 0


def test_small_groups_of_equal_texts_share_a_shard(spark):
    rows = spark.createDataFrame([(i, f"text {i % 900} " * 20) for i in range(9000)], "doc_id long, text string")
    shards = sharding.shard_documents(rows, 8).toPandas()
    assert (shards.groupby("text").shard.nunique() == 1).all()
    sizes = shards.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and abs(sizes / sizes.mean() - 1).max() <= 2 * sharding.WHOLE_TEXTS


def test_one_text_may_fill_many_shards(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"))
    counts = [r["count"] for r in sharding.shard_documents(rows, 6).groupBy("shard").count().collect()]
    assert len(counts) == 6 and max(counts) - min(counts) <= 4


def test_links_match_comparing_all_pairs(docs, none):
    rows = [(i, shingles(t)) for i, t, *_ in documents()]
    group = list(range(len(rows)))
    for a, (_, x) in enumerate(rows):
        for b, (_, y) in enumerate(rows[:a]):
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None),
                    default=None) for g in group}
    expected = Counter((i, len(s), least[g]) for (i, s), g in zip(rows, group))
    found = ngram_join.link_documents(docs).collect()
    assert Counter(tuple(r) for r in found) == expected
    kept = ngram_join.first_of_similar(docs).collect()
    assert Counter(group[i] for i in range(len(rows)) if rows[i][1]).keys().__len__() \
        == sum(bool(words(r["text"])) for r in kept)
    assert sum(not words(r["text"]) for r in kept) == sum(not s for _, s in rows)
    assert ngram_join.link_documents(none).count() == 0


def test_near_copies_without_ids_are_linked(spark):
    own = [f"w{i}" for i in range(100)]
    rows = [(None, " ".join(own)), (None, " ".join(own[:98])), (None, "something else"), (3, " ".join(own[2:])), (3, "x y")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r["n_shingles"], r["component_id"]) for r in ngram_join.link_documents(table).collect()
                   if r["n_shingles"] > 1)
    assert found == [(94, 3), (94, 3), (96, 3)]
    assert ngram_join.link_documents(table.filter("doc_id is null")).count() == 3
    assert ngram_join.first_of_similar(table.filter("doc_id is null")).count() == 2


def test_large_hubs_are_split_without_losing_links(spark, monkeypatch):
    """A chain whose ends are not similar to the hub stays together over several lanes."""
    monkeypatch.setattr(ngram_join, "LANE_SETS", 5)
    own = [f"w{i}" for i in range(140)]
    rows = [(i, " ".join(own[i:i + 100])) for i in range(0, 40)] + [(100 + i, " ".join([*own[:99 - i % 9], f"x{i}"])) for i in range(30)]
    found = ngram_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    assert set(found.component_id) == {0}


def test_signature_tree_finds_every_similar_pair():
    rng = np.random.default_rng(1)
    sets = []
    for _ in range(40):
        base = np.unique(rng.integers(0, 2**63, rng.integers(1, 300)).astype(np.uint64))
        sets += [base, *(np.unique(np.append(base[rng.random(len(base)) > 0.1], np.uint64(5))) for _ in range(3))]
    forest = signature_tree.SetForest(len(sets))
    for a in range(len(sets)):
        for b in range(a):
            shared = len(np.intersect1d(sets[a], sets[b]))
            if 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                forest.join(a, b)
    assert signature_tree.link_similar(sets, 75).tolist() == forest.roots().tolist()


def test_components_of_chains_and_cycles(spark):
    edges = [(i, i + 1) for i in range(30)] + [(50, 52), (52, 51), (51, 50), (60, 60)]
    found = {r["node"]: r["component"] for r in components.connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(31)}, 50: 50, 51: 50, 52: 50}


def test_contained_items_match_counting_shingles(spark, docs, none):
    texts = documents()
    items = [(0, " ".join(words(texts[0][1])[2:20])), (1, " ".join(words(texts[2][1])[:9]) + " other end here"),
             (2, None), (3, ""), (4, "two WORDS"), (5, "not in any of the documents at all"), (0, texts[8][1])]
    expected = Counter()
    for i, text, *_ in texts:
        for item, part in items:
            wanted = shingles(part)
            if wanted and 100 * len(wanted & shingles(text)) >= 75 * len(wanted):
                expected[i, item] += 1
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_contained_items(docs, table)
    assert Counter((r["doc_id"], r["item_id"]) for r in found.collect()) == expected
    leaked = {i for i, _ in expected}
    clean = decontamination.without_contained_items(docs, table).collect()
    assert {r["doc_id"] for r in clean} | leaked >= {r[0] for r in texts} and len(clean) < len(texts)
    assert decontamination.find_contained_items(none, table).count() == 0
    assert decontamination.find_contained_items(docs, table.limit(0)).count() == 0


def test_short_items_are_found_inside_documents(spark):
    texts = ["What is two plus two, then?", "Well, two plus\nTWO is four", "two plus two", "plus two two", "yes", "Oh yes indeed so", None, ""]
    items = [("sum", "two plus two"), ("word", "yes"), ("four", "oh yes indeed so"), ("none", " "), ("null", None)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.find_contained_items(docs, table)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, "sum"), (2, "sum"), (4, "word"), (5, "word"), (5, "four")}
    clean = decontamination.without_contained_items(docs, table)
    assert {r["doc_id"] for r in clean.collect()} == {0, 3, 4, 6, 7}


def test_items_are_searched_in_blocks(spark, docs, monkeypatch):
    items = docs.filter("doc_id < 20").select(F.col("doc_id").alias("item_id"), "text")
    whole = Counter(map(tuple, decontamination.find_contained_items(docs, items).collect()))
    monkeypatch.setattr(decontamination, "BLOCK_SHINGLES", 200)
    assert Counter(map(tuple, decontamination.find_contained_items(docs, items).collect())) == whole


def test_unlike_sets_around_one_hub_meet_in_small_groups(spark, monkeypatch):
    """Pages of one template with their own details: alike enough to meet, too unlike to link."""
    monkeypatch.setattr(ngram_join, "LANE_SETS", 50)
    sizes, visits = [], ngram_join._visits

    def counted(found, own):
        members = visits(found, own)
        sizes.extend(r["count"] for r in members.groupBy("hub", "lane", "party").count().collect())
        return members

    monkeypatch.setattr(ngram_join, "_visits", counted)
    template = " ".join(f"t{i}" for i in range(60))
    own = lambda i: " ".join(f"d{i // 2}x{j}" for j in range(30 + i % 2))   # two pages each are near copies
    rows = spark.createDataFrame([(i, f"{template} {own(i)}") for i in range(1000)], "doc_id long, text string")
    groups = {r["doc_id"]: r["component_id"] for r in ngram_join.link_documents(rows).collect()}
    assert groups == {i: i - i % 2 for i in range(1000)}
    assert sizes and max(sizes) <= 150


def test_scores_match_counting_words(docs, none):
    rows = [(i, [*words(t), "\n"]) for i, t, *_ in documents()]
    kept = lambda i: i is None or zlib.crc32(str(i).encode()) % 7 != 2
    counts = Counter(w for i, own in rows for w in own if kept(i))
    total, types = sum(counts.values()), len(counts)
    base = lambda own: sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in own)
    expected = Counter((i, not kept(i), len(own), sum(counts[w] > 0 for w in own), total, round(base(own), 4))
                       for i, own in rows)
    found = language_model.score_documents(docs).collect()
    assert Counter((*r[:5], round(r["base_score"], 4)) for r in found) == expected
    assert sum(r["score"] for r in found) > sum(r["base_score"] for r in found)
    assert all(r["score"] < 0 for r in found)
    assert language_model.score_documents(none).count() == 0


def test_learned_weights_raise_the_likelihood():
    rng = np.random.default_rng(0)
    context, counts = rng.integers(0, 3, 500), rng.integers(1, 9, 500).astype(float)
    bigram, word = rng.random(500) * (context > 0), rng.random(500) / 50
    likelihood = lambda w: (counts * np.log((w[context] * np.column_stack([bigram, word, np.full(500, 1e-4)])).sum(1))).sum()
    steps = [likelihood(language_model.learn_weights(context, counts, bigram, word, 1e-4, n)) for n in (0, 1, 5, 50)]
    assert steps == sorted(steps)


def test_repeated_passages_leave_all_but_the_first(spark, docs, none):
    import random
    rng = random.Random(5)
    passage, common = sentences(rng, 6), "Subscribe now."
    texts = [f"{sentences(rng, 3)} {passage}\n{common} {sentences(rng, 2)}" for _ in range(5)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r["text"] for r in sentence_spans.remove_repeated_runs(table).orderBy("doc_id").collect()]
    assert found[0] == texts[0]
    assert found[1:] == [t.replace(passage + "\n", "") for t in texts[1:]]
    odd = sentence_spans.remove_repeated_runs(docs)
    assert odd.count() == docs.count() and odd.filter("text is null").count() == 1
    assert sentence_spans.remove_repeated_runs(none).count() == 0


@pytest.mark.parametrize("size, pause, end", [(4, "\n", "\n"), (5, ". ", ".\n"), (5, ", ", ".\n"), (1, ". ", ".\n")])
def test_repeated_passages_of_short_pieces_are_found(spark, size, pause, end):
    rng = random.Random(size)
    passage = pause.join(" ".join(f"p{rng.randrange(4000)}" for _ in range(size)) for _ in range(60 // size)) + end
    texts = [f"{sentences(rng, 3)}\n{passage}{sentences(rng, 3)}" for _ in range(3)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r["text"] for r in sentence_spans.remove_repeated_runs(table).orderBy("doc_id").collect()]
    assert found == texts[:1] + [t.replace(passage, "") for t in texts[1:]]


@pytest.mark.parametrize("words_of_one_kind", [1, 60])
def test_repeated_passages_inside_long_sentences_are_found(spark, words_of_one_kind):
    rng = random.Random(6)
    plain = lambda start, count: " ".join(f"{start}{rng.randrange(4000)}" for _ in range(count))
    line = " ".join(" ".join([plain("p", 1)] * words_of_one_kind) for _ in range(60 // words_of_one_kind))
    texts = [f"{sentences(rng, 2)}\n{line}\n{sentences(rng, 2)}" for _ in range(2)]
    texts += [f"{plain('a', 40)} {line} {plain('b', 40)}" for _ in range(2)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [words(r["text"]) for r in sentence_spans.remove_repeated_runs(table).orderBy("doc_id").collect()]
    left = [sum(w.startswith("p") for w in text) for text in found]
    assert left[1] <= 36 if words_of_one_kind > 1 else left[:2] == [60, 0]
    assert max(left[2:]) <= 36
    assert [len(text) - n for text, n in zip(found, left)] == [36, 36, 80, 80]


@pytest.mark.parametrize("size", [12, 13, 16, 30, 40])
def test_a_single_shared_sentence_stays(spark, size):
    rng = random.Random(size)
    shared = sentences(rng, 1, size)
    texts = [f"{sentences(rng, 2)} {shared} {sentences(rng, 2)}" for _ in range(30)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["text"] for r in sentence_spans.remove_repeated_runs(table).collect()} == set(texts)


def test_removed_sentences_match_brute_force(spark):
    rng = random.Random(11)
    pool = [" ".join(f"w{rng.randrange(90)}" for _ in range(rng.choice([1, 3, 7, 20]))) + "." for _ in range(25)]
    texts = [[rng.choice(pool) for _ in range(rng.randint(1, 12))] for _ in range(60)]

    def end_of(text, start):
        """The end of the run from a sentence on: two sentences (or all there are) and 12 words."""
        for end in range(start + min(2, len(text)), len(text) + 1):
            if sum(len(s.split()) for s in text[start:end]) >= 12:
                return end
    first, expected = {}, []
    for i, text in enumerate(texts):
        removed = set()
        for start in range(len(text)):
            if end := end_of(text, start):
                kept = first.setdefault(" ".join(text[start:end]), (i, start, end))
                if kept[:2] != (i, start):
                    removed |= set(range(max(start, kept[2]) if kept[0] == i else start, end))
        expected.append(" ".join(s for j, s in enumerate(text) if j not in removed))
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = sentence_spans.remove_repeated_runs(table).orderBy("doc_id").collect()
    assert [r["text"].split() for r in found] == [t.split() for t in expected]


def test_first_of_overlapping_runs_stays_whole(spark):
    table = spark.createDataFrame([(0, "La la la. " * 9), (1, "La la la. " * 5)], "doc_id long, text string")
    found = [r["text"] for r in sentence_spans.remove_repeated_runs(table).orderBy("doc_id").collect()]
    assert found == ["La la la. " * 4, ""]


def test_quality_model_tells_held_out_documents_apart(spark, none):
    import random
    rng = random.Random(2)
    rows = [(i, sentences(rng, 5) if i % 3 else "buy now!! " * rng.randint(5, 90), int(i % 3 > 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality_model(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    scored = table.filter(quality.held_out(F.col("doc_id"))).select(
        "quality", quality.quality_score(model, F.col("text")).alias("score")).toPandas()
    assert len(scored) > 50 and ((scored.score >= 0.3) == (scored.quality == 1)).mean() > 0.98
    flat = quality.fit_quality_model(none, table.select("doc_id", "quality"))
    odd = model.scores(quality.document_statistics(pa.array([r[1] for r in documents()])))
    assert ((odd >= 0) & (odd <= 1)).all() and flat.scores(quality.document_statistics(pa.array(["a"])))[0] == 0.5


def test_token_counts_match_the_library(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    assert token_counts.splits_exactly(model)
    for row in token_counts.count_tokens(docs, path).collect():
        assert row["n_tokens"] == len(model.encode(row["text"] or "")), row["doc_id"]
    assert token_counts.count_tokens(none, path).count() == 0


def test_fingerprints_estimate_and_merge(spark, docs, none):
    a, b = set(range(6000)), set(range(2000, 7000))
    text = lambda numbers: " . . . . ".join(f"n{i}" for i in sorted(numbers))
    x, y, both = fingerprints.sketch_texts(pa.array([text(a), text(b), text(a | b)]), 1024)
    real = [set(shingle_hashes(*[word_hashes(pa.array([text(s)]))[0]]).tolist()) for s in (a, b)]
    assert fingerprints.resemblance(x, y, 1024) == pytest.approx(len(real[0] & real[1]) / len(real[0] | real[1]), abs=0.06)
    assert fingerprints.containment(y, x, 1024) == pytest.approx(len(real[0] & real[1]) / len(real[1]), abs=0.12)
    assert fingerprints.distinct_shingles(x, 1024) == pytest.approx(len(real[0]), rel=0.12)
    marked = fingerprints.fingerprint_documents(docs.select("source", "text"))
    merged = {r["source"]: r["fingerprint"] for r in fingerprints.merge_fingerprints(marked, "source").collect()}
    for source in {r[2] for r in documents()}:
        parts = fingerprints.sketch_texts(pa.array([r[1] for r in documents() if r[2] == source]))
        assert merged[source] == fingerprints.encode_sketch(fingerprints.merge_sketches(parts))
    assert fingerprints.compare_with_edits(none).count() == 0


def test_edited_texts_use_the_next_document(spark, monkeypatch):
    import hashlib
    monkeypatch.setattr(fingerprints, "GROUP_ROWS", 7)
    rows = {r[0]: r[1] for r in documents() if r[0] is not None}
    found = fingerprints.compare_with_edits(spark.createDataFrame(list(rows.items()), "doc_id long, text string"))
    ids = sorted(rows)
    after = dict(zip(ids, ids[1:] + ids[:1]))
    result = {r["doc_id"]: r for r in found.collect()}
    assert sorted(result) == ids
    for i in ids:
        own, following = rows[i] or "", rows[after[i]] or ""
        edited = own[:len(own) - len(own) // 4] + following[:len(own) // 4]
        assert result[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()


@pytest.mark.parametrize("schema, good, bad", [
    ({"type": ["string", "null"]}, None, 5), ({"const": 1}, 1, True), ({"pattern": "^a"}, "ab", "ba"),
    ({"minLength": 2}, "ab", "a"), ({"maxItems": 1}, [1], [1, 2]), ({"allOf": [{"minimum": 2}]}, 2, 1),
    ({"anyOf": [{"type": "string"}, {"minimum": 3}]}, "a", 2), ({"oneOf": [{"minimum": 3}, {"maximum": 5}]}, 6, 4),
    ({"additionalProperties": {"type": "string"}}, {"a": "b"}, {"a": 1})])
def test_schema_keywords_are_checked(schema, good, bad):
    tool_calls.check_schema(schema)
    assert tool_calls.schema_problem(good, schema) is None and tool_calls.schema_problem(bad, schema)


def test_unknown_schema_keywords_are_refused():
    for schema in ({"$ref": "#/x"}, {"properties": {"a": {"not": {}}}}, {"type": "text"}):
        with pytest.raises(ValueError):
            tool_calls.check_schema(schema)


def test_tool_calls_are_linked_in_order(spark):
    """The calls below are made up for this test."""
    schema = {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}, "n": {"type": "integer"}}}
    calls = [(1, 4, "a", "find", '{"n": 2, "q": {"$result": "b"}}'), (1, 6, "b", "find", '{"q":"x"}'),
             (1, 8, "b", "find", '{"q":"again"}'), (1, 9, "c", "find", '{"q": 5}'), (1, 10, "d", "other", "{}"),
             (1, 11, "e", "find", '{"q": NaN}'), (2, 1, "f", "find", '{"q": {"$result": "g"}}'),
             (2, 2, "g", "find", '{"q": {"$result": "f"}}'), (2, 3, None, "find", None), (3, 1, "a", "find", '{"q":"é"}'),
             (4, 1, "a", "find", '{"q": {"$result": "nowhere"}}'), (4, 2, "b", "find", '{"q": {"$result": 5}}'),
             (4, 3, "c", "find", '{"q": {"$result": "a"}}')]
    results = [(1, 7, "b", "found é"), (1, 7, "b", "later"), (1, 5, "a", None), (2, 9, "z", "stray")]
    results += [(4, 9, call, "found") for call in "abc"]
    found = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"), {"find": schema}).collect()
    status = {(r["conv_id"], r["turn"]): (r["level"], r["status"]) for r in found}
    assert status == {(1, 6): (0, "linked"), (1, 4): (1, "linked"), (1, 8): (0, "repeated_id"), (1, 9): (0, "invalid"),
                      (1, 10): (0, "invalid"), (1, 11): (0, "invalid"), (2, 1): (None, "cycle"), (2, 2): (None, "cycle"),
                      (2, 3): (None, "invalid"), (2, 9): (None, "no_call"), (3, 1): (0, "no_result"),
                      (4, 1): (0, "missing_call"), (4, 2): (0, "invalid"), (4, 3): (1, "linked")}
    order = [(r["conv_id"], r["turn"]) for r in found]
    assert order.index((1, 6)) < order.index((1, 4))
    assert '{"arguments":{"q":"x"},"id":"b","result":"found é","tool":"find"}' in [r["json"] for r in found]


def test_no_tool_calls(spark):
    calls = spark.createDataFrame([], "conv_id long, turn long, call_id string, tool string, arguments string")
    results = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    assert tool_calls.link_tool_calls(calls, results, {}).count() == 0
