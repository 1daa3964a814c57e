import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from plinth.plans import text_jobs


def sample_texts():
    """Made-up texts of few common and many rare words."""
    numbers = np.random.default_rng(8).zipf(1.3, size=(200, 150)) % 5_000
    return {i: " ".join(f"w{n}" for n in row[:5 + i]) for i, row in enumerate(numbers)}


def test_key_terms_match_weighing_every_word(spark, scratch, monkeypatch):
    monkeypatch.setattr(text_jobs, "COMMON_SHARE", 0.05)
    texts = sample_texts()
    spark.createDataFrame([*texts.items()], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    counts = {i: Counter(text.split(" ")) for i, text in texts.items()}
    spread = Counter(word for own in counts.values() for word in own)
    found = {}
    for r in text_jobs.document_key_terms(spark, scratch).orderBy("doc_id", "position").collect():
        assert (r["occurrences"], r["documents"]) == (counts[r["doc_id"]][r["word"]], spread[r["word"]])
        found.setdefault(r["doc_id"], []).append(round(r["weight"], 9))
    assert found == {i: sorted((round(n * math.log(len(texts) / spread[w]), 9) for w, n in own.items()), reverse=True)[:10]
                     for i, own in counts.items()}


def test_words_that_cannot_lead_are_left_out_early(spark):
    # Three words come often in document 0, and each of its 500 others once.
    rows = [(0, f"often{i}", 9) for i in range(3)] + [(0, f"once{i}", 1) for i in range(500)]
    rows += [(i, "everywhere", 1) for i in range(1_000)]
    counts = spark.createDataFrame(rows, "doc_id long, word string, occurrences long")
    spread = counts.groupBy(F.col("word").alias("held")).agg(F.count("*").alias("documents"))
    leading = text_jobs._leading_words(counts, spread.filter("held = 'everywhere' or documents < 10"), 1_000_000, 3)
    assert {r["word"] for r in leading.filter("doc_id = 0").collect()} == {"often0", "often1", "often2"}
