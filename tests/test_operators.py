"""Operators checked against brute force on small inputs the tests build."""

import random
from collections import Counter, deque

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.operators.graph import hop_distances
from plinth.operators.json_columns import parse_json_column
from plinth.operators.joins import hot_keys, salted_join
from plinth.operators.merge import merge_into_table
from plinth.operators.ranking import top_k_ranked
from plinth.operators.schema import SchemaMismatch, conform
from plinth.operators.text import lines_containing, matching_token_count, word_counts
from plinth.plans.layout_jobs import partition_sizes


def test_conform_widens_and_reorders(spark):
    df = spark.createDataFrame([(1, "a")], "b int, a string")
    declared = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.LongType())])
    out = conform(df, declared)
    assert out.schema == declared and out.collect()[0] == ("a", 1)


def test_conform_names_missing_column(spark):
    df = spark.createDataFrame([(1,)], "b int")
    declared = T.StructType([T.StructField("a", T.StringType())])
    with pytest.raises(SchemaMismatch, match="'a'"):
        conform(df, declared)


def test_conform_rejects_narrowing(spark):
    df = spark.createDataFrame([(1,)], "temp bigint")
    declared = T.StructType([T.StructField("temp", T.IntegerType())])
    with pytest.raises(SchemaMismatch, match="'temp'"):
        conform(df, declared)


def test_word_counts_sum_to_token_count_and_match_brute_force(spark):
    texts = [" a  b  \n\n  \ncat cats Cat", None, "", "x\r\ny\rz\n", "tion nation\nstation"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = Counter()
    for text in texts:
        if not text:
            continue
        body = text[:-2] if text.endswith("\r\n") else text[:-1] if text[-1] in "\r\n" else text
        for line in body.replace("\r\n", "\n").replace("\r", "\n").split("\n"):
            tokens = line.split(" ")
            while tokens and tokens[-1] == "" and line != "":
                tokens.pop()
            expected.update(tokens)
    got = {r["word"]: r["count"] for r in word_counts(docs).collect()}
    assert got == dict(expected)
    matches = matching_token_count(docs, "tion").first()[0]
    assert matches == sum(n for w, n in expected.items() if "tion" in w)
    lines = {(r.doc_id, r.line_no) for r in lines_containing(docs, "tion").collect()}
    assert lines == {(4, 1), (4, 2)}


def test_top_k_ranked_uses_tie_breakers(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "w string, n long")
    rows = top_k_ranked(df, 3, [F.desc("n"), F.asc("w")]).collect()
    assert [(r["rank"], r["w"]) for r in rows] == [(1, "c"), (2, "a"), (3, "b")]


def test_hop_distances_match_breadth_first_search(spark):
    edges = [("A", "B"), ("B", "C"), ("A", "C"), ("C", "D"), ("D", "A"), ("E", "F"),
             ("B", "B"), ("A", "B")]
    df = spark.createDataFrame(edges, "src string, dst string")
    start = spark.createDataFrame([("A",)], "node string")
    got = {r["node"]: r["hops"] for r in hop_distances(df, start).collect()}
    graph = {}
    for s, d in edges:
        graph.setdefault(s, set()).add(d)
    dist, queue = {"A": 0}, deque(["A"])
    while queue:
        n = queue.popleft()
        for m in graph.get(n, ()):
            if m not in dist:
                dist[m] = dist[n] + 1
                queue.append(m)
    assert got == dist


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_equals_plain_join(spark, how):
    # One key holds about a third of the rows; key 99 has no partner.
    big = spark.createDataFrame(
        [(i, 7 if i % 3 == 0 else i % 50 if i % 17 else 99) for i in range(600)],
        "id long, k long")
    small = spark.createDataFrame([(k, f"u{k}") for k in range(50)], "uid long, name string")
    split = salted_join(big, small, "k", "uid", how, rows_per_salt=40)
    plain = big.join(small, big["k"] == small["uid"], how)
    assert Counter(split.collect()) == Counter(plain.collect())
    assert [r[0] for r in hot_keys(big, "k", 40).collect()] == [7]


def test_partition_sizes_are_even_and_complete(spark, scratch):
    df = spark.range(0, 40000, numPartitions=3)
    rows = partition_sizes(df, 16, f"{scratch}/rows").collect()
    assert sorted(r["id"] for r in spark.read.parquet(f"{scratch}/rows").collect()) == list(range(40000))
    assert sorted(r["partition_id"] for r in rows) == list(range(16))
    assert sum(r["rows"] for r in rows) == 40000
    assert all(abs(r["rows"] - 2500) <= 25 for r in rows)


def test_partition_sizes_report_empty_partitions(spark, scratch):
    rows = partition_sizes(spark.range(3), 8, f"{scratch}/rows").collect()
    assert len(rows) == 8 and sum(r["rows"] for r in rows) == 3


def test_merge_into_table_upserts_and_reruns_unchanged(spark, scratch):
    db = "plinth_test_merge"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{scratch}/db'")
    table, keys = f"{db}.target", ["year", "k"]
    first = spark.createDataFrame([(2010, "a", 1), (2011, "b", 2)], "year int, k string, v long")
    merge_into_table(spark, first, table, keys, "year", f"{scratch}/target")
    update = spark.createDataFrame([(2011, "b", 5), (2011, "c", 6)], "year int, k string, v long")
    merge_into_table(spark, update, table, keys, "year", f"{scratch}/target")
    merge_into_table(spark, update, table, keys, "year", f"{scratch}/target")
    got = sorted(spark.table(table).select("year", "k", "v").collect())
    assert [tuple(r) for r in got] == [(2010, "a", 1), (2011, "b", 5), (2011, "c", 6)]


def test_parse_json_column_infers_one_schema_for_all_rows(spark):
    # Made-up JSON values: numbers of both kinds, nulls, nesting and an unparsable value.
    df = spark.createDataFrame(
        [('{"k": 69, "a b": "x"}',), ('{"k": 1.5, "n": {"z": [1, 2]}}',), ('{"k": null}',),
         ("not json",)], "j string")
    rows = parse_json_column(df, "j", "p").select("p").collect()
    assert rows[0]["p"]["k"] == 69 and rows[0]["p"]["a b"] == "x"
    assert float(rows[1]["p"]["k"]) == 1.5 and rows[1]["p"]["n"]["z"] == [1, 2]
    assert rows[2]["p"]["k"] is None
    assert rows[3]["p"] is None or all(v is None for v in rows[3]["p"])


def test_parse_json_column_on_event_properties(spark, sf001):
    import duckdb
    from plinth.sources.tables import table_path
    events = spark.read.parquet(table_path(sf001, "events")).select("event_id", "props")
    got = Counter((r["event_id"], r["p"]["k"]) for r in
                  parse_json_column(events, "props", "p").select("event_id", "p").collect())
    expected = Counter(duckdb.sql(
        f"SELECT event_id, CAST(json_extract(props, '$.k') AS BIGINT) "
        f"FROM read_parquet('{table_path(sf001, 'events')}')").fetchall())
    assert got == expected


def test_keys_far_below_one_percent_are_salted(spark):
    big = spark.range(20000).select("id", F.when(F.col("id") < 100, 7).otherwise(F.col("id")).alias("k"))
    assert [tuple(r) for r in hot_keys(big, "k", 50).collect()] == [(7, 100)]


def test_buckets_and_squares_at_any_size(spark):
    from plinth.operators.joins import ROWS_PER_BUCKET, bucket_count
    from plinth.plans.layout_jobs import squares
    assert [bucket_count(rows, 8) for rows in (0, 5, 8 * ROWS_PER_BUCKET, 8 * ROWS_PER_BUCKET + 1)] == [8, 8, 8, 16]
    assert bucket_count(10**12, 8) * ROWS_PER_BUCKET >= 10**12
    last = squares(spark, 3_037_000_501).filter("id >= 3037000499").orderBy("id").collect()
    assert [r["square"] for r in last] == [3037000499**2, None]


def test_history_is_the_same_for_orders_loaded_in_any_batches(spark, scratch):
    from plinth.plans import shop_jobs
    rng = random.Random(4)
    rows = [(rng.randrange(5), i * 300_000, rng.choice("XXXY")) for i in range(200)]
    expected = []
    for user in range(5):
        own = [(i, state) for u, i, state in rows if u == user]
        starts = [k for k in range(len(own)) if k == 0 or own[k][1] != own[k - 1][1]] + [len(own)]
        for a, b in zip(starts, starts[1:]):
            following = own[b][0] if b < len(own) else None
            expected.append((user, own[a][0], own[a][1], following, following is None, b - a))
    rng.shuffle(rows)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS plinth_test_history LOCATION '{scratch}/db'")
    for batch in (rows[:90], rows[80:130], rows[130:], rows[:90]):
        table = shop_jobs.load_address_history(
            spark, spark.createDataFrame(batch, "users_id long, transaction_id long, state string"),
            "plinth_test_history", f"{scratch}/history")
    assert sorted(map(tuple, table.collect())) == sorted(expected)


def test_grid_files_are_narrow_in_both_columns(spark, scratch):
    from plinth.plans.market_jobs import save_in_grid
    rng = random.Random(5)
    rows = [(i, rng.randrange(3000) if rng.random() > 0.04 else None, int(rng.expovariate(1) * 1000)) for i in range(20_000)]
    for _ in range(2):
        save_in_grid(spark.createDataFrame(rows, "id long, a long, b long"), f"{scratch}/grid", "a", "b", 64)
    saved = spark.read.parquet(f"{scratch}/grid")
    assert sorted(map(tuple, saved.collect())) == rows
    files = saved.groupBy(F.input_file_name()).agg(F.count("*"), F.min("a"), F.max("a"), F.min("b"), F.max("b")).collect()
    assert len(files) <= 64 and max(f[1] for f in files) <= 2 * len(rows) / len(files)
    for low, column in ((2, 1), (4, 2)):
        values = {r[column] for r in rows} - {None}
        read = sum(f[low] <= v <= f[low + 1] for f in files for v in values)
        assert read <= 0.3 * len(files) * len(values)


def test_mutual_groups_match_plain_reachability(spark):
    from plinth.operators.graph import mutual_groups
    rng = random.Random(12)
    edges = [(i, i + 1) for i in range(12)] + [(20 + rng.randrange(25), 20 + rng.randrange(25)) for _ in range(32)] + [(60, 60)]
    reach = {n: {n} for e in edges for n in e}
    for _ in reach:
        for a, b in edges:
            for n in reach:
                if a in reach[n]:
                    reach[n] |= reach[b]
    found = {r["node"]: r["group"] for r in mutual_groups(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert set(found) == set(reach)
    for a in reach:
        for b in reach:
            assert (found[a] == found[b]) == (a in reach[b] and b in reach[a])
