"""Property tests: text splitting against a direct model of the rules, on random text."""

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plinth.operators.text import matching_token_count, text_lines, word_counts


def model_lines(text):
    if not text:
        return []
    body = re.sub(r"(\r\n|\r|\n)\Z", "", text)
    return re.split(r"\r\n|\r|\n", body)


def model_tokens(line):
    if line == "":
        return [""]
    tokens = line.split(" ")
    while tokens and tokens[-1] == "":
        tokens.pop()
    return tokens


PIECES = st.sampled_from([" ", "a", "b", "\n", "\r", "\r\n", "\t", "é", "tion", "  "])
TEXT = st.lists(PIECES, max_size=20).map("".join)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=6))
def test_lines_and_tokens_follow_the_rules(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected_lines = [(i, n + 1, line) for i, t in enumerate(texts)
                      for n, line in enumerate(model_lines(t))]
    got_lines = [tuple(r) for r in text_lines(docs).orderBy("doc_id", "line_no").collect()]
    assert got_lines == expected_lines
    expected = Counter(tok for _, _, line in expected_lines for tok in model_tokens(line))
    got = {r["word"]: r["count"] for r in word_counts(docs).collect()}
    assert got == dict(expected)
    assert sum(got.values()) == sum(expected.values())
    assert matching_token_count(docs, "tion").first()[0] == sum(
        n for w, n in expected.items() if "tion" in w)


def model_strict_int(text):
    if text is None:
        return None
    body = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", body, flags=re.ASCII):
        return None
    value = int(body)
    return value if -2**31 <= value < 2**31 else None


NUMBER_TEXT = st.one_of(
    st.none(),
    st.integers(-2**33, 2**33).map(str),
    st.lists(st.sampled_from([" ", "+", "-", "0", "7", "9", ".", ",", "x", "１", "\t"]),
             max_size=8).map("".join),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(NUMBER_TEXT, min_size=1, max_size=12))
def test_strict_int_matches_the_rule(spark, values):
    from pyspark.sql import functions as F

    from plinth.functions.numbers import strict_int
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(strict_int(F.col("v"))).collect()]
    assert got == [model_strict_int(v) for v in values]


def model_published_year(text):
    import datetime as dt
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text, flags=re.ASCII)
    if m:
        month, day, year = (int(g) for g in m.groups())
    else:
        m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", text, flags=re.ASCII)
        if not m:
            return None
        year, month, day = (int(g) for g in m.groups())
    try:
        dt.date(year, month, day)
    except ValueError:
        return None
    return year


DATE_TEXT = st.one_of(
    st.none(),
    st.builds(lambda m, d, y, pad: (f"{m:02d}/{d:02d}/{y:04d}" if pad else f"{m}/{d}/{y:04d}"),
              st.integers(0, 13), st.integers(0, 32), st.integers(0, 2100), st.booleans()),
    st.builds(lambda m, d, y: f"{y:04d}-{m:02d}-{d:02d}",
              st.integers(0, 13), st.integers(0, 32), st.integers(0, 2100)),
    st.text(alphabet="0123456789/- ", max_size=11),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(DATE_TEXT, min_size=1, max_size=12))
def test_published_year_matches_the_calendar(spark, values):
    from pyspark.sql import functions as F

    from plinth.functions.dates import published_year
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(published_year(F.col("v"))).collect()]
    assert got == [model_published_year(v) for v in values]
