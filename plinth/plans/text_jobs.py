"""Word counts and line searches over the document text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.operators.joins import salted_join
from plinth.operators.parallelism import spread_input
from plinth.operators.ranking import top_k_ranked
from plinth.operators.text import lines_containing, matching_token_count, text_lines, word_counts
from plinth.sources.tables import load_table

DEFAULT_NEEDLE = "tion"
COMMON_SHARE = 0.001     # of all documents; words that stand in more are common


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_input(load_table(spark, data_dir, "documents").select("doc_id", "text"))


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every document: ``doc_id``, 1-based ``line_no``, ``value``."""
    return text_lines(_documents(spark, data_dir), line_col="value")


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each space-separated token over all lines of all documents."""
    return word_counts(_documents(spark, data_dir))


def token_substring_count(spark: SparkSession, data_dir: str,
                          needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Number of tokens containing ``needle`` (one row, column ``matches``)."""
    return matching_token_count(_documents(spark, data_dir), needle)


def lines_containing_substring(spark: SparkSession, data_dir: str,
                               needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Lines containing ``needle``: ``doc_id``, ``line_no``, ``line``."""
    return lines_containing(_documents(spark, data_dir), needle)


def word_frequencies_top_k(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty tokens, ranked by count then token."""
    counts = word_frequencies(spark, data_dir).filter(F.col("word") != "")
    return top_k_ranked(counts, k, [F.desc("count"), F.asc("word")])


def _leading_words(counts: DataFrame, spread: DataFrame, total: int, k: int) -> DataFrame:
    """The rows of ``counts`` that can be among the ``k`` of greatest weight in their document.

    Common words get their exact weight from a broadcast table.  Any other word stands in 1 to
    ``total * COMMON_SHARE`` documents, which bounds its weight; a word whose greatest possible weight is
    below the least possible one of ``k`` others is left out.
    """
    most_rare = max(1.0, total * COMMON_SHARE)
    # Broadcast: at most 1 / COMMON_SHARE times the words of an average document.
    common = F.broadcast(spread.filter(F.col("documents") > total * COMMON_SHARE)
                         .select(F.col("held").alias("_held"), F.col("documents").alias("_in")))
    weight = lambda rare: F.col("occurrences") * F.log(F.lit(float(total)) / F.coalesce("_in", F.lit(rare)))
    by_least = (Window.partitionBy("doc_id").orderBy(F.desc("_least"))
                .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (counts.join(common, F.col("word") == F.col("_held"), "left").withColumn("_least", weight(most_rare))
            .withColumn("_bar", F.coalesce(F.nth_value("_least", k).over(by_least), F.lit(0.0)))
            .filter(weight(1.0) >= F.col("_bar") * (1 - 1e-9)).select(counts.columns))


def document_key_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each document apart from the others, for tagging and search.

    A word weighs its occurrences in the document times ln(documents / documents that hold it).
    Documents without words have no rows.
    """
    docs = _documents(spark, data_dir)
    total = docs.filter(F.col("text").rlike("[^ \\r\\n]")).count()
    # With a document's text in one place, its words are counted and compared without moving them.
    texts = docs.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id")
    words = texts.select("doc_id", F.explode(F.split("text", "[ \\r\\n]")).alias("word")).filter("word != ''")
    counts = words.groupBy("doc_id", "word").agg(F.count("*").alias("occurrences"))
    spread = counts.groupBy("word").agg(F.count("*").alias("documents")).withColumnRenamed("word", "held")
    leading = _leading_words(counts, spread, total, k)
    weight = F.col("occurrences") * F.log(F.lit(float(total)) / F.col("documents"))
    # Should a word lead in very many documents, the join splits it over several tasks.
    weighed = salted_join(leading, spread, "word", "held", hint=None, most_rows="documents").withColumn("weight", weight)
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("weight"), F.asc("word")))
    return (weighed.withColumn("position", place).filter(F.col("position") <= k)
            .select("doc_id", "position", "word", "occurrences", "documents", "weight"))


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views under their names).  Tests
# compare the jobs above with these statements; parameters are the jobs' defaults.

_DOCUMENT_LINES = r"""lines AS (
  SELECT doc_id, unnest(l) AS line, generate_subscripts(l, 1) AS line_no
  FROM (SELECT doc_id,
               CASE WHEN text IS NULL OR text = '' THEN []::VARCHAR[]
                    ELSE string_split_regex(regexp_replace(text, '(\r\n|\r|\n)$', ''),
                                            '\r\n|\r|\n') END AS l
        FROM documents))"""
_LINE_TOKENS = """tokens AS (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM lines)"""

SCAN_TEXT_LINES_SQL = f"""WITH {_DOCUMENT_LINES}
SELECT doc_id, CAST(line_no AS INTEGER) AS line_no, line AS value FROM lines"""

WORD_FREQUENCIES_SQL = f"""WITH {_DOCUMENT_LINES}, {_LINE_TOKENS}
SELECT word, count(*) AS count FROM tokens GROUP BY word"""

TOKEN_SUBSTRING_COUNT_SQL = f"""WITH {_DOCUMENT_LINES}, {_LINE_TOKENS}
SELECT count(*) FILTER (WHERE contains(word, 'tion')) AS matches FROM tokens"""

LINES_CONTAINING_SUBSTRING_SQL = f"""WITH {_DOCUMENT_LINES}
SELECT doc_id, CAST(line_no AS INTEGER) AS line_no, line FROM lines WHERE contains(line, 'tion')"""

WORD_FREQUENCIES_TOP_K_SQL = f"""WITH {_DOCUMENT_LINES}, {_LINE_TOKENS},
counts AS (SELECT word, count(*) AS count FROM tokens WHERE word <> '' GROUP BY word),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank,
                  word, count FROM counts)
SELECT rank, word, count FROM ranked WHERE rank <= 20"""

DOCUMENT_KEY_TERMS_SQL = r"""WITH words AS (
  SELECT doc_id, unnest(string_split_regex(text, '[ \r\n]')) AS word FROM documents),
counts AS (SELECT doc_id, word, count(*) AS occurrences FROM words WHERE word <> '' GROUP BY doc_id, word),
weighed AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS documents,
         occurrences * ln((SELECT count(DISTINCT doc_id) FROM counts) / count(*) OVER (PARTITION BY word)) AS weight
  FROM counts),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY weight DESC, word) AS INTEGER) AS position
           FROM weighed)
SELECT doc_id, position, word, occurrences, documents, weight FROM ranked WHERE position <= 10"""
