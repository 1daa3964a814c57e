"""Blog post export: derived columns, campaign and author summaries, yearly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.dates import published_year
from plinth.operators.ranking import top_k_ranked
from plinth.sources.tables import BLOG_POST_SCHEMA, load_table

BIG_HITTER_THRESHOLD = 10_000


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "blog_posts", schema=BLOG_POST_SCHEMA)


def with_hit_columns(posts: DataFrame, threshold: int = BIG_HITTER_THRESHOLD) -> DataFrame:
    """Add ``hits_doubled`` (64-bit) and ``big_hitters`` (hits strictly above ``threshold``)."""
    return posts.select(
        "*",
        (F.col("hits").cast("bigint") * 2).alias("hits_doubled"),
        (F.col("hits") > threshold).alias("big_hitters"),
    )


def blog_posts_derived(spark: SparkSession, data_dir: str,
                       threshold: int = BIG_HITTER_THRESHOLD) -> DataFrame:
    """Posts under the declared schema with doubled hits and a heavy-hitter flag."""
    return with_hit_columns(_posts(spark, data_dir), threshold)


def blog_campaign_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and hits per campaign tag; a tag repeated in one post counts that post once."""
    tags = _posts(spark, data_dir).select(
        F.explode(F.array_distinct("campaigns")).alias("campaign"), "hits")
    return tags.groupBy("campaign").agg(
        F.count("*").alias("posts"),
        F.coalesce(F.sum("hits"), F.lit(0)).cast("bigint").alias("hits"),
    )


def blog_top_authors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` authors with most total hits (ties by first, then last name)."""
    authors = _posts(spark, data_dir).groupBy("first", "last").agg(
        F.count("*").alias("posts"),
        F.coalesce(F.sum("hits"), F.lit(0)).cast("bigint").alias("hits"),
    )
    return top_k_ranked(authors, k, [F.desc("hits"), F.asc("first"), F.asc("last")])


def published_posts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and hits per publication year; unreadable dates form the null year."""
    posts = _posts(spark, data_dir).select(published_year(F.col("published")).alias("year"),
                                           "hits")
    return posts.groupBy("year").agg(
        F.count("*").alias("posts"),
        F.coalesce(F.sum("hits"), F.lit(0)).cast("bigint").alias("hits"),
    )


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views under their names).

BLOG_POSTS_DERIVED_SQL = """SELECT id, first, last, url, published, hits, campaigns,
       CAST(hits AS BIGINT) * 2 AS hits_doubled, hits > 10000 AS big_hitters
FROM blog_posts"""

BLOG_CAMPAIGN_HITS_SQL = """SELECT campaign, count(*) AS posts,
       CAST(coalesce(sum(hits), 0) AS BIGINT) AS hits
FROM (SELECT unnest(list_distinct(campaigns)) AS campaign, hits FROM blog_posts)
GROUP BY campaign"""

BLOG_TOP_AUTHORS_SQL = """WITH authors AS (
  SELECT first, last, count(*) AS posts, CAST(coalesce(sum(hits), 0) AS BIGINT) AS hits
  FROM blog_posts GROUP BY first, last),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY hits DESC, first, last) AS INTEGER) AS rank,
                  first, last, posts, hits FROM authors)
SELECT rank, first, last, posts, hits FROM ranked WHERE rank <= 10"""

PUBLISHED_POSTS_BY_YEAR_SQL = """WITH dated AS (
  SELECT hits,
         CASE WHEN regexp_matches(published, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN try_strptime(published, '%m/%d/%Y')
              WHEN regexp_matches(published, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_strptime(published, '%Y-%m-%d') END AS day
  FROM blog_posts)
SELECT CAST(year(day) AS INTEGER) AS year, count(*) AS posts,
       CAST(coalesce(sum(hits), 0) AS BIGINT) AS hits
FROM dated GROUP BY ALL"""
