"""Review scores, answer times and the words of unhappy customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import hours_between, period
from orderlens.operators.selection import group_percentiles
from orderlens.sources.tables import RawTables

# Accepted answer-time forms, tried in this order against the whole trimmed text:
# 'yyyy-MM-dd HH:mm:ss', 'dd/MM/yyyy HH:mm' (day first) and 'yyyy-MM-ddTHH:mm:ssZ'.
_ISO_SPACE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
_DAY_FIRST = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"
_ISO_ZULU = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})Z$"


def _parts(text: Column, pattern: str, order: tuple[int, ...]) -> Column:
    g = [F.regexp_extract(text, pattern, i).cast("int") for i in order]
    sec = g[5] if len(g) > 5 else F.lit(0)
    built = F.try_make_timestamp_ntz(g[0], g[1], g[2], g[3], g[4], sec)
    return F.when(text.rlike(pattern), built)


def parse_answer_time(col: str | Column) -> Column:
    """Answer time text in any of the accepted forms as ``timestamp_ntz``; NULL otherwise.

    Fields are taken by exact patterns and assembled with
    ``try_make_timestamp_ntz``, so impossible dates give NULL and no zone
    conversion happens.
    """
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.coalesce(
        _parts(text, _ISO_SPACE, (1, 2, 3, 4, 5, 6)),
        _parts(text, _DAY_FIRST, (3, 2, 1, 4, 5)),
        _parts(text, _ISO_ZULU, (1, 2, 3, 4, 5, 6)),
    )


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per (review_id, order_id); such rows are exact copies."""
    return reviews.dropDuplicates(["review_id", "order_id"])


def standardize_review_dates(reviews: DataFrame) -> DataFrame:
    """Per review: creation date, parsed answer time and hours between them."""
    r = distinct_reviews(reviews).select(
        "review_id", "order_id", "review_creation_date",
        parse_answer_time("review_answer_timestamp").alias("review_answer_at"),
    )
    return r.withColumn("answer_hours", hours_between("review_creation_date", "review_answer_at"))


def review_response_times(reviews: DataFrame) -> DataFrame:
    """Per creation month: reviews, answered reviews, mean and median answer hours."""
    s = standardize_review_dates(reviews).select(
        period("review_creation_date").alias("period"), "answer_hours").checkpoint()  # read three times
    return s.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count("answer_hours").alias("n_answered"),
        F.avg("answer_hours").alias("avg_hours"),
    ).join(group_percentiles(s, "period", "answer_hours", [0.5]), "period", "left").select(
        "period", "n_reviews", "n_answered", "avg_hours", F.col("percentiles")[0].alias("p50_hours"))


def review_sentiment(reviews: DataFrame) -> DataFrame:
    """Share of reviews per sentiment: 1-2 negative, 3 neutral, 4-5 positive, else unknown."""
    s = F.col("review_score")
    sentiment = (
        F.when(s.isin(1, 2), "negative").when(s == 3, "neutral").when(s.isin(4, 5), "positive").otherwise("unknown")
    )
    agg = distinct_reviews(reviews).groupBy(sentiment.alias("sentiment")).agg(F.count(F.lit(1)).alias("n_reviews"))
    return agg.withColumn("share", F.col("n_reviews") / F.sum("n_reviews").over(Window.partitionBy()))


def negative_review_terms(reviews: DataFrame, k: int = 50) -> DataFrame:
    """The k words found in most low-score comments (each counted once per review).

    Terms are maximal runs of Unicode letters, lower-cased after extraction;
    accents are kept.  The share's denominator is one scalar count.
    """
    low = distinct_reviews(reviews).where(
        F.col("review_score").isin(1, 2) & F.col("review_comment_message").isNotNull()
    )
    n_low = low.count()
    words = F.regexp_extract_all("review_comment_message", F.lit(r"\p{L}+"), 0)
    terms = low.select(F.explode(F.array_distinct(F.transform(words, F.lower))).alias("term"))
    per_term = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n_reviews"))
    order = [F.desc("n_reviews"), F.asc("term")]
    return per_term.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("term_rank"),
        "term", "n_reviews", (F.col("n_reviews") / F.lit(float(max(n_low, 1)))).alias("share"),
    )


def run_standardize_review_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_review_dates(RawTables.load(spark, data_dir).order_reviews)


def run_review_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_response_times(RawTables.load(spark, data_dir).order_reviews)


def run_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_sentiment(RawTables.load(spark, data_dir).order_reviews)


def run_negative_review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return negative_review_terms(RawTables.load(spark, data_dir).order_reviews)


REVIEW_SENTIMENT_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id, order_id) * FROM order_reviews)
SELECT CASE WHEN review_score IN (1, 2) THEN 'negative' WHEN review_score = 3 THEN 'neutral'
            WHEN review_score IN (4, 5) THEN 'positive' ELSE 'unknown' END AS sentiment,
       COUNT(*) AS n_reviews, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM r GROUP BY 1
"""

STANDARDIZE_REVIEW_DATES_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id, order_id) * FROM order_reviews),
p AS (
  SELECT review_id, order_id, review_creation_date,
    CASE
      WHEN regexp_full_match(trim(review_answer_timestamp), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
        THEN try_strptime(trim(review_answer_timestamp), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(trim(review_answer_timestamp), '\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}')
        THEN try_strptime(trim(review_answer_timestamp), '%d/%m/%Y %H:%M')
      WHEN regexp_full_match(trim(review_answer_timestamp), '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z')
        THEN try_strptime(trim(review_answer_timestamp), '%Y-%m-%dT%H:%M:%SZ')
    END AS review_answer_at
  FROM r
)
SELECT *, epoch_us(review_answer_at - review_creation_date) / 3.6e9 AS answer_hours FROM p
"""

REVIEW_RESPONSE_TIMES_SQL = "WITH s AS (" + STANDARDIZE_REVIEW_DATES_SQL + """)
SELECT strftime(review_creation_date, '%Y-%m') AS period, COUNT(*) AS n_reviews,
       COUNT(review_answer_at) AS n_answered, AVG(answer_hours) AS avg_hours,
       quantile_cont(answer_hours, 0.5) AS p50_hours
FROM s GROUP BY 1
"""
