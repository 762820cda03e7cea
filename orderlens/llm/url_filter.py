"""Accepting or rejecting URLs by rules and, where none fits, by character language models.

Two smoothed variable-order Markov models of characters are learnt, one from
the URLs that rules accept and one from those that rules reject.  A URL
without a rule is judged by its mean log-likelihood difference per character,
against a threshold calibrated on ruled URLs that the models have not seen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm import tables

#: Characters of the longest context and the character that follows it.
ORDER = 5
#: How many observations the estimate of the next shorter context weighs.
PRIOR = 2.0
#: Filler around a URL, so that its start and end are characters of the models.
EDGE = "\n"

#: Host and path of each rule, with its verdict.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL column; both empty for a null or a URL without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, UPPER.lower()), path


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of a short list of ``rules`` that fits host (or a parent domain) and start of path; else null."""
    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)

    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in sorted(rules, key=len, reverse=True)])


def _grams(address: str) -> Column:
    """Each character of an address, and its end, after the ORDER - 1 characters before it."""
    letters = F.split(F.concat(F.lit(EDGE * (ORDER - 1)), F.col(address), F.lit(EDGE)), "")
    return F.transform(
        F.sequence(F.lit(1), F.length(address) + 1), lambda i: F.array_join(F.slice(letters, i, F.lit(ORDER)), ""))


def character_evidence(grams: DataFrame) -> DataFrame:
    """Per gram the log-ratio of its last character's probability among accepted and rejected URLs (gram, evidence).

    ``grams`` has each distinct gram once with its counts ``allow`` and ``block``, which may be 0.  Each context's
    estimate is smoothed by that of the context one character shorter, so an unseen context
    leaves the shorter one's estimate as it is.
    """
    levels = {ORDER: grams}
    for n in range(ORDER - 1, 0, -1):
        levels[n] = levels[n + 1].groupBy(F.right("gram", F.lit(n)).alias("gram")).agg(
            F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    known = None
    for n in range(1, ORDER + 1):
        context = Window.partitionBy(F.left("gram", F.lit(n - 1)))
        level = levels[n].select(
            "gram", F.right("gram", F.lit(n - 1)).alias("shorter"), "allow", "block",
            F.sum("allow").over(context).alias("all_allow"), F.sum("block").over(context).alias("all_block"))
        if known is None:
            level = level.withColumns({"p_allow": F.lit(1 / 256), "p_block": F.lit(1 / 256)})
        else:
            level = level.join(known.withColumnRenamed("gram", "shorter"), "shorter")
        known = level.select("gram", *[
            ((F.col(c) + PRIOR * F.col(f"p_{c}")) / (F.col(f"all_{c}") + PRIOR)).alias(f"p_{c}")
            for c in ("allow", "block")])
    return known.select("gram", F.log(F.col("p_allow") / F.col("p_block")).alias("evidence"))


def calibrated_threshold(scored: DataFrame) -> float:
    """The score that best separates the known ``verdict`` values, both weighing the same; 0 if one is missing.

    It lies in the middle between the lowest score above it and the next one below.  Scores are counted in steps
    of 0.01 between -5 and 5, so the search handles about a thousand rows.
    """
    step = F.round(F.greatest(F.least("score", F.lit(5.0)), F.lit(-5.0)), 2)
    steps = scored.where(F.col("verdict").isNotNull()).groupBy(step.alias("step")).agg(
        F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block"))
    from_here, every = Window.orderBy(F.desc("step")), Window.partitionBy()
    right = (F.sum("allow").over(from_here) / F.sum("allow").over(every)
             - F.sum("block").over(from_here) / F.sum("block").over(every))
    rated = steps.where("allow + block > 0").withColumn("all_allow", F.sum("allow").over(every)).withColumn(
        "all_block", F.sum("block").over(every)).where("all_allow > 0 AND all_block > 0").withColumns(
        {"right": right, "below": F.coalesce(F.lead("step").over(from_here), "step")})
    row = rated.orderBy(F.desc("right"), "step").first()
    return (row["step"] + row["below"]) / 2 if row else 0.0


def judge(pages: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule, verdict (allow or block) and, for URLs without a rule, the models' score.

    A null URL or one without ``://`` is judged as an empty address.  Repeated addresses are learnt once.
    Columns of ``pages`` with these names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "score", "address")
    host, path = host_and_path(url)
    keyed = pages.withColumns({"host": host, "path": path})
    keyed = keyed.withColumn("rule", rule_of(F.col("host"), F.col("path"), rules)).withColumn(
        "address", F.concat("host", "path"))
    ruled = reduce(lambda c, r: c.when(F.col("rule") == r, rules[r]), rules, F.when(F.lit(False), F.lit("")))
    addresses = keyed.groupBy("address").agg(F.min(ruled).alias("verdict"))
    unseen = F.pmod(F.xxhash64("address"), F.lit(4)) == 0  # a quarter of the ruled addresses calibrates
    grams = addresses.select("address", "verdict", unseen.alias("unseen"), F.explode(_grams("address")).alias("gram"))
    learnt = [F.count_if((F.col("verdict") == v) & ~F.col("unseen")).alias(v) for v in ("allow", "block")]
    evidence = character_evidence(tables.stored(grams.groupBy("gram").agg(*learnt)))
    scored = tables.stored(
        grams.where(F.col("verdict").isNull() | F.col("unseen"))
        .join(evidence, "gram").groupBy("address").agg(F.avg("evidence").alias("score"), F.min("verdict").alias("verdict")))
    threshold = calibrated_threshold(scored)
    modelled = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    open_scores = scored.where(F.col("verdict").isNull()).select("address", "score")
    return (
        keyed.withColumn("verdict", ruled).join(open_scores, "address", "left")
        .withColumn("verdict", F.coalesce("verdict", modelled)).drop("address")
    )


def run_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    pages = tables.read(spark, folder, "pages").select("page_id", "url")
    return judge(pages, RULES).select("page_id", "host", "path", "rule", "verdict", "score")
