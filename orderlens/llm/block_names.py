"""Exact duplicates of texts by naming blocks.

Every text is cut into blocks of equal size.  The distinct blocks are sorted and numbered, and these integers
are their names.  Then every two neighbouring names become one, again by sorting and numbering the distinct pairs,
until one name stands for the whole text.  Two texts get the same name only if they are equal: hashes deal the
blocks out, but whole blocks are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import tables

BLOCK_BYTES = 4096


def text_blocks(docs: DataFrame, size: int) -> DataFrame:
    """The blocks (row, doc_id, text_sha256, blocks, place, block) of every text of ``docs`` (row, doc_id, text).

    A-Z are lower-cased.  A null text counts as empty, and an empty text is one empty block.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                found = []
                for row, doc_id, text in batch.iloc[start : start + 512].itertuples(index=False):
                    data = (text or "").encode("utf-8", "surrogatepass").lower()  # of bytes, only A-Z change
                    digest, n = hashlib.sha256(data).digest(), max(1, -(-len(data) // size))
                    found += [(row, doc_id, digest, n, i, data[i * size : (i + 1) * size]) for i in range(n)]
                made = pd.DataFrame(found, columns=["row", "doc_id", "text_sha256", "blocks", "place", "block"])
                yield made.astype({"doc_id": "Int64"})

    batches = docs.select("row", F.col("doc_id").cast("long").alias("doc_id"), "text")
    return batches.mapInPandas(
        cut, "row long, doc_id long, text_sha256 binary, blocks long, place long, block binary")


def numbered(keys: DataFrame, name: str) -> DataFrame:
    """``keys`` in sorted order within each partition, with an integer ``name`` that no other row has."""
    return tables.stored(keys.sortWithinPartitions(*keys.columns).withColumn(name, F.monotonically_increasing_id()))


def named_blocks(blocks: DataFrame, deal: Column) -> DataFrame:
    """``blocks`` with an integer ``name`` in place of the content, the same for equal blocks only.

    ``deal`` is a hash of ``block``.  Copies of a block meet before they are shuffled.  Where different blocks
    share a hash, their contents travel along and decide.
    """
    keyed = blocks.withColumn("deal", deal)
    distinct = keyed.groupBy("deal").agg(F.collect_set("block").alias("contents"))
    clash = F.size("contents") > 1
    names = numbered(distinct.select("deal", clash.alias("clash"), F.explode("contents").alias("content")).select(
        "deal", F.when(F.col("clash"), F.col("content")).alias("content")), "name")
    # Broadcast: of n blocks, about n * n / 2**65 share a 64-bit hash with another one, some hundreds in 100 TB.
    clashing = F.broadcast(
        names.where(F.col("content").isNotNull()).select("deal", F.lit(True).alias("clash")).distinct())
    rows = tables.stored(keyed.join(clashing, "deal", "left").select(
        "row", "doc_id", "text_sha256", "blocks", "place", "deal",
        F.when(F.col("clash"), F.col("block")).alias("content")))
    return with_names(rows, names, "deal", "content")


def with_names(rows: DataFrame, names: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with the name of their ``keys`` in place of these; nulls match nulls.

    A computed key makes Spark shuffle both sides, so that it can split the rows of a hot key.
    """
    one, other = (df.withColumn("key", F.struct(*keys)).drop(*keys) for df in (rows, names))
    return one.join(other, "key").drop("key")


def joined_names(rows: DataFrame) -> DataFrame:
    """``rows`` with one name for every two neighbouring names of a text; a last name without a neighbour is paired with none."""
    left = F.col("place") % 2 == 0
    pairs = tables.stored(rows.groupBy("row", F.expr("place DIV 2").alias("place")).agg(
        *[F.first(c).alias(c) for c in ("doc_id", "text_sha256")],
        F.expr("any_value(blocks + 1) DIV 2").alias("blocks"),
        F.max(F.when(left, F.col("name"))).alias("one"), F.max(F.when(~left, F.col("name"))).alias("other")))
    return with_names(pairs, numbered(pairs.select("one", "other").distinct(), "name"), "one", "other")


def exact_duplicates(docs: DataFrame, size: int = BLOCK_BYTES, deal: Column | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty.  Of equal texts the row
    with the largest doc_id is kept.  Rows that share a doc_id and a text share the verdict.  Rows without a doc_id
    are kept only where no equal text has one.  ``docs`` may have any other columns; they are not read.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    left = tables.stored(named_blocks(text_blocks(rows, size), F.xxhash64("block") if deal is None else deal))
    named, level = [], 0
    while True:
        # A text is done when one name is left of it; names are distinct among texts done on the same level.
        named.append(left.where("blocks = 1").select("doc_id", "text_sha256", F.lit(level).alias("level"), "name"))
        left = left.where("blocks > 1")
        if left.isEmpty():
            break
        left, level = tables.stored(joined_names(left)), level + 1
    texts = named[0]
    for more in named[1:]:
        texts = texts.unionAll(more)
    groups = texts.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    key = F.struct("level", "name").alias("key")  # computed, as above
    return texts.select(key, "doc_id", "text_sha256").join(groups.select(key, "keep_id", "group_size"), "key").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("text_sha256")).alias("text_sha256"))


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which of each group of equal documents stays."""
    return exact_duplicates(tables.read(spark, folder, "documents"))
