"""Near-duplicate documents with a MinHash LSH forest.

A document is its set of word shingles and has a MinHash signature.  The signatures are read in several orders, the
trees of the forest.  Documents that begin alike in some tree, by MIN_DEPTH values, form a region, and within it those
whose signatures may reach the similarity are compared on their full shingle sets.  Each task returns only the links
that join its documents together, so the links grow with the documents and not with the pairs.

Where a region is crowded, the forest goes deeper: neighbours with longer common prefixes are joined first.  Most of
the region then hangs together, and only documents outside its largest component are compared with all others.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import tables

#: Values of a signature, one byte each.
VALUES = 128
#: Sort orders of the forest; each starts at another value of the signature.
TREES = 16
STEP = VALUES // TREES
MIN_DEPTH = 3
#: Documents that are compared with each other at once; a region with more is crowded.
REGION = 1024
#: How many values neighbours in a crowded region have in common, and in how many trees such neighbours are joined.
DEEP, DEEP_TREES = 8, 4
#: Rows up to which a table about crowded regions is broadcast; a larger one is joined by shuffling.
BROADCAST_ROWS = 200_000
#: How far an estimated similarity may lie below the threshold (over three standard errors).
SLACK = 0.12

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(3).integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = np.random.default_rng(4).integers(0, 2**63, VALUES, dtype=np.uint64)


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """Per text the sorted 64-bit hashes of its distinct shingles of ``size`` words.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text with fewer words is one shingle; one
    without words has none.
    """
    words = [(t or "").encode("utf-8", "replace").lower().split() for t in texts]
    ends = np.cumsum([len(w) for w in words])
    flat = np.empty(int(ends[-1]) if len(ends) else 0, object)
    flat[:] = [w for own in words for w in own]
    hashes = pd.util.hash_array(flat) if len(flat) else np.zeros(0, np.uint64)
    sets = []
    for end, own in zip(ends, words):
        h = hashes[end - len(own) : end]
        n = min(size, len(h))
        total = np.zeros(max(0, len(h) - n + 1) if n else 0, np.uint64)
        for j in range(n):
            total = (total ^ (total >> np.uint64(29))) * _MIX + h[j : j + len(total)]
        sets.append(np.unique(total))
    return sets


def signature(shingles: np.ndarray) -> bytes:
    """One byte of each of the VALUES smallest hashes."""
    least = np.full(VALUES, 2**64 - 1, np.uint64)
    mixed = (shingles ^ (shingles >> np.uint64(32))) * _MIX
    mixed ^= mixed >> np.uint64(29)
    for i in range(0, len(mixed), 512):
        hashed = mixed[i : i + 512, None] * _FACTORS + _SHIFTS
        np.minimum(least, hashed.min(axis=0), out=least)
    return ((least >> np.uint64(28)) & np.uint64(255)).astype(np.uint8).tobytes()


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): text_hash, n_shingles, set_key (null for an empty set) and signature."""
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i in range(0, len(batch), 256):
                for s in shingle_sets(list(batch.iloc[i : i + 256]), size):
                    key = hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                    rows.append((len(s), key, signature(s) if len(s) else None))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_key", "signature"])

    made = F.pandas_udf(sketch, "n_shingles long, set_key binary, signature binary")
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), made(F.coalesce("text", F.lit(""))).alias("s")).select(
        "doc_id", "text_hash", "s.*")


def _agreement(part: np.ndarray) -> np.ndarray:
    """On how many values each two signatures agree."""
    if len(part) <= 32:
        return (part[:, None] == part).sum(axis=2)
    alike = np.zeros((len(part), len(part)), np.uint8)
    for column in np.ascontiguousarray(part.T):
        alike += (column[:, None] == column).view(np.uint8)
    return alike


def partnered(values: np.ndarray, groups: np.ndarray, tree: int, similarity: float) -> np.ndarray:
    """Which of the signatures of a region may reach the ``similarity`` with another one, of another group.

    Pairs that also begin alike in a tree before ``tree`` are compared there.
    """
    possible = (_agreement(values) >= (similarity - SLACK) * VALUES) & (groups[:, None] != groups)
    if possible.any() and tree:
        begins = values[:, : tree * STEP].reshape(len(values), tree, STEP)[:, :, :MIN_DEPTH].astype(np.int32)
        for begin in (begins @ (1 << 8 * np.arange(MIN_DEPTH, dtype=np.int32))).T:
            possible &= begin[:, None] != begin
    return possible.any(axis=1)


def joining_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets which are linked, directly or over others; at most one fewer than there are sets.

    Two sets are linked when their Jaccard similarity reaches ``percent``.  The common shingles of a set with all
    others are counted at once, through a list of the sets that hold each shingle.
    """
    sizes = np.array([len(s) for s in sets])
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(shingle, kind="stable")]
    starts = np.concatenate([[0], np.cumsum(np.bincount(shingle))])
    group, links = np.arange(len(sets)), []
    for i, end in enumerate(np.cumsum(sizes)):
        own = shingle[end - sizes[i] : end]
        many = starts[own + 1] - starts[own]
        places = np.repeat(starts[own] - np.cumsum(many) + many, many) + np.arange(many.sum())
        common = np.bincount(holders[places], minlength=len(sets))
        linked = np.flatnonzero(100 * common >= percent * (sizes + sizes[i] - common))
        others, first = np.unique(group[linked], return_index=True)
        links += [(i, int(linked[f])) for other, f in zip(others, first) if other != group[i]]
        group[np.isin(group, others)] = group[i]
    return links


def _by_region(rows: DataFrame, judge: Callable[..., np.ndarray], schema: str) -> DataFrame:
    """The rows that ``judge`` makes of each region with more than one row; it gets a part of every column."""
    columns = [c for c in rows.columns if c != "region"]

    def judged_regions(held: pd.DataFrame) -> pd.DataFrame:
        region, parts = held["region"].to_numpy(), [held[c].to_numpy() for c in columns]
        cuts = np.concatenate([[0], 1 + np.flatnonzero(region[1:] != region[:-1]), [len(region)]])
        found = [np.zeros((0, 2), np.int64)]
        for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if end - start > 1:
                found.append(judge(region[start], *[p[start:end] for p in parts]))
        return pd.DataFrame(np.concatenate(found), columns=[c.split()[0] for c in schema.split(", ")])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[pd.DataFrame] = []  # the region that may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            begun = int(np.searchsorted(batch["region"].to_numpy(), batch["region"].iloc[-1]))
            if begun or kept and kept[-1]["region"].iloc[-1] != batch["region"].iloc[0]:
                yield judged_regions(pd.concat([*kept, batch.iloc[:begun]]))
                kept = []
            kept.append(batch.iloc[begun:])
        if kept:
            yield judged_regions(pd.concat(kept))

    return rows.repartition("region").sortWithinPartitions("region").mapInPandas(search, schema)


def links_within(dealt: DataFrame, distinct: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links (a, b) that join the similar documents of each region of ``dealt`` (region, tree, id, group).

    Documents of one ``group`` are known to be linked.  ``distinct`` has their signatures, and the texts are read from
    ``docs`` only where the signatures leave the question open.
    """
    percent = round(100 * similarity)

    def ask(region: int, ids: np.ndarray, trees: np.ndarray, groups: np.ndarray, signatures: np.ndarray) -> np.ndarray:
        values = np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, VALUES)
        found = ids[partnered(values, groups, int(trees[0]), similarity)]
        return np.column_stack([np.full(len(found), region), found])

    def compare(region: int, ids: np.ndarray, sets: np.ndarray) -> np.ndarray:
        return ids[np.array(joining_links(list(sets), percent), int).reshape(-1, 2)]

    def whole(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            for i in range(0, len(batch), 256):  # sets are larger than texts, so few leave at a time
                yield pd.Series([s.view(np.int64) for s in shingle_sets(list(batch.iloc[i : i + 256]), size)])

    asked = tables.stored(_by_region(dealt.join(distinct.select("id", "signature"), "id").select(
        "region", "id", "tree", "group", "signature"), ask, "region long, id long"))
    wanted = tables.stored(distinct.select("id", "first.*").join(asked.select("id").distinct(), "id"))
    texts = docs.withColumn("text_hash", F.xxhash64("text")).join(_small(wanted), ["doc_id", "text_hash"])
    sets = texts.select("id", F.pandas_udf(whole, "array<long>")("text").alias("set"))
    return tables.stored(_by_region(asked.join(sets, "id").select("region", "id", "set"), compare, "a long, b long"))


def _small(df: DataFrame) -> DataFrame:
    """``df``, broadcast if it is small."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def similar_links(distinct: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links (a, b) that join all similar documents of ``distinct`` (id, signature, first), whose texts are in ``docs``."""
    def begins(trees: int, depth: int) -> Column:
        """Per tree, a hash of the first values of the signature in its order."""
        return F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), lambda tree: F.xxhash64(
            tree, F.substr(F.concat("signature", "signature"), tree * STEP + 1, F.lit(depth))))).alias("tree", "region")

    rows = distinct.select("id", begins(TREES, MIN_DEPTH))
    shared = tables.stored(rows.groupBy("region").agg(F.count("*").alias("rows")).where("rows > 1"))
    rows = tables.stored(rows.join(_small(shared), "region").withColumn("group", F.col("id")))
    alone = rows.where(F.col("rows") <= REGION).drop("rows")
    thick = rows.where(F.col("rows") > REGION).drop("rows")
    if shared.where(F.col("rows") > REGION).isEmpty():
        return links_within(alone, distinct, docs, size, similarity)

    # In a crowd, neighbours with a longer common prefix; if they are too many, any REGION of them.
    deep = distinct.join(thick.select("id").distinct(), "id", "left_semi").select("id", begins(DEEP_TREES, DEEP))
    parts = tables.stored(deep.groupBy("region").agg(F.ceil(F.count("*") / REGION).alias("parts")))
    deep = deep.join(_small(parts), "region").select(
        F.xxhash64("region", F.pmod(F.xxhash64("id", "tree"), F.col("parts"))).alias("region"), "id",
        F.lit(0).alias("tree"), F.col("id").alias("group"))
    first = links_within(alone.unionByName(deep), distinct, docs, size, similarity)

    # Now all pairs of a crowd but those within its largest component: blocks of half a region meet two by two.
    grouped = tables.stored(thick.join(components(first), "id", "left").withColumn(
        "group", F.coalesce("component", "id")).drop("component"))
    per_group = grouped.groupBy("region", "group").agg(F.count("*").alias("n"))
    plan = tables.stored(per_group.groupBy("region").agg(
        F.max_by("group", "n").alias("largest"), F.ceil(2 * F.max("n") / REGION).alias("inner"),
        F.ceil(2 * (F.sum("n") - F.max("n")) / REGION).alias("outer")))
    inside = F.col("group") == F.col("largest")
    block = F.when(inside, F.pmod(F.xxhash64("id"), F.col("inner"))).otherwise(
        F.col("inner") + F.pmod(F.xxhash64("id"), F.col("outer")))
    met = grouped.join(_small(plan), "region").where("outer > 0").withColumn("block", block).withColumn("other", F.explode(
        F.sequence(F.when(inside, F.col("inner")).otherwise(F.lit(0).cast("long")), F.col("inner") + F.col("outer") - 1)))
    meeting = F.xxhash64("region", F.least("block", "other"), F.greatest("block", "other"))
    rest = met.where("block <> other").select(meeting.alias("region"), "tree", "id", "group")
    return first.unionAll(links_within(rest, distinct, docs, size, similarity))


def components(links: DataFrame) -> DataFrame:
    """Per linked id the smallest id it can reach (id, component).

    Each step points every neighbour of an id at the smallest one around it, first the larger neighbours,
    then the smaller ones, until every component is a star around its smallest id.
    """
    edges = tables.stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    mark = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = tables.stored(smaller.union(least.select("u", "m")).distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).collect()[0]
        if now == mark:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        mark = now


def judged(docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, text_hash, n_shingles and first, the least (doc_id, text_hash) it can reach.

    ``first`` is null for rows without a doc_id or without words.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    made = tables.stored(sketches(docs, size))
    named = made.where(F.col("doc_id").isNotNull() & F.col("set_key").isNotNull())
    distinct = tables.stored(named.groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"), F.any_value("signature").alias("signature"),
    ).withColumn("id", F.monotonically_increasing_id()))
    found = components(similar_links(distinct, docs, size, similarity))
    grouped = tables.stored(distinct.join(found, "id", "left").select(
        "set_key", "first", F.coalesce("component", "id").alias("component")))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("first"))
    # A computed key makes Spark shuffle both sides of the last join, so that it can split hot keys.
    groups = grouped.drop("first").join(firsts, "component").select(F.concat("set_key", F.lit(b"")).alias("set_key"), "first")
    known = F.when(F.col("doc_id").isNotNull(), F.col("set_key")).alias("set_key")
    return made.select("doc_id", "text_hash", "n_shingles", known).join(groups, "set_key", "left").drop("set_key")


def near_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id and kept.

    Documents are linked when their shingle sets have at least this Jaccard ``similarity``; the component is
    the smallest doc_id reachable over links, and that document is kept.  Copies of one
    set are compared once.  Texts without words are linked with nothing.  Rows that share a doc_id are judged
    each by its own text; a row without a doc_id is kept and has no component.
    """
    return judged(docs, size, similarity).select(
        "doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest doc_id.

    Rows without a doc_id or without words all stay.
    """
    own = F.struct("doc_id", "text_hash")
    row = tables.free_name(docs, "_row")
    dropped = tables.stored(judged(docs, size, similarity).where(F.col("first") != own).select(own.alias(row)).distinct())
    marked = docs.withColumn(row, F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash")))
    return marked.join(_small(dropped), row, "left_anti").drop(row)


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, over shingles of two words."""
    return near_duplicates(tables.read(spark, folder, "documents"), size=2)
