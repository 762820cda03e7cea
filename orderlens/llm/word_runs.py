"""Periodic runs of words: stretches of a text that repeat the same words over and over.

The suffixes of a text are sorted, and the longest common prefixes (LCP) of neighbours form a tree of intervals,
read from the bottom up.  An interval holds the positions at which the same words follow, each with the class of the
word to its left.  Two positions from different children and classes are a maximal pair: their common words can be
extended to neither side.  If they are no further apart than these words are long, the pair spans exactly one
run, whose period is the distance.  Only positions next to each other in the text can give the smallest period,
so each merge compares neighbours and never lists all pairs.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import tables

#: Words of the texts that are sorted together; a longer text is sorted alone.
CHUNK_WORDS = 200_000


def suffix_order(words: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted suffixes of all texts of a chunk, and how many words each has in common with the one before it.

    ``doc`` numbers the texts; suffixes end with their text, and those of different texts have nothing in common.
    """
    n = len(words)
    ranks = [np.unique(doc * (int(words.max()) + 1) + words, return_inverse=True)[1].astype(np.int32)]
    width = 1
    while width < n and ranks[-1].max() < n - 1:  # ranks of twice as many words, until all suffixes differ
        key = ranks[-1].astype(np.int64) * (n + 1)
        same_text = doc[width:] == doc[:-width]
        key[:-width] += np.where(same_text, ranks[-1][width:] + 1, 0)
        ranks.append(np.unique(key, return_inverse=True)[1].astype(np.int32))
        width *= 2
    order = np.empty(n, np.int64)
    order[ranks[-1]] = np.arange(n)
    one, other, common = order[:-1], order[1:], np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        padded = np.append(ranks[level], -1)
        common += (padded[np.minimum(one + common, n)] == padded[np.minimum(other + common, n)]) * (1 << level)
    return order, np.concatenate([[0], common])


def _merge(one: list[int], other: list[int], common: int, left: np.ndarray, found: list[tuple[int, int, int]]) -> list[int]:
    """The positions of two children of an interval in one list; runs between them go to ``found``."""
    few, many = (one, other) if len(one) < len(other) else (other, one)
    for i, x in enumerate(few):
        at = bisect(many, x)
        before, after = many[at - 1] if at else -1, many[at] if at < len(many) else -1
        if before >= 0 and x - before <= common and (i == 0 or few[i - 1] < before) and left[before] != left[x]:
            found.append((before, x - before + common, x - before))
        if after >= 0 and after - x <= common and (i + 1 == len(few) or few[i + 1] > after) and left[after] != left[x]:
            found.append((x, after - x + common, after - x))
    if len(few) > 8:
        return sorted(many + few)
    for x in few:
        insort(many, x)
    return many


def maximal_pairs(order: np.ndarray, common: np.ndarray, left: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """The runs (start, length, period) of sorted suffixes whose pairs have at least ``least`` words in common."""
    found: list[tuple[int, int, int]] = []
    inside = common >= least
    # Only suffixes that share enough words with a neighbour are in an interval; the first one of each starts it.
    members = np.flatnonzero(inside | np.append(inside[1:], False))
    stack: list[tuple[int, list[int]]] = []
    last: list[int] = []
    for position, shared in zip(order[members].tolist(), common[members].tolist()):
        shared = shared if shared >= least else 0
        while stack and stack[-1][0] > shared:
            depth, held = stack.pop()
            last = _merge(held, last, depth, left, found)
        if shared and stack and stack[-1][0] == shared:
            stack[-1] = (shared, _merge(stack[-1][1], last, shared, left, found))
        elif shared:
            stack.append((shared, last))
        last = [position]
    while stack:
        depth, held = stack.pop()
        last = _merge(held, last, depth, left, found)
    return found


def text_runs(texts: list[list[bytes]], least: int = 12) -> list[list[tuple[int, int, int]]]:
    """Per text, given as its words, the runs (start, length, period) of at least ``least`` words, by start and period.

    A run repeats its first ``period`` words at least once in full, and no smaller period fits it.
    """
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes) - sizes
    flat = np.empty(int(sizes.sum()), object)
    flat[:] = [w for t in texts for w in t]
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    half = max(1, -(-least // 2))  # a run's pair has at least half of its words in common
    if len(flat) <= half:
        return runs
    words = pd.factorize(flat)[0].astype(np.int64)
    doc = np.repeat(np.arange(len(texts)), sizes)
    # Most texts never say so many words twice, and need no sorting.
    gram = doc.astype(np.uint64)[: len(words) - half + 1] * np.uint64(0x9E3779B97F4A7C15)
    for i in range(half):
        gram = (gram ^ (gram >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + words[i : len(gram) + i].astype(np.uint64)
    by_hash = np.argsort(gram)
    again = np.flatnonzero(gram[by_hash][1:] == gram[by_hash][:-1])
    repeating = np.zeros(len(texts), bool)
    repeating[doc[by_hash[again]]] = True
    kept = np.flatnonzero(repeating[doc])
    if not len(kept):
        return runs
    words, doc = words[kept], doc[kept]
    left = np.where(np.append(True, doc[1:] != doc[:-1]), -1, np.append(-1, words[:-1]))
    order, common = suffix_order(words, doc)
    for start, length, period in sorted(maximal_pairs(order, common, left, half)):
        if length >= least:
            text = int(doc[start])
            runs[text].append((int(kept[start] - starts[text]), length, period))
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, joined by single spaces, without those that only repeat the start of a run."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def repeated_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, runs of at least ``least`` words, and the text without repetitions.

    Words are separated by ASCII white space and compared byte by byte.  ``runs`` is an array of (start, length,
    period) in words, by start and period.  A null or empty text has no runs and becomes an empty text.  Repeated rows
    are all returned; other columns are not read.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words: list[list[bytes]] = []
            begun = size = 0
            for i, text in enumerate(batch["text"]):
                words.append((text or "").encode("utf-8", "replace").split())
                size += len(words[-1])
                if size >= CHUNK_WORDS or i + 1 == len(batch):
                    found = text_runs(words, least)
                    yield pd.DataFrame({
                        "doc_id": batch["doc_id"].iloc[begun : i + 1].astype("Int64"),
                        "runs": [[{"start": s, "length": n, "period": p} for s, n, p in r] for r in found],
                        "text": [collapsed(w, r).decode("utf-8") for w, r in zip(words, found)]})
                    words, begun, size = [], i + 1, 0

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(find, schema)


def run_digests(found: DataFrame) -> DataFrame:
    """Per row of repeated_runs(): the number of runs, the longest one, and digests of all runs and of the text."""
    def written(run: Column) -> Column:
        return F.concat(run["start"], F.lit(","), run["length"], F.lit(","), run["period"], F.lit("\n"))

    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shortness"), r["start"].alias("start"), r["period"].alias("period"))))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start",
        (-F.col("longest.shortness")).alias("length"), "longest.period",
        F.expr("-longest.shortness * 1000 DIV longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", written), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))


def run_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The runs of every document, as counts and digests."""
    return run_digests(repeated_runs(tables.read(spark, folder, "documents")))
