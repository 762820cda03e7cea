"""Mixing sources to target weights by Pfair scheduling.

Every source is cut into slots of half a block.  From its weight w, slot j of a source gets the release
time (j - 1/2) / w and the deadline (j + 1/2) / w, and the earliest deadline goes first.  Two sources at a
time are scheduled so, then the merged ones like one source, lightest first.  For two, the place
of each slot follows from its deadline alone, so that documents find their places in parallel, whatever
the length of the mixture.

A source with its merges is at most 1.7 slots away from its target, which is less than one block, at every
point of the mixture.  Slots that sources only begin before the mixture ends share its last place.  No document is
left out: sources that are short for their weight are repeated.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm import tables

BLOCK_CHARS = 1 << 16
#: Weights are whole multiples of 1 / UNITS, which moves a target by less than a block in a billion slots.
UNITS = 1 << 30
#: Documents that are put in order together, and such buckets whose lengths are summed together.
BUCKET_ROWS = 1_000
GROUP_BUCKETS = 1_000

Merge = tuple[int, int, int]


def tempered_weights(sizes: dict[str, int], exponent: float = 0.8) -> dict[str, float]:
    """Weights that favour small sources: in proportion to a power below 1 of the sources' sizes."""
    return {source: size**exponent for source, size in sizes.items()}


def merges(weights: dict[str, float]) -> dict[str, list[Merge]]:
    """Per source the merges that it takes part in: its side's units, those of both sides, and 1 for the lighter side."""
    if not all(w > 0 for w in weights.values()):
        raise ValueError("every source of the documents needs a weight above 0")
    total = sum(weights.values())
    waiting = [(max(1, round(w / total * UNITS)), source, [source]) for source, w in weights.items()]
    heapq.heapify(waiting)
    steps: dict[str, list[Merge]] = {source: [] for source in weights}
    while len(waiting) > 1:
        light, heavy = heapq.heappop(waiting), heapq.heappop(waiting)
        both = light[0] + heavy[0]
        for side, (units, _, sources) in ((1, light), (0, heavy)):
            for source in sources:
                steps[source].append((units, both, side))
        heapq.heappush(waiting, (both, light[1], light[2] + heavy[2]))
    return steps


def _place(slot: Column, steps: Column) -> Column:
    """The place in the whole mixture of a source's slot, by the deadline it has in each merge."""
    return F.aggregate(steps, slot, lambda at, step: F.call_function(
        "div", (2 * at + 1) * step["both"] - step["side"], 2 * step["units"]))


def _starts(keyed: DataFrame, name: str, bucket: str, length: str, start: str) -> DataFrame:
    """The characters of a source ahead of each of its buckets, summed in two levels."""
    group, ahead = tables.free_name(keyed, "_group"), tables.free_name(keyed, "_sum")
    sums = keyed.groupBy(name, bucket).agg(F.sum(length).alias(ahead))
    sums = sums.withColumn(group, F.floor(F.col(bucket) / GROUP_BUCKETS))

    def before(keys: list[str], order: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(ahead).over(window), F.lit(0))

    groups = sums.groupBy(name, group).agg(F.sum(ahead).alias(ahead)).select(name, group, before([name], group).alias(start))
    return sums.withColumn(ahead, before([name, group], bucket)).join(groups, [name, group]).select(
        name, bucket, (F.col(start) + F.col(ahead)).alias(start))


def mix(docs: DataFrame, weights: dict[str, float] | None = None, chars: str | Column | None = None,
        block_chars: int = BLOCK_CHARS, slot_col: str = "slot", copy_col: str = "copy") -> DataFrame:
    """``docs`` with ``slot``, the document's place in the mixture in half blocks, and ``copy``, from 0.

    ``docs`` has doc_id and source, and ``chars`` is a document's length, by default that of its text; an empty or
    null text counts as one character.  ``weights`` has every source (a null source is ''), by default
    tempered_weights.  A document stands where it begins, so a long one leaves the next slots of its source empty.
    The mixture is as long as its relatively largest source; the others are repeated up to their weight, so
    weights far from the sources' sizes repeat documents often.  Columns named like the results are replaced.
    """
    spark = docs.sparkSession
    name, length, mark, bucket, ahead, start, own = (
        tables.free_name(docs, n) for n in ("_name", "_length", "_mark", "_bucket", "_ahead", "_start", "_plan"))
    keyed = docs.withColumns({
        name: F.coalesce("source", F.lit("")),
        length: F.greatest(F.length("text") if chars is None else chars, F.lit(1)).cast("long"),
    }).withColumn(mark, F.xxhash64("doc_id", length))
    measured = keyed.groupBy(name).agg(F.sum(length), F.count("*")).collect()  # one row a source
    sizes = {r[0]: r[1] for r in measured}
    if not sizes:
        return docs.withColumns({slot_col: F.lit(0).cast("long"), copy_col: F.lit(0).cast("long")})
    given = weights or tempered_weights(sizes)
    chosen = {s: given.get(s, 0) for s in sizes}
    steps = merges(chosen)
    whole = max(sizes[s] / chosen[s] for s in sizes)
    wanted = {s: max(sizes[s], round(whole * chosen[s])) for s in sizes}
    plan = json.dumps([
        {"name": s, "size": sizes[s], "wanted": wanted[s],
         "steps": [dict(zip(("units", "both", "side"), step)) for step in steps[s]]} for s in sorted(sizes)])
    form = "array<struct<name:string,size:bigint,wanted:bigint,steps:array<struct<units:bigint,both:bigint,side:bigint>>>>"
    sources = spark.range(1).select(F.explode(F.from_json(F.lit(plan), form)).alias(own)).select(
        F.col(f"{own}.name").alias(name), own)  # one row a source

    buckets = max(1, -(-sum(r[2] for r in measured) // BUCKET_ROWS))
    keyed = keyed.withColumn(bucket, F.pmod(F.col(mark), F.lit(buckets)))
    within = Window.partitionBy(name, bucket).orderBy(mark, "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    half = max(1, block_chars // 2)
    slot, last = F.call_function("div", F.col(start), F.lit(half)), (sum(wanted.values()) - 1) // half
    return (
        keyed.withColumn(ahead, F.coalesce(F.sum(length).over(within), F.lit(0)))
        .join(_starts(keyed, name, bucket, length, start), [name, bucket])
        .withColumn(start, F.col(start) + F.col(ahead))
        .join(F.broadcast(sources), name)
        .withColumn(copy_col, F.expr(f"explode(sequence(0L, ({own}.wanted - 1 - `{start}`) DIV {own}.size))"))
        .withColumn(start, F.col(start) + F.col(copy_col) * F.col(f"{own}.size"))
        .withColumn(slot_col, F.least(_place(slot, F.col(f"{own}.steps")), F.lit(last)))
        .select(*[c for c in docs.columns if c not in (slot_col, copy_col)], slot_col, copy_col)
    )


def run_source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document, and of its repetitions, in a mixture with tempered source weights."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "source", F.length("text").alias("chars"))
    return mix(docs, chars="chars").select("doc_id", "source", "copy", "slot", "chars")
