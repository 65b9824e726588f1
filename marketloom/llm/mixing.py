"""Mixing sources to target weights by Pfair scheduling.

The output is a row of slots, half a block of documents each. Part i of a source with
weight w may start at slot floor(i / w) and is due by slot ceil((i + 1) / w); earliest
deadline first keeps every source close to its target at every point.

So that no process walks through all slots, the row is cut into periods. The driver fixes
only how many parts each source has had by the end of each period: the exact weight times
the slots so far, rounded down or up, where the parts due next are rounded up. Spark tasks
then schedule the periods side by side. Each of the two roundings is off by less than one
slot, so a source is less than one block (two slots) from its true weight at every point,
however long the row gets.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.llm.store import documents, fresh, stored

BLOCK_ROWS = 64
SLOT_ROWS = BLOCK_ROWS // 2
PERIOD = 20_000
MAX_SOURCES = 100_000
BUCKET_ROWS = 50_000
TEMPERATURE = 0.5


def periods(weights: list[float], parts: list[int], least: int = PERIOD) -> Iterator[tuple[int, int, list[tuple[int, int, int]]]]:
    """(first slot, slots, [(source, parts before, parts in the period)]) until all parts are placed.

    Sources are numbers into ``weights`` and ``parts``. The slots of a used-up source stay
    empty; periods grow as sources run out, so that each still places about ``least`` parts.
    """
    exact = [Fraction(w) for w in weights]
    scale = max((w.denominator for w in exact), default=1)       # floats are whole multiples of a power of two
    units = [int(w * scale) for w in exact]
    total, done, start = sum(units), [0] * len(units), 0
    while active := [s for s, n in enumerate(parts) if done[s] < n]:
        length = -(-least * total // sum(units[s] for s in active))
        end = start + length
        now = [max(done[s], u * end // total) for s, u in enumerate(units)]
        late = sorted((-(-(now[s] + 1) * total // u), s) for s, u in enumerate(units) if now[s] * total < u * end)
        for _, s in late[:end - sum(now)]:
            now[s] += 1
        yield start, length, [(s, done[s], min(now[s], parts[s]) - done[s]) for s in active if now[s] > done[s]]
        done, start = now, end


def schedule(quota: dict[int, int], length: int) -> list[tuple[int, int, int]]:
    """(source, part, slot) of one period: earliest deadline first among released parts."""
    releases = sorted((i * length // n, -(-(i + 1) * length // n), s, i) for s, n in quota.items() for i in range(n))
    ready: list[tuple[int, int, int]] = []
    out, slot, at = [], 0, 0
    while ready or at < len(releases):
        if not ready:
            slot = max(slot, releases[at][0])
        while at < len(releases) and releases[at][0] <= slot:
            heapq.heappush(ready, releases[at][1:])
            at += 1
        due, source, part = heapq.heappop(ready)
        if slot >= due:
            raise AssertionError(f"part {part} of source {source} misses its deadline")
        out.append((source, part, slot))
        slot += 1
    return out


def _schedule_period(rows: pd.DataFrame) -> pd.DataFrame:
    start, length = int(rows["start"].iloc[0]), int(rows["length"].iloc[0])
    before = dict(zip(rows["source"].tolist(), rows["before"].tolist()))
    placed = schedule(dict(zip(rows["source"].tolist(), rows["quota"].tolist())), length)
    return pd.DataFrame([(s, before[s] + i, start + slot) for s, i, slot in placed], columns=["source", "part", "slot"])


def slots(spark, weights: list[float], parts: list[int]) -> DataFrame:
    """(source, part, slot) for every part of every source, scheduled by period in Spark tasks."""
    rows = [(start, length, *quota) for start, length, quotas in periods(weights, parts, max(PERIOD, 100 * len(parts)))
            for quota in quotas]
    plan = spark.createDataFrame(rows, "start long, length long, source long, before long, quota long")
    return plan.groupBy("start").applyInPandas(_schedule_period, "source long, part long, slot long")


def mix(df: DataFrame, weights: dict[str, float] | None = None, source: str = "source", name: str = "mix") -> DataFrame:
    """``df`` with struct ``name``: ``block`` within the source, ``slot``, and ``order`` over all rows.

    ``weights`` are target shares by source ("" stands for null), all above zero; by default the
    square root of each source's size, which lifts small sources. Every row is kept: once a source
    is used up, its slots fall away and the others go on in proportion. Sources without a weight
    are an error. Rows of a source are shuffled by a digest; equal rows are interchangeable.
    """
    spark = df.sparkSession
    df = df.drop(name)
    key, lane, split, bucket, number, before, part, at = (
        fresh(df, f"{name}_{x}") for x in ("source", "lane", "split", "bucket", "number", "before", "part", "at"))
    named = df.withColumn(key, F.coalesce(F.col(source).cast("string"), F.lit("")))
    sizes = {row[0]: row[1] for row in named.groupBy(key).count().limit(MAX_SOURCES + 1).collect()}
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    weights = weights if weights is not None else {s: n ** TEMPERATURE for s, n in sizes.items()}
    if missing := sorted(s for s in sizes if not weights.get(s, 0) > 0):
        raise ValueError(f"no weight above zero for sources {missing[:5]}")
    names = sorted(sizes)
    lanes = spark.createDataFrame([(s, i, -(-sizes[s] // BUCKET_ROWS)) for i, s in enumerate(names)],
                                  f"`{key}` string, `{lane}` long, `{split}` long")

    # Rows are numbered within (source, bucket), so that a large source is not one task's work.
    digest = F.xxhash64(*[c for c, kind in df.dtypes if "map<" not in kind])
    dealt = named.join(F.broadcast(lanes), key).withColumn(bucket, F.pmod(digest, F.col(split)))
    earlier = Window.partitionBy(lane).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(lane, bucket).count().select(lane, bucket, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before))
    numbered = dealt.withColumn(number, F.row_number().over(Window.partitionBy(lane, bucket).orderBy(digest)) - 1).join(
        F.broadcast(offsets), [lane, bucket]).withColumn(number, F.col(number) + F.col(before))

    # The stored schedule has a known size, so Spark broadcasts it while it is small and shuffles beyond.
    plan = stored(slots(spark, [weights[s] for s in names], [-(-sizes[s] // SLOT_ROWS) for s in names]), "mixing-slots")
    placed = numbered.withColumn(part, F.floor(F.col(number) / SLOT_ROWS)).join(plan.toDF(lane, part, at), [lane, part])
    return placed.withColumn(name, F.struct(
        F.floor(F.col(number) / BLOCK_ROWS).alias("block"), F.col(at).alias("slot"),
        (F.col(at) * SLOT_ROWS + F.col(number) % SLOT_ROWS).alias("order"))).select(*df.columns, name)


def mixed_documents(spark, folder: str) -> DataFrame:
    """Block, slot and order of every document when sources are mixed by the root of their size."""
    return mix(documents(spark, folder).select("doc_id", "source")).select("doc_id", "source", "mix.*")


def in_mixed_order(spark, docs: DataFrame, folder: str) -> DataFrame:
    """Rows of ``docs`` sorted into mixed order, columns unchanged."""
    name = fresh(docs, "mix")
    mixed = mix(docs, name=name)
    order = F.col(name)["order"]
    return mixed.repartitionByRange(order).sortWithinPartitions(order).select(*docs.columns)
