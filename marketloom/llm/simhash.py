"""Near-duplicate documents by SimHash, compared exactly in tiles.

A fingerprint has a bit for each bit position that is set in over half of the text's shingle
hashes. Equal fingerprints collapse first. The distinct ones are grouped by masked bits:
the masks are chosen so that two fingerprints within the radius always agree under one of
them, whatever their number. Each group is ordered by population count and cut into tiles
of bounded size. Two tiles whose counts differ by more than the radius cannot hold a
link and are skipped; the others are compared pair by pair with exclusive-or and bit counts.

A large group is thus many tile pairs in many tasks, and a tile pair returns no more links
than it takes to join its fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.llm.store import documents, stored
from marketloom.operators.components import connected_components

BITS = 64
RADIUS = 3
SEED = 42
TILE = 2048
ROWS = 256
HASHES = 1 << 16


def fingerprint(text: bytes, size: int = 3) -> int:
    """SimHash of the ``size``-word shingles of ``text``, repeats included (no words: 0).

    A shingle is its words joined by single spaces, hashed by XXH64 with seed 42.
    """
    from xxhash import xxh64_intdigest
    words = text.lower().split()
    width = min(size, len(words))
    if not width:
        return 0
    n = len(words) - width + 1
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*(words[k:] for k in range(width)))), repeat(SEED))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, HASHES):
        block = np.fromiter(hashes, ">u8", min(HASHES, n - at))
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(df: DataFrame, size: int = 3) -> DataFrame:
    """(doc_id, code) for each row of ``df`` (doc_id, text); ``code`` holds the 64 bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            codes = np.fromiter((fingerprint(text.as_py() or b"", size) for text in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], names=["doc_id", "code"])

    return df.select("doc_id", F.col("text").cast("string").cast("binary")).mapInArrow(run, "doc_id long, code long")


def masks(n: int, radius: int = RADIUS, tile: int = TILE) -> list[int]:
    """Bit masks such that codes differing in at most ``radius`` bits agree under at least one.

    The 64 bits are cut into pieces; ``radius`` differing bits touch that many at most, so all
    others agree. There are as many pieces as it takes to split ``n`` codes into groups of
    about ``tile``, and masks keep only the bits that this needs.
    """
    need = max(0, ceil(log2(max(n, 1) / tile)))
    pieces = next(p for p in range(radius + 1, BITS + 1) if (p - radius) * (BITS // p) >= need or p == BITS)
    edges = [BITS * k // pieces for k in range(pieces + 1)]
    found = []
    for equal in combinations(range(pieces), pieces - radius):
        bits = [bit for piece in equal for bit in range(edges[piece], edges[piece + 1])][:need]
        found.append(sum(1 << bit for bit in bits))
    return sorted(set(found))


def links(x: np.ndarray, y: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all codes of ``x`` and ``y`` within ``radius`` bits of each other: a spanning forest."""
    nodes, place = np.unique(np.concatenate([x, y]), return_inverse=True)
    left, right = place[:len(x)], place[len(x):]
    label, src, dst = np.arange(len(nodes)), [], []
    itself = np.isin(x, y)
    for at in range(0, len(x), ROWS):
        near = np.bitwise_count(x[at:at + ROWS, None] ^ y) <= radius
        for i in np.flatnonzero(np.count_nonzero(near, axis=1) > itself[at:at + ROWS]):
            own = label[left[at + i]]
            others = np.unique(label[right[near[i]]])
            others = others[others != own]
            if len(others):
                src += [own] * len(others)
                dst += others.tolist()
                label[np.isin(label, others)] = own
    return nodes[np.array(src, np.int64)], nodes[np.array(dst, np.int64)]


def tiles(codes: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """(mask, key, tile, low, high, codes): groups of equal masked bits, cut by population count.

    ``low`` and ``high`` are the least and largest population count of a tile.
    """
    chosen = masks(codes.count(), radius, tile)
    as_long = [m - (1 << 64) if m >> 63 else m for m in chosen]
    keyed = codes.select("code", F.bit_count("code").alias("ones"), F.posexplode(
        F.array(*[F.col("code").bitwiseAND(F.lit(m).cast("long")) for m in as_long])).alias("mask", "key"))
    counts = keyed.groupBy("mask", "key", "ones").agg(F.count("*").alias("n"))
    below = Window.partitionBy("mask", "key").orderBy("ones").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("start", F.coalesce(F.sum("n").over(below), F.lit(0)))
    place = F.col("start") + F.pmod(F.xxhash64("code"), F.col("n"))
    return keyed.join(counts, ["mask", "key", "ones"]).withColumn("tile", F.floor(place / tile)).groupBy(
        "mask", "key", "tile").agg(F.min("ones").alias("low"), F.max("ones").alias("high"), F.collect_list("code").alias("codes"))


def near_codes(codes: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """(src, dst) links that connect all distinct ``codes`` within ``radius`` bits of one another."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in zip(batch.column(0), batch.column(1)):
                src, dst = links(x.values.to_numpy().view(np.uint64), y.values.to_numpy().view(np.uint64), radius)
                yield pa.RecordBatch.from_arrays([pa.array(src.view(np.int64)), pa.array(dst.view(np.int64))], names=["src", "dst"])

    cut = stored(tiles(codes, radius, tile), "tiles")
    group = ["mask", "key"]
    pairs = cut.select(*group, F.col("tile").alias("a"), "high").join(
        cut.select(*group, F.col("tile").alias("b"), F.col("low").alias("next_low")), group).where(
        (F.col("a") <= F.col("b")) & (F.col("next_low") - F.col("high") <= radius))
    side = lambda name, alias: cut.select(*group, F.col("tile").alias(name), F.col("codes").alias(alias))
    return (pairs.select(*group, "a", "b").join(side("a", "x"), [*group, "a"]).join(side("b", "y"), [*group, "b"])
            .select("x", "y").mapInArrow(compare, "src long, dst long"))


def simhash_groups(df: DataFrame, size: int = 3, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``df`` (doc_id, text).

    Words are runs between ASCII white space with A-Z lower-cased. Fingerprints within
    ``radius`` bits are linked; ``component_id`` is the smallest id reachable over links,
    ``fingerprint`` 16 hexadecimal digits. Texts without words (null too) have fingerprint
    zero and are linked like any other. Repeated rows get equal results; a row without an id
    never gives a component its name.
    """
    codes = stored(fingerprints(df, size), "simhash")
    distinct = stored(codes.groupBy("code").agg(F.min("doc_id").alias("least")), "simhash-codes")
    groups = connected_components(near_codes(distinct.select("code"), radius)).withColumnRenamed("node", "code")
    named = distinct.join(groups, "code", "left").withColumn("component", F.coalesce("component", "code"))
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(names, "component").select("code", "component_id")
    return codes.join(named, "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def simhash_documents(spark, folder: str) -> DataFrame:
    """SimHash fingerprints and near-duplicate components of all documents."""
    return simhash_groups(documents(spark, folder))
