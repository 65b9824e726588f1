"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every distinct shingle set gets a signature, cut into 16 keys of eight minimum hashes.
Each key puts all sets into one sorted order (a tree); sets that follow one another there
with a long common prefix are candidates. The prefix a region must share adapts to it:
three values by default, more where many sets share them, so a hot region is dealt out
over many tasks. Candidates that pass a quick estimate are confirmed on full shingle
sets, and confirmed links are closed to connected components.

Where more sets share a prefix than are compared there, links can be missing, for example
between an original and most of its thousand edited copies. In such regions every set is
estimated against all sets of other components, and components that may touch are compared
in full: all pairs between them, on their shingle sets. Pairs within one component are
never needed, so a large group that has already come together costs little.

Equal sets collapse before any of this, so thousands of copies cost one row. A pair at
similarity 0.85 shares a three-value prefix in at least one tree with probability
1 - 1e-6 (0.80: 1 - 1e-5).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.llm.chunks import gather, slices
from marketloom.llm.store import documents, stored
from marketloom.operators.components import connected_components

TREES, DEPTH = 16, 8
NEIGHBOURS = 3
REGION_ROWS = 20_000
DEPTHS = (3, 5, 8)
SLACK = 0.2
BROADCAST_SETS = 1_000_000
WORD_BYTES = 1_000_000
CELL_SETS, CELL_SHINGLES = 10_000, 250_000


def _mix(x: np.ndarray) -> np.ndarray:
    """Murmur3 finaliser."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class WordHasher:
    """64-bit hashes of words between ASCII white space, without a string per word.

    ``fold_case``: A-Z count as lower case.
    """

    def __init__(self, fold_case: bool = True):
        rng = np.random.default_rng(7)
        self.byte = rng.integers(1, 1 << 63, 256, np.uint64)
        if fold_case:
            self.byte[65:91] = self.byte[97:123]
        self.space = np.zeros(256, bool)
        self.space[[32, *range(9, 14)]] = True
        self.base = 0x9E3779B97F4A7C15
        self._powers(1 << 16)

    def _powers(self, n: int) -> None:
        up = np.full(n, self.base, np.uint64)
        down = np.full(n, pow(self.base, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        self.up, self.down = np.cumprod(up), np.cumprod(down)

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and the number of words of each text."""
        data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        if len(data) > len(self.up):
            self._powers(len(data) * 2)
        space = self.space[data]
        edge = np.flatnonzero(np.diff(space, prepend=True))
        begins, ends = edge[::2], edge[1::2]
        total = np.concatenate([[np.uint64(0)], np.cumsum(self.byte[data] * self.up[:len(data)])])
        words = _mix((total[ends] - total[begins]) * self.down[begins])
        stops = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        return words, np.diff(np.searchsorted(begins, stops), prepend=0)


def shingle_sets(hasher: WordHasher, texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, a wordless one none."""
    words, counts = hasher(texts)
    factor = _mix(np.arange(1, size + 1, dtype=np.uint64))
    sets, at = [], 0
    for n in counts.tolist():
        own = words[at:at + n]
        at += n
        width = min(n, size)
        if width:
            own = sum(own[k:n - width + k + 1] * factor[k] for k in range(width)) + np.uint64(width)
        sets.append(np.unique(_mix(own)))
    return sets


def _texts(column: pa.Array) -> Iterator[tuple[int, int, list[bytes]]]:
    for a, b in slices(column, WORD_BYTES):
        yield a, b, [value or b"" for value in column.slice(a, b - a).cast(pa.binary()).to_pylist()]


def sketches(df: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, signature, bits) of every text.

    ``set_key`` is a digest of the shingle set, null for an empty one; ``signature`` holds
    big-endian minimum hashes, so byte order is signature order; ``bits`` one bit of each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, rng = WordHasher(), np.random.default_rng(11)
        factor = rng.integers(0, 1 << 63, TREES * DEPTH, np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            for a, b, texts in _texts(batch.column(1)):
                keys, signatures, bits, counts = [], [], [], []
                for own in shingle_sets(hasher, texts, size):
                    counts.append(len(own))
                    if not len(own):
                        keys.append(None), signatures.append(None), bits.append(None)
                        continue
                    least = np.min([((own[k:k + 2048, None] * factor) >> np.uint64(32)).min(0) for k in range(0, len(own), 2048)], 0)
                    keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                    signatures.append(least.astype(">u4").tobytes())
                    bits.append(np.packbits(_mix(least) & np.uint64(1) == 1).view(np.int64).tolist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                     pa.array(signatures, pa.binary()), pa.array(bits, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_key", "signature", "bits"])

    return df.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, signature binary, bits array<long>")


def _trees(sets: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of every set in each tree, with its ``order`` there and the ``region`` of equal first values."""
    return sets.select(*columns, F.posexplode(F.array(
        *[F.substring("signature", tree * DEPTH * 4 + 1, DEPTH * 4) for tree in range(TREES)])).alias("tree", "order")).withColumn(
        "region", F.substring("order", 1, DEPTHS[0] * 4))


def candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """Distinct (a, b) pairs of set keys that are neighbours in a tree and may reach ``threshold``."""
    trees = _trees(sets, "set_key", "bits")
    for depth in DEPTHS[1:]:
        hot = trees.groupBy("tree", "region").count().where(F.col("count") > REGION_ROWS).drop("count").withColumn("hot", F.lit(True))
        trees = trees.join(hot, ["tree", "region"], "left").withColumn(
            "region", F.when(F.col("hot"), F.substring("order", 1, depth * 4)).otherwise(F.col("region"))).drop("hot")
    walk = Window.partitionBy("tree", "region").orderBy("order", "set_key")
    pairs = trees.select("set_key", "bits", F.array(
        *[F.lead(F.struct("set_key", "bits"), k).over(walk) for k in range(1, NEIGHBOURS + 1)]).alias("next"))
    pairs = pairs.select("set_key", "bits", F.explode("next").alias("next")).where("next is not null")
    differ = sum(F.bit_count(F.col("bits")[k].bitwiseXOR(F.col("next.bits")[k])) for k in range(TREES * DEPTH // 64))
    return pairs.where(1 - 2 * differ / (TREES * DEPTH) >= threshold - SLACK).select(
        F.least("set_key", "next.set_key").alias("a"), F.greatest("set_key", "next.set_key").alias("b")).distinct()


def full_sets(df: DataFrame, named: DataFrame, size: int) -> DataFrame:
    """(set_key, items) once for each key in ``named``: the whole shingle set."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for _, _, texts in _texts(batch.column(0)):
                own = [x.tobytes() for x in shingle_sets(hasher, texts, size)]
                keys = [hashlib.blake2b(x, digest_size=16).digest() for x in own]
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(own, pa.binary())], names=["set_key", "items"])

    if named.count() <= BROADCAST_SETS:
        named = F.broadcast(named)
    items = df.select(F.col("text").cast("string")).mapInArrow(sets, "set_key binary, items binary").join(
        named, "set_key", "left_semi").groupBy("set_key").agg(F.first("items").alias("items"))
    return stored(items, "shingle-sets")


def confirmed(df: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets have 100 * intersection >= percent * union."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("x"), batch.column("y")):
                left, right = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    items = full_sets(df, pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct(), size)
    return (pairs.join(items.select(F.col("set_key").alias("a"), F.col("items").alias("x")), "a")
            .join(items.select(F.col("set_key").alias("b"), F.col("items").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(compare, "a binary, b binary"))


def _alike(bits: pa.ChunkedArray, threshold: float) -> Callable[[int], np.ndarray]:
    """For a row: all rows whose estimated similarity with it may reach ``threshold``."""
    rows = bits.combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(bits), -1)
    most = (1 - threshold + SLACK) * TREES * DEPTH / 2
    return lambda i: np.flatnonzero(np.bitwise_count(rows ^ rows[i]).sum(1, dtype=np.int64) <= most)


def _linked(items: pa.ChunkedArray, percent: int) -> Callable[[int], np.ndarray]:
    """For a row: all rows with 100 * intersection >= percent * union, counted over the holders of its shingles."""
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in items]
    size = np.array([len(x) for x in sets])
    ends = np.cumsum(size)
    code = np.unique(np.concatenate(sets), return_inverse=True)[1]
    holders = np.repeat(np.arange(len(sets)), size)[np.argsort(code, kind="stable")]
    held = np.bincount(code)
    starts = np.cumsum(held) - held

    def rows(i: int) -> np.ndarray:
        own = code[ends[i] - size[i]:ends[i]]
        both = np.bincount(holders[gather(starts[own], held[own])], minlength=len(sets))
        return np.flatnonzero(100 * both >= percent * (size + size[i] - both))
    return rows


def across(members: DataFrame, group: list[str], load: str, limit: int, least: int,
           matcher: Callable[[pa.Table], Callable[[int], np.ndarray]]) -> DataFrame:
    """(src, dst) components to join, from all matching pairs between components of a group.

    ``members``: set_key, component and what ``matcher`` reads, by ``group``; groups under ``least``
    rows are left out. Rows outside a group's largest component meet all its rows, in cells of
    about ``limit`` of the summed ``load``, so a large group is dealt over many tasks. A cell
    returns no more links than it needs to join its components.
    """
    def run(table: pa.Table) -> pa.Table:
        coded = table.column("component").combine_chunks().dictionary_encode()
        names, label = coded.dictionary, coded.indices.to_numpy().copy()
        match, src, dst = matcher(table), [], []
        for i in np.flatnonzero(label != np.bincount(label).argmax()) if len(names) > 1 else ():
            own = label[i]
            others = np.setdiff1d(label[match(i)], own)
            if len(others):
                src += [own] * len(others)
                dst += others.tolist()
                label[np.isin(label, others)] = own
        return pa.table({"src": names.take(pa.array(src, pa.int64())), "dst": names.take(pa.array(dst, pa.int64()))})

    parts = members.groupBy(*group, "component").agg(F.count("*").alias("n"), F.sum(load).alias("load"))
    plan = parts.groupBy(*group).agg(
        F.max(F.struct("n", "component", "load")).alias("main"), F.sum("n").alias("n"), F.sum("load").alias("load"),
        F.count("*").alias("parts")).where((F.col("parts") > 1) & (F.col("n") >= least)).select(
        *group, F.col("main.component").alias("main"), F.ceil(F.col("load") / limit).alias("wide"),
        F.ceil((F.col("load") - F.col("main.load")) / limit).alias("high"))
    place, zero = F.xxhash64("set_key"), F.lit(0).cast("long")
    cell = lambda i, j: F.struct(i.alias("i"), j.alias("j"))
    as_any = F.transform(F.sequence(zero, F.col("high") - 1), lambda i: cell(i, F.pmod(place, "wide")))
    as_other = F.transform(F.sequence(zero, F.col("wide") - 1), lambda j: cell(F.pmod(place, "high"), j))
    dealt = members.join(plan, group).withColumn("cell", F.explode(F.when(F.col("component") == F.col("main"), as_any).otherwise(
        F.array_union(as_any, as_other)))).drop("main", "wide", "high")
    return dealt.groupBy(*group, "cell").applyInArrow(run, "src binary, dst binary")


def completed(df: DataFrame, sets: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """``groups`` (set_key, component) with the links that regions of many sets still lack."""
    named = stored(sets.join(groups, "set_key", "left").select(
        "set_key", "signature", "bits", "n_shingles", F.coalesce("component", "set_key").alias("component")), "set-components")
    regions = _trees(named, "set_key", "component", "bits").drop("order").withColumn("one", F.lit(1))
    maybe = stored(across(regions, ["tree", "region"], "one", CELL_SETS, NEIGHBOURS + 2,
                          lambda table: _alike(table.column("bits"), percent / 100)), "touching")
    if maybe.isEmpty():
        return groups
    touching = connected_components(maybe).select(F.col("node").alias("component"), F.col("component").alias("area"))
    members = stored(named.select("set_key", "component", "n_shingles").join(touching, "component"), "areas")
    members = members.join(full_sets(df, members.select("set_key"), size), "set_key")
    links = stored(across(members, ["area"], "n_shingles", CELL_SHINGLES, 2, lambda table: _linked(table.column("items"), percent)), "joins")
    if links.isEmpty():
        return groups
    joined = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    return named.join(joined, "component", "left").select("set_key", F.coalesce("whole", "component").alias("component"))


def near_duplicates(df: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``df`` (doc_id, text).

    Words are runs between ASCII white space with A-Z lower-cased. Documents whose sets of
    ``size``-word shingles have 100 * intersection >= ``percent`` * union are linked;
    ``component_id`` is the smallest id reachable over links and ``kept`` marks the document
    that has it. Texts without words (null too) link with nothing. Rows that share an id
    and a text get equal results; rows without an id never give a component its name.
    """
    sketch = stored(sketches(df, size), "sketches")
    sets = sketch.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("least"), F.first("signature").alias("signature"), F.first("bits").alias("bits"),
        F.first("n_shingles").alias("n_shingles"))
    pairs = stored(candidates(sets, percent / 100), "candidates")
    links = confirmed(df, pairs, size, percent).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    groups = completed(df, sets, connected_components(links).withColumnRenamed("node", "set_key"), size, percent)
    members = sketch.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("least")).join(
        groups, "set_key", "left")
    names = members.where("component is not null").groupBy("component").agg(F.min("least").alias("name"))
    named = members.join(names, "component", "left").select("set_key", F.coalesce("name", "least").alias("component_id"))
    return (sketch.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def drop_duplicates(spark, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one row of each near-duplicate group (five-word shingles, 0.8), columns unchanged.

    The document with the smallest doc_id stays; rows that repeat its id and text count as
    one. Documents without words link with nothing and stay, and so do rows without an id.
    """
    groups = near_duplicates(docs.select("doc_id", "text"))
    seen = stored(groups.where("doc_id is not null").groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1"), "duplicates")
    left = docs.join(seen.where("not kept"), "doc_id", "left_anti")
    repeated = seen.where("kept").select("doc_id")
    if not repeated.isEmpty():
        once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
        left = left.join(repeated, "doc_id", "left_anti").unionByName(once)
    return left.select(*docs.columns)


def duplicate_groups(spark, folder: str) -> DataFrame:
    """Near-duplicate components of all documents on three-word shingles at similarity 0.85."""
    return near_duplicates(documents(spark, folder), size=3, percent=85)
