"""Audit of how far sources differ in their vocabulary, within each language.

A language keeps the terms found in enough of its documents. In every group, a source of the
language or the language itself, each kept term has a smoothed share of all occurrences,
a whole number of billionths, so that results are exact on every cluster.

The leading terms of a source are ranked by cells: a term's excess over the language depends on
nothing but its count in the source and in the language, so terms with equal counts form one cell,
and equal values of several cells merge. Cells are ranked by value with their cumulative number of
terms, and only those that reach the first ranks are expanded, in byte order of the terms.

Distances between sources are summed over blocks of terms, each block a small matrix of shares.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.llm.store import documents, stored

LEAST_DOCUMENTS = 30
TOP = 50
UNITS = 1_000_000_000
SMOOTHING = 5
HELD_TERMS = 1_000_000
TILE_SOURCES = 500
BLOCK_SHARES = 250_000
#: Letters A-Z folded, other ASCII characters turned into spaces, all other bytes kept.
FOLD = bytes(byte | 32 if 65 <= byte <= 90 else byte if byte >= 128 or 97 <= byte <= 122 else 32 for byte in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents): occurrences of each term and the documents that have it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict[tuple, Counter] = defaultdict(Counter)
        holders: dict[tuple, Counter] = defaultdict(Counter)

        def held() -> Iterator[pa.RecordBatch]:
            for (lang, source), own in uses.items():
                terms = pa.array(own.keys(), pa.binary()).cast(pa.string())
                alike = lambda value: pa.array([value]).take(pa.array(np.zeros(len(own), np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [alike(lang), alike(source), terms, pa.array(own.values(), pa.int64()),
                     pa.array(map(holders[lang, source].__getitem__, own), pa.int64())],
                    names=["lang", "source", "term", "n", "documents"])
            uses.clear(), holders.clear()

        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                terms = text.as_py().translate(FOLD).split()
                uses[lang, source].update(terms)
                holders[lang, source].update(set(terms))
            if sum(map(len, uses.values())) > HELD_TERMS:
                yield from held()
        yield from held()

    return docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        run, "lang string, source string, term string, n long, documents long").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(count: str, total: str) -> Column:
    """Smoothed share in billionths, 1 at least: decimal arithmetic, exact for any count."""
    return F.expr(f"1 + (cast({count} + {SMOOTHING} as decimal(19, 0)) * {UNITS}) div nullif(cast({total} as decimal(20, 0)), 0)")


def leading_terms(kept: DataFrame, groups: DataFrame, top: int = TOP) -> DataFrame:
    """(lang, source, item, value, rank): each source's terms with the largest excess over the language, to rank ``top``."""
    group, cell = ["lang", "source"], ["lang", "source", "n", "lang_n"]
    cells = kept.groupBy(*cell).agg(F.count("*").alias("terms")).join(groups.drop("terms"), group).withColumn(
        "value", share("n", "total") - share("lang_n", "lang_total")).where("value > 0").select(*cell, "terms", "value")
    values = cells.groupBy(*group, "value").agg(F.sum("terms").alias("terms"))
    falling = Window.partitionBy(*group).orderBy(F.desc("value"))
    # Every value holds a term, so no more than the first ``top`` values can reach the ranks wanted.
    values = values.withColumn("place", F.row_number().over(falling)).where(F.col("place") <= top).withColumn(
        "before", F.coalesce(F.sum("terms").over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).where(
        F.col("before") < top).select(*group, "value", "before")
    reached = cells.join(values, [*group, "value"]).select(*cell, "value", "before")
    rising = Window.partitionBy(*group, "value").orderBy("term")
    return kept.join(reached, cell).withColumn("place", F.row_number().over(rising)).where(F.col("place") <= top).withColumn(
        "rank", F.col("before") + F.col("place")).where(F.col("rank") <= top).select(
        *group, F.col("term").alias("item"), "value", F.col("rank").cast("int").alias("rank"))


def _distances(rows: pa.Table) -> pa.Table:
    """Distances between the sources of a pair of tiles over one block of terms.

    A row without a term gives a source's share of a term that it lacks. Terms that no source here has are
    the same for all blocks; block 0 counts them all, the others subtract those that they count themselves.
    """
    rows = rows.combine_chunks()
    head, body = rows.filter(pc.is_null(rows["term"])), rows.filter(pc.is_valid(rows["term"]))
    names = head["source"].combine_chunks()
    coded = body["term"].combine_chunks().dictionary_encode()
    lacking = head["share"].to_numpy()
    shares = np.repeat(lacking[:, None], len(coded.dictionary), 1)
    shares[pc.index_in(body["source"], names).to_numpy(), coded.indices.to_numpy()] = body["share"].to_numpy()
    rest = (head["terms"][0].as_py() if rows["block"][0].as_py() == 0 else 0) - shares.shape[1]
    tile, cell = head["tile"].to_numpy(), rows["cell"][0].as_py()
    left, right = np.flatnonzero(tile == cell["i"]), np.flatnonzero(tile == cell["j"])
    a, b, value = [], [], []
    for i in left:
        others = right[right > i] if cell["i"] == cell["j"] else right
        a.append(np.full(len(others), i)), b.append(others)
        value.append(np.abs(shares[others] - shares[i]).sum(1) + rest * np.abs(lacking[others] - lacking[i]))
    a, b, value = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (a, b, value))
    lang = rows["lang"].combine_chunks().take(pa.array(np.zeros(len(a), np.int64)))
    return pa.table({"lang": lang, "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": value})


def source_distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value, rank): summed difference of shares to each other source of the language, ranked."""
    plan = groups.groupBy("lang").agg(F.count("*").alias("sources"), F.max("terms").alias("terms")).withColumn(
        "tiles", F.ceil(F.col("sources") / TILE_SOURCES)).withColumn(
        "blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") / F.greatest(F.col("sources"), BLOCK_SHARES / F.col("sources"))))).select(
        "lang", "tiles", "blocks")
    placed = groups.join(plan, "lang").withColumn("tile", F.pmod(F.xxhash64("source"), "tiles"))
    zero = F.lit(0).cast("long")
    columns = ["lang", "block", "tile", "tiles", "source", "term", "share", "terms"]
    head = placed.withColumn("block", F.explode(F.sequence(zero, F.col("blocks") - 1))).withColumn(
        "term", F.lit(None).cast("string")).withColumn("n", zero).withColumn(
        "share", F.coalesce(share("n", "total"), zero)).select(*columns)
    body = kept.join(placed, ["lang", "source"]).withColumn("block", F.pmod(F.xxhash64("term"), "blocks")).withColumn(
        "share", share("n", "total")).select(*columns)
    cell = lambda other: F.struct(F.least("tile", other).alias("i"), F.greatest("tile", other).alias("j"))
    dealt = head.unionByName(body).withColumn("cell", F.explode(F.transform(F.sequence(zero, F.col("tiles") - 1), cell))).drop("tiles")
    one_way = dealt.groupBy("lang", "block", "cell").applyInArrow(_distances, "lang string, source string, item string, value long")
    one_way = one_way.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = one_way.select("lang", "value", F.explode(F.array(
        F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))).alias("pair"))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return both.select("lang", "pair.*", "value").withColumn("rank", F.row_number().over(ranked))


def divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP) -> DataFrame:
    """(lang, source, part, item, value, rank) for each source within each language of ``docs`` (text, lang, source).

    Terms are runs of ASCII letters and non-ASCII characters, with only A-Z lower-cased. A language keeps the
    terms of at least ``least_documents`` of its documents. Part ``pair`` ranks the language's other sources by
    the summed difference of term shares (0 without kept terms), part ``term`` the terms that exceed their share
    in the language, to rank ``top``. Ties follow byte order. Nulls count as empty strings; a source whose
    documents have no terms still takes part in all pairs; repeated rows count each time.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = stored(term_counts(docs), "term-counts")
    lexicon = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n")).where(
        F.col("documents") >= least_documents).drop("documents")
    kept = stored(counts.drop("documents").join(lexicon, ["lang", "term"]), "kept-terms")
    smooth = lambda n: F.coalesce(F.col(n), F.lit(0)) + SMOOTHING * F.col("terms")
    langs = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("lang_n").alias("lang_uses"))
    groups = docs.select("lang", "source").distinct().join(
        kept.groupBy("lang", "source").agg(F.sum("n").alias("uses")), ["lang", "source"], "left").join(langs, "lang", "left").withColumn(
        "terms", F.coalesce("terms", F.lit(0))).select(
        "lang", "source", "terms", smooth("uses").alias("total"), smooth("lang_uses").alias("lang_total"))
    groups = stored(groups, "source-groups")
    parts = [source_distances(kept, groups).withColumn("part", F.lit("pair")), leading_terms(kept, groups, top).withColumn("part", F.lit("term"))]
    return parts[0].unionByName(parts[1]).select("lang", "source", "part", "item", "value", "rank")


def source_audit(spark, folder: str) -> DataFrame:
    """Vocabulary differences between the sources of all documents."""
    return divergence(documents(spark, folder))
