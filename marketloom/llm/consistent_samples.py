"""Document fingerprints by consistent weighted sampling.

A text is a weighted set: its words, weighted by how often they occur. For each of the
fingerprint's samples, every word draws two gamma variables and one uniform from a hash of
the word and the sample number; the word with the smallest score is sampled, together with
the quantised weight at which it won. Two texts draw the same sample with a probability
equal to their generalised Jaccard similarity, the sum of smaller over the sum of larger
weights, so the share of equal samples estimates it (standard error at most 0.09 for 32).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.quality_rules import SPLIT
from marketloom.llm.store import let

SAMPLES = 32
LOW_BITS = 20


def _uniform(bits: Column, shift: int, width: int) -> Column:
    """A uniform number in (0, 1) from ``width`` bits of a hash."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND((1 << width) - 1) + 0.5) / float(1 << width)


def _score(term: Column, log_weight: Column, k: Column) -> Column:
    """Sample ``k`` of one weighted term as a long: the score above, a digest of term and level below."""
    first, second = F.xxhash64(term, k), F.xxhash64(k, term)
    r = -F.log(_uniform(first, 0, 32) * _uniform(first, 32, 32))
    c = -F.log(_uniform(second, 0, 24) * _uniform(second, 24, 20))
    beta = _uniform(second, 44, 20)
    level = F.floor(log_weight / r + beta)
    score = F.log(c) - r * (level - beta + 1)
    scaled = ((score + 1024) * float(1 << 32)).cast("long")
    return F.shiftleft(scaled, LOW_BITS).bitwiseOR(F.xxhash64(first, level).bitwiseAND((1 << LOW_BITS) - 1))


def word_counts(text: Column) -> Column:
    """Array of (word, n) of a text, counted inside its row: equal words lie together once sorted.

    Nothing is grouped across rows, so memory and disk do not grow with the number of words.
    """
    def runs(words: Column) -> Column:
        last = F.filter(F.sequence(F.lit(1), F.size(words)), lambda i: ~F.get(words, i - 1).eqNullSafe(F.get(words, i)))
        return let(last, lambda ends: F.transform(ends, lambda end, i: F.struct(
            F.get(words, end - 1).alias("word"), (end - F.coalesce(F.get(ends, i - 1), F.lit(0))).alias("n"))))

    return let(F.sort_array(F.array_remove(F.split(text, SPLIT), "")), lambda words: F.when(F.size(words) > 0, runs(words)))


def fingerprints(df: DataFrame, texts: list[str], key: str, samples: int = SAMPLES) -> DataFrame:
    """``df`` with each text column c replaced by its fingerprint c_samples.

    A null text counts as empty; a text without words has an empty array. Words are counted
    and sampled per row within ``key``, the column that ``df`` is best partitioned by: rows that
    already lie together by it are not shuffled again. The other columns ride along as one
    grouping value, so keep them short.
    """
    rest = [F.col(c) for c in df.columns if c not in texts]
    values = F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in texts])
    # Rows are numbered before the texts are taken apart, so that all texts of a row share its number.
    numbered = df.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), F.struct(*rest).alias("rest"), values.alias("texts"))
    row, each = ["key", "row", "rest"], ["key", "row", "rest", "which"]
    texts_of_rows = numbered.select(*row, F.posexplode("texts").alias("which", "text"))
    terms = texts_of_rows.select(*each, F.inline_outer(word_counts(F.col("text"))))
    weighted = terms.select(*each, F.xxhash64("word").alias("term"), "n", F.log("n").alias("log_weight"))
    # One column per sample: a row per term and sample would multiply the rows to aggregate.
    least = weighted.groupBy(*each).agg(F.count("n").alias("n"), *[
        F.min(_score(F.col("term"), F.col("log_weight"), F.lit(k))).alias(f"least_{k}") for k in range(samples)])
    drawn = F.when(F.col("n") > 0, F.array(*[F.hash(f"least_{k}") for k in range(samples)])).otherwise(F.array().cast("array<int>"))
    found = least.select(*each, drawn.alias("samples")).groupBy(*row).agg(*[
        F.first(F.when(F.col("which") == i, F.col("samples")), ignorenulls=True).alias(f"{c}_samples") for i, c in enumerate(texts)])
    return found.select("rest.*", *[f"{c}_samples" for c in texts])


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples, 0 to 1; two texts without words are alike."""
    same = F.aggregate(F.zip_with(a, b, lambda x, y: F.when(x == y, 1.0).otherwise(0.0)), F.lit(0.0), lambda n, x: n + x)
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(same / F.greatest(F.size(a), F.size(b)))


def written(samples: Column) -> Column:
    """A fingerprint as a string of eight hexadecimal digits per sample."""
    return F.array_join(F.transform(samples, lambda x: F.substring(F.lpad(F.hex(x), 16, "0"), 9, 8)), "")
