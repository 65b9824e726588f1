"""Quality filtering by weak supervision: rules vote, and their accuracies are estimated.

Each rule votes good (1), bad (-1) or abstains (0). Documents fall into few distinct vote
patterns; expectation-maximisation over the pattern counts estimates how often each rule
votes bad on good and on bad documents, and every document gets the posterior probability
of being good. No labels are needed. Every kind of junk is covered by more than one rule, and
the estimates are drawn towards modest starting values, so that no rule alone decides: code,
tables and text without spaces look odd to one rule, junk looks odd to several.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.store import documents, fresh, let, stored

WHITE = " \t\n\x0b\f\r"
SPLIT = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
ROUNDS = 100
SURE = 0.5
BLAME, CATCH, PRIOR = 0.05, 0.3, 0.5      # starting rates of bad votes, and their weight against the estimates

# Lines that open with a symbol are markup: table rows, headings, list items, tags.
MARKUP_LINE = r"(?m)^[\x20\t]*[#*$%&|<>][^\n]*$"
# A word that ends in a repeated symbol or exclamation mark.
TAILED_WORD = r"[^\s#*$%&|<>!]([#*$%&|<>!])\1+(?!\S)"
PLAIN_WORD = r"(?:^|\s)[(\"'«¿¡]?\p{L}[\p{L}\p{M}'’-]*+[.,;:)\"'»]{0,2}[!?]?(?!\S)"
# Scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"[฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\x{20000}-\x{3FFFF}]"


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SPLIT), lambda word: word != "")


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _repeated_words(windows: Column) -> Column:
    """Words inside windows that occur more than once, from the windows' hashes in order."""
    def covered(at: Column) -> Column:
        reach = F.transform(at, lambda p, k: F.least(F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(reach, F.lit(0), lambda total, x: total + x)

    def repeated(order: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(order, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(
            F.get(order, k + 1)["h"] == x["h"], F.lit(False))
        return let(F.sort_array(F.transform(F.filter(order, same), lambda x: x["i"])), covered)

    order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(order, repeated))


def signals(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with struct ``name`` of counts per text; null texts count as empty."""
    source, words, windows = (fresh(df, f"{name}_{part}") for part in ("text", "words", "windows"))
    value = F.col(source)
    lines = F.filter(F.split(value, "\n"), lambda line: F.length(F.trim(line, F.lit(WHITE))) > 0)
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                         lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(WINDOW)]))
    return (df.withColumn(source, F.coalesce(F.col(text).cast("string"), F.lit("")))
            .withColumn(words, words_of(value))
            .withColumn(windows, F.when(F.size(words) >= WINDOW, hashes).otherwise(F.array().cast("array<bigint>")))
            .withColumn(name, F.struct(
                F.size(words).cast("long").alias("n_words"),
                _without(value, WHITE).cast("long").alias("word_chars"),
                (F.length(value) - _without(value, SYMBOLS)).cast("long").alias("n_symbols"),
                let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                _repeated_words(F.col(windows)).cast("long").alias("n_repeat_words"),
                (F.length(value) - _without(value, "!")).cast("long").alias("n_shouts"),
                let(F.regexp_replace(value, MARKUP_LINE, ""), lambda x: F.length(x) - _without(x, SYMBOLS)).cast("long").alias("n_loose_symbols"),
                F.regexp_count(value, F.lit(TAILED_WORD)).cast("long").alias("n_tailed_words"),
                F.regexp_count(value, F.lit(PLAIN_WORD)).cast("long").alias("n_plain_words"),
                F.regexp_count(value, F.lit(UNSPACED)).cast("long").alias("n_unspaced_chars")))
            .drop(source, words, windows))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def votes(signal: Column) -> list[Column]:
    """One column of -1, 0 or 1 per rule. Rules without enough text, or without spaced words to judge, abstain."""
    n = F.greatest(signal["n_words"], F.lit(1))
    enough = signal["n_words"] >= MIN_WORDS
    spaced = enough & (signal["n_unspaced_chars"] * 5 <= signal["word_chars"])
    share = lambda field: signal[field] / n
    return [
        _vote(signal["n_words"] >= 50, ~enough),
        _vote(enough & (share("n_loose_symbols") <= 0.1), enough & (share("n_loose_symbols") > 0.3)),
        _vote(enough & (share("n_tailed_words") <= 0.05), enough & (share("n_tailed_words") > 0.2)),
        _vote(spaced & (share("n_plain_words") >= 0.8), spaced & (share("n_plain_words") < 0.6)),
        _vote(enough & (share("n_repeat_words") <= 0.05), enough & (share("n_repeat_words") > 0.2)),
        _vote(enough & (share("n_shouts") <= 0.05), enough & (share("n_shouts") > 0.2)),
        _vote(spaced & share("word_chars").between(3, 7), spaced & ~share("word_chars").between(2, 12)),
        _vote(enough & (signal["n_dup_lines"] == 0), signal["n_dup_lines"] * 10 > signal["n_words"]),
    ]


def fit_rules(patterns: Sequence[tuple[tuple[int, ...], int]]) -> tuple[float, list[tuple[float, float]]]:
    """Log odds of good, and per rule the log odds that a good and a bad vote add.

    ``patterns``: distinct vote tuples with their document counts. Starts from rules that each
    catch some of the bad documents, as junk comes in kinds, and blame few good ones. The start
    counts like ``PRIOR`` further votes per vote cast, so a rule never becomes certain.
    """
    rules = range(len(patterns[0][0])) if patterns else range(0)
    good, blame = 0.8, [(BLAME, CATCH)] * len(rules)       # P(bad vote | good), P(bad vote | bad)
    odds = lambda: (log(good / (1 - good)), [(log((1 - a) / (1 - b)), log(a / b)) for a, b in blame])
    total = sum(n for _, n in patterns)
    for _ in range(ROUNDS if total else 0):
        base, add = odds()
        weight = [1 / (1 + exp(-max(-500, min(500, base + sum(add[j][vote < 0] for j, vote in enumerate(pattern) if vote))))) * n
                  for pattern, n in patterns]
        good = (sum(weight) + 0.8) / (total + 1)
        blame = []
        for j in rules:
            cast = [(w, n - w, pattern[j] < 0) for (pattern, n), w in zip(patterns, weight) if pattern[j]]
            on_good, on_bad = sum(w for w, _, _ in cast), sum(b for _, b, _ in cast)
            a = (sum(w for w, _, bad in cast if bad) + BLAME * (PRIOR * on_good + 1)) / ((1 + PRIOR) * on_good + 1)
            b = (sum(b for _, b, bad in cast if bad) + CATCH * (PRIOR * on_bad + 1)) / ((1 + PRIOR) * on_bad + 1)
            blame.append((min(a, b), max(a, b)))       # a bad vote never speaks for a document
    return odds()


def score_quality(df: DataFrame, text: str = "text", name: str = "quality", keep_text: bool = True) -> DataFrame:
    """``df`` with struct ``name``: the text's counts, ``base_failed``, ``posterior`` and ``kept``.

    ``base_failed``: under ten words, or over a fifth of them in repeated five-word windows.
    ``kept``: not failed, and good with probability of at least one half. Null and empty texts
    fail. The counts are computed once and stored; the driver sees one row per vote pattern
    (at most three to the number of rules).
    """
    df = df.drop(name)
    found = signals(df, text, name)
    found = stored(found if keep_text else found.drop(text), "quality-signals")
    cast = votes(F.col(name))
    counts = found.select(*[vote.alias(f"v{j}") for j, vote in enumerate(cast)]).groupBy(*[f"v{j}" for j in range(len(cast))]).count()
    base, add = fit_rules(sorted((tuple(row[:-1]), row[-1]) for row in counts.collect()))
    score = F.lit(float(base))
    for vote, (good, bad) in zip(cast, add):
        score = score + F.when(vote > 0, good).when(vote < 0, bad).otherwise(0.0)
    signal = F.col(name)
    failed = (signal["n_words"] < MIN_WORDS) | (100 * signal["n_repeat_words"] > 20 * signal["n_words"])
    posterior = 1 / (1 + F.exp(-score))
    return found.withColumn(name, F.struct(f"{name}.*", failed.alias("base_failed"), posterior.alias("posterior"),
                                           (~failed & (posterior >= SURE)).alias("kept")))


def document_quality(spark, folder: str) -> DataFrame:
    """Counts, posterior and verdict of every document."""
    scored = score_quality(documents(spark, folder).select("doc_id", "text"), keep_text=False)
    return scored.select("doc_id", "quality.*")


def keep_good(spark, docs: DataFrame, folder: str) -> DataFrame:
    """Rows of ``docs`` that the rules find good, columns unchanged."""
    name = fresh(docs, "quality")
    return score_quality(docs, name=name).where(F.col(name)["kept"]).select(*docs.columns)
