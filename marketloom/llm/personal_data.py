"""Personal data: exact patterns, and terms that give a protected entity away.

Mail addresses, IPv4 addresses, card and phone numbers are found by pattern. Each distinct
value is a protected entity. A term that shares many different texts with one entity and
is rare in others reveals it even after the value is gone: its disclosure is the probability
of the entity given the term, counted over the distinct texts of the whole corpus. It must reach
a threshold, be many times the entity's share of all texts, and be too clear for chance; a
contact address that stands under most texts is thus revealed by no word. Such terms are marked
wherever they occur, with the entity or without it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.quality_rules import words_of
from marketloom.llm.store import documents, fresh, let, stored

# \G or a lookbehind starts a match only where a longer run could not; possessive runs never backtrack.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
KINDS = ("email", "ip", "card", "phone", "term")
MIN_CONTEXTS = 5
MIN_DISCLOSURE = 0.5
MIN_LIFT = 10
MIN_EVIDENCE = 20       # natural units: a chance of about 2e-9 that a term meets an entity so often
BROADCAST_TERMS = 1_000_000
SPAN = "struct<start:int,end:int,value:string>"


def matches(text: Column, pattern: str | Column) -> Column:
    """Spans of all matches: code-point start, exclusive end, and the matched text.

    Positions follow from the lengths of the matches and of the pieces between them.
    """
    def walk(found: Column) -> Column:
        steps = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.greatest(F.size(found), F.lit(1))), found,
                           lambda piece, match: F.struct(F.length(piece).alias("gap"), match.alias("match")))
        def step(state: Column, x: Column) -> Column:
            start = (state["at"] + x["gap"]).cast("int")
            end = (start + F.length(x["match"])).cast("int")
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(
                F.struct(start.alias("start"), end.alias("end"), x["match"].alias("value")))).cast(f"array<{SPAN}>").alias("spans"))
        empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        return F.when(F.size(found) == 0, empty["spans"]).otherwise(F.aggregate(steps, empty, step)["spans"])

    return let(F.regexp_extract_all(text, pattern if isinstance(pattern, Column) else F.lit(pattern), F.lit(0)), walk)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def worth(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def pattern_spans(text: Column) -> Column:
    """All valid pattern matches as spans with their kind, by start, then kind as in ``KINDS``."""
    def valid(kind: str, value: Column) -> Column:
        if kind == "ip":
            return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
        if kind == "card":
            return F.length(_digits(value)).between(14, 19) & _luhn(_digits(value))
        return F.length(_digits(value)).between(10, 15) if kind == "phone" else F.lit(True)

    def of(kind: str, pattern: str, needs: Column) -> Column:
        found = F.filter(matches(text, pattern), lambda span: valid(kind, span["value"]))
        marked = F.transform(found, lambda span: F.struct(
            span["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), span["end"].alias("end"), span["value"].alias("value")))
        return F.when(needs, marked).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>"))

    digit = text.rlike("[0-9]")
    return F.sort_array(F.concat(of("email", EMAIL, text.contains("@")), of("ip", IP, digit), of("card", CARD, digit),
                                 of("phone", PHONE, digit & text.contains("+"))))


def _blanked(text: Column, spans: Column) -> Column:
    """``text`` with spaces in place of all spans, so that what is left keeps its position."""
    def step(state: Column, s: Column) -> Column:
        at, end = state["at"], F.greatest(state["at"], s["end"])
        piece = F.concat(F.substring(text, at + 1, F.greatest(s["start"] - at, F.lit(0))),
                         F.repeat(F.lit(" "), end - F.greatest(s["start"], at)))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(piece)).alias("out"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    done = F.aggregate(spans, start, step, lambda state: F.concat(
        F.array_join(state["out"], ""), F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def _any_of(words: Column) -> Column:
    """Pattern that finds each of ``words`` as a whole word."""
    quoted = F.transform(words, lambda word: F.concat(F.lit("\\Q"), F.replace(word, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E")))
    return F.concat(F.lit(r"(?<![^\x20\x09-\x0D])(?:"), F.array_join(quoted, "|"), F.lit(r")(?![^\x20\x09-\x0D])"))


def _evidence(together: Column, spread: Column, base: Column) -> Column:
    """Information gained, over all texts of a term, on an entity found in a share ``base`` of all texts."""
    apart = spread - together
    return together * F.log(together / spread / base) + F.when(apart > 0, apart * F.log(apart / spread / (1 - base))).otherwise(0.0)


def telling_terms(texts: DataFrame, entities: DataFrame) -> DataFrame | None:
    """Distinct ``term`` that reveal an entity, or None without entities in enough texts.

    ``texts``: (text_key, plain) of distinct texts, ``entities``: (text_key, entity) distinct. A
    term in more texts than an entity's count allows cannot reveal it, so common words are
    left out before terms and entities are paired.
    """
    often = entities.groupBy("entity").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_CONTEXTS)
    owners = stored(entities.join(often, "entity").groupBy("text_key").agg(
        F.collect_list(F.struct("entity", "n")).alias("owners"), F.max("n").alias("most")), "entity-texts")
    if owners.isEmpty():
        return None
    n_texts = texts.count()
    terms = F.explode(F.array_distinct(words_of(F.lower("plain")))).alias("term")
    spread = stored(texts.select(terms).groupBy("term").agg(F.count("*").alias("spread")).where(
        F.col("spread") >= MIN_CONTEXTS), "term-texts")
    if spread.count() <= BROADCAST_TERMS:
        spread = F.broadcast(spread)
    pairs = texts.join(owners, "text_key").select("owners", "most", terms).join(spread, "term").where(
        F.col("most") >= MIN_DISCLOSURE * F.col("spread")).select("term", "spread", F.explode("owners").alias("owner")).where(
        F.col("owner.n") >= MIN_DISCLOSURE * F.col("spread"))
    together, spread, base = F.col("together"), F.col("spread"), F.col("n") / n_texts
    return stored(pairs.groupBy("owner.entity", "owner.n", "term", "spread").agg(F.count("*").alias("together")).where(
        (together >= MIN_CONTEXTS) & (together >= MIN_DISCLOSURE * spread) & (together >= MIN_LIFT * base * spread)).where(
        _evidence(together, spread, base) >= MIN_EVIDENCE).select("term").distinct(), "telling-terms")


def find_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` without ``text``, plus ``text_key`` (its digest), ``base`` and ``spans``.

    ``base`` holds the pattern matches, ``spans`` these and every occurrence of the revealing
    terms, both sorted by start, then kind. Null and empty texts have no spans. Copies of one
    text are one observation, both beside an entity and elsewhere.
    """
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    plain, words = fresh(df, "plain"), fresh(df, "words")
    found = df.withColumn("text_key", F.md5(value)).withColumn("base", pattern_spans(value))
    # Texts are read again where words are needed: the patterns cost less than a second copy of all texts.
    blanked = found.withColumn(plain, _blanked(value, F.col("base"))).drop(text)
    found = stored(found.drop(text), "personal-data")
    entities = found.where(F.size("base") > 0).select("text_key", F.explode("base.value").alias("entity")).distinct()
    texts = blanked.select("text_key", F.col(plain).alias("plain")).dropDuplicates(["text_key"])
    telling = telling_terms(texts, entities)
    if telling is None or not (size := telling.count()):
        return found.withColumn("spans", F.col("base"))
    marks = blanked.select("text_key", F.explode(F.array_distinct(words_of(F.col(plain)))).alias("word")).withColumn(
        "term", F.lower("word")).join(F.broadcast(telling) if size <= BROADCAST_TERMS else telling, "term", "left_semi").groupBy(
        "text_key").agg(F.collect_set("word").alias(words))
    extra = F.transform(matches(F.col(plain), _any_of(F.col(words))), lambda span: F.struct(
        span["start"].alias("start"), F.lit(KINDS.index("term")).alias("kind"), span["end"].alias("end"), F.lower(span["value"]).alias("value")))
    return blanked.join(marks, "text_key", "left").withColumn("spans", F.when(F.col(words).isNull(), F.col("base")).otherwise(
        F.sort_array(F.concat("base", extra)))).drop(plain, words)


def _written(spans: Column) -> Column:
    name = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ",")


def document_spans(spark, folder: str) -> DataFrame:
    """Counts per kind, digest of the pattern spans and all spans of every document."""
    found = find_personal_data(documents(spark, folder).select("doc_id", "text"))
    count = lambda i: F.size(F.filter("base", lambda span: span["kind"] == i)).cast("long")
    return found.select("doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:4])],
                        F.sha2(_written(F.col("base")).cast("binary"), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans by the first."""
    name = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    def step(state: Column, s: Column) -> Column:
        apart = s["start"] >= state["at"]
        piece = F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.get(name, s["kind"]))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(apart, F.concat(state["out"], F.array(piece))).otherwise(state["out"]).alias("out"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    done = F.aggregate(spans, start, step, lambda state: F.concat(
        F.array_join(state["out"], ""), F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def redact(spark, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with personal data and revealing terms in ``text`` replaced; columns unchanged."""
    found = find_personal_data(docs.select("text")).where(F.size("spans") > 0).groupBy("text_key").agg(F.first("spans").alias("spans"))
    key, spans = fresh(docs, "text_key"), fresh(docs, "spans")
    found = stored(found, "redactions").select(F.col("text_key").alias(key), F.col("spans").alias(spans))
    marked = docs.withColumn(key, F.md5("text")).join(found, key, "left")
    return marked.withColumn("text", F.when(F.col(spans).isNotNull(), redacted(F.col("text"), F.col(spans))).otherwise(
        F.col("text"))).select(*docs.columns)
