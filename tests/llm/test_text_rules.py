"""Quality rules, personal data and fingerprints against plain Python; all texts are made up."""

import random
import re
from collections import Counter

from marketloom.llm import consistent_samples, personal_data, quality_rules

GOOD = " ".join(f"word{i} and" for i in range(40))
TEXTS = [None, "", " \n\t ", "one two", GOOD, GOOD + "\n" + GOOD, "a b c d e f " * 20, "x### y*** z%%% " * 30, "line here\nline here\n\x1f ",
         "word " * 3000, "write to a.b+c@mail.example.com, or d@e", "x@y@z.org.", "at 10.0.0.255 not 10.0.0.256, 1.2.3.4.5.6.7.8",
         "card 4111 1111 1111 1111 or 4111111111111112", "+1 (212) 555-0100. +12"]
PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
            r"\+[0-9][\x20().0-9-]+[0-9]"]


#: Texts without any personal data, beside which a name and its address are rare.
OTHERS = [f"other text {i} without a name" for i in range(600)]


def frame(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "q", 1, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, quality string, n_words int, quality_words string")


def test_counts_equal_plain_python(spark):
    for row in quality_rules.score_quality(frame(spark)).collect():
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        q = row["quality"]
        assert (q["n_words"], q["word_chars"], q["n_dup_lines"], q["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)), repr(text[:40])
        assert q["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_good_documents_stay_and_junk_goes(spark):
    texts = [GOOD + f" end{i}" for i in range(60)] + ["x### y*** z%%% v&&& " * 3 + " ".join(f"k{i}{j}$$$" for j in range(60)) for i in range(6)]
    docs = frame(spark, texts)
    kept = quality_rules.keep_good(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == list(range(60))
    assert quality_rules.keep_good(spark, docs.limit(0), "").count() == 0


CODE = """def total_{0}(rows, limit={0}):
    best = {{}}
    for key, value in rows.items():
        if value > limit and key != "skip_{0}":
            best[key] = best.get(key, 0) + value * 2 % 7
    return sorted(best.items(), key=lambda x: -x[1])[:{0}]

#include <vector>
int main(int argc, char **argv) {{ return argc > {0} && argv[1] ? 1 : 0; }}
"""
CHINESE = "今天{0}天气很好，我们去公园散步，看见许多花。 " + " ".join(f"第{k}段讲述了河边的{{0}}座老桥和住在那里的人们。" for k in range(14))


def test_clean_code_tables_and_chinese_text_stay(spark):
    """Made-up texts of each kind beside prose and four kinds of junk."""
    rng = random.Random(3)
    names = lambda n: ["".join(rng.choice("abcdeiorst") for _ in range(rng.randint(2, 8))) for _ in range(n)]
    table = lambda: "| name | size | price |\n|---|---|---|\n" + "\n".join(f"| {a} | {rng.randint(1, 99)} | {b} |" for a, b in zip(names(20), names(20)))
    clean = [" ".join(names(80)) + "." for _ in range(200)] + [CODE.format(i) for i in range(5, 10)] + [table() for _ in range(5)] + [
        CHINESE.format(i) for i in range(5)]
    junk = [" ".join(w + rng.choice(["###", "&&&", "***"]) for w in names(80)) for _ in range(8)] + [
        " | ".join(names(80)) for _ in range(4)] + [" ".join(w.upper() + "!!" for w in names(80)) for _ in range(4)] + ["again " * 80] * 4
    kept = quality_rules.keep_good(spark, frame(spark, clean + junk), "")
    assert sorted(row["doc_id"] for row in kept.collect()) == list(range(len(clean)))


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == 1:
        return all(int(part) < 256 for part in value.split("."))
    if kind == 2:
        total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == 0 or 10 <= len(digits) <= 15


def test_pattern_spans_equal_plain_python(spark):
    for row in personal_data.find_personal_data(frame(spark).withColumnRenamed("quality", "other")).collect():
        text = TEXTS[row["doc_id"]] or ""
        want = sorted((m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if valid(k, m[0]))
        assert [(s["start"], s["kind"], s["end"]) for s in row["base"]] == want, text


def test_revealing_terms_are_marked_and_common_ones_are_not(spark):
    talk = [f"today{i} the skipper{i} Zanzibo told us{i} box@mail.example.com and then{i} left{i}" for i in range(8)]
    found = personal_data.find_personal_data(frame(spark, talk + ["and the boat and the sea"] * 2 + [f"and the more {i}" for i in range(20)] + OTHERS))
    rows = {row["doc_id"]: {s["value"] for s in row["spans"]} for row in found.collect()}
    assert "zanzibo" in rows[0] and "and" not in rows[0] and not rows[8]


def terms_found(spark, texts):
    found = personal_data.find_personal_data(frame(spark, texts)).select("doc_id", "spans").collect()
    return {row["doc_id"]: [(s["start"], s["end"]) for s in row["spans"] if s["kind"] == 4] for row in found}


def test_revealing_terms_are_marked_without_their_value(spark):
    talk = [f"a{i} Zan\\Ezibo b{i} box@mail.example.com c{i}" for i in range(8)]       # made-up name and address
    found = terms_found(spark, talk + ["é zan\\ezibo, Zan\\Ezibo", "nobody here"] + OTHERS)
    assert found[0] == [(3, 12)] and found[8] == [(13, 22)] and not found[9]


def test_copies_do_not_hide_a_revealing_term(spark):
    talk = [f"a{i} Zanzibo b{i} box@mail.example.com c{i}" for i in range(6)]       # made-up name and address
    assert terms_found(spark, talk + talk[:1] * 40 + OTHERS)[0] == [(3, 10)]


def test_a_name_far_from_its_address_is_revealing(spark):
    talk = [f"Zanzibo {' '.join(f'w{i}x{k}' for k in range(40))} box@mail.example.com" for i in range(6)]       # made-up name and address
    assert terms_found(spark, talk + OTHERS)[0] == [(0, 7)]


def test_an_address_under_most_texts_is_revealed_by_no_word(spark):
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randint(0, 300)}" for _ in range(60)) + (" write to desk@mail.example.com" if i % 5 < 3 else "")
             for i in range(200)]       # made-up address
    out = personal_data.redact(spark, frame(spark, texts), "").collect()
    assert {row["doc_id"]: row["text"] for row in out} == {i: text.replace("desk@mail.example.com", "[EMAIL]") for i, text in enumerate(texts)}


def test_redaction_replaces_spans_and_keeps_the_rest(spark):
    docs = frame(spark)
    out = personal_data.redact(spark, docs, "")
    assert out.columns == docs.columns
    texts = {row["doc_id"]: row["text"] for row in out.collect()}
    assert texts[10] == "write to [EMAIL], or d@e" and texts[4] == GOOD and texts[0] is None and texts[1] == ""


def test_fingerprints_estimate_generalised_jaccard(spark):
    a, b = " ".join(["the"] * 9 + [f"w{i}" for i in range(60)]), " ".join(["the"] * 5 + [f"w{i}" for i in range(20, 90)])
    x, y = Counter(a.split()), Counter(b.split())
    docs = spark.createDataFrame([(1, a, b), (1, a, a), (2, "", None), (None, a, " "), (None, a, " ")], "id int, x string, y string")
    rows = consistent_samples.fingerprints(docs, ["x", "y"], "id", samples=256)
    found = rows.select("id", "x_samples", "y_samples", consistent_samples.likeness(rows.x_samples, rows.y_samples).alias("like")).collect()
    assert len(found) == 5
    by_id = {key: sorted((row for row in found if row["id"] == key), key=lambda row: row["like"]) for key in (1, 2, None)}
    exact = sum((x & y).values()) / sum((x | y).values())
    assert abs(by_id[1][0]["like"] - exact) < 0.1 and by_id[1][1]["like"] == 1.0
    assert by_id[2][0]["like"] == 1.0 and not by_id[2][0]["x_samples"]
    assert [row["like"] for row in by_id[None]] == [0.0, 0.0] and not by_id[None][0]["y_samples"]
