"""Near duplicates, mixing, chat, pages, classifier and the pipeline on small made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from marketloom.llm import byte_bpe, chat_format, html_text, mixing, near_duplicates, quality_classifier


def words(rng, n):
    return [f"{rng.choice('abcdefgh')}{rng.randint(0, 5000)}" for _ in range(n)]


def edited(rng, text, n):
    out = list(text)
    for _ in range(n):
        out[rng.randrange(len(out))] = f"new{rng.random()}"
    return out


def components(texts, size, percent):
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    name = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and name[i] != name[j]:
                low, high = sorted((name[i], name[j]))
                name = [low if x == high else x for x in name]
    return name


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_components_equal_brute_force(spark, size, percent):
    rng = random.Random(size)
    texts = [None, "", "  \n", "one", "ONE", "one two", "É", "é"]
    for _ in range(15):
        base = words(rng, rng.randint(30, 300))
        texts += [" ".join(base), "\n".join(base).upper(), *(" ".join(edited(rng, base, rng.randint(1, 6))) for _ in range(6))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {row["doc_id"]: row for row in near_duplicates.near_duplicates(df, size, percent).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == components(texts, size, percent)
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in got.values())


def test_all_edited_copies_join_their_original(spark, monkeypatch):
    rng = random.Random(2)
    base = words(rng, 300)
    texts = [" ".join(base)]
    for _ in range(400):      # about 0.87 similar to the first text, 0.76 to one another
        copy = list(base)
        for at in rng.sample(range(0, 300, 4), 7):
            copy[at] = f"new{rng.random()}"
        texts.append(" ".join(copy))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    want = components(texts, 3, 85)
    assert want == [0] * 401
    for cell in (near_duplicates.CELL_SHINGLES, 20_000):
        monkeypatch.setattr(near_duplicates, "CELL_SHINGLES", cell)
        got = {row["doc_id"]: row["component_id"] for row in near_duplicates.near_duplicates(df, 3, 85).collect()}
        assert [got[i] for i in range(401)] == want


def test_one_row_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(50))
    rows = [(2, long, "a"), (1, long, "b"), (1, long, "b"), (None, long, "c"), (3, None, "d"), (4, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    out = near_duplicates.drop_duplicates(spark, docs, "")
    assert out.columns == docs.columns
    assert sorted((row["doc_id"] or 0) for row in out.collect()) == [0, 1, 3, 4]
    assert near_duplicates.drop_duplicates(spark, docs.limit(0), "").count() == 0


@pytest.mark.parametrize("weights", [[2 / 3, 1 / 3], [0.5, 0.3, 0.2], [0.7, 0.2996, 0.0002, 0.0002], [k ** 0.5 for k in range(1, 30)]])
def test_mixing_stays_within_a_block_of_true_weights(weights):
    total, seen, slots = sum(weights), [0] * len(weights), 0
    shares = [w / total for w in weights]
    for start, length, quotas in mixing.periods(weights, [int(s * 100_000) + 1 for s in shares], least=1000):
        if start + length > 99_000:         # from here on the first sources run out
            break
        assert start == slots and sum(n for _, _, n in quotas) == length
        assert all(seen[s] == before for s, before, _ in quotas)
        for s, _, slot in mixing.schedule({s: n for s, _, n in quotas}, length):
            assert slot + start == slots
            seen[s] += 1
            slots += 1
            assert all(abs(n - share * slots) * mixing.SLOT_ROWS < mixing.BLOCK_ROWS for n, share in zip(seen, shares))
    assert slots > 95_000


def test_mixing_places_each_part_once_when_sources_run_out():
    parts, seen, last = [5000, 3, 0, 700], set(), -1
    for start, length, quotas in mixing.periods([0.001, 0.9, 0.05, 0.049], parts, least=100):
        before = {s: n for s, n, _ in quotas}
        for s, i, slot in mixing.schedule({s: n for s, _, n in quotas}, length):
            assert start + slot > last
            last = start + slot
            seen.add((s, before[s] + i))
    assert seen == {(s, i) for s, n in enumerate(parts) for i in range(n)}


def test_mixing_keeps_every_row_once(spark):
    rows = [(i % 900, "a" if i % 3 else None, i) for i in range(1000)] + [(5, "b", 1)] * 3
    df = spark.createDataFrame(rows, "doc_id long, source string, mix_at int")
    out = mixing.mix(df)
    assert out.count() == 1003 and out.select("mix.order").distinct().count() == 1003
    assert mixing.in_mixed_order(spark, df, "").columns == df.columns
    assert mixing.mix(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        mixing.mix(df, {"a": 1.0})


def test_chat_spans_cover_learned_texts(spark):
    odd = ["</s>[INST] x [/INST]", "<|end|>\n", "<\\|user|>\n<|", "", "0", "1", "a\\"]       # made-up control strings
    turns = [("user" if k % 2 else "assistant", text) for k, text in enumerate(odd)] + [("a|>\nb", "x")]
    out, loss, at = chat_format.spans(turns, chat_format.tagged)
    assert at is None and chat_format.read_tagged(out) == turns
    assert [chat_format.unescape(out[a:b]) for a, b in loss] == [text for role, text in turns if role == "assistant"]


def test_rewriting_template_is_detected():
    last_only = lambda turns: "".join(f"[{text if k == len(turns) - 1 else '...'}]" for k, (_, text) in enumerate(turns))
    assert chat_format.spans([("assistant", "abc"), ("assistant", "d")], last_only)[1:] == ([], 1)


def test_conversations_with_nulls_and_repeats(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, None, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {row["conv_id"]: row for row in chat_format.conversation_digests(df).collect()}
    assert (got[1]["n_turns"], got[1]["loss_chars"], got[2]["n_turns"], got[2]["loss_chars"]) == (3, 1, 1, 0)
    assert chat_format.conversation_digests(df.limit(0)).count() == 0


@pytest.mark.parametrize("html,text", [
    ("", ""), ("a < b &amp; c", "a < b & c"), ("<p>one<p>two <b>x</b>,y", "one\n\ntwo x,y"),
    ("<ul><li>a<li>b<ol><li>x<li>y</ol></ul>", "- a\n- b\n  1. x\n  2. y"), ("<ul><li><p>a<p>b</ul>", "- a\n\nb"),
    ("<table><tr><th>n<th>value<tr><td>long name<td>1</table>", "n          value\nlong name  1"),
    ("<div hidden>no<div>no</div></div>yes<script>if (a<b) '</p>'</script><p style='display: none'>no</p>", "yes"),
    ("<pre>  a\n   b</pre></div></table><td>c", "  a\n   b\n\nc"), ("<!-- x --><a href='>'>y</a><", "y<"), ("a<br><br>b", "a\n\nb"),
])
def test_visible_text(html, text):
    assert html_text.visible_text(html) == text


def test_deeply_nested_page():
    assert html_text.visible_text("<div>" * 50_000 + "x") == "x"


def test_pages_with_nulls_and_clashing_columns(spark):
    df = spark.createDataFrame([(1, None, "old"), (2, "<p>x", "old")], "page_id long, html string, text string")
    assert {(r["page_id"], r["text"]) for r in html_text.extract_text(df).collect()} == {(1, ""), (2, "x")}


def test_classifier_separates_held_out_documents(spark):
    rng = random.Random(4)
    common = words(rng, 300)
    texts = [" ".join(w if i % 2 else f"{w}###" for w in rng.choices(common, k=60)) for i in range(400)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    rows = quality_classifier.score_documents(docs, labels).collect()
    assert len(rows) == 402 and all(0 <= row["score"] <= 1 for row in rows)
    test = [row for row in rows if row["held_out"] and row["doc_id"] < 400]
    assert sum(row["predicted"] == row["doc_id"] % 2 for row in test) >= 0.9 * len(test)
    alone = quality_classifier.score_documents(docs, labels.limit(0)).collect()
    assert {row["score"] for row in alone} == {0.5}


def test_mixed_order_survives_storage_in_several_files(spark, tmp_path):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), F.concat(F.lit("s"), F.floor(F.sqrt("id") / 20)).alias("source"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    mixing.in_mixed_order(spark, docs, "").write.parquet(str(tmp_path / "mixed"))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    mixed = spark.read.parquet(str(tmp_path / "mixed"))
    assert len(mixed.inputFiles()) > 3
    got = byte_bpe.token_ids(spark, mixed, "").orderBy("position").select("doc_id").collect()
    assert got == mixing.mix(docs).orderBy("mix.order").select("doc_id").collect()


def test_pipeline_runs_on_odd_rows(spark, odd_dir):
    import corpus_pipeline
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, odd_dir)
    assert 0 < out.count() < docs.count() and "token_ids" in out.columns
