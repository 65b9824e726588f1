"""SimHash groups, token alignment and source audit against plain versions, on rows made up for the test."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from marketloom.llm import simhash, source_divergence, token_alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(codes, radius):
    name = list(range(len(codes)))
    for i, a in enumerate(codes):
        for j, b in enumerate(codes[:i]):
            if name[i] != name[j] and (a ^ b).bit_count() <= radius:
                low, high = sorted((name[i], name[j]))
                name = [low if x == high else x for x in name]
    return name


def test_simhash_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "HASHES", 50)
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "ONE", "one Two", "É", "é", "a\x1cb c"]
    for _ in range(12):
        words = [f"w{rng.randint(0, 3000)}" for _ in range(rng.randint(5, 400))]
        texts.append(" ".join(words))
        for _ in range(4):
            words = list(words)
            words[rng.randrange(len(words))] = "new"
            texts.append("\n".join(words))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {row["doc_id"]: row for row in simhash.simhash_groups(df).collect()}
    codes = [plain_fingerprint(text) for text in texts]
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{code:016x}" for code in codes]
    assert [got[i]["component_id"] for i in range(len(texts))] == plain_components(codes, 3)
    assert simhash.simhash_groups(df.limit(0)).count() == 0


@pytest.mark.parametrize("tile", [8, 64, 5000])
def test_tiles_lose_no_link(spark, tile):
    rng = random.Random(tile)
    codes = {rng.getrandbits(64) for _ in range(100)} | {0, (1 << 64) - 1}
    for code in rng.sample(sorted(codes), 12):
        for _ in range(25):      # chains and crowds of codes close to one another
            for bit in rng.sample(range(64), 3):
                code ^= 1 << bit
            codes.add(code)
    codes = sorted(codes)
    signed = [code - (1 << 64) if code >> 63 else code for code in codes]
    links = simhash.near_codes(spark.createDataFrame([(c,) for c in signed], "code long"), tile=tile).collect()
    name = {code: code for code in signed}
    for a, b in links:
        assert ((a ^ b) & (1 << 64) - 1) > 0
        low, high = sorted((name[a], name[b]))
        name = {code: low if x == high else x for code, x in name.items()}
    want = plain_components(codes, 3)
    assert len(set(zip(name.values(), want))) == len(set(want)) == len(set(name.values()))


@pytest.mark.parametrize("n,radius,tile", [(1, 3, 10), (10**5, 3, 100), (10**9, 3, 100), (10**12, 2, 1000)])
def test_masks_cover_the_radius(n, radius, tile):
    masks = simhash.masks(n, radius, tile)
    rng = random.Random(0)
    for _ in range(2000):
        differ = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(not differ & mask for mask in masks)


@pytest.mark.parametrize("lane", [1, 3, 64])
def test_gallop_equals_search(lane):
    rng = np.random.default_rng(lane)
    for size, other in [(0, 5), (1, 1), (200, 5000), (700, 700)]:
        short, long = (np.unique(rng.integers(0, 9000, n)) for n in (size, other))
        assert (token_alignment.gallop(short, long, lane) == np.searchsorted(long, short)).all()


def plain_alignment(texts):
    """Counts and groups of all texts by comparing every A token with every B token."""
    a_file = Tokenizer.from_file(os.path.join(FOLDER, token_alignment.A_FILE))
    a_file.encode_special_tokens = True
    b_file = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, token_alignment.B_FILE))
    found, counts = [], Counter()
    for text in texts:
        encoded = a_file.encode(" " + (text or ""), add_special_tokens=False)
        b = b_file.encode(text or "")
        pieces = [bytes([int(p[3:5], 16)]) if b_file.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in zip(b, map(b_file.id_to_piece, b))]
        whole = (" " + (text or "")).encode()
        if b"".join(pieces) != whole or not text:
            found.append(None)
            continue
        table = {**{chr(x): x for x in [*range(33, 127), *range(161, 173), *range(174, 256)]}}
        rest = [x for x in range(256) if x not in table.values()]
        table |= {chr(256 + i): x for i, x in enumerate(rest)}
        spans = []
        for sizes in ([len(bytes(table[c] for c in token)) for token in encoded.tokens], list(map(len, pieces))):
            ends = np.cumsum(sizes).tolist()
            spans.append(list(zip([0, *ends], ends)))
        links = [(x, y) for x, (i, j) in zip(encoded.ids, spans[0]) for y, (k, m) in zip(b, spans[1]) if i < m and k < j]
        counts.update(links)
        groups, at = [], 0
        for end in sorted({j for _, j in spans[0]} & {j for _, j in spans[1]}):
            own = [",".join(str(x) for x, (_, j) in zip(ids, span) if at < j <= end) for ids, span in zip((encoded.ids, b), spans)]
            groups.append("|".join(own))
            at = end
        found.append((len(encoded.ids), len(b), groups, links))
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return [(0, 0, 0, 0, 0, 0, "") if x is None else (
        x[0], x[1], len(x[2]), len(x[3]), sum(counts[link] == most[link[1]] for link in x[3]), sum(counts[link] for link in x[3]),
        hashlib.sha256(";".join(x[2]).encode()).hexdigest()) for x in found]


def test_alignment_equals_comparing_all_tokens(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", 500)
    rng = random.Random(3)
    parts = ["a", "the", "ing", "token", "isation", " ", " ", " ", "  ", "\n", "\t", "é", "'s", "1", "23", "!", "##", "漢字", "🙂", "\xa0", "<s>",
             "<|endoftext|>", "\x1c"]
    texts = [None, "", " ", "x", " x", "x ", "▁", "a ▁b", "<unk> <0x41>", "ab" * 300] + [
        "".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    with open(os.path.join(FOLDER, token_alignment.A_FILE), encoding="utf-8") as a, open(os.path.join(FOLDER, token_alignment.B_FILE), "rb") as b:
        out = token_alignment.align(df, a.read(), b.read())
    got = {row["doc_id"]: row for row in out.collect()}
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert [tuple(got[i][c] for c in columns) for i in range(len(texts))] == plain_alignment(texts)


def plain_divergence(rows, least, top):
    uses, holders = {}, Counter()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        uses.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
        holders.update((lang, t) for t in set(terms))
    out = set()
    for lang, sources in uses.items():
        kept = sorted((t for own, t in holders if own == lang and holders[own, t] >= least), key=str.encode)

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}
        whole = shares(sum(sources.values(), Counter()))
        by_source = {source: shares(counts) for source, counts in sources.items()}
        for source, own in by_source.items():
            pairs = [(-sum(abs(own[t] - other[t]) for t in kept), name.encode()) for name, other in by_source.items() if name != source]
            terms = [(whole[t] - own[t], t.encode()) for t in kept if sources[source][t] and own[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("tile", [2, 500])
def test_divergence_equals_plain_counts(spark, monkeypatch, tile):
    monkeypatch.setattr(source_divergence, "TILE_SOURCES", tile)
    monkeypatch.setattr(source_divergence, "BLOCK_SHARES", 40)
    rng = random.Random(5)
    terms = [f"{a}{b}" for a in "abcdefgh" for b in ("x", "Y", "é", "漢")] + ["Z"]
    rows = [(" ".join(rng.choice(terms[:rng.randint(3, 33)]) + rng.choice(["", "1", "_", "\n"]) for _ in range(rng.randint(0, 30))),
             rng.choice(["en", "de", None]), f"s{rng.randint(0, 6)}") for _ in range(300)]
    rows += [(None, "en", "silent"), ("", None, None), ("rare words", "fr", "s1"), ("", "fr", "s2"), ("rare", "fr", None)]
    df = spark.createDataFrame(rows, "text string, lang string, source string").repartition(3)
    got = source_divergence.divergence(df, least_documents=8, top=5).collect()
    assert len(got) == len(set(got)) and {tuple(row) for row in got} == plain_divergence(rows, 8, 5)
    assert source_divergence.divergence(df.limit(0)).count() == 0
