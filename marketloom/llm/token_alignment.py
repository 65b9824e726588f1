"""Alignment of two tokenizers over the same texts.

Tokenizer A is a byte-level BPE (a ``tokenizers`` file), tokenizer B a sentencepiece model. Both
see each text with a space before it. Their tokens are laid out as ascending byte offsets of
token ends. A galloping intersection finds the offsets at which both end a token: the shorter list
drives, and each of its ends is searched in the longer one by doubling steps from the last hit, then
by bisection. Common ends cut the tokens into groups; the ranks found on the way give the range of
tokens that each token overlaps.

Neither tokenizer joins characters across a single space, so texts are cut there and every distinct
piece of a slice of documents is aligned once; texts with longer white space stay whole.

Corpus-wide counts of linked id pairs are needed again for every document. A slice therefore keeps
its distinct pairs, asks for each of their counts once, and receives them by its number: no task or
worker ever holds the counts of the whole corpus.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.chunks import gather, slices
from marketloom.llm.store import documents, stored

A_FILE, B_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: The split pattern of byte-level BPE.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LANE = 64
SLICE_BYTES = 8_000_000
SLICES = ("slice long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pieces binary, "
          "pairs array<long>, uses array<long>, links binary, n_piece_links binary")


def gallop(short: np.ndarray, long: np.ndarray, lane: int = LANE) -> np.ndarray:
    """For each value of ``short`` the index of the first value of ``long`` that is not below it.

    Both ascend. Stretches of ``lane`` values are walked side by side: steps from the last
    hit double until they pass the value, then bisection narrows the last step.
    """
    out = np.empty(len(short), np.int64)
    if not len(short):
        return out
    begins = np.arange(0, len(short), lane)
    at = np.searchsorted(long, short[begins])
    guarded = np.append(long, np.iinfo(np.int64).max)
    for step in range(lane):
        i = begins[:np.searchsorted(begins, len(short) - step)] + step
        want, low, stride = short[i], at[:len(i)], 1
        high, ahead = low.copy(), np.flatnonzero(guarded[low] < want)
        while len(ahead):
            low[ahead] = high[ahead] + 1
            high[ahead] = np.minimum(high[ahead] + stride, len(long))
            ahead = ahead[guarded[high[ahead]] < want[ahead]]
            stride *= 2
        inside = np.flatnonzero(low < high)
        while len(inside):
            middle = (low[inside] + high[inside]) // 2
            below = guarded[middle] < want[inside]
            low[inside[below]] = middle[below] + 1
            high[inside[~below]] = middle[~below]
            inside = inside[low[inside] < high[inside]]
        out[i] = at[:len(i)] = low
    return out


def _overlaps(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last token of ``long`` that each token of ``short`` overlaps, and whether both end together."""
    last = gallop(short, long)
    together = long[last] == short
    return np.append(0, (last + together)[:-1])[:len(last)], last, together


class Aligner:
    """Aligns texts under both tokenizers; ``vocabulary`` is A's file as text, ``model`` B's as bytes."""

    def __init__(self, vocabulary: str, model: bytes):
        import sentencepiece
        import tiktoken
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [byte for byte in range(256) if byte not in shown]
        byte_of = {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
        config = json.loads(vocabulary)
        special = {token["content"] for token in config["added_tokens"]}
        a = {bytes(map(byte_of.__getitem__, token)): i for token, i in config["model"]["vocab"].items() if token not in special}
        self.encode_a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=a, special_tokens={}).encode_ordinary
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.encode_b = pieces.encode
        self.b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else
                        pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())]
        self.a_size = np.zeros(max(a.values()) + 1, np.int64)
        self.a_size[list(a.values())] = list(map(len, a))
        self.b_size = np.array(list(map(len, self.b_bytes)))
        self.names = np.array(list(map(str, range(max(len(self.a_size), len(self.b_size)))))).astype("S")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Flat ids and ids per text of A and of B, and whether B gives back the text; if not, it has no tokens."""
        a, b, n_a, n_b = array("i"), array("i"), array("i"), array("i")
        for text in texts:
            ids = self.encode_b(text)
            if b"".join([self.b_bytes[i] for i in ids]) == b" " + text.encode():
                b.extend(ids)
                n_b.append(len(ids))
                ids = self.encode_a(" " + text)
                a.extend(ids)
                n_a.append(len(ids))
            else:
                n_a.append(0)
                n_b.append(0)
        a, b, n_a, n_b = (np.frombuffer(values, np.int32).astype(np.int64) for values in (a, b, n_a, n_b))
        return a, n_a, b, n_b, n_a > 0

    def groups(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
        """Bytes ``a1,a2|b1;a3|b2;`` of all groups as rows padded with zeros, one for each token in that order."""
        both_a, both_b = np.flatnonzero(ends_a), np.flatnonzero(ends_b)
        at_a = np.arange(len(a)) + np.append(0, both_b + 1)[np.cumsum(ends_a) - ends_a]
        at_b = np.arange(len(b)) + (both_a + 1)[np.cumsum(ends_b) - ends_b]
        ids, mark = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        ids[at_a], ids[at_b] = a, b
        mark[at_a[ends_a]], mark[at_b[ends_b]] = ord("|"), ord(";")
        digits = self.names[ids].view(np.uint8).reshape(len(ids), self.names.itemsize)
        return np.column_stack([digits, mark])

    def __call__(self, texts: list[str]) -> dict[str, np.ndarray | list[bytes]]:
        """Per text: counts of tokens, groups and links, whether it is aligned, and the groups as bytes; flat: linked id pairs."""
        a, n_a, b, n_b, aligned = self.encode(texts)
        ends_a, ends_b = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        text_a, text_b = np.repeat(np.arange(len(texts)), n_a), np.repeat(np.arange(len(texts)), n_b)
        swapped = len(a) > len(b)
        short, long, text = (ends_b, ends_a, text_b) if swapped else (ends_a, ends_b, text_a)
        first, last, together = _overlaps(short, long)
        other = np.zeros(len(long), bool)
        other[last[together]] = True
        own, partner = np.repeat(np.arange(len(short)), last - first + 1), gather(first, last - first + 1)
        link_a, link_b = (partner, own) if swapped else (own, partner)
        at_a, at_b = (other, together) if swapped else (together, other)
        rows = self.groups(a, b, at_a, at_b)
        used = rows > 0
        size = np.append(0, np.cumsum(used.sum(1)))[np.append(0, np.cumsum(n_a + n_b))]
        data = rows[used].tobytes()
        count = lambda index: np.bincount(index, minlength=len(texts))
        return {"n_a": n_a, "n_b": n_b, "aligned": aligned, "n_groups": count(text_a[at_a]), "n_links": count(text[own]),
                "pairs": a[link_a] << 32 | b[link_b], "groups": [data[i:j] for i, j in zip(size[:-1].tolist(), size[1:].tolist())]}


def pieces_of(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct pieces, the pieces of all texts as indices into them, and the number of pieces of each text.

    Joined by single spaces the pieces of a text give it back. A text with a space beside other white space,
    or at its start or end, is one piece.
    """
    split = pc.split_pattern(texts, " ")
    counts = split.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    coded = split.flatten().dictionary_encode()
    strings, code = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    edge = np.fromiter((not s or s[0].isspace() or s[-1].isspace() for s in strings), bool, len(strings))
    whole = np.bincount(np.repeat(np.arange(len(counts)), counts), edge[code], len(counts)) > 0
    kept = code[~np.repeat(whole, counts)]
    counts[whole] = 1
    place = np.repeat(whole, counts)
    out = np.empty(int(counts.sum()), np.int64)
    out[~place], out[place] = kept, len(strings) + np.arange(int(whole.sum()))
    used, out = np.unique(out, return_inverse=True)
    strings += texts.filter(pa.array(whole)).to_pylist()
    return [strings[i] for i in used.tolist()], out, counts


def _packed(values: np.ndarray) -> bytes:
    data = values.astype("<u4").tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd"), "<u4").astype(np.int64)


def aligned_slices(df: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """Alignment of each text of ``df`` (doc_id, text), in slices of documents that share their distinct pieces.

    A document's row holds its counts, the digest of its groups and its ``pieces``. The first row of a slice
    holds, beside that, the distinct linked ``pairs`` (A's id times 2^32 plus B's), how often they occur
    (``uses``), and the ``links`` of each piece as indices into ``pairs``.
    """
    shared = df.sparkSession.sparkContext.broadcast({"files": (vocabulary, model)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared.value.get("aligner")
        if aligner is None:
            aligner = shared.value["aligner"] = Aligner(*shared.value["files"])
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            for i, j in slices(texts, SLICE_BYTES):
                strings, code, counts = pieces_of(texts.slice(i, j - i))
                found = aligner(strings)
                doc = np.repeat(np.arange(j - i), counts)
                total = lambda values: np.bincount(doc, values[code], j - i).astype(np.int64)
                valid = total(~found["aligned"]) == 0
                begins = (np.cumsum(counts) - counts).tolist()
                digests, packed = [], []
                for begin, n, fine in zip(begins, counts.tolist(), valid.tolist()):
                    own = code[begin:begin + n]
                    packed.append(_packed(own if fine else own[:0]))
                    groups = b"".join([found["groups"][k] for k in own.tolist()])[:-1] if fine else b""
                    digests.append(hashlib.sha256(groups).hexdigest() if fine else "")
                used = np.repeat(np.bincount(code, np.repeat(valid, counts), len(strings)).astype(np.int64), found["n_links"])
                pairs, link = np.unique(found["pairs"], return_inverse=True)
                uses = np.bincount(link, used, len(pairs)).astype(np.int64)
                once = lambda value, kind: pa.array([value, *[None] * (j - i - 1)], kind)
                longs = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(j - i, number)), batch.column(0).slice(i, j - i),
                     *(pa.array(total(found[name]) * valid) for name in ("n_a", "n_b", "n_groups", "n_links")),
                     pa.array(digests), pa.array(packed, pa.binary()), once(pairs, longs), once(uses, longs),
                     once(_packed(link), pa.binary()), once(_packed(found["n_links"]), pa.binary())],
                    names=["slice", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pieces",
                           "pairs", "uses", "links", "n_piece_links"])
                number += 1

    return df.select("doc_id", F.col("text").cast("string")).mapInArrow(run, SLICES)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, count, best): corpus-wide links of each id pair, and whether no pair with the same B id has more."""
    used = aligned.where("pairs is not null").select(F.explode(F.arrays_zip("pairs", "uses")).alias("pair")).select("pair.*")
    counts = used.where("uses > 0").groupBy(F.col("pairs").alias("pair")).agg(F.sum("uses").alias("count")).withColumn(
        "b", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def _scored(slice_rows: pa.Table, answers: pa.Table) -> pa.Table:
    """Link statistics of the documents of one slice from the corpus-wide counts of its pairs."""
    first = slice_rows.filter(pc.is_valid(slice_rows["links"]))
    link, n_links = _unpacked(first["links"][0].as_py()), _unpacked(first["n_piece_links"][0].as_py())
    ends = np.cumsum(n_links)

    def per_piece(name: str) -> np.ndarray:
        values = np.zeros(int(link.max(initial=-1)) + 1, np.int64)
        values[answers["at"].to_numpy()] = answers[name].to_numpy()
        total = np.append(0, np.cumsum(values[link]))
        return total[ends] - total[ends - n_links]

    count, best = per_piece("count"), per_piece("best")
    pieces = [_unpacked(data.as_py()) for data in slice_rows["pieces"]]
    return slice_rows.drop_columns(["slice", "pieces", "links", "n_piece_links"]).append_column(
        "n_best", pa.array([int(best[own].sum()) for own in pieces], pa.int64())).append_column(
        "count_sum", pa.array([int(count[own].sum()) for own in pieces], pa.int64()))


def align(df: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """Token alignment of each row of ``df`` (doc_id, text) under tokenizers A and B.

    ``n_a``, ``n_b``: tokens. ``n_groups``: groups between common token ends. ``n_links``: pairs of an A and a
    B token whose bytes overlap. ``count_sum``: over these links, the corpus-wide links of their id pair;
    ``n_best``: links whose id pair has the most links of all with that B id, ties included.
    ``groups_sha256``: digest of the groups as ``a1,a2|b1;a3|b2``.
    Null and empty texts, and texts whose B tokens do not spell them, have no tokens: zeros and an empty
    digest. Repeated rows get equal results.
    """
    aligned = stored(aligned_slices(df, vocabulary, model), "aligned")
    asked = aligned.where("pairs is not null").select("slice", F.posexplode("pairs").alias("at", "pair"))
    answers = asked.join(pair_counts(aligned), "pair").select(
        F.col("slice").alias("asker"), "at", "count", F.col("best").cast("long").alias("best"))
    return aligned.drop("pairs", "uses").groupBy("slice").cogroup(answers.groupBy("asker")).applyInArrow(
        _scored, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")


def aligned_documents(spark, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of all documents under the byte-level BPE and the sentencepiece model of the tokenizer folder."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, A_FILE), encoding="utf-8") as a, open(os.path.join(tokenizers, B_FILE), "rb") as b:
        return align(documents(spark, folder), a.read(), b.read()).select(
            "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
