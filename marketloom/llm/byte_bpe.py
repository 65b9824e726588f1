"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

Merging always takes the pair of lowest rank, leftmost first. Pairs wait in one bucket
per rank; two levels of bit words above the buckets say which are filled, so the next
rank is found by find-first-set instead of a heap or a rescan. A bucket holds positions
in a linked list of symbols; a position whose pair has changed since is stale and skipped.

Many pre-tokens share one list (no pair crosses their borders), and one step merges a
whole bucket with array operations. A pre-token of a million bytes costs one such run,
not a rescan per merge.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketloom.llm.chunks import encode_by_chunk, gather, slices
from marketloom.llm.store import documents

# Split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD = 64
MERGED = -2
MERGE_BYTES = 1_500_000


class RankQueue:
    """Buckets of positions per rank under two levels of bit words."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.words = [0] * (ranks // WORD + 1)
        self.summary = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        bounds = [0, *cuts.tolist(), len(ranks)]
        for rank, a, b in zip(ranks[bounds[:-1]].tolist() if len(ranks) else [], bounds, bounds[1:]):
            self.buckets.setdefault(rank, []).append(positions[a:b])
            self.words[rank // WORD] |= 1 << rank % WORD
            self.summary |= 1 << rank // WORD

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The filled bucket of lowest rank, emptied; its positions in no order, some maybe twice."""
        if not self.summary:
            return None
        word = (self.summary & -self.summary).bit_length() - 1
        bits = self.words[word]
        rank = word * WORD + (bits & -bits).bit_length() - 1
        self.words[word] = bits & (bits - 1)
        if not self.words[word]:
            self.summary &= self.summary - 1
        parts = self.buckets.pop(rank)
        return rank, np.concatenate(parts) if len(parts) > 1 else parts[0]


def token_bytes(lines: list[bytes]) -> list[bytes]:
    """Bytes of each token by rank, from lines of a base64 token and its rank."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    return [ranks.get(rank, b"") for rank in range(max(ranks) + 1)]


class Vocabulary:
    """Merge ranks as sorted pair keys."""

    def __init__(self, lines: list[bytes]):
        tokens = token_bytes(lines)
        ranks = {token: rank for rank, token in enumerate(tokens) if token}
        self.size = len(tokens)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        get = ranks.get
        pairs = sorted((a * self.size + b, rank) for token, rank in ranks.items() for cut in range(1, len(token))
                       if (a := get(token[:cut])) is not None and (b := get(token[cut:])) is not None)
        self.keys = np.array([key for key, _ in pairs] or [-1], np.int64)
        self.merged = np.array([rank for _, rank in pairs] or [-1], np.int64)
        # Tokens that can take part in a pair of lower rank than their own: their merges go one by one.
        self.early = np.zeros(self.size, bool)
        for part in (self.keys // self.size, self.keys % self.size):
            self.early[part[(self.merged < part) & (self.keys >= 0)]] = True

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into, -1 where there is none."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], -1)


def _leftmost_apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of the pairs starting at ``at``, drop each that overlaps a kept one to its left."""
    touches = np.concatenate([[False], after[at[:-1]] == at[1:]])
    number = np.arange(len(at))
    run = np.maximum.accumulate(np.where(touches, 0, number))
    return at[(number - run) % 2 == 0]


def merge_tokens(vocabulary: Vocabulary, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Flat token ids of all pre-tokens and the number of ids of each."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    symbol = vocabulary.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
    n = len(symbol)
    piece = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
    after = np.arange(1, n + 2)                     # linked list; n is the end mark
    before = np.arange(-1, n)
    symbol, piece = np.append(symbol, 0), np.append(piece, np.int32(-1))
    alive = np.ones(n + 1, bool)
    waiting = np.full(n + 1, -1, np.int32)          # rank of the pair that starts here, -1: none
    queue = RankQueue(vocabulary.size)

    def offer(at: np.ndarray) -> None:
        right = after[at]
        rank = np.where(piece[at] == piece[right], vocabulary.pair_ranks(symbol[at], symbol[right]), -1)
        waiting[at] = rank
        at, rank = at[rank >= 0], rank[rank >= 0]
        queue.push(rank, at)

    if n:
        offer(np.arange(n))
    while (bucket := queue.pop()) is not None:
        rank, at = bucket
        at = np.sort(at[alive[at] & (waiting[at] == rank)])
        if not len(at):
            continue
        at = at[np.concatenate([[True], at[1:] != at[:-1]])]
        if vocabulary.early[rank]:
            first = np.concatenate([[True], piece[at[1:]] != piece[at[:-1]]])
            if not first.all():
                queue.push(np.full((~first).sum(), rank), at[~first])
            at = at[first]
        else:
            at = _leftmost_apart(at, after)
        gone = after[at]
        alive[gone] = False
        symbol[at] = rank
        after[at] = after[gone]
        before[after[at]] = at
        waiting[at] = MERGED
        left = before[at]
        left = left[(left >= 0) & (waiting[left] != MERGED)]
        offer(np.concatenate([at, left]))
    kept = np.flatnonzero(alive[:n])
    return symbol[kept].astype(np.int32), np.bincount(piece[kept], minlength=len(pieces))


class BpeEncoder:
    """``encode(strings) -> (flat ids, ids per string)`` through the split pattern."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = PATTERN):
        self.vocabulary, self.split = vocabulary, regex.compile(pattern).findall

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        slot: dict[str, int] = {}
        code, counts = array("q"), array("q")
        for text in texts:
            pieces = self.split(text)
            code.extend([slot.setdefault(piece, len(slot)) for piece in pieces])
            counts.append(len(pieces))
        pieces, ids, sizes = [piece.encode() for piece in slot], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        at = 0
        while at < len(pieces):
            to = max(at + 1, int(np.searchsorted(ends, MERGE_BYTES + (ends[at - 1] if at else 0), side="right")))
            own, size = merge_tokens(self.vocabulary, pieces[at:to])
            ids.append(own)
            sizes.append(size)
            at = to
        ids, sizes, code = np.concatenate(ids), np.concatenate(sizes), np.frombuffer(code, np.int64)
        total = np.concatenate([[0], np.cumsum(sizes[code])])
        ends = np.cumsum(np.frombuffer(counts, np.int64))
        return ids[gather((np.cumsum(sizes) - sizes)[code], sizes[code])], np.diff(total[np.concatenate([[0], ends])])


def _share(df: DataFrame, rank_file: str):
    """The rank file's lines (under 1 MB) as a broadcast. Each Python worker keeps its merge table beside them."""
    with open(rank_file, "rb") as file:
        return df.sparkSession.sparkContext.broadcast({"lines": file.read().splitlines()})


def encode_bpe(df: DataFrame, rank_file: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of ``text`` as array ``out`` (replaced if it exists).

    Null and empty texts give an empty array. No special tokens: their strings are text.
    ``rank_file`` is read where the job is submitted.
    """
    shared = _share(df, rank_file)
    df = df.drop(out)
    schema = T.StructType([*df.schema.fields, T.StructField(out, T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.get("encoder")
        if encoder is None:
            encoder = shared.value["encoder"] = BpeEncoder(Vocabulary(shared.value["lines"]))
        for batch in batches:
            texts = batch.column(text)
            for a, b in slices(texts):
                ids, sizes = encode_by_chunk(texts.slice(a, b - a), encoder, keep_space=True)
                column = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns, column], names=schema.names)

    return df.mapInArrow(encode, schema)


def decode_bpe(df: DataFrame, rank_file: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``df`` with the bytes that the token ids stand for as binary ``out`` (replaced if it exists).

    A null array gives no bytes; an id outside the vocabulary is an error.
    """
    shared = _share(df, rank_file)
    df = df.drop(out)
    schema = T.StructType([*df.schema.fields, T.StructField(out, T.BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(shared.value["lines"])
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        starts = np.cumsum(sizes) - sizes
        table = np.frombuffer(b"".join(tokens), np.uint8)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                lists = part.column(ids)
                lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                flat = lists.flatten().to_numpy(zero_copy_only=False)
                ends = np.concatenate([[0], np.cumsum(sizes[flat])])[np.concatenate([[0], np.cumsum(lengths)])]
                data = pa.py_buffer(table[gather(starts[flat], sizes[flat])])
                column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(ends.astype(np.int64)), data])
                yield pa.RecordBatch.from_arrays([*part.columns, column.cast(pa.binary())], names=schema.names)

    return df.mapInArrow(decode, schema)


def token_ids(spark, docs: DataFrame, folder: str, tokenizers: str | None = None) -> DataFrame:
    """``docs``, a table read from files, with ``token_ids`` in place of ``text`` and each row's ``position``.

    Positions ascend in the order in which the table was written, so the training order of an earlier
    stage outlives readers that take files in any order. Existing columns of these names are replaced.
    """
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    placed = docs.withColumn("position", F.shiftleft(part, 40) + F.col("_metadata.row_index"))
    return encode_bpe(placed, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE)).drop("text")


def bpe_round_trip(spark, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    rank_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE)
    coded = encode_bpe(documents(spark, folder).select("doc_id", "text"), rank_file).drop("text")
    return decode_bpe(coded, rank_file).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
