"""Token-id files in canonical length-limited Huffman code.

Ids are coded by their counts over the whole corpus, so frequent ids take few bits.
A token folder holds two Parquet tables:

- ``codes``: ``id`` and code ``length`` (at most 16 bits). Lengths alone define the code:
  codes are numbered by (length, id).
- ``blocks``: one independently decodable block per document in ascending ``doc_id``
  order: ``n_tokens``, ``payload`` (code bits, first bit highest), ``checkpoints`` (bit
  offset of every 256th id as little-endian int32), ``part`` (the range of documents it
  belongs to) and ``before`` (ids of earlier documents of that part).

A decoder looks up 16 bits at a time and walks all checkpoints of a batch in step.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.llm.chunks import Encode, encode_by_chunk, gather, slices
from marketloom.llm.store import documents, stored
from marketloom.session import run_path

LIMIT = 16
STEP = 256
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"
MARK = "\x01"
REMEMBERED = 1 << 19
MAX_CHARS = 1 << 24
SLICE_BYTES = 4_000_000
CODED = "doc_id long, n_tokens long, payload binary, checkpoints binary"


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Optimal code length per symbol, none above ``limit`` (package-merge)."""
    n = len(counts)
    if n > 1 << limit:
        raise ValueError(f"{n} ids do not fit codes of {limit} bits")
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    single = counts[order].astype(np.int64)
    weights, levels = single, [np.ones(n, bool)]
    for _ in range(limit - 1):
        even = len(weights) // 2 * 2
        merged = np.concatenate([single, weights[:even:2] + weights[1:even:2]])
        by_weight = np.argsort(merged, kind="stable")
        weights = merged[by_weight]
        levels.append(by_weight < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_single in reversed(levels):
        singles = int(is_single[:take].sum())
        lengths[:singles] += 1
        take = 2 * (take - singles)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Code:
    """Canonical code of ``ids`` with the given ``lengths``."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort([ids, lengths])
        self.ids, size = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        span = 1 << (LIMIT - size)
        first = np.cumsum(span) - span
        top = int(ids.max()) + 1 if len(ids) else 1
        self.length, self.bits = np.zeros(top, np.int64), np.zeros(top, np.int64)
        self.length[self.ids], self.bits[self.ids] = size, first >> (LIMIT - size)
        self.look_id = np.zeros(1 << LIMIT, np.int32)
        self.look_size = np.ones(1 << LIMIT, np.int64)
        used = int(span.sum())
        self.look_id[:used], self.look_size[:used] = np.repeat(self.ids, span), np.repeat(size, span)

    def encode(self, ids: np.ndarray, counts: np.ndarray):
        """(payload bytes, bytes per text, checkpoint offsets, checkpoints per text)."""
        size = self.length[ids]
        total = np.concatenate([[0], np.cumsum(size)])
        ends = np.cumsum(counts)
        begins = ends - counts
        n_bytes = -(-(total[ends] - total[begins]) // 8)
        at_byte = np.cumsum(n_bytes) - n_bytes
        local = total[:-1] - np.repeat(total[begins], counts)
        bit = local + np.repeat(at_byte * 8, counts)
        value = self.bits[ids] << (24 - size - (bit & 7))
        length = int(n_bytes.sum()) + 3
        payload = sum(np.bincount((bit >> 3) + k, (value >> (16 - 8 * k)) & 255, length) for k in range(3))
        marks = -(-counts // STEP)
        within = np.arange(int(marks.sum())) - np.repeat(np.cumsum(marks) - marks, marks)
        return payload[:-3].astype(np.uint8), n_bytes, local[np.repeat(begins, marks) + within * STEP].astype("<i4"), marks

    def decode(self, payload: np.ndarray, at_byte: np.ndarray, counts: np.ndarray, checkpoints: np.ndarray) -> np.ndarray:
        """Flat ids of all texts, each checkpoint decoded side by side."""
        marks = -(-counts // STEP)
        within = np.arange(int(marks.sum())) - np.repeat(np.cumsum(marks) - marks, marks)
        left = np.minimum(STEP, np.repeat(counts, marks) - within * STEP)
        to = np.repeat(np.cumsum(counts) - counts, marks) + within * STEP
        bit = np.repeat(at_byte * 8, marks) + checkpoints
        order = np.argsort(-left, kind="stable")
        left, to, bit = left[order], to[order], bit[order]
        padded = np.concatenate([payload, np.zeros(3, np.uint8)]).astype(np.int32)
        window = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
        out = np.empty(int(counts.sum()), np.int32)
        active = np.searchsorted(-left, -np.arange(STEP), side="left")
        for step, lanes in enumerate(active.tolist()):
            if not lanes:
                break
            at = bit[:lanes]
            seen = (window[at >> 3] >> (8 - (at & 7))) & 0xFFFF
            out[to[:lanes] + step] = self.look_id[seen]
            at += self.look_size[seen]
        return out


def _tokenizer(config: str):
    """``encode`` of the tokenizers library for space-free chunks, and whether it ignores case.

    Chunks are encoded together, with marks standing between them.
    """
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(config)
    tokenizer.encode_special_tokens = True
    mark = tokenizer.encode(MARK, add_special_tokens=False).ids

    def encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = [f" {MARK} ".join(chunks[at:at + STEP]) + f" {MARK}" for at in range(0, len(chunks), STEP)]
        ids = [i for x in tokenizer.encode_batch(joined, add_special_tokens=False) for i in x.ids]
        flat = np.fromiter(ids, np.int32, len(ids))
        ends = np.flatnonzero(flat == mark[0])
        if len(mark) == 1 and len(ends) == len(chunks):
            return np.delete(flat, ends), np.diff(ends, prepend=-1) - 1
        lists = [x.ids for x in tokenizer.encode_batch(chunks, add_special_tokens=False)]  # a chunk holds the mark itself
        return np.array([i for x in lists for i in x], np.int32), np.fromiter(map(len, lists), np.int64, len(lists))

    same_case = tokenizer.encode("Ab", add_special_tokens=False).ids == tokenizer.encode("ab", add_special_tokens=False).ids
    return _remembering(encode), same_case


def _remembering(encode: Encode) -> Encode:
    """``encode`` that keeps the ids of up to ``REMEMBERED`` short chunks, as most words of a text occur in earlier ones."""
    places, flat, sizes = {}, np.empty(0, np.int32), np.empty(0, np.int64)

    def run(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        nonlocal places, flat, sizes
        new = [chunk for chunk in chunks if chunk not in places]
        if len(places) + len(new) > REMEMBERED:
            places, flat, sizes, new = {}, flat[:0], sizes[:0], chunks
        if new:
            ids, counts = encode(new)
            places.update(zip(new, range(len(sizes), len(sizes) + len(new))))
            flat, sizes = np.concatenate([flat, ids]), np.concatenate([sizes, counts])
        at = np.fromiter(map(places.__getitem__, chunks), np.int64, len(chunks))
        found = flat[gather((np.cumsum(sizes) - sizes)[at], sizes[at])], sizes[at]
        if sum(map(len, new)) > MAX_CHARS:  # long unbroken texts are not worth their memory
            places, flat, sizes = {}, flat[:0], sizes[:0]
        return found

    return run


def _binaries(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _flat(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column in a row, and the number of items of each."""
    values = column.to_pylist()
    flat = np.frombuffer(b"".join(values), dtype)
    return flat, np.fromiter(map(len, values), np.int64, len(values)) // np.dtype(dtype).itemsize


def tokenize(df: DataFrame, tokenizer_file: str, end_id: int | None = END_ID) -> DataFrame:
    """(doc_id, ids) of every text; ids as little-endian uint16, ``end_id`` after each text.

    Null texts count as empty. Special-token strings in a text are ordinary text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = df.sparkSession.sparkContext.broadcast({"config": file.read()})
    end = [] if end_id is None else [end_id]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = shared.value.get("encoder")
        if encoder is None:
            encoder = shared.value["encoder"] = _tokenizer(shared.value["config"])
        encode, same_case = encoder
        for batch in batches:
            texts = batch.column("text")
            for a, b in slices(texts, SLICE_BYTES):
                # The tokenizer takes these spellings for the same: fewer distinct words are left to encode.
                plain = pc.replace_substring(texts.slice(a, b - a), "\n", " ")
                ids, counts = encode_by_chunk(pc.ascii_lower(plain) if same_case else plain, encode, keep_space=False)
                ids = np.insert(ids, np.repeat(np.cumsum(counts), len(end)), np.tile(end, b - a)) if end else ids
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), _binaries(ids.astype("<u2").view(np.uint8), 2 * (counts + len(end)))],
                    names=["doc_id", "ids"])

    return df.select("doc_id", F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids binary")


def id_counts(tokens: DataFrame) -> DataFrame:
    """(id, n) over all texts; each task sends one row per distinct id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            total += np.bincount(_flat(batch.column(0), "<u2")[0], minlength=1 << 16)
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids.astype(np.int32)), pa.array(total[ids])], names=["id", "n"])

    return tokens.select("ids").mapInArrow(run, "id int, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(df: DataFrame, tokenizer_file: str, path: str, end_id: int | None = END_ID) -> None:
    """Encode the texts of ``df`` (doc_id, text) into a token folder at ``path``.

    Documents come in ascending ``doc_id`` order, null ids first; rows that share an id
    are all kept, shorter code first. Only the code table (at most 65,536 rows) passes
    through the driver.
    """
    spark = df.sparkSession
    tokens = stored(tokenize(df, tokenizer_file, end_id), "token-ids")
    rows = id_counts(tokens).orderBy("id").toArrow()
    ids = rows.column("id").to_numpy()
    lengths = code_lengths(rows.column("n").to_numpy())
    spark.createDataFrame(pa.table({"id": pa.array(ids, pa.int32()), "length": pa.array(lengths, pa.int32())})) \
        .coalesce(1).write.parquet(f"{path}/codes")
    table = spark.sparkContext.broadcast((ids, lengths))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(*table.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                flat, counts = _flat(part.column(1), "<u2")
                payload, n_bytes, marks, n_marks = code.encode(flat, counts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts), _binaries(payload, n_bytes), _binaries(marks.view(np.uint8), 4 * n_marks)],
                    names=["doc_id", "n_tokens", "payload", "checkpoints"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            counts = batch.column(1).to_numpy()
            running = before + np.cumsum(counts)
            before = int(running[-1]) if len(running) else before
            yield batch.append_column("before", pa.array(running - counts))

    (tokens.mapInArrow(encode, CODED)
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n_tokens", "payload")
     .mapInArrow(number, CODED + ", before long").withColumn("part", F.spark_partition_id())
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) from a token folder; ids as little-endian uint32.

    ``start`` counts the ids of all documents before. Only one total per part is gathered
    for it.
    """
    codes = spark.read.parquet(f"{path}/codes").toArrow()
    table = spark.sparkContext.broadcast((codes.column("id").to_numpy(), codes.column("length").to_numpy()))
    blocks = spark.read.parquet(f"{path}/blocks")
    totals = blocks.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(*table.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                payload, n_bytes = _flat(part.column(3), "u1")
                marks, _ = _flat(part.column(4), "<i4")
                counts = part.column(2).to_numpy()
                ids = code.decode(payload, np.cumsum(n_bytes) - n_bytes, counts, marks)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), part.column(2), _binaries(ids.astype("<u4").view(np.uint8), 4 * counts)],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return (blocks.join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "payload", "checkpoints")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))


def token_file_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token files of all documents, read them back and digest each document's ids."""
    path = run_path(spark, "token-files")
    write_token_files(documents(spark, folder), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
