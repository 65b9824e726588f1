"""Byte BPE and token files against the tokenizer libraries, on texts made up to be awkward."""

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from marketloom.llm import byte_bpe, token_files
from marketloom.llm.chunks import encode_by_chunk

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PARTS = ["a", "b", "the", "ing", " ", "  ", "   ", "\n", "\t", "\x1c", "\xa0", "é", "'s", "'", "1", "23", "!", "##", "漢字", "🙂", "́",
         "\r\n", "　", "_", "\x01", "<|endoftext|>", "İ", "Σ"]


def awkward(n: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 30))) for _ in range(n)] + [
        "", "a" * 5000, "ab" * 3001, " " * 999, "the" * 1000 + "x"]


@pytest.fixture(scope="module")
def reference():
    with open(os.path.join(FOLDER, byte_bpe.RANK_FILE), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoder_equals_library(reference):
    with open(os.path.join(FOLDER, byte_bpe.RANK_FILE), "rb") as file:
        encoder = byte_bpe.BpeEncoder(byte_bpe.Vocabulary(file.read().splitlines()))
    texts = awkward(5000)
    ids, sizes = encode_by_chunk(pa.array(texts), encoder, keep_space=True)
    for text, own in zip(texts, np.split(ids, np.cumsum(sizes)[:-1])):
        assert own.tolist() == reference.encode_ordinary(text), repr(text)


def test_round_trip_keeps_rows_and_columns(spark, reference):
    rows = [(1, "Hello  world", "x"), (1, "Hello  world", "x"), (2, None, None), (None, "", "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    path = os.path.join(FOLDER, byte_bpe.RANK_FILE)
    out = byte_bpe.decode_bpe(byte_bpe.encode_bpe(df, path), path).collect()
    assert len(out) == 4
    for row in out:
        assert row["token_ids"] == reference.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]).decode() == (row["text"] or "")
    assert byte_bpe.encode_bpe(df.limit(0), path).count() == 0


def test_token_files_equal_library(spark, tmp_path):
    texts = [*awkward(300), None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    path = os.path.join(FOLDER, token_files.TOKENIZER_FILE)
    token_files.write_token_files(df, path, str(tmp_path / "tokens"))
    library, start = Tokenizer.from_file(path), 0
    library.encode_special_tokens = True
    for row in token_files.read_token_files(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect():
        want = np.array(library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [token_files.END_ID], "<u4")
        assert (row["start"], row["n_tokens"], zlib.crc32(row["ids"])) == (start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)


def test_token_files_of_no_documents(spark, tmp_path):
    df = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(df, os.path.join(FOLDER, token_files.TOKENIZER_FILE), str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("counts", [[5], [1, 1], [2 ** k for k in range(30)], [1] * 1000])
def test_code_lengths_fit_and_fill(counts):
    lengths = token_files.code_lengths(np.array(counts))
    assert lengths.max() <= token_files.LIMIT
    assert len(counts) == 1 or sum(2.0 ** -lengths) == 1
