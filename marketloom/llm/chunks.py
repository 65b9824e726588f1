"""Token ids of whole texts from the ids of their space-separated chunks.

Natural text repeats its words, so every distinct chunk of a batch is encoded once and
texts are assembled by array gathers. Splitting at a space gives the same ids as the
whole text as long as the tokenizer never joins characters across that space; the
one exception, a space inside a longer run of white space, is detected and such
texts are encoded whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_CHARS = 8_000_000

#: strings -> (flat token ids, ids per string)
Encode = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the concatenated ranges [start, start + length)."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - ends + lengths, lengths)


def slices(texts: pa.Array, size: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """(from, to) ranges of rows of about ``size`` bytes of text, at least one row each."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        limit = size + (total[at - 1] if at else 0)
        to = max(at + 1, int(np.searchsorted(total, limit, side="right")))
        yield at, to
        at = to


def encode_by_chunk(texts: pa.Array, encode: Encode, keep_space: bool) -> tuple[np.ndarray, np.ndarray]:
    """Flat ids of all texts (null: empty) and the number of ids of each.

    ``keep_space``: the tokenizer attaches a space to the word after it, so chunks keep
    their leading space; otherwise the tokenizer drops white space.
    """
    split = pc.split_pattern(pc.fill_null(texts, ""), " ")
    counts = split.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(counts)
    begins = ends - counts
    chunks = split.flatten()
    coded = chunks.dictionary_encode()
    distinct, code = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    strings = distinct
    if keep_space:
        # The first chunk of a text has no space before it: it gets a code of its own.
        first = chunks.take(pa.array(begins)).dictionary_encode()
        code[begins] = len(distinct) + first.indices.to_numpy(zero_copy_only=False)
        strings = [" " + chunk for chunk in distinct] + first.dictionary.to_pylist()
    ids, lengths = encode(strings)
    starts, size = np.cumsum(lengths) - lengths, lengths[code]
    total = np.concatenate([[0], np.cumsum(size)])
    out, per_text = ids[gather(starts[code], size)], total[ends] - total[begins]
    if keep_space:
        opens, closes = np.zeros((2, len(strings)), bool)
        for i, chunk in enumerate(strings):
            if i >= len(distinct) or len(chunk.strip()) + 1 < len(chunk):
                closes[i] = chunk[-1:].isspace()
                opens[i] = i < len(distinct) and (len(chunk) == 1 or chunk[1].isspace())
            elif len(chunk) == 1:
                opens[i] = closes[i] = True
        inside = np.flatnonzero(closes[code[:-1]] & opens[code[1:]]) + 1
        odd = np.unique(np.searchsorted(ends, inside, side="right"))
        if len(odd):
            whole, sizes = encode(texts.take(pa.array(odd)).to_pylist())
            pieces = np.split(out, np.cumsum(per_text)[:-1])
            for i, own in zip(odd, np.split(whole, np.cumsum(sizes)[:-1])):
                pieces[i], per_text[i] = own, len(own)
            out = np.concatenate(pieces)
    return out, per_text
