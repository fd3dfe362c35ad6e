"""Encode and decode text by byte-pair encoding with a table of distinct words.

Texts are split at white space.  No token of the vocabulary spans white space, so
a text's ids are its words' ids in order.  Each Python worker keeps a table of the
distinct words that it met, encodes each of them once and joins the ids back by
position.  Decoding joins the ids with the vocabulary's pieces.  Both handle a
thousand texts at a time, so that lists of words or pieces stay small.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

WORDS_AT_ONCE = 5_000
TEXTS_AT_ONCE = 1_000
# A worker's table starts afresh beyond this many ids, which take about 50 MB with their words' hashes.
TABLE_IDS = 5_000_000
MARK = "\x01"


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    """The tokenizer, without threads of its own: Spark already runs a task on every core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordTable:
    """The words that this worker has encoded: sorted 64-bit hashes, and where each word's ids lie in ``ids``."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.clear()

    def clear(self) -> None:
        self.hashes, self.starts, self.lengths = np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int32)
        self.ids = np.empty(0, np.int32)

    def places(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of each word's ids; only words that are missing are encoded, and then added."""
        if len(self.ids) > TABLE_IDS:
            self.clear()
        hashes = np.fromiter(map(hash, words), np.int64, len(words))
        at = np.searchsorted(self.hashes, hashes)
        known = self.hashes[np.minimum(at, len(self.hashes) - 1)] == hashes if len(self.hashes) else np.zeros(len(words), bool)
        missing = np.flatnonzero(~known)
        if len(missing):
            ids, lengths = _encode_distinct(self.tokenizer, [words[i] for i in missing.tolist()])
            starts = len(self.ids) + np.cumsum(lengths) - lengths
            order = np.argsort(hashes[missing])
            before = at[missing][order]
            self.hashes = np.insert(self.hashes, before, hashes[missing][order])
            self.starts = np.insert(self.starts, before, starts[order])
            self.lengths = np.insert(self.lengths, before, lengths[order])
            self.ids = np.concatenate((self.ids, ids))
            at = np.searchsorted(self.hashes, hashes)
        return self.starts[at], self.lengths[at]


@lru_cache(maxsize=2)
def _word_table(definition: str) -> WordTable:
    return WordTable(_tokenizer(definition))


def _definition(tokenizer_path: str) -> str:
    with open(tokenizer_path, encoding="utf-8") as f:
        return f.read()


def _encode_distinct(tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words side by side, and how many each word has.

    A call costs more than a short word, so words are encoded twenty at a time,
    each followed by a control character whose single id marks the word's end.
    Words near one that holds this character are encoded one by one.
    """
    mark = tokenizer.encode(MARK, add_special_tokens=False).ids
    ids, lengths = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
    for at in range(0, len(words), WORDS_AT_ONCE):
        part = words[at : at + WORDS_AT_ONCE]
        together = len(mark) == 1 and not any(MARK in w for w in part)
        texts = [f" {MARK} ".join([*part[i : i + 20], ""]) for i in range(0, len(part), 20)] if together else part
        found = [np.array(e.ids, np.int32) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
        if together:
            every = np.concatenate(found)
            ends = np.flatnonzero(every == mark[0])
            ids.append(every[every != mark[0]])
            lengths.append(np.diff(ends, prepend=-1) - 1)
        else:
            ids += found
            lengths.append(np.array([len(f) for f in found], np.int64))
    return np.concatenate(ids), np.concatenate(lengths)


def _encode_texts(texts: pa.Array, table: WordTable) -> pa.ListArray:
    # A blank text becomes one empty word, which has no ids.
    texts = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    distinct = texts.flatten().dictionary_encode()
    codes = distinct.indices.to_numpy()
    starts, lengths = table.places(distinct.dictionary.to_pylist())
    starts, taken = starts[codes], lengths[codes]
    ends = np.concatenate(([0], np.cumsum(taken)))
    by_position = table.ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], taken)]
    bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(texts).to_numpy())))
    return pa.ListArray.from_arrays(pa.array(ends[bounds], pa.int32()), pa.array(by_position))


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array<int>): the ids of the whole text, no special tokens around it.

    The tokenizer's normaliser and splitter must treat white space as a boundary
    that leaves no token.  Special tokens written out in the text are recognised.
    A null or blank text has no ids.  All input columns stay; one named
    ``token_ids`` is replaced.  The vocabulary file is of fixed size; the driver
    reads it and sends it along.
    """
    definition = _definition(tokenizer_path)

    @arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _word_table(definition)
        for texts in batches:
            parts = [_encode_texts(texts.slice(at, TEXTS_AT_ONCE), table) for at in range(0, len(texts), TEXTS_AT_ONCE)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
            del texts, parts
        # The worker may stay idle while other stages run, so it gives back what Arrow holds in reserve.
        pa.default_memory_pool().release_unused()

    return docs.withColumn("token_ids", token_ids(F.coalesce(F.col(text), F.lit(""))))


def decode(encoded: DataFrame, tokenizer_path: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded_text``: the ids' pieces joined by spaces, special tokens included.

    This is how a vocabulary without a decoder of its own is decoded; one with a
    decoder is refused.  Null ids decode to the empty text.
    """
    tokenizer = _tokenizer(_definition(tokenizer_path))
    if tokenizer.decoder is not None:
        raise ValueError("the tokenizer has a decoder of its own, which joins pieces differently")
    # Workers need the pieces only; a tokenizer in each would take far more memory.
    pieces = pa.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())])

    def joined(ids: pa.ListArray) -> pa.Array:
        return pc.fill_null(pc.binary_join(pa.ListArray.from_arrays(_offsets(ids), pieces.take(ids.flatten())), " "), "")

    @arrow_udf("string")
    def decoded_text(ids: pa.Array) -> pa.Array:
        parts = [joined(ids.slice(at, TEXTS_AT_ONCE)) for at in range(0, len(ids), TEXTS_AT_ONCE)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return encoded.withColumn("decoded_text", decoded_text(F.coalesce(F.col(ids), F.array().cast("array<int>"))))


def _offsets(lists: pa.ListArray) -> pa.Array:
    return pa.array(np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy()))), pa.int32())


@arrow_udf(StringType())
def ids_sha256(ids: pa.Array) -> pa.Array:
    """SHA-256 of ids written as little-endian unsigned 32-bit integers."""
    flat, at = ids.flatten().to_numpy().astype("<u4"), _offsets(ids).to_numpy()
    return pa.array([hashlib.sha256(flat[lo:hi].tobytes()).hexdigest() for lo, hi in zip(at[:-1], at[1:])], pa.string())
