"""Remove passages that occur earlier in the corpus, by sorting the suffixes of many texts together.

Every string of 100 bytes has an anchor: the 16 bytes in it with the least hash.
Equal strings have equal anchors.  Neighbouring strings with one anchor form a
piece of text, about 140 bytes long.  Spark first finds each distinct piece and
where it occurs first; later copies are repeats as a whole.  Different pieces
with one anchor may still share strings.  They are gathered by anchor and their
suffixes sorted together: column by column from the right, one symbol of every
piece is inserted into the Burrows-Wheeler transform of the collection, which
gives each new suffix its place.  Neighbours in the final order with a common
prefix of 100 bytes are repeats, and the earliest occurrence stays.

A very common passage puts its anchor into a great many different pieces.  Such
a crowd is not sorted in one task: its strings are counted by digest instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.llm.tables import by_row, mixed, stored

LENGTH = 100
GRAM = 16
COLLECTION_BYTES = 1 << 17
# An anchor with more different pieces than this is crowded; fewer take at most 2 MB.
CROWD = 10_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _grams(b: np.ndarray) -> np.ndarray:
    """A hash of the 16 bytes at every place."""
    gram = b.astype(np.uint64)
    for width in (1, 2, 4):
        gram = gram[:-width] | (gram[width:] << np.uint64(8 * width))
    gram = mixed(gram)
    return mixed(gram[:-8] * _FACTOR + gram[8:])


def _digests(gram: np.ndarray, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """A hash of each run of ``size`` grams: a difference of running sums, moved back to the beginning."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(gram * np.cumprod(np.full(len(gram), _FACTOR)))))
    moved = np.cumprod(np.full(len(gram), _INVERSE))[start]
    return mixed((sums[start + size] - sums[start]) * moved).view(np.int64)


def pieces(b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``anchor, digest, start, strings`` of the pieces of a text; a piece spans ``strings + 99`` bytes."""
    if len(b) < LENGTH:
        return (np.empty(0, np.int64),) * 4
    gram = _grams(b)
    least, at, width = gram, np.arange(len(gram)), 1
    while width < LENGTH - GRAM + 1:
        step = min(width, LENGTH - GRAM + 1 - width)
        later = least[step:] < least[:-step]
        least, at = np.where(later, least[step:], least[:-step]), np.where(later, at[step:], at[:-step])
        width += step
    start = np.flatnonzero(np.diff(at, prepend=-1))
    strings = np.diff(start, append=len(at))
    return least[start].view(np.int64), _digests(gram, start, strings + LENGTH - GRAM), start, strings


def _all_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lo in range(0, len(batch), 500):
            part = batch.iloc[lo : lo + 500]
            found = [(np.full(len(p[0]), d, np.int64), *p) for d, p in zip(part["doc_id"], map(pieces, map(_bytes, part["text"])))]
            if found:
                yield pd.DataFrame(dict(zip(("doc_id", "anchor", "digest", "start", "strings"), map(np.concatenate, zip(*found)))))


PIECE = "doc_id long, anchor long, digest long, start int, strings int"


def sorted_suffixes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and offset of every suffix, in sorted order; a text's end sorts first, in the order of the texts.

    Each round inserts one symbol per text into the transform.  The place of a
    new suffix follows from the place of the suffix after it: all suffixes that
    begin with a smaller symbol come first, then those whose rest sorts earlier.
    """
    lengths = np.array([len(t) for t in texts])
    longest = int(lengths.max(initial=0))
    symbols = np.zeros((len(texts), longest + 1), np.uint16)
    for i, t in enumerate(texts):
        symbols[i, longest + 1 - len(t) :] = np.frombuffer(t, np.uint8)
    symbols[:, 1:][np.arange(longest) >= longest - lengths[:, None]] += 1
    live = np.arange(len(texts))
    transform = symbols[:, longest].copy()
    text, offset, place = live.copy(), lengths.copy(), live.copy()
    for column in range(longest - 1, -1, -1):
        going = lengths[live] >= longest - column
        live, place = live[going], place[going]
        order = np.argsort(transform, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        # Texts that are complete have symbol 0 in front; like the ends, there is one for each text.
        place = rank[place] - np.count_nonzero(transform == 0) + len(texts)
        new = np.zeros(len(transform) + len(live), bool)
        new[place] = True
        grown = [np.empty(len(new), a.dtype) for a in (transform, text, offset)]
        for old, to, added in zip((transform, text, offset), grown, (symbols[live, column], live, lengths[live] - (longest - column))):
            to[~new] = old
            to[place] = added
        transform, text, offset = grown
    return text, offset


def repeated_strings(texts: list[bytes], doc_id: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``doc_id, start`` of every 100-byte string in ``texts`` that also begins earlier in one of them.

    ``doc_id`` and ``start`` say where each text comes from.
    """
    text, offset = sorted_suffixes(texts)
    whole = np.array([len(t) for t in texts])[text] - offset >= LENGTH
    text, offset = text[whole], offset[whole]
    if len(text) == 0:
        return text, offset
    joined = np.frombuffer(b"".join(texts), np.uint8)
    at = (np.cumsum([0] + [len(t) for t in texts]))[text] + offset
    same = np.ones(len(at), bool)
    same[0] = False
    for k in range(LENGTH):
        rows = np.flatnonzero(same)
        same[rows] = joined[at[rows] + k] == joined[at[rows - 1] + k]
    group = np.cumsum(~same)
    doc, begin = doc_id[text], start[text] + offset
    order = np.lexsort((begin, doc, group))
    later = order[1:][group[order[1:]] == group[order[:-1]]]
    return doc[later], begin[later]


def _shared_in_collections(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sort pieces in collections of whole anchors, about 128 kB each; the rows come ordered by anchor."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        doc, start = repeated_strings(list(map(bytes, rows["piece"])), rows["doc_id"].to_numpy(), rows["start"].to_numpy())
        return _runs(doc, start)

    held, size = [], 0
    for batch in batches:
        if batch.empty:
            continue
        held.append(batch)
        size += int(batch["piece"].str.len().sum())
        if size >= COLLECTION_BYTES:
            rows = pd.concat(held, ignore_index=True)
            anchor = rows["anchor"].to_numpy()
            bytes_before = rows["piece"].str.len().cumsum().to_numpy()
            ends = np.flatnonzero(np.diff(anchor)) + 1
            lo = 0
            for end in ends:
                if end == ends[-1] or bytes_before[end - 1] - (bytes_before[lo - 1] if lo else 0) >= COLLECTION_BYTES:
                    yield search(rows.iloc[lo:end])
                    lo = end
            held, size = [rows.iloc[lo:]], int(rows["piece"].iloc[lo:].str.len().sum())
    if held:
        yield search(pd.concat(held, ignore_index=True))


def _runs(doc: np.ndarray, start: np.ndarray) -> pd.DataFrame:
    """Spans of bytes that strings with these starts cover, one for each run of neighbouring starts."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    first = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1)) if len(doc) else np.empty(0, np.int64)
    last = np.append(first[1:], len(doc)) - 1 if len(doc) else first
    return pd.DataFrame({"doc_id": doc[first], "low": start[first], "high": start[last] + LENGTH})


def _strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest and place of every 100-byte string in the pieces."""
    for batch in batches:
        if batch.empty:
            continue
        length = batch["piece"].str.len().to_numpy(np.int64)
        count = length - LENGTH + 1
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at = np.repeat(np.cumsum(length) - length, count) + within
        gram = _grams(np.frombuffer(b"".join(map(bytes, batch["piece"])), np.uint8))
        yield pd.DataFrame(
            {
                "string": _digests(gram, at, LENGTH - GRAM + 1),
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), count),
                "low": np.repeat(batch["start"].to_numpy(), count) + within,
            }
        )


def _shared_in_crowds(texts: DataFrame) -> DataFrame:
    """Spans of the strings in ``texts`` that occur earlier in them, found by digest; no anchor meets in one task."""
    strings = stored(texts.mapInPandas(_strings, "string long, doc_id long, low int"), "crowded-strings")
    first = strings.groupBy("string").agg(F.min(F.struct("doc_id", "low")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = strings.join(first, "string").where(F.struct("doc_id", "low") != F.col("first"))
    return later.select("doc_id", "low", (F.col("low") + LENGTH).alias("high"))


def _first_texts(docs: DataFrame, distinct: DataFrame, anchors: DataFrame) -> DataFrame:
    """``anchor, doc_id, start, piece``: the bytes of each distinct piece with one of the anchors, where it occurs first."""
    wanted = (
        distinct.join(anchors, "anchor", "left_semi")
        .groupBy(F.col("first.doc_id").alias("doc_id"))
        .agg(F.collect_list(F.struct("anchor", F.col("first.start").alias("start"), "strings")).alias("wanted"))
    )
    one = F.col("one")
    cut = docs.join(wanted, "doc_id").select("doc_id", F.encode("text", "utf-8").alias("b"), F.explode("wanted").alias("one"))
    piece = F.substring("b", one["start"] + 1, one["strings"] + LENGTH - 1)
    return cut.select(one["anchor"].alias("anchor"), "doc_id", one["start"].alias("start"), piece.alias("piece"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, low, high``: spans of bytes covered by strings that occur earlier; spans may overlap."""
    found = docs.mapInPandas(_all_pieces, PIECE)
    distinct = found.groupBy("anchor", "digest").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.first("strings").alias("strings"), F.count(F.lit(1)).alias("copies")
    )
    distinct = stored(distinct, "distinct-pieces")
    copied = distinct.where("copies > 1").select("anchor", "digest", "first")
    copies = found.join(copied, ["anchor", "digest"]).where(F.struct("doc_id", "start") != F.col("first"))
    whole = copies.select("doc_id", F.col("start").alias("low"), (F.col("start") + F.col("strings") + LENGTH - 1).alias("high"))

    shared = stored(distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1"), "shared-anchors")
    texts = _first_texts(docs, distinct, shared.where(F.col("variants") <= CROWD))
    partly = texts.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_shared_in_collections, "doc_id long, low int, high int")
    spans = whole.union(partly)
    crowded = shared.where(F.col("variants") > CROWD)
    return spans if crowded.isEmpty() else spans.union(_shared_in_crowds(_first_texts(docs, distinct, crowded)))


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_bytes`` for every document.

    A byte is removed if it lies in a string of 100 bytes that also begins
    earlier: in a document with a smaller id, or before in the same one.  Strings
    are judged on the input, not on what is left, and never cross documents.
    ``kept_bytes`` may split a character.  A null text is empty.  Rows without an
    id come after all others, and rows that share an id are separate documents.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return by_row(docs, _without_repeats)


def _without_repeats(docs: DataFrame) -> DataFrame:
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list("low").alias("low"), F.collect_list("high").alias("high"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for d, t, low, high in zip(batch["doc_id"], batch["text"], batch["low"], batch["high"]):
                b = _bytes(t)
                depth = np.zeros(len(b) + 1, np.int64)
                if low is not None:
                    np.add.at(depth, low, 1)
                    np.add.at(depth, high, -1)
                removed = np.cumsum(depth)[:-1] > 0
                spans = int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1))
                rows.append((d, len(b), int(removed.sum()), spans, b[~removed].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"])

    return docs.join(spans, "doc_id", "left").mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary")
