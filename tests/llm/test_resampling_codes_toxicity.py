"""Resampling, vector codes and toxicity against plain versions, on small rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from leavewise.llm import resampling, toxicity, vector_codes

TEXTS = [
    None, "", " \t\n", "...!", "One", "one two", "One two-three", "a b a b a b", "x" * 1000 + " b c", "y" * 127 + " zz " + "é" * 300 + " end A B",
    *(" ".join(random.Random(i).choices("alpha beta gamma delta Épsilon 中文 7".split(), k=5 + 7 * i)) for i in range(12)),
]


def plain_runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("at_once", [50_000, 4])
def test_run_hashes_are_crc32_also_across_pieces(monkeypatch, at_once):
    monkeypatch.setattr(resampling, "WORDS_AT_ONCE", at_once)
    found = [[] for _ in TEXTS]
    for rows, hashes in resampling.run_hashes(TEXTS):
        for i, h in zip(rows, hashes):
            found[i].append(int(h))
    assert [sorted(f) for f in found] == [sorted(zlib.crc32(r.encode()) for r in plain_runs(t)[1]) for t in TEXTS]


def test_resampling_equals_a_plain_version(spark):
    ids = [*range(len(TEXTS) - 3), 5, None, None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, TEXTS)], "doc_id long, text string, weight string")
    target = spark.createDataFrame([("alpha beta gamma",), (None,), ("delta alpha",)], "text string")
    rows = resampling.resample(docs, target, percent=50, min_words=12, buckets=50, seed=7).collect()

    def buckets(text):
        return [zlib.crc32(r.encode()) % 50 for r in plain_runs(text)[1]]

    s, t = Counter(b for x in TEXTS for b in buckets(x)), Counter(b for x in ("alpha beta gamma", "delta alpha") for b in buckets(x))
    S, T = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (S + 50) / ((s[b] + 1) * (T + 50)))) for b in range(50)}
    expected = []
    for i, text in zip(ids, TEXTS):
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets(text))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected.append((i, len(buckets(text)), weight, score, len(plain_runs(text)[0]) >= 12))
    assert Counter(tuple(r)[:4] for r in rows) == Counter(e[:4] for e in expected)
    eligible = sorted((e for e in expected if e[4]), key=lambda e: (-e[3], math.inf if e[0] is None else e[0]))
    drawn = sorted((r for r in rows if r["rank"]), key=lambda r: r["rank"])
    assert [tuple(r)[:4] for r in drawn] == [e[:4] for e in eligible[: len(eligible) // 2]]
    assert [r["rank"] for r in drawn] == list(range(1, len(drawn) + 1))
    assert resampling.resample(docs.limit(0), target).count() == 0
    assert {r["weight"] for r in resampling.resample(docs.where("text = ''"), target.limit(0)).collect()} == {0}


@pytest.mark.parametrize("largest", [2, 300, 1 << 29])
def test_access_tree_finds_the_first_of_the_nearest_entries(largest):
    rng = np.random.default_rng(largest)
    entries, x = rng.integers(-largest, largest, (200, 3)), rng.integers(-largest, largest, (1000, 3))
    away = ((x[:, None] - entries) ** 2).sum(axis=2)
    number, distance = vector_codes.AccessTree(entries).nearest(x)
    assert (number == away.argmin(axis=1)).all() and (distance == away.min(axis=1)).all()


def plain_codes(vectors, parts, entries, rounds):
    whole = [[math.floor(1024 * c) for c in v] for v in vectors]
    size = len(whole[0]) // parts
    cut = [[v[p * size : (p + 1) * size] for v in whole] for p in range(parts)]
    books = [[list(v) for v in part[:entries]] for part in cut]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for part, book in zip(cut, books):
            owners = [nearest(x, book)[1] for x in part]
            for i in set(owners):
                own = [x for x, o in zip(part, owners) if o == i]
                book[i] = [sum(c) // len(own) for c in zip(*own)]
    found = [[nearest(part[row], book) for part, book in zip(cut, books)] for row in range(len(whole))]
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    return [("".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f)) for f in found], digest


def test_vector_codes_equal_a_plain_version(spark):
    rng = random.Random(3)
    good = [(i, [round(rng.uniform(-1, 1), 1) for _ in range(8)], i % 3 or None) for i in range(60)] + [(60, [0.5] * 8, 1), (60, [0.5] * 8, 1)]
    odd = [(70, None, 1), (71, [None] + [0.0] * 7, 1), (72, [float("nan")] + [0.0] * 7, 1), (73, [float("inf")] + [0.0] * 7, 1), (74, [], 1), (75, [1.0], 1)]
    table = spark.createDataFrame([(*r, "x") for r in [*odd, *good]], "vec_id long, embedding array<double>, label int, code string").repartition(3)
    expected, digest = plain_codes([v for _, v, _ in good], 4, 16, 3)
    errors = Counter()
    for (_, _, label), (_, error) in zip(good, expected):
        errors[label] += error
    rows = vector_codes.compress(table, entries=16, rounds=3).collect()
    assert Counter((r.vec_id, r.code, r.error, r.label_error) for r in rows) == Counter((i, *e, errors[label]) for (i, _, label), e in zip(good, expected))
    assert {r.codebooks_sha256 for r in rows} == {digest}
    assert vector_codes.compress(table.where("vec_id >= 70 AND vec_id < 74")).count() == 0


def test_words_have_the_same_buckets_wherever_they_stand(monkeypatch):
    def sets(texts):
        return [s.tolist() for s in toxicity.bucket_sets(texts, len(texts))]

    texts = ["Größe zählt, doch", None, "", "12 !", "doch größe (ZäHLT)".replace("ZäHLT", "ZäHLT".lower()), "w " * 500 + "doch"]
    whole = sets(texts)
    assert whole[1] == whole[2] == whole[3] == [] and whole[0] == whole[4]
    monkeypatch.setattr(toxicity, "CHUNK_BYTES", 64)
    assert sets(texts) == whole


def test_toxicity_is_learned_from_toxic_and_unlabelled_text(spark):
    rng = random.Random(1)
    # Invented words; the last two stand for insults.
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]

    def text(toxic):
        return " ".join(rng.choices(words, k=80) + rng.choices(["zzgrob", "yyfies"], k=3 * toxic))

    known = [(i, text(i % 8 == 0), i % 8 == 0) for i in range(1200)]
    docs = spark.createDataFrame(known, "doc_id long, text string, toxic boolean")
    confirmed = docs.where("toxic AND doc_id % 16 = 0").select("doc_id")
    model = toxicity.fit(docs.drop("toxic"), confirmed, 1 / 8)
    held_out = [(i, text(i % 2), bool(i % 2)) for i in range(200)] + [(900, None, False), (901, "", False), (None, "yyfies " * 90_000, False)]
    rows = toxicity.with_toxicity(spark.createDataFrame(held_out, "doc_id long, text string, toxicity boolean"), model).collect()
    found = {r.doc_id: r.toxicity for r in rows}
    assert all((found[i] >= 0.7) == toxic for i, _, toxic in held_out if i is not None)
    assert found[900] == found[901] and found[None] >= 0.5
    unknown = toxicity.fit(docs.drop("toxic"), confirmed.limit(0), 0.25)
    assert toxicity.with_toxicity(docs.limit(3), unknown).select(F.round("toxicity", 6)).distinct().collect()[0][0] == 0.25
