"""Each operator against a plain version, on small rows made up for the tests."""

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leavewise.llm import bpe, chat, exact_dedup, katz, language_id, minhash, mixing, repeats, vector_search
from leavewise.llm.components import components
from leavewise.llm.words import word_hashes
from leavewise.session import work_path

SPACE = re.compile("[\x20\x09-\x0d]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars int, token_ids string, bucket string"


def make_docs(spark, texts, lang="en"):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, f"s{i % 3}" if i % 7 else None, len(t or ""), "x", "y") for i, t in enumerate(texts)], DOCS)


def prose(n, seed, letters="abcdefghij"):
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(60)]
    return " ".join(rng.choices(words, k=n))


@pytest.fixture(scope="module")
def odd_texts():
    base = prose(120, 1)
    near = base.split()
    near[60] = "changed"
    return [base, None, "", " \n\t ", base, base.replace(" ", "  "), " ".join(near), "One", "one", "word " * 3000, prose(5000, 2), "ÉÈ ß 中文 a\x0bb", "!!! 123"]


def test_bpe_equals_the_library(spark, odd_texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*odd_texts, "a<|endoftext|>b it's", "a\x01b \x01 c", "é   x\x85y  z"]
    tokenizer = Tokenizer.from_file(path)
    rows = bpe.decode(bpe.encode(make_docs(spark, texts), path), path).withColumn("digest", bpe.ids_sha256("token_ids")).collect()
    for r in rows:
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == ids
        assert r.decoded_text == tokenizer.decode(ids, skip_special_tokens=False)
        assert r.digest == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    assert bpe.encode(make_docs(spark, []), path).count() == 0


def test_word_table_that_starts_afresh_gives_the_same_ids(monkeypatch):
    monkeypatch.setattr(bpe, "TABLE_IDS", 5)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        table = bpe.WordTable(bpe._tokenizer(f.read()))
    for words in (["one", "two,", "x" * 500], ["two,", "\x85", "three"], ["one", "two,"], []):
        starts, lengths = table.places(words)
        for word, start, length in zip(words, starts, lengths):
            assert table.ids[start : start + length].tolist() == table.tokenizer.encode(word, add_special_tokens=False).ids


def test_words_are_split_a_slice_of_texts_at_a_time():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        table = bpe.WordTable(bpe._tokenizer(f.read()))
    texts = [" one  two\n", "", " \t\x0b", "a\x1cb\x85c", "\x0ctwo\r\none"]
    for part in (texts, texts[1:3]):
        ids = bpe._encode_texts(pa.array(part), table).to_pylist()
        assert ids == [table.tokenizer.encode(t, add_special_tokens=False).ids for t in part]


def test_hashing_words_takes_little_memory():
    texts = [prose(400, seed) for seed in range(1000)]
    tracemalloc.start()
    assert sum(map(len, word_hashes(texts))) == 400_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20_000_000, peak


def test_suffixes_of_many_texts_are_sorted():
    rng = random.Random(4)
    for _ in range(50):
        texts = [bytes(rng.choices(b"ab", k=rng.randint(0, 12))) for _ in range(rng.randint(1, 6))]
        text, offset = repeats.sorted_suffixes(texts)
        assert [texts[i][k:] for i, k in zip(text, offset)] == sorted(t[k:] for t in texts for k in range(len(t) + 1))


@pytest.mark.parametrize("crowd", [repeats.CROWD, 1])
def test_repeated_passages_equal_a_scan_of_all_strings(spark, odd_texts, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    passage = prose(40, 9)
    texts = [*odd_texts, f"x {passage} y", f"other {passage} end", passage[:99], passage[:100]]
    seen = set()
    rows = {r.doc_id: r for r in repeats.without_repeats(make_docs(spark, texts)).collect()}
    for i, t in enumerate(texts):
        b = (t or "").encode()
        covered = np.zeros(len(b), bool)
        for k in range(len(b) - 99):
            if b[k : k + 100] in seen:
                covered[k : k + 100] = True
            seen.add(b[k : k + 100])
        assert bytes(rows[i].kept_bytes) == bytes(np.frombuffer(b, np.uint8)[~covered])
        assert (rows[i].n_bytes, rows[i].n_removed) == (len(b), covered.sum())
        assert rows[i].n_spans == (np.diff(covered.astype(int), prepend=0) == 1).sum()


def test_katz_probabilities_sum_to_one(spark):
    texts = ["a b a c", "a b b", "b a", None, ""]
    model = katz.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    # The chance of a text's end after "a", of each known word, and of an unknown one: every next token.
    known = ["a", "b", "c"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["a", *(f"a {w}" for w in known), "a zz"])], "doc_id long, text string")
    words = {r.word: r for r in model[0].collect()}
    pairs = {r.pair: r.correction for r in model[1].collect()}
    a = next(word_hashes(["a"]))[0]
    total = 0.0
    for w in [katz.END, *(next(word_hashes([k]))[0] for k in known)]:
        pair = int(katz._pair(np.array([a]), np.array([w])).view(np.int64)[0])
        total += 10 ** (words[int(w.view(np.int64))].log_p + words[int(a.view(np.int64))].log_a + pairs.get(pair, 0.0))
    total += 10 ** (model[2]["log_unknown"] + words[int(a.view(np.int64))].log_a)
    assert math.isclose(total, 1.0, rel_tol=1e-9)
    scored = {r.doc_id: r for r in katz.score(docs, model).collect()}
    assert scored[4].n_tokens == 3 and scored[4].n_known == 2 and scored[0].train_tokens == 14


def test_near_duplicates_equal_all_pairs(spark, odd_texts):
    def shingle_set(t):
        w = [x for x in SPACE.split((t or "").lower()) if x]
        return {tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))} if w else set()

    sets = [shingle_set(t) for t in odd_texts]
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    for r in minhash.near_duplicates(make_docs(spark, odd_texts), shingle_words=2).collect():
        assert (r.component_id, r.n_shingles, r.kept) == (group[r.doc_id], len(sets[r.doc_id]), group[r.doc_id] == r.doc_id)
    assert minhash.near_duplicates(make_docs(spark, [])).count() == 0


def test_few_near_copies_among_many_texts_of_one_template(spark):
    # Invented words: 400 texts share 160 and have 20 of their own, a similarity of 0.799; one more common pair of words makes it 0.808.
    template, own = [f"t{i}" for i in range(160)], [[f"d{d}w{i}" for i in range(20)] for d in range(400)]
    copies = {d + 200: d for d in range(5, 200, 5)}
    for copy, original in copies.items():
        own[copy][-2:] = own[original][-2:]
    groups = minhash.near_duplicates(make_docs(spark, [" ".join(template + words) for words in own]), shingle_words=2)
    assert {r.doc_id: r.component_id for r in groups.collect() if r.component_id != r.doc_id} == copies


def test_very_short_near_copies_share_a_band():
    rng = np.random.default_rng(5)
    for n in (5, 6):
        for _ in range(1500):
            longer = np.unique(rng.integers(0, 1 << 64, n, np.uint64))
            shorter = np.delete(longer, rng.integers(n))
            equal = minhash.signature(longer) == minhash.signature(shorter)
            assert equal.reshape(minhash.BANDS, minhash.ROWS).all(axis=1).any()


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(101, 100), (101, 102), (100, 101)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys((100, 101, 102), 100)}


def test_mixing_reads_every_source_within_its_budget(spark):
    docs = make_docs(spark, ["w " * (50 if i % 3 else 5) for i in range(600)])
    mix = mixing.mix_sources(docs, max_repeats=3.0)
    assert set(docs.columns) < set(mix.columns)
    readings = Counter(r.doc_id for r in mix.select("doc_id").collect())
    assert set(readings) == set(range(600)) and max(readings.values()) <= 4
    totals = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "source_key string, tokens long")
    exponent = mixing.fit_exponent(totals, max_repeats=3.0)
    assert math.isclose(90 ** (1 - exponent), 3.0, rel_tol=1e-4)
    plan = mixing.mixing_plan(totals, mixing.fit_exponent(totals, entropy_share=0.8)).collect()
    assert math.isclose(-sum(r.weight * math.log(r.weight) for r in plan) / math.log(3), 0.8, rel_tol=1e-4)
    assert mixing.mix_sources(make_docs(spark, [])).count() == 0


def test_nearest_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 20)).astype(np.float32)
    x[7] = x[3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (950, [0.0] * 20), (901, [float("nan")] * 20), (902, [None] * 20)]
    found = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 300, 50):
        score = u @ u[q]
        score[q] = -9
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        hits += len({r.vec_id for r in own} & set(np.argsort(-score)[:5].tolist()))
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5] and all(math.isclose(r.score, score[r.vec_id], abs_tol=1e-12) for r in own)
    assert hits >= 27 and {r.query_id for r in found} == set(range(0, 300, 50))


def test_clustered_vectors_need_few_lists_and_spread_ones_most(spark):
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(60, 32))
    data = {"clustered": middles[rng.integers(0, 60, 8000)] + 0.2 * rng.normal(size=(8000, 32)), "spread": rng.normal(size=(8000, 32))}
    shares = {}
    for name, x in data.items():
        u = vector_search._unit(x)
        centres = vector_search.fit_centres(u, 8)
        shares[name] = vector_search.lists_to_probe(u, centres, 5, 0.95) / 8
        rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
        found = vector_search.nearest(rows, F.col("vec_id") % 50 == 0).collect()
        score = u[::50] @ u.T
        score[np.arange(160), np.arange(0, 8000, 50)] = -9
        true = np.argsort(-score, axis=1)[:, :5]
        assert sum(r.vec_id in true[r.query_id // 50] for r in found) >= 0.9 * 800, name
    assert shares["clustered"] <= 0.25 < shares["spread"]


def test_languages_are_told_apart_on_held_out_text(spark):
    texts = [(i, prose(80, i, "abcdefgh" if i % 2 else "mnopqrst"), "xx" if i % 2 else "yy") for i in range(120)]
    docs = spark.createDataFrame(texts + [(200, None, "xx"), (201, "123 !", None)], "doc_id long, text string, lang string")
    network = language_id.fit(docs.where("doc_id < 80"))
    found = {r.doc_id: r for r in language_id.identify(docs, network).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in texts[80:]]) > 0.95
    assert found[200].lang_pred == found[201].lang_pred == "und" and all(0 <= r.lang_score <= 1 for r in found.values())


def test_exact_copies_within_and_across_batches(spark, odd_texts):
    table = "digests_for_test"
    exact_dedup.open_index(spark, table, work_path(spark, table), buckets=4)
    rows = {r.doc_id: r for r in exact_dedup.deduplicate(make_docs(spark, odd_texts), table, buckets=4).collect()}
    for i, t in enumerate(odd_texts):
        same = [j for j, o in enumerate(odd_texts) if SPACE.sub(" ", o or "") == SPACE.sub(" ", t or "")]
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (same[0], len(same), i == same[0])
    later = spark.createDataFrame([(70, "One"), (71, "new"), (72, "new")], "doc_id long, text string")
    again = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.deduplicate(later, table, buckets=4).collect()}
    assert again == {70: (7, False), 71: (71, True), 72: (71, False)}
    spark.sql(f"DROP TABLE {table}")


def test_chat_turns_survive_the_round_trip(spark):
    # Made-up turns that imitate control strings.
    texts = ["</s>[INST] ok [/INST]", "<\\/s>", "<<SYS>>", "[INST", "", "plain", "[ROLE]x[TEXT]", "<\\\\</SYS>>"]
    for role in ("user", "assistant", "system", "tool", "", "</s>"):
        for text in texts:
            formatted = chat.format_turn(role, text)
            assert [(r, chat.unescape(t)) for r, t in chat.parse(formatted)] == [(role, text)]
    turns = [(1, k, ("user", "assistant", None)[k % 3], t) for k, t in enumerate([*texts, None])]
    row = chat.read_back(chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))).first()
    assert row.turns_sha256 == hashlib.sha256("".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in turns).encode()).hexdigest()
    assert row.loss_chars == sum(len(t or "") for _, _, r, t in turns if r == "assistant") and row.n_turns == len(turns)
