"""Null and repeated ids, word-pair scores against a plain calculation, and the reports' columns and folds."""

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

from leavewise.llm import chat, exact_dedup, katz, minhash, mixing, repeats, reports
from leavewise.session import work_path

WORD = re.compile("[^\x20\x09-\x0d]+")
TEXTS = ["The cat sat on the mat", "the cat ran", "a dog sat on a mat the cat", None, "", " \n", "The CAT sat", "É é ß the end", "cat " * 40]


def tokens(text):
    return [*(WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))), None]


def plain_scores(training, texts):
    """Base score and backoff score of each text, by the definitions and with plain dictionaries."""
    words, pairs = Counter(), Counter()
    for t in training:
        words.update(tokens(t))
        pairs.update(zip(["<start>", *tokens(t)[:-1]], tokens(t)))

    def discounted(counts):
        d = katz.discounts(Counter(counts.values()))
        return {k: c * d[c - 1] if c <= len(d) else c for k, c in counts.items()}

    total = sum(words.values())
    p = {w: c / (total + 0.5) for w, c in discounted(words).items()}
    unknown = 1 - sum(p.values())
    kept, followers, seen = discounted(pairs), defaultdict(list), Counter()
    for (h, w), c in pairs.items():
        followers[h].append(w)
        seen[h] += c

    def chance(h, w):
        if (h, w) in pairs:
            return kept[h, w] / (seen[h] + 0.5)
        if h not in followers:
            return p.get(w, unknown)
        left = 1 - sum(kept[h, f] for f in followers[h]) / (seen[h] + 0.5)
        return left / (1 - sum(p[f] for f in followers[h])) * p.get(w, unknown)

    for t in texts:
        found = tokens(t)
        base = sum(math.log10((words[w] + 1) / (total + len(words) + 1)) for w in found)
        yield len(found), sum(w in words for w in found), base, sum(math.log10(chance(h, w)) for h, w in zip(["<start>", *found[:-1]], found))


def test_pair_model_scores_equal_a_plain_calculation(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    model = katz.fit(docs.where("doc_id < 6"))
    found = sorted(katz.score(docs, model).collect())
    for row, (n, known, base, score) in zip(found, plain_scores(TEXTS[:6], TEXTS), strict=True):
        assert (row.n_tokens, row.n_known) == (n, known)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and math.isclose(row.score, score, rel_tol=1e-9)


def test_null_ids_beside_document_zero(spark):
    # Invented texts: four copies of one passage, two of them without an id and two that share an id.
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(None, passage), (0, "short"), (4, passage), (None, passage), (4, passage), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    scored = katz.score(docs, katz.fit(docs)).collect()
    assert Counter((r.doc_id, r.n_tokens) for r in scored) == Counter((i, len(tokens(t))) for i, t in rows)

    cut = repeats.without_repeats(docs).collect()
    removed = Counter((r.doc_id, r.n_removed) for r in cut)
    assert removed == {(0, 0): 1, (4, 0): 1, (4, len(passage)): 1, (None, len(passage)): 2, (None, 0): 1}

    groups = minhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in groups) == {
        (0, 0, True): 1, (4, 4, True): 1, (4, 4, False): 1, (None, 4, False): 2, (None, None, True): 1
    }

    table = "digests_of_rows_without_ids"
    exact_dedup.open_index(spark, table, work_path(spark, table), buckets=2)
    exact = exact_dedup.deduplicate(docs, table, buckets=2).collect()
    assert Counter((r.doc_id, r.kept) for r in exact) == {(0, True): 1, (4, True): 2, (None, False): 2, (None, True): 1}
    spark.sql(f"DROP TABLE {table}")


def test_turns_without_a_conversation_id_are_one_conversation(spark):
    big = 2**60 + 1
    turns = [(None, 0, "user", "a"), (None, 1, "assistant", "b"), (0, 0, "user", "c"), (big, 0, "user", "d"), (big, 1, "user", "e")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").coalesce(1)
    found = {r.conv_id: r.n_turns for r in chat.read_back(chat.format_conversations(df)).collect()}
    assert found == {None: 2, 0: 1, big: 2}


def test_mix_reads_what_the_plan_gives_each_source(spark):
    rows = [(i, "big" if i % 10 else "small" if i % 20 else None, "w " * (1 + i % 9)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    size = Counter()
    for _, s, t in rows:
        size[s] += len(t.split())
    # The smallest source is read at most twice as often as the largest: (top / least) ** (1 - exponent) = 2.
    top = max(size.values())
    exponent = 1 - math.log(2) / math.log(top / min(size.values()))
    read = Counter()
    for r in mixing.mix_sources(docs, max_repeats=2.0).collect():
        read[r.source] += len(r.text.split())
    for s in size:
        assert read[s] == pytest.approx(size[s] * (size[s] / top) ** (exponent - 1), abs=40)


FOLDS = {"document_likelihoods": (7, 2), "document_languages": (5, 0), "document_toxicity": (3, 1)}
COLUMNS = {
    "token_digests": "doc_id n_tokens ids_sha256 decoded_sha256",
    "repeated_passages": "doc_id n_bytes n_removed n_spans kept_sha256",
    "document_likelihoods": "doc_id held_out n_tokens n_known train_tokens base_score score",
    "near_duplicate_groups": "doc_id n_shingles component_id kept",
    "document_languages": "doc_id held_out lang_pred score",
    "exact_duplicates": "doc_id keep_id group_size kept text_sha256",
    "benchmark_like_documents": "doc_id n_features weight score rank",
    "document_toxicity": "doc_id held_out score predicted",
}


@pytest.mark.parametrize("name", COLUMNS)
def test_reports_name_every_document_once_and_hold_out_their_fold(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = getattr(reports, name)(spark, folder)
    assert found.columns[: len(COLUMNS[name].split())] == COLUMNS[name].split()
    rows = found.collect()
    ids = [r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()]
    assert sorted(r.doc_id for r in rows) == sorted(ids)
    if name in FOLDS:
        folds, held = FOLDS[name]
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held) for r in rows)
