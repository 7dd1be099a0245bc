"""Periodic runs, spelling variants and packing against brute-force versions. All texts are made up."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from edgeloom.llm.periodic_runs import find_periodic_runs, strongest_run, word_runs
from edgeloom.llm.retrieval_packing import pack_documents, pack_shard
from edgeloom.llm.spelling_variants import near_pairs, spelling_variants
from edgeloom.llm.word_tokens import WordTokens

ODD = [(1, None, "x", 1.0), (2, "", "x", 1.0), (3, " \n ", "x", 1.0), (3, " \n ", "x", 1.0), (None, "no id here", None, None)]
#: The last two columns have names that the operators use themselves.
DOCS = "doc_id bigint, text string, word string, n double"


def every_run(words):
    """All maximal runs, by trying every period at every place."""
    n, found = len(words), []
    for p in range(1, n // 4 + 1):
        i = 0
        while i < n - p:
            j = i
            while j < n - p and words[j] == words[j + p]:
                j += 1
            length = j - i + p
            if length >= max(6, 4 * p):
                smaller = any(all(words[k] == words[k + q] for k in range(i, i + length - q)) for q in range(1, p))
                found += [] if smaller else [(i, length, p)]
            i = max(j, i + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def looped_words(rng):
    words = []
    for _ in range(rng.randint(1, 6)):
        letters, period = rng.choice([2, 3, 8, 50]), rng.choice([1, 2, 3, 5, 15, 16, 17, 31, 32, 33, 63, 64, 70])
        part = [rng.randrange(letters) for _ in range(period)]
        words += (part * 7)[: rng.randint(1, int(period * rng.choice([2, 4, 4.2, 6])))]
        words += [rng.randrange(letters) for _ in range(rng.choice([0, 1, 3, 20]))]
    return words


def test_word_runs():
    rng = random.Random(1)
    for _ in range(300):
        words = looped_words(rng)
        assert word_runs(np.array(words, np.int64)) == every_run(words)


def test_runs_of_documents(spark):
    rng = random.Random(2)
    texts = [[f"w{x}" for x in looped_words(rng)] for _ in range(40)] + [[str(i) for i in range(30_000)] * 4]
    rows = [*ODD, *((10 + i, " \t".join(words), "x", 1.0) for i, words in enumerate(texts))]
    found = find_periodic_runs(spark.createDataFrame(rows, DOCS))
    found = found.withColumn("best", strongest_run(found.run_starts, found.run_lengths, found.run_periods)).collect()
    assert len(found) == len(rows) and all(r.word in ("x", None) for r in found)
    for r in found:
        if r.doc_id is None or r.doc_id < 10:
            assert (r.run_starts, r.best, r.collapsed_text) == ([], None, r.text.strip() if r.text else "")
            continue
        words = texts[r.doc_id - 10]
        runs = every_run(words) if len(words) < 5000 else [(0, 120_000, 30_000)]
        assert list(zip(r.run_starts, r.run_lengths, r.run_periods, strict=True)) == runs
        best = min(runs, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=None)
        assert (tuple(r.best) if r.best else None) == best
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_spelling_variants(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(4, 8))): 1 + int(30 / rng.randint(1, 30)) for _ in range(500)}
    listed = [w.replace("a", "A") if i % 2 else w for w, n in words.items() for i in range(n)]
    rows = [*ODD, *((i, "9".join(listed[i::50]), "x", 1.0) for i in range(50))]
    got = {r.word: r for r in spelling_variants(spark.createDataFrame(rows, DOCS)).collect()}
    words = {w: n for w, n in words.items() if n >= 3 and len(w) >= 5}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    form, count = {}, {}
    for w, n in words.items():
        others = sorted((-words[x], x) for x in words if near(w, x))
        count[w] = len(others)
        if others and -others[0][0] >= 2 * n:
            form[w] = others[0][1]
    assert set(got) == set(words) and len(form) > 20
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        assert tuple(got[w]) == (w, form.get(w), root, n, count[w], words.get(form.get(w)))


def test_near_words_meet_without_passing_through_the_driver(spark):
    words = spark.createDataFrame([("house", 9), ("houses", 4), ("mouse", 3)], "word string, n bigint")
    pairs = near_pairs(words)
    assert {(r.a, r.b) for r in pairs.collect()} == {("house", "houses"), ("house", "mouse")}
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_no_rows(spark):
    none = spark.createDataFrame([], DOCS)
    assert find_periodic_runs(none).isEmpty() and spelling_variants(none).isEmpty()


@pytest.fixture(scope="module")
def tokenizer():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def test_word_tokens_equal_whole_texts(tokenizer):
    rng = random.Random(4)
    signs = [*"abcXYZ'sтé×÷.,,..!?_-  \n\t\r\x1c09²½", " ", "é", "İ", "Σ", "ß", "'S", "<|endoftext|>", "…", "»", "中", "\x85"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(3000)]
    whole = Tokenizer.from_str(tokenizer)
    want = [whole.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in WordTokens(tokenizer).texts(texts)] == want


def test_packing_keeps_every_token_once(spark, tokenizer):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["red", "Blue,", "green.", "été"], k=rng.choice([1, 30, 400]))) for _ in range(60)] + ["long " * 9000]
    rows = [*ODD, *((10 + i, text, "x", 1.0) for i, text in enumerate(texts))]
    docs = spark.createDataFrame(rows, DOCS)
    assert pack_documents(docs.limit(0), tokenizer, 1).isEmpty()
    pieces = pack_documents(docs, tokenizer, 1, most=256, shard_tokens=5000).collect()
    whole, by_doc, by_sequence = Tokenizer.from_str(tokenizer), {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for doc_id, text, *_ in rows:
        if doc_id != 3:  # two rows share this id
            own = sorted(by_doc[doc_id], key=lambda p: p.start)
            ids = np.concatenate([np.frombuffer(p.token_ids, "<u4") for p in own]).tolist()
            assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 1]
            assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
    assert len(by_doc[3]) == 2
    sizes = []
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        sizes.append(sum(p.length for p in own))
    assert max(sizes) == 256 and sum(s < 256 for s in sizes) <= len({p.sequence_id >> 32 for p in pieces})


def test_like_documents_stand_together():
    texts = [np.array([topic * 100 + k for k in range(50)], np.uint16) for topic in (1, 2, 3, 1, 2, 3)]
    pieces = pack_shard(texts, np.ones(500), 100)
    assert {frozenset(p[0] for p in pieces if p[3] == s) for s in range(3)} == {frozenset(x) for x in ((0, 3), (1, 4), (2, 5))}
