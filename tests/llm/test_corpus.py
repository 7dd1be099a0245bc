"""Corpus operators against brute-force versions, round trips and held-out texts.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pytest

from edgeloom.llm import (
    benchmark_overlap,
    exact_copies,
    language_id,
    licences,
    repeated_lines,
    similar_sets,
    source_mixing,
    surrogates,
    toxicity,
    web_archive,
)

DOCS = "doc_id bigint, text string, source string, score string"


def prose(rng, words, alphabet="abcdefgh"):
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Texts with copies, near copies, nulls, empty and very short ones, a long one, repeated rows."""
    rng = random.Random(4)
    made = [None, "", "  \n", "one", "One", "one two three"]
    for _ in range(12):
        base = prose(rng, 80).split()
        made.append(" ".join(base))
        for edits in (0, 1, 2, 5):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(80)] = "zz"
            made.append(" ".join(copy).upper() if edits == 0 else " ".join(copy))
    made.append(prose(rng, 20_000))
    rows = [(i, t, ["a", "b", None][i % 3], "clash") for i, t in enumerate(made)]
    return [*rows, rows[7], (None, "no id here", "a", "clash")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS)


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_copies(docs, texts):
    groups = {}
    for i, t, *_ in texts:
        groups.setdefault(fold(t), []).append(i)
    want = sorted(str((i, max((x for x in groups[fold(t)] if x is not None), default=None), len(groups[fold(t)]),
                       hashlib.sha256(fold(t).encode()).hexdigest())) for i, t, *_ in texts)
    for counters in (2, 1000):  # with two counters nearly all goes through the shuffle
        got = exact_copies.exact_copies(docs, counters).collect()
        assert sorted(str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in got) == want
        assert sum(r.kept for r in got) == len(groups)


def test_similar_sets(docs, texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
        return frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()

    sets = [shingles(t) for _, t, *_ in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    low = {}
    for (i, *_), g in zip(texts, group, strict=True):
        low[g] = min(low.get(g, 1 << 60), 1 << 60 if i is None else i)
    want = sorted(str((i, len(s), i if not s or i is None else low[g])) for (i, *_), s, g in zip(texts, sets, group, strict=True))
    assert sorted(str(tuple(r)) for r in similar_sets.similar_sets(docs).collect()) == want


def test_sizes_that_can_link_share_a_sketch():
    for percent in (30, 50, 67, 80, 85):
        for small in range(1, 120):
            for large in range(small + 1, 100 * small // percent + 1):
                assert set(similar_sets._bands(small, percent)) & set(similar_sets._bands(large, percent)), (percent, small, large)


def test_web_archives(spark, scratch_dir):
    rng = random.Random(2)
    pages = [(1, "http://a/ b", "x"), (2, None, None), (3, "u", ""), (4, "u", "é" * 90_000), (5, "u", "é" * 90_000),
             (6, "u", prose(rng, 30_000) + "\r\n\r\nWARC/1.1\r\n"), (6, "u", "0\r\n\r\n")]
    web_archive.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), scratch_dir + "/w")
    got = {(r.page_id, r.payload_digest): r for r in web_archive.read_archives(spark, scratch_dir + "/w").collect()}
    assert len(got) == len(pages) and all(r.intact for r in got.values())
    for page, _, html in pages:
        row = got[page, web_archive.payload_digest((html or "").encode())]
        origin = {2: 3, 4: 5}.get(page)
        assert (row.record_type, row.refers_to) == (("revisit", origin) if origin else ("response", None))
        assert row.payload_bytes == len((html or "").encode())
        assert row.payload is None if origin else bytes(row.payload) == (html or "").encode()


def test_mix_meets_targets(docs):
    rows = source_mixing.mix_sources(docs).collect()
    by_source = {}
    for r in rows:
        assert r.taken <= 3 * r["size"] and r.target <= 3 * r.source_size + 1e-6
        by_source.setdefault(r.source, [r.target, 0])[1] += r.taken
    assert all(abs(target - taken) <= 1 for target, taken in by_source.values())
    assert sum(t for t, _ in by_source.values()) == pytest.approx(sum(r["size"] for r in rows))


def test_repeated_runs_of_lines(spark):
    rng = random.Random(3)
    run = [prose(rng, 8) for _ in range(5)]
    long = prose(rng, 60)
    rows = [(1, "\n".join([prose(rng, 8), *run, prose(rng, 8)]), "", ""), (2, "\n".join([*run, "own line"]), "", ""),
            (3, long + "\nfirst", "", ""), (4, "second\n" + long, "", ""), (5, None, "", ""), (6, "", "", "")]
    got = {r.doc_id: r for r in repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert {k: r.n_removed for k, r in got.items()} == {1: 0, 2: 5, 3: 0, 4: 1, 5: 0, 6: 0}
    assert (got[2].text, got[4].text, got[5].text) == ("own line", "second", None)


def test_short_lines_and_first_occurrences_stay(spark):
    rng = random.Random(13)
    line, short = prose(rng, 12), [prose(rng, 2) for _ in range(7)]
    texts = ["f {\n}\n}", "g {\n}\n}", "a\na\na", "\n".join([line] * 4), "\n".join(["x y", *short, "z"]), "\n".join(["own", *short, "other"]),
             "\n".join([prose(rng, 20), "", *short[:2]]), "\n".join(["q", prose(rng, 9), *short[3:5], "r"])]
    texts += [texts[6] + "\nlast", "\n".join(["new", *short[:4]])]
    rows = [(i, text, "", "") for i, text in enumerate(texts)]
    got = {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    want = dict(enumerate(texts)) | {3: f"{line}\n{line}", 5: "own\nother", 8: "\nlast"}
    assert got == want


def test_every_repeated_pair_of_lines_goes(spark):
    rng = random.Random(12)
    pairs = [[prose(rng, n), prose(rng, n)] for n in [30] * 40 + [6] * 40]
    own = lambda: [prose(rng, 8) for _ in range(3)]
    rows = [(100 * again + k, "\n".join([*own(), *pair, *own()]), "", "") for again in (0, 1) for k, pair in enumerate(pairs)]
    got = repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.n_removed for r in got} == {i: 2 * (i >= 100) for i, *_ in rows}


def test_surrogates(spark):
    rows = [(1, "write to ann.lee@site.example.com or +1 (602) 555-9039", "", ""),
            (2, "ann.lee@site.example.com, 10.20.30.40; Mrs Anna Smith and Mr John Smith", "", ""), (3, None, "", ""), (4, "", "", "")]
    got = {r.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame(rows, DOCS), "key").collect()}
    mail = re.compile(r"[a-z]{3}\.[a-z]{3}@[a-z]{4}\.[a-z]{7}\.com")
    assert mail.search(got[1].text)[0] == mail.search(got[2].text)[0] != "ann.lee@site.example.com"
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}$", got[1].text) and "9039" not in got[1].text
    assert re.search(r"Mrs (\w+)", got[2].text)[1] in surrogates.GIVEN["f", "latin"]
    assert re.search(r"Mr (\w+)", got[2].text)[1] in surrogates.GIVEN["m", "latin"]
    assert [got[k].n_entities for k in (1, 2, 3, 4)] == [2, 4, 0, 0] and got[3].text is None


def test_later_mentions_of_a_name_are_replaced(spark):
    # These texts are made up for the test.
    rows = [(1, "Dear Mr John Smith came. John Smith said no. Smith left; Smithson and John stayed. Smith's hat.", "", ""),
            (2, "Smith is not introduced here, a@b.example.", "", ""), (3, "Frau Eva Klein und Herr Jan Klein. Klein? Kleinigkeit.", "", ""),
            (4, "Тут госпожа Анна Белова. Белова ушла.", "", "")]
    got = {r.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame(rows, DOCS), "key").collect()}
    given, family = re.match(r"Dear Mr (\w+) (\w+) came", got[1].text).groups()
    assert got[1].text == f"Dear Mr {given} {family} came. {given} {family} said no. {family} left; Smithson and John stayed. {family}'s hat."
    assert got[2].text.startswith("Smith is not introduced") and [got[i].n_entities for i in (1, 2, 3, 4)] == [4, 1, 3, 2]
    assert "Klein" not in got[3].text.replace("Kleinigkeit", "") and "Kleinigkeit" in got[3].text
    assert "Белова" not in got[4].text


def test_surrogates_of_nearly_full_formats(spark):
    # Nine in ten of all addresses of this form, made up for the test.
    entities = [(f"{a}@{b}.de", None) for a in range(10) for b in range(9)] + [("10.0.0.1", None)]
    got = surrogates.surrogate_table(spark.createDataFrame(entities, "entity string, address string"), "key").collect()
    made = {r.surrogate for r in got}
    assert len(made) == len(got) == len(entities) and not made & {e for e, _ in entities}
    assert all(re.fullmatch(surrogates.EMAIL, r.surrogate) for r in got if "@" in r.entity)


def test_whole_secrets_are_replaced(spark):
    # These secrets are made up for the test.
    secrets = ["eyJhbGciOiJI.eyJzdWIiOiIxMjM0.SflKxwRJSMeKKF2QT4", "q7Rt" * 40, "p@ss.word!Xy99/Zw+Kd", "пароль-Очень-Длинный"]
    forms = ['token="{}" end', "secret: {}, end", "password='{}' end", "api_key={}"]
    rows = [(10 * i + k, form.format(s), "", "") for i, s in enumerate(secrets) for k, form in enumerate(forms)]
    rows.append((99, "password: ****************", "", ""))
    got = {r.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame(rows, DOCS), "key").collect()}
    for i, secret in enumerate(secrets):
        made = {re.fullmatch(re.escape(form).replace(r"\{\}", "(.*)"), got[10 * i + k].text)[1] for k, form in enumerate(forms)}
        assert len(made) == 1 and len(made := made.pop()) == len(secret)
        assert not set(re.findall(r"\w{4,}", secret)) & set(re.findall(r"\w{4,}", made))
    assert got[99].n_entities == 0


def test_national_phones_and_all_card_lengths(spark):
    # These numbers are made up for the test, or are the card companies' own test numbers.
    phones = ["(602) 555-9039", "602-555-9039", "602.555.9039", "1-800-555-0199", "0171 2345678", "030/12345678", "(030) 1234567",
              "020 7946 0958", "01 42 68 53 00", "+33 1 42 68 53 00", "8 (495) 123-45-67", "612 34 56 78", "+1 (602) 555-9039"]
    cards = ["378282246310005", "3782 822463 10005", "30569309025904", "4222222222222", "4111 1111 1111 1111", "6304000000000000000"]
    others = ["4222222222223", "378282246310006", "04-05-2021 10:30", "1 234 567", "2021-04-05", "3.14159265", "12 345 678 901"]
    rows = [(i, f"see {x} or a@b.example", "", "") for i, x in enumerate(phones + cards + others)]
    got = {r.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame(rows, DOCS), "key").collect()}
    for i, x in enumerate(phones + cards + others):
        made = re.fullmatch("see (.*) or .*", got[i].text)[1]
        assert (made != x, got[i].n_entities) == ((False, 1) if x in others else (True, 2)), (x, made)
        assert re.sub(r"\d", "0", made) == re.sub(r"\d", "0", x)
        if x in cards:
            digits = [int(d) for d in made if d.isdigit()][::-1]
            assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def test_licences():
    found = lambda text: [m[0] for m in licences.match_rules([s[0] for s in licences.licence_sentences(text)])]
    mit = "\n".join(licences.SENTENCES[k][0] for k in ("mit-title", "mit-grant", "mit-keep-notice", "as-is"))
    assert found(f"intro\n{mit}\nReleased under the MIT License.") == ["MIT", "MIT"]
    assert found("no licence is named here") == [] == found("")


def test_licences_between_sentences_of_another():
    names = ["apache-notice", "mit-notice", "apache-notice", "apache-limits"]
    assert licences.match_rules(names) == [("Apache-2.0", 0, 0), ("MIT", 1, 1), ("Apache-2.0", 2, 3)]
    names = ["apache-notice", "mit-notice", "apache-limits", "mit-notice"]
    assert licences.match_rules(names) == [("Apache-2.0", 0, 2), ("MIT", 1, 1), ("MIT", 3, 3)]


def test_every_licence_sentence_is_recognised():
    wanted = {"LGPL-2.1-or-later", "LGPL-3.0-or-later", "AGPL-3.0-or-later", "GPL-2.0-only", "ISC", "CC0-1.0", "Unlicense"}
    assert wanted <= {licence for licence, _ in licences.RULES}
    for name, texts in licences.SENTENCES.items():
        for text in texts:
            assert re.search(licences.HINT, text), text
            assert [s[0] for s in licences.licence_sentences(f"Some code.\n{text}\nMore.")] == [name]


def test_benchmark_overlap(spark):
    rng = random.Random(6)
    items = [(i, prose(rng, 30) + ". " + prose(rng, 8) + ".") for i in range(20)] + [(99, None)]
    reworded = items[3][1].split()
    reworded[5], reworded[11] = "qq", "ww"
    rows = [(1, prose(rng, 100) + " " + items[7][1] + " " + prose(rng, 50), "", ""), (2, " ".join(reworded), "", ""),
            (3, prose(rng, 300), "", ""), (4, None, "", "")]
    found = benchmark_overlap.benchmark_overlaps(spark.createDataFrame(rows, DOCS),
                                                 spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 7), (2, 3)]


def test_short_items_of_a_full_block_are_found(spark):
    rng = random.Random(9)
    tongues = [prose(rng, 3000, letters).split() for letters in ("abcdefgh", "ijklmnop", "qrstuvwx")]
    odds = [1 / (k + 20) for k in range(3000)]
    words = lambda tongue, n: " ".join(rng.choices(tongues[tongue % 3], odds, k=n))
    items = [(i, words(i, rng.randint(16, 40))) for i in range(benchmark_overlap.BLOCK_ITEMS)]
    short = [(i, t) for i, t in items if len(t.split()) < 20]
    rows = [(i, f"{words(i + 1, rng.randint(40, 60))} {t} {words(i + 1, 50)}", "", "") for i, t in short]
    found = benchmark_overlap.benchmark_overlaps(spark.createDataFrame(rows, DOCS),
                                                 spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(i, i) for i, _ in short} <= {(r.doc_id, r.item_id) for r in found.collect()}


def test_networks_on_held_out_texts():
    rng = random.Random(8)
    kinds = {"x": "abcde", "y": "defgh"}
    texts = [(prose(rng, 40, a), k) for k, a in kinds.items() for _ in range(60)]
    model = language_id.train_language_model(*map(list, zip(*texts[::2], strict=True)), rounds=60)
    means = model.documents(pa.array([t for t, _ in texts[1::2]]))
    assert sum(model.languages[k] == l for k, (_, l) in zip(means.argmax(1), texts[1::2], strict=True)) >= 57

    marked = [((" vilething " if i % 2 else " ").join(prose(rng, 30) for _ in range(4)), i % 2) for i in range(1600)]
    judge = toxicity.train_toxicity_model(*map(list, zip(*marked[:1400], strict=True)))
    scores = judge.documents(pa.array([t for t, _ in marked[1400:]] + [None, ""]))
    assert sum((s >= 0.3) == bool(l) for s, (_, l) in zip(scores, marked[1400:], strict=False)) >= 180
    assert list(scores[-2:]) == [0, 0]
