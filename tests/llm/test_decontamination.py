import random
import tracemalloc

import numpy as np
import pytest

from viewpulse.llm import decontamination as D


def _fewest_edits(item, text):
    """Full table: item against any part of text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        fresh = [i]
        for j, b in enumerate(text, 1):
            fresh.append(min(row[j - 1] + (a != b), row[j] + 1, fresh[-1] + 1))
        row = fresh
    return min(row)


def _edited(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        kind = rng.choice("rid")
        if kind == "r":
            chars[at] = rng.choice("xyz")
        elif kind == "i":
            chars.insert(at, rng.choice("xyz"))
        else:
            del chars[at]
    return "".join(chars)


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))


def test_banded_alignment_matches_the_full_table():
    rng = random.Random(1)
    for _ in range(60):
        item = _words(rng, 8)
        edits = rng.randint(0, 6)
        before, after = "".join(rng.choices("abc", k=rng.randint(0, 4))), "".join(rng.choices("abc", k=rng.randint(0, 4)))
        text = before + _edited(rng, item, edits) + after
        full = _fewest_edits(item, text)
        got = D.edit_distance_within(item.encode(), text.encode(), 4)
        assert got == (full if full <= 4 else None)


def test_leaks_match_brute_force(spark):
    rng = random.Random(2)
    items = [(i, _words(rng, rng.randint(10, 40))) for i in range(12)] + [(90, None), (91, "short"), (92, "")]
    docs, rate = [], 0.05
    for n in range(120):
        body = _words(rng, rng.randint(0, 60))
        if n % 2:
            item = items[rng.randrange(12)][1]
            leak = _edited(rng, item, rng.choice([0, 0, 1, 2, 4, 9]))
            body = rng.choice(["", body + " "]) + rng.choice([leak, leak.upper(), leak.replace(" ", "\n")]) + " " + _words(rng, 9)
        docs.append((n, body, "x"))
    docs += [(500, None, "x"), (501, "", "x"), (502, _words(rng, 30_000) + " " + items[3][1], "x"), (None, items[4][1], "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item long".replace("item long", "item string"))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in D.find_leaks(frame, "doc_id", "text", table, "item_id", "text").collect()}
    expected = {}
    for d, text, _ in docs:
        for i, item in items:
            if not item or len(item) < 32:
                continue
            a, b = D.plain(item).decode(), D.plain(text).decode()
            budget = int(len(a) * rate)
            edits = 0 if a in b else _fewest_edits(a, b) if len(b) < 2000 else 99
            if edits <= budget:
                expected[d, i] = edits
    assert expected and got == expected
    kept = D.drop_leaks(frame, "doc_id", "text", table, "item_id", "text")
    assert sorted(r.doc_id for r in kept.collect()) == sorted({d for d, _, _ in docs if d is not None} - {d for d, _ in expected})


def test_capitals_of_any_script_cost_no_edits(spark):
    items = ["où est né le célèbre général à l'épée dorée", "в каком году была построена эта старая крепость",
             "welche straße führt über den großen fluß", "ποιος είναι ο μεγαλύτερος ποταμός της χώρας"]
    docs = spark.createDataFrame([(i, f"12 {t.upper()}? 34") for i, t in enumerate(items)], "doc_id long, text string")
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = D.find_leaks(docs, "doc_id", "text", table, "item_id", "text").collect()
    assert sorted(map(tuple, got)) == [(i, i, 0) for i in range(len(items))]


@pytest.mark.parametrize("items", [[], [(1, None)]])
def test_nothing_to_find(spark, items):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    assert D.find_leaks(docs, "doc_id", "text", table, "item_id", "text").count() == 0
    assert D.find_leaks(docs.limit(0), "doc_id", "text", table, "item_id", "text").columns == ["doc_id", "item_id", "edits"]


def test_grams_are_taken_at_every_position():
    data = b"abcdefghijkl"
    assert [int(g).to_bytes(8, "little") for g in D._grams(data)] == [data[i:i + 8] for i in range(5)]
    assert len(D._grams(b"abc")) == 0 and D._grams(b"").dtype == np.uint64


def test_runs_of_one_character_match_brute_force():
    rng = random.Random(6)
    blanks, dashes = " " * 30, "-=" * 12
    items = [_words(rng, 5) + blanks + _words(rng, 5), _words(rng, 6) + " " * 8 + _words(rng, 6), dashes * 3,
             "x" * 40 + "y" + "x" * 40, _words(rng, 4) + dashes + _words(rng, 4)]
    index = D.ItemIndex(list(enumerate(items)), 0.05)
    texts = []
    for _ in range(80):
        filler = rng.choice([blanks * 3, dashes * 4, "x" * rng.randint(30, 99), _words(rng, 10)])
        texts.append((filler + _edited(rng, rng.choice(items), rng.randint(0, 7)) + rng.choice([filler, ""])).encode())
    ends = np.cumsum([len(t) + D.Q for t in texts])
    got = {(d, i): e for d, i, e in index.search((b"\0" * D.Q).join(texts), ends)}
    fewest = {(d, i): _fewest_edits(item.encode(), text) for d, text in enumerate(texts) for i, item in enumerate(items)}
    assert got == {key: edits for key, edits in fewest.items() if edits <= index.budget[key[1]]} and len(got) > 50


def test_long_runs_stay_within_bounded_memory():
    rng = random.Random(7)
    items = [_words(rng, 10) + " " * 60 + _words(rng, 10) for _ in range(20)] + [_words(rng, 8) + " " * 9 + _words(rng, 8) for _ in range(50)]
    text = (" " * 1_000_000 + items[3] + " " * 200_000 + items[30]).encode()
    index = D.ItemIndex(list(enumerate(items)), 0.05)
    tracemalloc.start()
    found = sorted(index.search(text, np.array([len(text) + D.Q])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [(0, 3, 0), (0, 30, 0)] and peak < 500 << 20


def test_short_items_count_between_word_ends(spark):
    items = spark.createDataFrame([(1, "Who am I?"), (2, "été"), (3, " a b "), (4, "who am i?"), (5, " \t"), (6, None)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "So: WHO AM\nI?"), (2, "l'étérité"), (3, "x a b"), (4, "xa b"), (5, "Été"), (6, "a bc a b"), (7, "who am i")],
                                 "doc_id long, text string")
    got = D.find_leaks(docs, "doc_id", "text", items, "item_id", "text").collect()
    assert sorted(map(tuple, got)) == [(1, 1, 0), (1, 4, 0), (3, 3, 0), (5, 2, 0), (6, 3, 0)]
