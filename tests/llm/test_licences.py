"""The licence scanner, against plain searches of the same words."""

from __future__ import annotations

import random
import re

from waybill.llm import licences
from waybill.llm.licences import NOTICES, PHRASES, LicenceScanner, find_licences

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def _plain(text, phrases):
    words, places = _words(text), []
    for phrase, label in phrases.items():
        size = len(_words(phrase))
        places += [(i, label) for i in range(len(words) - size + 1) if words[i : i + size] == _words(phrase)]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), sorted({x for _, x in places})


def test_phrases_are_found_as_in_a_plain_search(monkeypatch):
    monkeypatch.setattr(licences, "PIECE_BYTES", 7)
    dice = random.Random(9)
    phrases = {"a b": "x", "b a b": "y", "a": "z", "c c": "x", "b a b c": "w"}
    notices = {"n": ["a b a b c c a", "b b a c a b"], "m": ["c a b a b"]}
    scanner = LicenceScanner(phrases, notices)
    for _ in range(800):
        text = "".join(dice.choice(["a ", "b-", "C\n", "B.", "A", "é ", " "]) for _ in range(dice.randint(0, 30)))
        found = scanner.scan(text)
        assert tuple(found.values())[:5] == _plain(text, phrases)


def test_longest_runs_are_those_of_all_templates():
    dice = random.Random(10)
    notices = {str(i): [" ".join(dice.choices("abcd", k=dice.randint(1, 12)))] for i in range(6)}
    scanner = LicenceScanner({}, notices)
    known = [_words(text) for (text,) in notices.values()]
    for _ in range(300):
        words, state, length = dice.choices([b"a", b"b", b"c", b"d", b"e"], k=15), 0, 0
        for at, word in enumerate(words, 1):
            while state and word not in scanner.steps[state]:
                state = scanner.links[state]
                length = scanner.lengths[state]
            if word in scanner.steps[state]:
                state, length = scanner.steps[state][word], length + 1
            tail = [w.decode() for w in words[:at]]
            ends = {
                size: {(str(n), p) for n, own in enumerate(known) for p in range(size, len(own) + 1) if own[p - size : p] == tail[at - size :]}
                for size in range(1, at + 1)
            }
            assert length == max((size for size in ends if ends[size]), default=0)
            if length:
                assert {(str(n), p) for n, places in scanner.ends[state].items() for p in places} == ends[length]


def test_notices_are_found_whole_and_altered():
    scanner = LicenceScanner()
    for label, texts in NOTICES.items():
        for text in texts:
            words = text.split()
            spans = scanner.scan(f"Some words first. {text} And more.")["notices"]
            assert any(s["label"] == label and s["cover"] == 1 and s["start"] == 3 for s in spans)
            if len(words) > 30:
                altered = " ".join([*words[:12], "or", "so", *words[13:]])
                assert label in {s["label"] for s in scanner.scan(altered)["notices"]}
    long = NOTICES["mit"][2]
    assert [s["label"] for s in scanner.scan(f"{long}\n{long}")["notices"]] == ["mit", "mit"]
    assert scanner.scan(" ".join(reversed(long.split())))["notices"] == []


def test_licences_of_a_table(spark):
    texts = [None, "", "ALL rights, reserved", "cc by cc by", "word " * 300_000 + "cc by", "Cc\x00By \ufeffcc by"]
    table = spark.createDataFrame(list(enumerate(texts)), "n_words long, text string").selectExpr("*", "n_words AS id")
    rows = {r.id: r for r in find_licences(table).collect()}
    for i, text in enumerate(texts):
        assert tuple(rows[i])[:5] == _plain(text, PHRASES)
    assert find_licences(table.limit(0)).count() == 0
