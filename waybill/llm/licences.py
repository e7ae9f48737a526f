"""Find licence texts in documents, whole, in part or with other words between.

All licence templates go into one suffix automaton over words. Reading a text word by word, it
knows at each word the longest run of words ending there that any template has. Runs of some length
are chained per template, in the order of the text and of the template, and a chain that covers
enough of a template marks the document with its label. Short phrases, which are a sign of a licence
by themselves, are templates too: one ends wherever the automaton's run ends with all of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from waybill.llm.tables import passing_others

#: Phrases that mark a licence wherever they stand.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Usual licence notices by label.
NOTICES = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "cc-by": ("This work is licensed under a Creative Commons Attribution 4.0 International License",),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "mit": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    "mpl-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
}

#: Least words of a run that takes part in a chain; templates may be shorter.
LEAST_RUN = 4
#: Most words between two runs of a chain, in the text.
LONGEST_GAP = 12
#: Share of a template from which on a chain marks the document.
LEAST_COVER = 0.8

#: Bytes read at once; what a text needs does not grow with its length.
PIECE_BYTES = 1_000_000
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_BETWEEN = re.compile(rb"[^0-9a-z\x80-\xff]")


def words_in(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists: ASCII letters (as small ones), digits, all other characters."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    start = 0
    while start < len(data):
        cut = _BETWEEN.search(data, start + PIECE_BYTES)
        stop = cut.start() if cut else len(data)
        yield _WORD.findall(data, start, stop)
        start = stop


class LicenceScanner:
    """A suffix automaton of all templates, and what each of its states means for them.

    ``phrases`` maps phrases to labels; ``notices`` has longer templates by label. Upper and lower case
    and punctuation make no difference.
    """

    def __init__(self, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, Iterable[str]] = NOTICES):
        self.steps: list[dict[bytes, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        #: For each state, the places where its runs end, by notice.
        self.ends: list[dict[int, list[int]]] = [{}]
        #: For each state, (words, label) of the phrases that its longest run ends with.
        self.phrases: list[tuple[tuple[int, str], ...]] = []
        #: Label and number of words of each notice.
        self.notices: list[tuple[str, int]] = []
        for label, texts in notices.items():
            for text in texts:
                words = [w for part in words_in(text) for w in part]
                for place, state in enumerate(self._add(words), 1):
                    self.ends[state].setdefault(len(self.notices), []).append(place)
                self.notices.append((label, len(words)))
        whole = [(words, label) for phrase, label in phrases.items() if (words := [w for part in words_in(phrase) for w in part])]
        for words, _ in whole:
            self._add(words)
        self._spread(whole)
        self.least = min([LEAST_RUN, *(size for _, size in self.notices)])

    def _state(self, length: int, steps: dict[bytes, int], link: int) -> int:
        self.steps.append(steps)
        self.lengths.append(length)
        self.links.append(link)
        self.ends.append({})
        return len(self.steps) - 1

    def _exact(self, before: int, word: bytes) -> int:
        """The state whose longest run is that of ``before`` and then ``word``, split off if need be."""
        after = self.steps[before][word]
        if self.lengths[after] == self.lengths[before] + 1:
            return after
        own = self._state(self.lengths[before] + 1, dict(self.steps[after]), self.links[after])
        self.links[after] = own
        while before >= 0 and self.steps[before].get(word) == after:
            self.steps[before][word] = own
            before = self.links[before]
        return own

    def _add(self, words: list[bytes]) -> list[int]:
        """Take in a template; the state after each of its words."""
        reached, last = [], 0
        for word in words:
            if word in self.steps[last]:
                last = self._exact(last, word)
            else:
                new, before = self._state(self.lengths[last] + 1, {}, 0), last
                while before >= 0 and word not in self.steps[before]:
                    self.steps[before][word] = new
                    before = self.links[before]
                if before >= 0:
                    self.links[new] = self._exact(before, word)
                last = new
            reached.append(last)
        return reached

    def _spread(self, phrases: list[tuple[list[bytes], str]]) -> None:
        """Hand ends on to the states of shorter runs, and phrases to those of longer ones."""
        order = sorted(range(1, len(self.steps)), key=self.lengths.__getitem__)
        for state in reversed(order):
            for notice, places in self.ends[state].items():
                places = self.ends[state][notice] = sorted(set(places))
                if self.links[state]:
                    self.ends[self.links[state]].setdefault(notice, []).extend(places)
        whole: dict[int, tuple[tuple[int, str], ...]] = {}
        for words, label in phrases:
            state = 0
            for word in words:
                state = self.steps[state][word]
            whole[state] = (*whole.get(state, ()), (len(words), label))
        self.phrases = [()] * len(self.steps)
        for state in order:
            self.phrases[state] = self.phrases[self.links[state]] + whole.get(state, ())

    def scan(self, text: str | None) -> dict:
        """Everything found in one text, under the names that ``find_licences`` gives."""
        steps, links, lengths, phrases = self.steps, self.links, self.lengths, self.phrases
        state = length = number = found = 0
        first = last = None
        labels: set[str] = set()
        chains = _Chains(self)
        for words in words_in(text):
            for at, word in enumerate(words, number):
                after = steps[state].get(word)
                if after is None:
                    if not state:
                        continue
                    if length >= self.least:
                        chains.add(state, length, at)
                    while state and word not in steps[state]:
                        state = links[state]
                        length = lengths[state]
                    after = steps[state].get(word)
                    if after is None:
                        continue
                state, length = after, length + 1
                for size, label in phrases[state]:
                    if size <= length:
                        found += 1
                        start = at + 1 - size
                        first, last = min(start, start if first is None else first), max(start, last or 0)
                        labels.add(label)
            number += len(words)
        if length >= self.least:
            chains.add(state, length, number)
        return {
            "n_words": number,
            "n_phrases": found,
            "first_phrase": first,
            "last_phrase": last,
            "phrase_labels": sorted(labels),
            "notices": chains.close(),
        }


class _Chain(NamedTuple):
    start: int  # first word in the text
    end: int
    place: int  # words of the notice up to here
    covered: int  # words of it that the text has


class _Chains:
    """The runs of one text, chained for each notice as they come."""

    def __init__(self, scanner: LicenceScanner):
        self.scanner = scanner
        self.open: dict[int, _Chain] = {}
        self.done: list[dict] = []

    def add(self, state: int, length: int, end: int) -> None:
        """Take the run of ``length`` words before word ``end``, which no further word prolongs."""
        for notice, places in self.scanner.ends[state].items():
            size = self.scanner.notices[notice][1]
            if length < min(LEAST_RUN, size):
                continue
            chain, fresh = self.open.get(notice), _Chain(end - length, end, places[0], length)
            if chain and fresh.start - chain.end <= LONGEST_GAP:
                later = next((place for place in places if place > chain.place), None)
                if later:
                    new = min(length, later - chain.place, end - chain.end)
                    fresh = max(fresh, _Chain(chain.start, end, later, chain.covered + new), key=lambda c: c.covered)
                elif length <= chain.covered < LEAST_COVER * size:
                    continue  # a stray run; the chain may go on after it
            if chain and fresh.start != chain.start:
                self._finish(notice)
            self.open[notice] = fresh

    def _finish(self, notice: int) -> None:
        chain, (label, size) = self.open.pop(notice), self.scanner.notices[notice]
        if chain.covered >= LEAST_COVER * size:
            self.done.append({"label": label, "start": chain.start, "end": chain.end, "cover": chain.covered / size})

    def close(self) -> list[dict]:
        """All chains that cover enough of a notice, in the order of the text."""
        for notice in list(self.open):
            self._finish(notice)
        return sorted(self.done, key=lambda span: (span["start"], span["end"], span["label"], span["cover"]))


@passing_others("text")
def find_licences(docs: DataFrame, scanner: LicenceScanner | None = None) -> DataFrame:
    """Replace ``text`` by what it says of licences. Each text is read whole, once, without a shuffle.

    ``n_words``; ``n_phrases``, the places where a phrase stands (they may overlap), with ``first_phrase`` and
    ``last_phrase``, the smallest and largest of their first words, counted from 0, or NULL; ``phrase_labels``;
    and ``notices``, spans of words (``label, start, end, cover``) that hold at least LEAST_COVER of a notice.
    NULL and empty texts have no words. Repeated rows each get their result.
    """
    scanner = scanner or LicenceScanner()
    found = T.StructType.fromDDL(
        "n_words long, n_phrases long, first_phrase long, last_phrase long, phrase_labels array<string>, "
        "notices array<struct<label: string, start: long, end: long, cover: double>>"
    )
    kept = [c for c in docs.columns if c != "text" and c not in found.names]
    schema = T.StructType([docs.schema[c] for c in kept] + found.fields)
    arrow = pa.struct(list(to_arrow_schema(found)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = pa.array([scanner.scan(text.as_py()) for text in batch.column("text")], arrow)
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + results.flatten(), schema.names)

    return docs.select(*kept, "text").mapInArrow(scan, schema)
