"""Licence notices in texts, found with a suffix automaton of licence templates.

The automaton accepts every run of words that stands in any template. A text is
streamed through it word by word, which gives at each word the length of the
longest template run that ends there; long runs are chained, per template and in
template order, into spans, and a span's score is the share of the template that it
covers. Plain phrases such as "MIT License" count on their own wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmatch.llm.tables import table

#: Phrases that name a licence, and the label each gives.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: Wording of common licence notices, and the label each gives.
TEMPLATES = (
    ("mit", "Released under the MIT License."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software, and to permit persons to whom the Software is furnished to do so",
    ),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    (
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)

_WORDS = bytes(c + 32 if 65 <= c < 91 else c if 48 <= c < 58 or 97 <= c < 123 or c >= 128 else 32 for c in range(256))

SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "license_spans array<struct<label: string, first_word: long, last_word: long, score: double>>"
)


def split_words(text: bytes) -> list[bytes]:
    """A-Z lower-cased; words hold digits, letters and non-ASCII characters."""
    return text.translate(_WORDS).split()


class SuffixAutomaton:
    """All runs of words of several word sequences, each run with the places where it ends."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, sequence in enumerate(sequences):
            last = 0
            for place, word in enumerate(sequence):
                last = self._add(last, word)
                self.ends[last].add((number, place))
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            self.ends[self.link[state]] |= self.ends[state]

    def _state(self, length: int, after: dict[int, int], link: int) -> int:
        self.next.append(after)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, parent: int, word: int) -> int:
        """The state of ``parent`` + ``word`` whose longest run is exactly that one."""
        child = self.next[parent][word]
        if self.length[child] == self.length[parent] + 1:
            return child
        copy = self._state(self.length[parent] + 1, dict(self.next[child]), self.link[child])
        self.link[child] = copy
        while parent >= 0 and self.next[parent].get(word) == child:
            self.next[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _add(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, words: Sequence[int], least: int) -> Iterator[tuple[int, int, set[tuple[int, int]]]]:
        """(last word, length, template places) of each longest run that cannot go on, of ``least`` words or more."""
        state = length = 0
        for at, word in enumerate([*words, -1]):
            if word not in self.next[state]:
                if length >= least:
                    yield at - 1, length, self.ends[state]
                while state and word not in self.next[state]:
                    state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1


class LicenseScanner:
    """Finds phrases and template spans in one text at a time."""

    def __init__(self, phrases: Iterable[tuple[str, str]], templates: Iterable[tuple[str, str]], least: int, cover: float):
        self.phrases = [(split_words(p.encode()), label) for p, label in phrases]
        self.templates = [(label, split_words(t.encode())) for label, t in templates]
        known = sorted({w for p, _ in self.phrases for w in p} | {w for _, t in self.templates for w in t})
        self.ids = {w: i for i, w in enumerate(known, 1)}
        self.automaton = SuffixAutomaton([[self.ids[w] for w in t] for _, t in self.templates])
        self.least, self.cover = least, cover

    def phrase_places(self, ids: np.ndarray) -> Iterator[tuple[int, int, str]]:
        for phrase, label in self.phrases:
            if phrase and len(ids) >= len(phrase):
                fits = np.ones(len(ids) - len(phrase) + 1, bool)
                for i, word in enumerate(phrase):
                    fits &= ids[i : i + len(fits)] == self.ids[word]
                yield from ((int(at), int(at) + len(phrase) - 1, label) for at in np.flatnonzero(fits))

    def spans(self, ids: np.ndarray) -> list[tuple[str, int, int, float]]:
        """Chains of long matches: template places rise, and the gaps stay shorter than the template.

        A run of words that stands in several places of a template counts for one: the first that goes on with the chain.
        """
        edges = np.flatnonzero(np.diff(np.concatenate([[0], ids > 0, [0]]).astype(np.int8)))
        found, chains = [], {}

        def close(number: int) -> None:
            first, last, _, covered = chains.pop(number)
            label, words = self.templates[number]
            if covered >= self.cover * len(words):
                found.append((label, first, last, covered / len(words)))

        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start < self.least:
                continue
            for last, length, places in self.automaton.matches(ids[start:end].tolist(), self.least):
                last += start
                for number in sorted({n for n, _ in places}):
                    size = len(self.templates[number][1])
                    own = sorted(p for n, p in places if n == number)
                    before = chains[number][2] if number in chains else -1
                    place = next((p for p in own if p - length >= before), own[-1])
                    if number in chains and (place <= before or last - length - chains[number][1] > size):
                        close(number)
                        place = own[0]
                    first, _, before, covered = chains.get(number, (last - length + 1, 0, -1, 0))
                    chains[number] = (first, last, place, covered + min(length, place - before))
        for number in list(chains):
            close(number)
        return sorted(found, key=lambda s: (s[1], s[2], s[0]))

    def scan(self, text: bytes | None) -> dict:
        words = split_words(text or b"")
        known = self.ids.get
        ids = np.array([known(w, 0) for w in words], np.int32)
        places = list(self.phrase_places(ids)) if ids.any() else []
        spans = self.spans(ids) if ids.any() else []
        base = sorted({label for _, _, label in places})
        return {
            "n_words": len(words),
            "n_base": len(places),
            "first_word": min((p[0] for p in places), default=None),
            "last_word": max((p[0] for p in places), default=None),
            "base_labels": ",".join(base),
            "labels": ",".join(sorted({*base, *(s[0] for s in spans)})),
            "score": 1.0 if places else max((s[3] for s in spans), default=0.0),
            "license_spans": [dict(zip(("label", "first_word", "last_word", "score"), s)) for s in spans],
        }


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    phrases: Sequence[tuple[str, str]] = PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    least: int = 4,
    cover: float = 0.75,
) -> DataFrame:
    """Add the licence columns of :data:`SCHEMA` to each row of ``docs``.

    ``n_base``, ``first_word`` and ``last_word`` count the phrases' places (numbers
    of their first words, from 0). ``license_spans`` are chains of matches of
    ``least`` words or more that cover at least ``cover`` of a template. ``labels``
    joins the labels of both. ``score`` is 1 when a phrase occurs, else the best
    span's share, else 0. Null and empty texts have no words and no labels.
    Repeated rows are scanned alike; columns named like a result are replaced.
    """
    results = [part.split()[0] for part in SCHEMA.split(", ")[:7]] + ["license_spans"]
    kept = docs.select(*[c for c in docs.columns if c not in results])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(phrases, templates, least, cover)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("_bytes"))
            found = pa.Table.from_pylist([scanner.scan(t.as_py()) for t in texts], schema=out)
            rows = pa.Table.from_batches([batch]).drop_columns(["_bytes"])
            for name in found.column_names:
                rows = rows.append_column(name, found.column(name))
            yield from rows.to_batches()

    span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())])
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(span)]
    out = pa.schema(list(zip(results, kinds)))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), SCHEMA])
    source = docs.select(*kept.columns, F.col(text).cast("binary").alias("_bytes"))
    return source.mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases, template spans and labels of every document."""
    docs = table(spark, folder, "documents").select("doc_id", F.col("text").cast("binary").alias("text"))
    return scan_licenses(docs).drop("text")
