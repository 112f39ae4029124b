"""Licence scans: which licence texts and notices a document holds, by matching statistics of an automaton."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultmart.llm.words import ALNUM, sequence_hashes, word_hashes

#: Phrases that name a licence by themselves, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Licence notices and clauses, with their labels.
TEMPLATES = [
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
     associated documentation files (the "Software"), to deal in the Software without restriction, including without
     limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
     Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
     The above copyright notice and this permission notice shall be included in all copies or substantial portions of
     the Software."""),
    ("apache-2", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
     compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
     Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
     on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
     that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
     list of conditions and the following disclaimer."""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
     hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
     General Public License as published by the Free Software Foundation"""),
    ("gpl", "GNU General Public License"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("all-rights-reserved", "All rights reserved"),
]

#: Words of the shortest match that counts, and the share of a template that has to be covered for its label.
SHORTEST, COVERED = 3, 0.8


class LicenceAutomaton:
    """Generalised suffix automaton of the words of all templates and phrases."""

    def __init__(self) -> None:
        texts = [(label, text) for text, label in PHRASES.items()] + TEMPLATES
        self.labels = [label for label, _ in texts]
        columns = list(word_hashes(pa.array([text for _, text in texts]), ALNUM))
        self.words = [h[a:b].tolist() for _, _, h, o in columns for a, b in zip(o[:-1], o[1:], strict=True)]
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[tuple[int, int, int]] = []
        for number, words in enumerate(self.words):
            last = 0
            for place, word in enumerate(words):
                last = self._extend(last, word)
                ends.append((last, number, place + 1))
        ending: list[set[tuple[int, int]]] = [set() for _ in self.moves]
        for state, number, end in ends:
            while state > 0 and (number, end) not in ending[state]:
                ending[state].add((number, end))
                state = self.link[state]
        #: For each state, the template places (number, end) where its words or a suffix of them end, with that suffix's length.
        self.places = [self._suffixes(state, ending) for state in range(len(self.moves))]
        triples = [sequence_hashes(np.array(words, np.uint64), SHORTEST) for words in self.words]
        self.triples = np.unique(np.concatenate(triples))

    def _suffixes(self, state: int, ending: list[set[tuple[int, int]]]) -> dict[tuple[int, int], int]:
        found: dict[tuple[int, int], int] = {}
        while state > 0 and self.length[state] >= SHORTEST:
            for place in ending[state]:
                found.setdefault(place, self.length[state])
            state = self.link[state]
        return found

    def _extend(self, last: int, word: int) -> int:
        """Append ``word`` to the string that ends in state ``last``; states of earlier strings are shared."""
        known = self.moves[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.moves[last]:
            self.moves[last][word] = new
            last = self.link[last]
        if last >= 0:
            below = self.moves[last][word]
            self.link[new] = below if self.length[below] == self.length[last] + 1 else self._split(last, word, below)
        return new

    def _state(self, moves: dict[int, int], length: int, link: int) -> int:
        self.moves.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.moves) - 1

    def _split(self, last: int, word: int, state: int) -> int:
        """Give the shorter strings of ``state`` a state of their own."""
        copy = self._state(dict(self.moves[state]), self.length[last] + 1, self.link[state])
        self.link[state] = copy
        while last >= 0 and self.moves[last].get(word) == state:
            self.moves[last][word] = copy
            last = self.link[last]
        return copy

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """(end, length, state) of the longest template part that ends with each word."""
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.moves[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.moves[state]:
                state, length = self.moves[state][word], length + 1
            yield end, length, state

    def scan(self, stretches: list[tuple[int, list[int]]]) -> tuple[list[tuple[int, str]], list[tuple[str, int, int, float]]]:
        """Phrases as (first word, label) and covered templates as (label, first word, end word, share).

        stretches: (first word, words) of the parts of one document that hold all its matches.
        """
        phrases, pieces = [], {}
        for first, words in stretches:
            statistics = [*self.matches(words), (0, 0, 0)]
            for (end, length, state), (_, _, following) in zip(statistics[:-1], statistics[1:], strict=True):
                for (number, place), longest in self.places[state].items():
                    size, common = len(self.words[number]), min(length, longest)
                    if number < len(PHRASES) and place == size <= common:
                        phrases.append((first + end - size, self.labels[number]))
                    if common >= SHORTEST and (number, place + 1) not in self.places[following]:
                        pieces.setdefault(number, []).append((first + end - common, first + end, place - common, place))
        found = []
        for number, parts in pieces.items():
            found += self._chains(number, sorted(parts, key=lambda x: (x[1], x[0], x[2])))
        return sorted(set(phrases)), sorted(found, key=lambda x: (x[1], x[0], x[2]))

    def _chains(self, number: int, parts: list[tuple[int, int, int, int]]) -> Iterator[tuple[str, int, int, float]]:
        """Join matches that follow each other in both the document and the template into covered spans.

        parts: (first word, end word, first place, end place), sorted by end word.  A phrase that the template
        repeats matches at several places, so each match extends whichever earlier chain gives the best sum.  A
        chain counts for what it covers beyond the least share, so that copies side by side stay spans of their own.
        """
        size = len(self.words[number])
        least = math.ceil(COVERED * size)
        ends = [part[1] for part in parts]
        #: For each match: value of the best spans up to its own, first word and covered words of its own, match that ends the span before.
        chains: list[tuple[float, int, int, int]] = []
        #: The match that ends the best spans so far, and their value; -1 and 0 if none is covered.
        best: list[tuple[int, float]] = [(-1, 0.0)]
        for i, (first, end, start, place) in enumerate(parts):
            before, value = best[bisect_right(ends, first, 0, i)]
            chain = value + end - first - least + 0.5, first, end - first, before
            for j in range(i - 1, -1, -1):
                if ends[j] + size < first:
                    break
                more = end - first - max(0, ends[j] - first, parts[j][3] - start)
                if more > 0 and chains[j][0] + more > chain[0]:
                    chain = chains[j][0] + more, chains[j][1], chains[j][2] + more, chains[j][3]
            chains.append(chain)
            best.append((i, chain[0]) if chain[0] > best[-1][1] else best[-1])
        last = best[-1][0]
        while last >= 0:
            _, first, covered, before = chains[last]
            yield self.labels[number], first, ends[last], covered / size
            last = before


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the licences that its whole text names or quotes.

    n_words; n_base, first_word and last_word (places of PHRASES: their number,
    smallest and largest start); base_labels; labels (those of covered
    templates too); score (the largest covered share of any phrase or template,
    0 to 1) and spans (label, first_word, end_word, covered).  Labels are
    distinct, sorted and joined by commas, empty if there are none.  Words are
    runs of digits, letters and characters beyond ASCII, A-Z as a-z.  NULL texts
    are empty.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("covered", pa.float64())])
    columns = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(), "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(), "spans": pa.list_(span)}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LicenceAutomaton()
        for batch in batches:
            for first, end, words, offsets in word_hashes(batch["text"], ALNUM):
                triples = sequence_hashes(words, SHORTEST)
                place = np.minimum(np.searchsorted(automaton.triples, triples), len(automaton.triples) - 1)
                hits = np.flatnonzero(automaton.triples[place] == triples)
                owner = np.searchsorted(offsets, hits, "right") - 1
                inside = hits + SHORTEST <= offsets[owner + 1]
                hits, owner = hits[inside], owner[inside]
                new = np.flatnonzero(np.concatenate([[True], (np.diff(hits) > 1) | (np.diff(owner) > 0)])) if len(hits) else hits
                stretches: dict[int, list] = {}
                for a, b in pairwise([*new.tolist(), len(hits)]):
                    row, start = int(owner[a]), int(hits[a])
                    stretches.setdefault(row, []).append((start - int(offsets[row]), words[start : int(hits[b - 1]) + SHORTEST].tolist()))
                out = []
                for row, size in enumerate(np.diff(offsets).tolist()):
                    phrases, spans = automaton.scan(stretches[row]) if row in stretches else ([], [])
                    base = {label for _, label in phrases}
                    out.append((
                        size, len(phrases), phrases[0][0] if phrases else None, phrases[-1][0] if phrases else None, ",".join(sorted(base)),
                        ",".join(sorted(base | {s[0] for s in spans})), max([1.0 if phrases else 0.0, *(s[3] for s in spans)]),
                        [dict(zip(("label", "first_word", "end_word", "covered"), s, strict=True)) for s in spans],
                    ))
                arrays = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), columns.values(), strict=True)]
                yield pa.RecordBatch.from_arrays([batch["id"].slice(first, end - first), *arrays], ["id", *columns])

    schema = f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, spans array<struct<label: string, first_word: long, end_word: long, covered: double>>"
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_col)


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases, labels and spans of every document of ``documents``."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
