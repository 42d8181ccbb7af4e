"""Find licence notices in texts with a suffix automaton of licence wording.

The wording of all templates goes into one generalised suffix automaton,
whose states are the distinct word runs of the templates.  A document's words
are streamed through it once.  At every word it gives the longest run ending
there that some template contains (the matching statistics), in constant
amortised time per word whatever the number of templates.

* A short phrase stands at a word when its state is the current state or one
  of its suffix links: all places of all phrases come from the same pass.
* Long runs that cannot be extended are chained: runs that follow each other
  both in the text and in the same template, with small gaps, form one span.
  A span that covers enough of its template names the template's licence,
  also where names, years or single words were changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake.llm.tables import per_text, read_table
from orderlake.llm.words import split_words

# Phrases that name a licence, with the label each stands for.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

# Wording of common licence notices, with the label each stands for.
TEMPLATES = (
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
     "and associated documentation files (the \"Software\"), to deal in the Software without restriction, "
     "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
     "and/or sell copies of the Software", "mit"),
    ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
     "compliance with the License. You may obtain a copy of the License at", "apache"),
    ("Unless required by applicable law or agreed to in writing, software distributed under the License is "
     "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or "
     "implied.", "apache"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
     "General Public License as published by the Free Software Foundation", "gpl"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted "
     "provided that the following conditions are met", "bsd"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
     "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
     "copies.", "isc"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License", "cc-by"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl"),
    # warranty paragraphs and conditions, which also stand without the notices above
    ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT "
     "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO "
     "EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY", "mit"),
    ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
     "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
     "PARTICULAR PURPOSE ARE DISCLAIMED.", "bsd"),
    ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
     "following disclaimer in the documentation and/or other materials provided with the distribution.", "bsd"),
    ("This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
     "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License "
     "for more details.", "gpl"),
    ("By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
     "conditions of this Creative Commons Attribution 4.0 International Public License", "cc-by"),
)

MIN_RUN = 4        # words of the shortest run that takes part in a chain
MAX_GAP = 12       # most words between two runs of a chain, in the text and in the template
MIN_COVERED = 0.5  # share of a template's words that a span must cover to count

SCAN_SCHEMA = ("n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
               "labels array<string>, score double, "
               "spans array<struct<label: string, first_word: long, last_word: long, covered: double>>")


class SuffixAutomaton:
    """Generalised suffix automaton over several word sequences."""

    def __init__(self, sequences: Sequence[Sequence[bytes]]):
        self.step: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        ends = []
        for sequence in sequences:
            state, path = 0, []
            for word in sequence:
                state = self._append(state, word)
                path.append(state)
            ends.append(path)
        # places[state]: (sequence, words up to the run's end) of every occurrence
        self.places: list[list[tuple[int, int]]] = [[] for _ in self.step]
        for number, sequence in enumerate(sequences):
            state = 0
            for end, word in enumerate(sequence, 1):
                state = self.step[state][word]
                at = state
                while at > 0:
                    self.places[at].append((number, end))
                    at = self.link[at]

    def _new(self, length: int, step: dict[bytes, int], link: int) -> int:
        self.length.append(length)
        self.step.append(step)
        self.link.append(link)
        return len(self.step) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """Give the run ``state`` + ``word`` a state of its own, out of ``target``."""
        copy = self._new(self.length[state] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _append(self, last: int, word: bytes) -> int:
        known = self.step[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._new(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.step[state][word]
            self.link[new] = (target if self.length[target] == self.length[state] + 1
                              else self._split(state, word, target))
        return new


class LicenceScanner:
    """Scan one text after the other for phrases and template spans."""

    def __init__(self, phrases=PHRASES, templates=TEMPLATES):
        phrase_words = [split_words(p.encode()) for p, _ in phrases]
        self.template_words = [split_words(t.encode()) for t, _ in templates]
        self.phrase_labels = [label for _, label in phrases]
        self.template_labels = [label for _, label in templates]
        self.automaton = a = SuffixAutomaton([*self.template_words, *phrase_words])
        self.words = frozenset(w for words in (*self.template_words, *phrase_words) for w in words)
        own = {}
        for number, words in enumerate(phrase_words):
            state = 0
            for word in words:
                state = a.step[state][word]
            own.setdefault(state, []).append((number, len(words)))
        # phrases[state]: the phrases that end wherever a run of this state ends
        self.phrases: list[list[tuple[int, int]]] = []
        for state in range(len(a.step)):
            found, at = [], state
            while at > 0:
                found += own.get(at, [])
                at = a.link[at]
            self.phrases.append(found)

    def scan(self, text: bytes | None) -> tuple:
        words = split_words(text)
        hits, runs = self._stream(words)
        spans = self._chain(runs)
        base = sorted({self.phrase_labels[p] for p, _ in hits})
        good = [s for s in spans if s["covered"] >= MIN_COVERED]
        starts = [start for _, start in hits]
        score = 1.0 if hits else max((s["covered"] for s in spans), default=0.0)
        return (len(words), len(hits), min(starts, default=None), max(starts, default=None), base,
                sorted({*base, *(s["label"] for s in good)}), score, good)

    def _stream(self, words: list[bytes]) -> tuple[list, list]:
        """Phrase places, and the long runs (first word, past the last, state) that can't be extended."""
        step, link, length = self.automaton.step, self.automaton.link, self.automaton.length
        known, phrases = self.words, self.phrases
        hits, runs = [], []
        state = matched = 0
        for i, word in enumerate(words):
            if word not in known:
                if matched >= MIN_RUN:
                    runs.append((i - matched, i, state))
                state = matched = 0
                continue
            if word not in step[state]:
                if matched >= MIN_RUN:
                    runs.append((i - matched, i, state))
                while word not in step[state]:
                    state = link[state]
                matched = length[state]
            state = step[state][word]
            matched += 1
            for phrase, size in phrases[state]:
                if matched >= size:
                    hits.append((phrase, i - size + 1))
        if matched >= MIN_RUN:
            runs.append((len(words) - matched, len(words), state))
        return hits, runs

    def _chain(self, runs: list) -> list[dict]:
        """Join runs that go on in the same template into spans, in one pass."""
        chains: dict[int, list[int]] = {}  # template -> first word, past the last, template position, covered
        spans = []

        def close(template: int) -> None:
            first, past, _, covered = chains.pop(template)
            spans.append({"label": self.template_labels[template], "first_word": first, "last_word": past - 1,
                          "covered": covered / len(self.template_words[template])})

        for first, past, state in runs:
            at: dict[int, list[int]] = {}
            for template, end in self.automaton.places[state]:
                if template < len(self.template_words):
                    at.setdefault(template, []).append(end)
            for template, ends in at.items():
                if template in chains:
                    begun, until, position, covered = chains[template]
                    new = past - max(first, until)  # words that the chain does not hold yet
                    fits = [e for e in ends if 0 <= e - new - position <= MAX_GAP]
                    if new > 0 and first - until <= MAX_GAP and fits:
                        chains[template] = [begun, past, min(fits), covered + new]
                        continue
                    close(template)
                chains[template] = [first, past, min(ends), past - first]
        for template in list(chains):
            close(template)
        return spans


def scan_licences(docs: DataFrame, phrases=PHRASES, templates=TEMPLATES) -> DataFrame:
    """Licence phrases and notices of every document.

    Per document: the number of words, all places where a phrase stands
    (``n_base``, first and last start counted in words from 0, null without
    a place), the labels of those phrases, all labels with those of template
    spans, a score (1 when a phrase stands, else the largest part of a
    template that is covered) and the spans.  Null and empty texts have no
    words and no labels.  Repeated rows each get their own result.
    """
    return per_text(docs, lambda: LicenceScanner(phrases, templates).scan, SCAN_SCHEMA)


def licence_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of all documents, joined with commas."""
    found = scan_licences(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                        F.array_join("base_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score", "spans")
