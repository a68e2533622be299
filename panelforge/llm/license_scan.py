"""Licence texts: template markup compiled into token automata, and plain phrases.

A template is a licence's wording with two kinds of markup: ``[[optional text]]``
may be missing, and ``{{up to N words}}`` stands for any words, at most N of
them. ``||`` parts wordings of which any will do. A text carries the licence where its words run through the template with
all mandatory wording matched exactly; case, punctuation and line breaks don't
matter. Beside templates, phrases that name a licence are found where their
words stand in a row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from panelforge.llm.tables import map_texts, read_table
from panelforge.llm.words import ALPHANUMERIC, span_hashes, text_bytes, word_spans

# Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_MIT_OPENING = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the {{up to 3 words}}), to deal in the {{up to 3 words}} without restriction"
)
_BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met"
)
_BSD_CONDITIONS = (
    "[[1]] [[a]] Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. [[2]] [[b]] Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = (
    "[[3]] [[c]] Neither the name of {{up to 12 words}} nor the names of {{up to 4 words}} may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    "This software is provided by {{up to 12 words}} as is and any express or implied warranties, including, but not "
    "limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event "
    "shall {{up to 12 words}} be liable for any direct, indirect, incidental, special, exemplary, or consequential damages "
    "(including, but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or business "
    "interruption) however caused and on any theory of liability, whether in contract, strict liability, or tort (including "
    "negligence or otherwise) arising in any way out of the use of this software, even if advised of the possibility of such "
    "damage"
)
_GPL_NOTICE = (
    "under the terms of the GNU General Public License [[as published by the Free Software Foundation]] [[either]] version"
)

# Notices and whole licences, and the label of a text that carries them. A text that opens like a licence has the
# opening's label, and the licence's own only if all of its wording follows.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "gpl-3.0": "[[This {{up to 4 words}} is]] licensed under the GNU General Public License, [[as published by the "
    "Free Software Foundation, either]] version 3 || " + _GPL_NOTICE + " 3",
    "gpl-2.0": "[[This {{up to 4 words}} is]] licensed under the GNU General Public License, [[as published by the "
    "Free Software Foundation, either]] version 2 || " + _GPL_NOTICE + " 2",
    "mit": _MIT_OPENING + ", including without limitation the rights to use, copy, modify, merge, publish, distribute, "
    "sublicense, and/or sell copies of the {{up to 3 words}}, and to permit persons to whom the {{up to 3 words}} is furnished "
    "to do so, subject to the following conditions: The above copyright notice and this permission notice [[(including the "
    "next paragraph)]] shall be included in all copies or substantial portions of the {{up to 3 words}}. The {{up to 3 words}} "
    "is provided as is, without warranty of any kind, express or implied, including but not limited to the warranties of "
    "merchantability, fitness for a particular purpose and [[noninfringement]] [[non-infringement]]. In no event shall "
    "{{up to 12 words}} be liable for any claim, damages or other liability, whether in an action of contract, tort or "
    "otherwise, arising from, out of or in connection with the {{up to 3 words}} or the use or other dealings in the "
    "{{up to 3 words}}",
    "mit-opening": _MIT_OPENING,
    "mit-notice": "[[{{up to 4 words}} is]] released under the [[terms of the]] MIT License",
    "cc-by-4.0": "Licensed under [[a]] CC BY 4.0",
    "cc-by-sa-4.0": "Licensed under [[a]] CC BY-SA 4.0",
    "cc-by-nc-4.0": "Licensed under [[a]] CC BY-NC 4.0",
    "bsd-2-clause": f"{_BSD_OPENING} {_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    "bsd-3-clause": f"{_BSD_OPENING} {_BSD_CONDITIONS} {_BSD_NAMES} {_BSD_DISCLAIMER}",
    "bsd-opening": _BSD_OPENING,
}

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_MARKUP = re.compile(r"\[\[|\]\]|\{\{up to (\d+) words\}\}")


def _words_of(text: str) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    return _WORD.findall(lowered)


def word_hashes_of(words: list[str]) -> list[int]:
    """The hashes that these words have in texts."""
    raw, offsets = text_bytes(pa.array(words, pa.string()))
    return span_hashes(raw, offsets[:-1], offsets[1:]).tolist()


@dataclass(frozen=True)
class TokenAutomaton:
    """States 0 to ``accept``; a word moves a state on, or is swallowed by one that stands for any words."""

    # By state: word hash to next state; state reached by any word; states reached by no word at all.
    on_word: tuple[dict[int, int], ...]
    on_any: tuple[int | None, ...]
    on_none: tuple[tuple[int, ...], ...]
    accept: int
    mandatory: int

    def closure(self, states: set[int]) -> set[int]:
        todo, out = list(states), set(states)
        while todo:
            for after in self.on_none[todo.pop()]:
                if after not in out:
                    out.add(after)
                    todo.append(after)
        return out

    def first_words(self) -> set[int]:
        return {word for state in self.closure({0}) for word in self.on_word[state]}

    def match(self, words: list[int], start: int) -> int | None:
        """The first end of a run through the automaton from ``start``, or None."""
        states = self.closure({0})
        for at in range(start, len(words)):
            moved = {self.on_word[s][words[at]] for s in states if words[at] in self.on_word[s]}
            moved |= {after for s in states if (after := self.on_any[s]) is not None}
            if not moved:
                return None
            states = self.closure(moved)
            if self.accept in states:
                return at + 1
        return None


def compile_template(template: str) -> TokenAutomaton:
    """Turn marked-up wording into an automaton over word hashes; optional parts may nest."""
    on_word: list[dict[int, int]] = [{}]
    on_any: list[int | None] = [None]
    on_none: list[list[int]] = [[]]
    opened: list[int] = []
    mandatory = 0

    def new_state() -> int:
        on_word.append({})
        on_any.append(None)
        on_none.append([])
        return len(on_word) - 1

    def add_words(text: str) -> int:
        words = _words_of(text)
        for value in word_hashes_of(words):
            before = len(on_word) - 1
            on_word[before][value] = new_state()
        return len(words)

    at = 0
    for mark in _MARKUP.finditer(template):
        mandatory += add_words(template[at : mark.start()]) * (not opened)
        at = mark.end()
        if mark[0] == "[[":
            opened.append(len(on_word) - 1)
        elif mark[0] == "]]":
            start, end = opened.pop(), new_state()
            on_none[end - 1].append(end)
            on_none[start].append(end)
        else:
            skipping = [len(on_word) - 1]
            for _ in range(int(mark[1])):
                on_any[skipping[-1]] = new_state()
                skipping.append(len(on_word) - 1)
            end = new_state()
            for state in skipping:
                on_none[state].append(end)
    mandatory += add_words(template[at:])
    return TokenAutomaton(tuple(on_word), tuple(on_any), tuple(map(tuple, on_none)), len(on_word) - 1, mandatory)


class LicenseScanner:
    """Finds phrases and templates in batches of texts."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]):
        self._phrases = [(word_hashes_of(p.split()), label) for p, label in phrases.items()]
        self._templates = [(compile_template(t), label) for label, any_of in templates.items() for t in any_of.split("||")]
        # Texts without any of these words need no closer look; each template is entered at one of its first words.
        self._entries = [(t.first_words(), t, label) for t, label in self._templates]
        self._starts = np.array(sorted({w for first, _, _ in self._entries for w in first}), dtype=np.uint64)

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        raw, offsets = text_bytes(texts)
        starts, ends = word_spans(raw, offsets, ALPHANUMERIC)
        words, first = span_hashes(raw, starts, ends), np.searchsorted(starts, offsets)
        document = np.repeat(np.arange(len(texts)), np.diff(first))
        places: list[list[int]] = [[] for _ in range(len(texts))]
        named: list[set[str]] = [set() for _ in range(len(texts))]
        for phrase, label in self._phrases:
            for at in self._runs(words, document, phrase):
                places[document[at]].append(int(at - first[document[at]]))
                named[document[at]].add(label)
        carried, matched = self._carried(words, first, document)
        columns = [
            [int(n) for n in np.diff(first)],
            [len(p) for p in places],
            [min(p, default=None) for p in places],
            [max(p, default=None) for p in places],
        ]
        labels = [sorted(n | c) for n, c in zip(named, carried, strict=True)]
        # How much of a text's wording a licence accounts for, raised to one half by a bare mention.
        scores = [
            1.0 - 0.5 / (1 + m) if c else 0.5 * bool(n) for n, c, m in zip(named, carried, matched, strict=True)
        ]
        return [
            *[pa.array(c, pa.int64()) for c in columns],
            pa.array([",".join(sorted(n)) for n in named], pa.string()),
            pa.array([",".join(x) for x in labels], pa.string()),
            pa.array(scores, pa.float64()),
        ]

    @staticmethod
    def _runs(words: np.ndarray, document: np.ndarray, phrase: list[int]) -> np.ndarray:
        """Where the phrase's words stand in a row within one text."""
        at = np.flatnonzero(words[: max(0, len(words) - len(phrase) + 1)] == np.uint64(phrase[0]))
        for k, word in enumerate(phrase[1:], 1):
            at = at[words[at + k] == np.uint64(word)]
        return at[document[at] == document[at + len(phrase) - 1]] if len(at) else at

    def _carried(self, words: np.ndarray, first: np.ndarray, document: np.ndarray) -> tuple[list[set[str]], list[int]]:
        carried: list[set[str]] = [set() for _ in range(len(first) - 1)]
        matched = [0] * (len(first) - 1)
        lists: dict[int, list[int]] = {}
        for at in np.flatnonzero(np.isin(words, self._starts)).tolist():
            row, word = int(document[at]), int(words[at])
            for entry, automaton, label in self._entries:
                if word in entry and label not in carried[row]:
                    if row not in lists:
                        lists = {row: words[first[row] : first[row + 1]].tolist()}
                    if automaton.match(lists[row], at - int(first[row])) is not None:
                        carried[row].add(label)
                        matched[row] += automaton.mandatory
        return carried, matched


def scan_licenses(docs: DataFrame, carry: list[str], text_column: str = "text") -> DataFrame:
    """Licences named or carried by every whole text.

    Adds ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (their smallest and largest start, null without any),
    ``base_labels`` (of phrases), ``labels`` (of templates too) and ``score``:
    0 without a licence, 0.5 for a mention, and towards 1 the more mandatory
    wording was matched. A null text counts as empty.
    """
    fields = StructType(
        [StructField(name, LongType()) for name in ("n_words", "n_base", "first_word", "last_word")]
        + [StructField("base_labels", StringType()), StructField("labels", StringType()), StructField("score", DoubleType())]
    )
    return map_texts(docs, text_column, carry, lambda: LicenseScanner(PHRASES, TEMPLATES), fields)


def license_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence mentions and notices in every document."""
    found = scan_licenses(read_table(spark, tables_dir, "documents"), ["doc_id"])
    return found.select("document.doc_id", *[F.col(c) for c in found.columns if c != "document"])
