"""Licence detection using templates compiled into a single word-level automaton.

A template consists of mandatory text and two kinds of regions, written in SPDX License List markup:

- ``<<beginOptional>>...<<endOptional>>`` is optional and may be nested.
- ``<<var;name="...";original="...";match="...">>`` is replaceable. If ``match`` lists literal alternatives, such as
  ``Software|Materials``, one of them must match. Any other pattern is a wildcard for a bounded number of words.

Case, punctuation and whitespace are ignored, but every mandatory word must match exactly and in position.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chatgauge.llm.arrays import HashIndex, distinct
from chatgauge.llm.license_templates import TEMPLATES, Template
from chatgauge.llm.texts import ALPHANUMERIC, Columns, Texts, Words, annotate

_TAG_PATTERN = re.compile(r"<<(beginOptional.*?|endOptional|var;.*?)>>(?!>)", re.DOTALL)
_ALTERNATIVES_PATTERN = re.compile(r'match="\(?([\w\s.,|/\'-]*)\)?"')
_WORD_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")
_HALVING_WORDS = 4
_MATCH_SCHEMA = (
    "n_words bigint, matches array<struct<template: string, label: string, start: bigint, end: bigint>>, "
    "licenses array<string>, score double"
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, max_free_words: int = 12
) -> DataFrame:
    """Find all licence template matches in the ``text`` column, without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Word positions are
    zero-based. A wildcard region matches up to ``max_free_words`` words.

    Adds ``n_words``; ``matches``, the shortest match per template and start position, ordered by start and possibly
    overlapping; ``licenses``, their sorted distinct labels; and ``score``, which is ``1 - 0.5 ** (n / 4)`` where ``n``
    is the mandatory word count of the longest matched template, or 0 if nothing matches. Leading and trailing regions
    that may be empty are excluded from a match.

    Null and empty texts have no words and no matches. All rows, including duplicates, are preserved with their other
    columns; new columns overwrite those of the same name. Empty input returns an empty result.
    """
    return annotate(docs, _Automaton(templates, max_free_words).scan, _MATCH_SCHEMA)


class _Fragment(NamedTuple):
    """A compiled template fragment: its possible first and last states, and its minimum word count."""

    first: frozenset[int]
    last: frozenset[int]
    mandatory: int


class _Automaton:
    """A position (Glushkov) automaton. Each state matches one template word, or any word if it is ``None``."""

    def __init__(self, templates: Sequence[Template], max_free_words: int):
        self.max_free_words = max_free_words
        self.reads: list[bytes | None] = []
        self.follow: list[set[int]] = []
        self.starts: dict[bytes, set[int]] = defaultdict(set)
        self.accepts: dict[int, tuple[str, str, int]] = {}
        for template in templates:
            compiled = self._compile(template)
            for state in compiled.first:
                self.starts[self.reads[state]].add(state)
            self.accepts |= dict.fromkeys(
                compiled.last, (template.name, template.label, compiled.mandatory)
            )
        start_words = Words(
            Texts.of(pa.array(list(self.starts), pa.binary())), ALPHANUMERIC
        )
        self.openers = HashIndex(distinct(start_words.hashes))

    def _compile(self, template: Template) -> _Fragment:
        stack: list[list[_Fragment]] = [[]]
        for i, part in enumerate(_TAG_PATTERN.split(template.markup)):
            if i % 2 == 0:
                stack[-1].append(self._wording(part))
            elif part.startswith("var"):
                stack[-1].append(self._replaceable(part))
            elif part.startswith("begin"):
                stack.append([])
            elif len(stack) > 1:
                inner = reduce(self._then, stack.pop())
                stack[-1].append(inner._replace(mandatory=0))
            else:
                raise ValueError(
                    f"template {template.name!r} ends an optional region that it never began"
                )
        required_idx = [i for i, fragment in enumerate(stack[0]) if fragment.mandatory]
        if len(stack) > 1 or not required_idx:
            raise ValueError(
                f"template {template.name!r} leaves a region open or has no mandatory word"
            )
        return reduce(self._then, stack[0][required_idx[0] : required_idx[-1] + 1])

    def _chain(self, words: Sequence[bytes | None]) -> range:
        states = range(len(self.reads), len(self.reads) + len(words))
        self.reads += words
        self.follow += [set(states[i : i + 1]) for i in range(1, len(words) + 1)]
        return states

    def _wording(self, text: str) -> _Fragment:
        states = self._chain(_WORD_PATTERN.findall(text.encode().lower()))
        return _Fragment(frozenset(states[:1]), frozenset(states[-1:]), len(states))

    def _replaceable(self, tag: str) -> _Fragment:
        if alternatives := _ALTERNATIVES_PATTERN.search(tag):
            first_sets, last_sets, lengths = zip(
                *map(self._wording, alternatives[1].split("|"))
            )
            return _Fragment(
                frozenset().union(*first_sets),
                frozenset().union(*last_sets),
                min(lengths),
            )
        states = self._chain([None] * self.max_free_words)
        return _Fragment(frozenset(states[:1]), frozenset(states), 0)

    def _then(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for state in left.last:
            self.follow[state] |= right.first
        first = left.first if left.mandatory else left.first | right.first
        last = right.last if right.mandatory else left.last | right.last
        return _Fragment(first, last, left.mandatory + right.mandatory)

    def _run(self, words: Iterator[bytes]) -> dict[tuple[str, str, int], int]:
        """Map each template that matches a prefix of ``words`` to its shortest match length, in words."""
        match_lengths, states, n_consumed = {}, self.starts.get(next(words), ()), 1
        while states:
            for state in sorted(states):
                if state in self.accepts:
                    match_lengths.setdefault(self.accepts[state], n_consumed)
            if (word := next(words, None)) is None:
                break
            states = {
                target
                for state in states
                for target in self.follow[state]
                if self.reads[target] in (word, None)
            }
            n_consumed += 1
        return match_lengths

    def scan(self, texts: Texts) -> Columns:
        """Run the automaton from every word that can start a template."""
        words = Words(texts, ALPHANUMERIC)
        data = words.data.tobytes()
        matches = [[] for _ in range(len(texts))]
        max_mandatory = np.zeros(len(texts))
        for start in self.openers.find(words.hashes)[0].tolist():
            row = words.rows[start]
            position, end = start - int(words.offsets[row]), words.offsets[row + 1]
            remaining_words = (
                data[words.starts[i] : words.ends[i]] for i in range(start, end)
            )
            for (name, label, mandatory), length in self._run(remaining_words).items():
                matches[row].append(
                    {
                        "template": name,
                        "label": label,
                        "start": position,
                        "end": position + length,
                    }
                )
                max_mandatory[row] = max(max_mandatory[row], mandatory)
        return {
            "n_words": words.counts,
            "matches": matches,
            "licenses": [
                sorted({match["label"] for match in doc_matches})
                for doc_matches in matches
            ],
            "score": 1 - 0.5 ** (max_mandatory / _HALVING_WORDS),
        }
