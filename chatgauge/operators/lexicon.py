"""Dictionaries for text cleaning and augmentation, loaded from one table of ordered entries."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from chatgauge.frames import collect_bounded, collect_if_small
from chatgauge.functions.text import SPACE_CHARACTERS, TAGS
from chatgauge.operators.dictionary import (
    MAX_INLINE_ENTRIES,
    Dictionary,
    InlineDictionary,
    load_dictionary,
)

MAX_RULES = 50_000


@dataclass(frozen=True)
class Lexicon:
    """Mappings from gaming terms and chat abbreviations to plain words, slang to tags, and keyboard keys to neighbours.

    A small lexicon also has ``plain_words``, which combines ``gamer`` and ``teencode`` into a single lookup.
    """

    gamer: Dictionary
    teencode: Dictionary
    slang: dict[str, str]
    keyboard: dict[str, str]
    plain_words: Dictionary | None = None


def _group_by_kind(entries: list[dict]) -> dict[str, dict[str, str]]:
    """Group entries by kind. A duplicate term keeps its first position and uses its last replacement."""
    by_kind: dict[str, dict[str, str]] = defaultdict(dict)
    for entry in sorted(entries, key=lambda entry: entry["entry_no"]):
        by_kind[entry["kind"]][entry["term"]] = entry["replacement"]
    return by_kind


def _compose_dictionaries(
    gamer: dict[str, str], teencode: dict[str, str]
) -> dict[str, str]:
    """Build one mapping that applies ``gamer`` and then ``teencode``. Assumes text is lowercase except for tags."""

    def expand(word: str) -> str:
        parts = re.findall(f"[^{SPACE_CHARACTERS}]+", gamer.get(word.lower(), word))
        return " ".join(teencode.get(part, part) for part in parts)

    return {word: expand(word) for word in (*gamer, *teencode, *TAGS)}


def _load_word_dictionary(entries: DataFrame, kind: str, max_inline: int) -> Dictionary:
    kind_entries = entries.filter(col("kind") == kind)
    latest = kind_entries.groupBy(expr("term AS key")).agg(
        expr("max_by(replacement, entry_no) AS value")
    )
    return load_dictionary(latest, max_inline)


def load_lexicon(
    entries: DataFrame, max_inline: int = MAX_INLINE_ENTRIES, max_rules: int = MAX_RULES
) -> Lexicon:
    """Load a lexicon from rows of ``entry_no``, ``kind``, ``term`` and ``replacement``.

    The two word dictionaries can be any size, in batch or streaming; above ``max_inline`` entries they use joins.
    Slang is compiled to patterns, so exceeding ``max_rules`` slang and keyboard entries raises an error.
    """
    collected = collect_if_small(entries, max_inline)
    if collected is None:
        rules = entries.filter("kind IN ('slang', 'keyboard')")
        by_kind = _group_by_kind(
            collect_bounded(rules, max_rules, "slang and keyboard entries")
        )
        gamer, teencode = (
            _load_word_dictionary(entries, kind, max_inline)
            for kind in ("gamer", "teencode")
        )
        return Lexicon(gamer, teencode, by_kind["slang"], by_kind["keyboard"])
    by_kind = _group_by_kind(collected.to_pylist())
    gamer, teencode = (
        InlineDictionary(by_kind[kind], "string") for kind in ("gamer", "teencode")
    )
    composed = _compose_dictionaries(by_kind["gamer"], by_kind["teencode"])
    # Blank replacements need the two-pass lookup, because they are only dropped when the text is split again.
    plain_words = (
        InlineDictionary(composed, "string") if all(composed.values()) else None
    )
    return Lexicon(gamer, teencode, by_kind["slang"], by_kind["keyboard"], plain_words)
