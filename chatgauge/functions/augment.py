"""Seeded augmentation of cleaned text. Words containing a tag are never modified.

Random values are hashes of the seed, row key and position, so the output is deterministic across task retries
and repartitioning.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_join,
    ceil,
    get,
    isnotnull,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from chatgauge.functions.common import ColumnOrName, bind_once, build_lookup
from chatgauge.functions.text import TAG_PATTERN

WORD_RATE = 0.2
CHARACTERS_PER_TYPO = 10
_RANDOM_RANGE = 1 << 30


def _should_augment(word: Column, random_hash: Column, rate: float) -> Column:
    if not 0 <= rate <= 1:
        raise ValueError(f"the word rate must lie between 0 and 1, not {rate}")
    return (
        pmod(random_hash, lit(_RANDOM_RANGE)) < int(rate * _RANDOM_RANGE)
    ) & ~word.rlike(TAG_PATTERN)


def delete_words(
    text: ColumnOrName, row_key: ColumnOrName, rate: float = WORD_RATE, seed: int = 42
) -> Column:
    """Delete each word with probability ``rate``."""

    def should_keep(word: Column, position: Column) -> Column:
        return ~_should_augment(
            word, xxhash64(lit(f"delete {seed}"), row_key, position), rate
        )

    return array_join(F.filter(split(text, " "), should_keep), " ")


def add_typos(
    text: ColumnOrName,
    row_key: ColumnOrName,
    keyboard: Mapping[str, str],
    rate: float = WORD_RATE,
    seed: int = 42,
) -> Column:
    """Add adjacent-key typos to each word with probability ``rate``, one per ten characters (rounded up).

    ``keyboard`` maps each key to a string of its adjacent keys. Unmapped characters are never replaced.
    """
    adjacent_keys = {
        key: [char for char in neighbours if char not in (key, " ")] or [key]
        for key, neighbours in keyboard.items()
    }
    get_adjacent_keys = build_lookup(adjacent_keys, "array<string>")

    def sample_typo_positions(chars: Column, random_hash: Column) -> Column:
        def build_candidate(char: Column, index: Column) -> Column:
            candidate = struct(
                xxhash64(random_hash, index).alias("order"), index.alias("at")
            )
            return when(isnotnull(get_adjacent_keys(char)), candidate)

        typo_count = ceil(size(chars) / CHARACTERS_PER_TYPO).cast("int")
        return F.slice(
            sort_array(array_compact(transform(chars, build_candidate))), 1, typo_count
        )["at"]

    def augment_word(chars: Column, random_hash: Column) -> Column:
        def pick_adjacent_key(char: Column, index: Column) -> Column:
            choices = get_adjacent_keys(char)
            return get(
                choices,
                pmod(xxhash64(random_hash, index, char), size(choices)).cast("int"),
            )

        def replace_chars(positions: Column) -> Column:
            return transform(
                chars,
                lambda char, i: when(
                    array_contains(positions, i), pick_adjacent_key(char, i)
                ).otherwise(char),
            )

        return array_join(
            bind_once(sample_typo_positions(chars, random_hash), replace_chars), ""
        )

    def maybe_augment_word(word: Column, position: Column) -> Column:
        random_hash = xxhash64(lit(f"keyboard {seed}"), row_key, position)
        augmented = bind_once(
            split(word, ""), lambda chars: augment_word(chars, random_hash)
        )
        return when(_should_augment(word, random_hash, rate), augmented).otherwise(word)

    return array_join(transform(split(text, " "), maybe_augment_word), " ")
