"""Replacement of slang and profanity, including elongated spellings, with tags."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, regexp_replace, when

from chatgauge.functions.common import ColumnOrName, as_column
from chatgauge.functions.text import WORD

_WORD_PATTERN = re.compile(r"\w+")
# Deeper expressions would overflow the planner's stack, so further passes run in a loop over groups of this size.
_MAX_NESTED_PASSES = 32


@dataclass
class _ReplacementPass:
    """A group of terms that can be replaced in a single regex pass."""

    terms: list[str]
    replacement: str

    def accepts(self, term: str, replacement: str) -> bool:
        """Return whether the term can be merged into this pass.

        Whole words cannot overlap, so their order only matters if one matches the other's replacement.
        """
        return (
            replacement == self.replacement
            and all(
                _WORD_PATTERN.fullmatch(candidate)
                for candidate in (self.terms[0], term)
            )
            and term.casefold() not in replacement.casefold()
        )

    def apply(self, text: Column) -> Column:
        """Replace the terms at word boundaries, using a first-character lookahead as a cheap prefilter."""
        first_term = self.terms[0]
        first_chars = "".join(sorted({re.escape(term[0]) for term in self.terms}))
        left_boundary = (
            f"(?<!{WORD})" if _WORD_PATTERN.match(first_term[0]) else f"(?<={WORD})"
        )
        right_boundary = (
            f"(?!{WORD})" if _WORD_PATTERN.match(first_term[-1]) else f"(?={WORD})"
        )
        terms_pattern = "|".join(re.escape(term) + "++" for term in self.terms)
        escaped = self.replacement.replace("\\", "\\\\").replace("$", "\\$")
        return regexp_replace(
            text,
            f"(?=(?iu:[{first_chars}])){left_boundary}(?iu:{terms_pattern}){right_boundary}",
            escaped,
        )


def _build_passes(replacements: Mapping[str, str]) -> list[_ReplacementPass]:
    passes: list[_ReplacementPass] = []
    for term, replacement in replacements.items():
        if passes and passes[-1].accepts(term, replacement):
            passes[-1].terms.append(term)
        else:
            passes.append(_ReplacementPass([term], replacement))
    return passes


def _apply_nested_passes(text: Column, passes: list[_ReplacementPass]) -> Column:
    for replacement_pass in passes:
        text = replacement_pass.apply(text)
    return text


def tag_slang(text: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Apply ``replacements`` (keyed by term) in order, ignoring case and repeats of a term's last character.

    The result is equivalent to one regex pass per entry, so earlier entries take precedence on overlap. Adjacent
    entries share a pass when that cannot change the result, so a typical dictionary needs only a few passes.
    """
    passes = _build_passes(replacements)
    if len(passes) <= _MAX_NESTED_PASSES:
        return _apply_nested_passes(as_column(text), passes)

    def apply_pass_group(acc: Column, offset: Column) -> Column:
        cases = when(
            offset == 0, _apply_nested_passes(acc, passes[:_MAX_NESTED_PASSES])
        )
        for start in range(_MAX_NESTED_PASSES, len(passes), _MAX_NESTED_PASSES):
            cases = cases.when(
                offset == start,
                _apply_nested_passes(acc, passes[start : start + _MAX_NESTED_PASSES]),
            )
        return cases

    return aggregate(
        expr(f"sequence(0, {len(passes) - 1}, {_MAX_NESTED_PASSES})"),
        text,
        apply_pass_group,
    )
