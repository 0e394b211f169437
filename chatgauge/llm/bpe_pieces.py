r"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes independently.

Byte-level tokenizers extract added tokens first, then split the remaining text into matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a match starts at a character depends only on nearby characters, so boundary detection can be vectorized.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Collection

import numpy as np

from chatgauge.llm.arrays import sliding_uint64, run_start_mask
from chatgauge.llm.texts import Texts

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _classify_character(char: str) -> int:
    category = unicodedata.category(char)
    if category == "Cn":
        # May be newer than Python's Unicode tables, so defer to the regex engine that tokenizer.json files target.
        from tokenizers import Regex, normalizers

        matches = (
            name
            for name in "LN"
            if not normalizers.Replace(Regex(rf"\p{{{name}}}"), "").normalize_str(char)
        )
        category = next(matches, category)
    if category[0] == "Z" or char in "\t\n\v\f\r\x85":
        return _BLANK
    return {"L": _LETTER, "N": _NUMBER}.get(category[0], _OTHER)


_ASCII_CLASSES = bytes(_classify_character(chr(byte)) for byte in range(128)).ljust(
    256, b"\0"
)


def _utf8_widths(lead_bytes: np.ndarray) -> np.ndarray:
    return 1 + np.searchsorted([0xC0, 0xE0, 0xF0], lead_bytes, "right")


def _classify_bytes(texts: Texts) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    classes = texts.translate(_ASCII_CLASSES).copy()
    lead_idx = np.flatnonzero(texts.data >= 0xC0)
    widths = _utf8_widths(texts.data[lead_idx])
    unique_chars, inverse = np.unique(
        sliding_uint64(texts.data)[lead_idx].view(np.int64) & (256**widths - 1),
        return_inverse=True,
    )
    char_classes = [
        _classify_character(value.to_bytes(4, "little").rstrip(b"\0").decode())
        for value in unique_chars.tolist()
    ]
    classes[texts.data >= 0x80] = np.repeat(
        np.array(char_classes, np.uint8)[inverse], widths
    )
    return classes


def pretokenize(texts: Texts, added_tokens: Collection[bytes]) -> Texts:
    """Split valid UTF-8 texts into a flat sequence of pieces, in order. Each added token is its own piece."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
        or b"(?!)"
    )
    text_spans = zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())
    token_spans = [
        match.span()
        for start, end in text_spans
        for match in pattern.finditer(texts.data, start, end)
    ]
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[texts.offsets] = True
    is_boundary[np.array(token_spans, np.int64)] = True

    data, classes = texts.data, _classify_bytes(texts)
    is_start = np.append(run_start_mask(classes), True) | is_boundary
    # Split off the last whitespace character before non-whitespace. If it is a plain space, it joins the next piece.
    last_whitespace = np.flatnonzero(
        (classes == _BLANK) & is_start[1:] & ~is_boundary[1:]
    )
    is_start[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
    for _ in range(2):
        last_whitespace -= data[last_whitespace] >> 6 == 0b10
    is_start[last_whitespace] = True

    after_apostrophes = 1 + np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        positions = after_apostrophes
        for byte in suffix:
            positions = (
                1
                + positions[
                    ~is_boundary[positions]
                    & (data.take(positions, mode="clip") == byte)
                ]
            )
        is_start[positions - len(suffix)], is_start[positions] = False, True
    for start, end in token_spans:
        is_start[start + 1 : end] = False
    return Texts(data, np.flatnonzero(is_start))
