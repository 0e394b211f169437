"""Pure-Python, character-level reference implementation of the text cleaner, used to verify the Spark expressions."""

import itertools
import unicodedata

import regex

SPACE = r"\p{White_Space}"
TONES = ("", "\u0301", "\u0300", "\u0309", "\u0303", "\u0323")
LETTERS = set("bcdfghjklmnpqrstvwxzđ") | {
    unicodedata.normalize("NFC", vowel + tone)
    for vowel in "aăâeêioôơuưy"
    for tone in TONES
}
LAUGH_PATTERNS = (
    r"[:=-]-?\)+",
    r"[:=-]-?\]+",
    "xd+",
    r"\^\^|\^_\^",
    ":>+",
    "haha+",
    "hihi+",
    "kk+",
)
SAD = (r"(?:[:=]-?\(+)+", ":<+", "t_t|tt_tt|;_;|tot", r":'\(", "huhu+", "hix+")


def is_word(character):
    return character == "_" or unicodedata.category(character)[0] in "LN"


def words(text):
    return [word for word in regex.split(SPACE, text) if word]


def strip_links_and_mentions(text):
    return regex.sub(
        r"@[\p{L}\p{N}_]+", "", regex.sub(r"(http|www)\P{White_Space}+", "", text)
    )


def tag_emoticons(text):
    for tag, pattern in [
        *itertools.product(["<LAUGH>"], LAUGH_PATTERNS),
        *itertools.product(["<SAD>"], SAD),
    ]:
        text = f" {tag} ".join(regex.split(f"(?i){pattern}", text))
    return text


def _split_into_runs(text, key=None):
    return ["".join(run) for _, run in itertools.groupby(text, key)]


def collapse_letter_runs(text):
    return "".join(
        run[:2] if run[0] in LETTERS else run for run in _split_into_runs(text)
    )


def collapse_emoji_runs(text):
    return "".join(
        run[0] if ord(run[0]) > 0xFFFF else run for run in _split_into_runs(text)
    )


def blank_noise(text):
    def is_allowed(character):
        return (
            is_word(character)
            or not words(character)
            or ord(character) > 0xFFFF
            or character in "<>!?-+()[]"
        )

    return "".join(character if is_allowed(character) else " " for character in text)


def collapse_word_runs(text):
    deduped_runs = []
    for run in _split_into_runs(text, is_word):
        if deduped_runs[-2:] == [run, " "]:
            deduped_runs.pop()
        else:
            deduped_runs.append(run)
    return "".join(deduped_runs)


def tighten_tags(text):
    return regex.sub(rf"<{SPACE}*([\p{{L}}\p{{N}}_]+){SPACE}*>", r"<\1>", text)


def _is_word_boundary(text, pos):
    return (pos > 0 and is_word(text[pos - 1])) != (
        pos < len(text) and is_word(text[pos])
    )


def _replace_term(text, term, replacement):
    result, start = "", 0
    while start < len(text):
        match_ends = [
            end
            for end in range(start + len(term), len(text) + 1)
            if text[start:end].lower() == term.ljust(end - start, term[-1]).lower()
            and _is_word_boundary(text, end)
        ]
        is_match = match_ends and _is_word_boundary(text, start)
        result += replacement if is_match else text[start]
        start = match_ends[-1] if is_match else start + 1
    return result


def tag_slang(text, entries):
    for term, replacement in entries.items():
        text = _replace_term(text, term, replacement)
    return text


def clean(text, gamer, teencode, slang):
    text = collapse_letter_runs(
        tag_emoticons(strip_links_and_mentions((text or "").lower()))
    )
    expanded = (
        teencode.get(part, part)
        for word in words(text)
        for part in words(gamer.get(word.lower(), word))
    )
    return " ".join(
        words(tighten_tags(collapse_word_runs(tag_slang(" ".join(expanded), slang))))
    )
