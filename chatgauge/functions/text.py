"""Chat text cleaning steps that need no dictionary. Nulls propagate unless noted otherwise.

Repetition uses possessive quantifiers throughout, so the JVM iterates instead of recursing and arbitrarily long
runs cannot overflow the stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
)

from chatgauge.functions.common import ColumnOrName

# Tags that replace slang and emoticons during cleaning.
TAGS = ("<INTENSITY>", "<PROFANITY>", "<LAUGH>", "<SAD>")
TAG_PATTERN = "|".join(TAGS)

# Characters with the Unicode White_Space property, as literals and as a regex.
SPACE_CHARACTERS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"
NOT_SPACE = r"\P{IsWhite_Space}"

# Letters, numbers and underscore, but no combining marks. U+10000 is already a letter, but is listed because JVM
# lookbehind only steps by whole code points when the pattern itself contains a non-BMP character.
WORD = "[\\p{L}\\p{N}_\U00010000]"
NON_BMP_RANGE = r"\x{10000}-\x{10FFFF}"

# Lowercase Latin and Vietnamese letters; each vowel is followed by its five tones.
REPEATABLE_LETTERS = (
    "a-zđáàảãạăắằẳẵặâấầẩẫậéèẻẽẹêếềểễệíìỉĩịóòỏõọôốồổỗộơớờởỡợúùủũụưứừửữựýỳỷỹỵ"
)

# Laughing and sad emoticons. Patterns for the same tag cannot overlap, so each tag needs only one pass.
EMOTICONS = {
    "<LAUGH>": (
        r"[:=-]-?\)++",
        r"[:=-]-?\]++",
        r"xd++",
        r"\^_?\^",
        r":>++",
        r"haha++",
        r"hihi++",
        r"kk++",
    ),
    "<SAD>": (
        r"(?:[:=]-?\(++)++",
        r":<++",
        r"t_t|tt_tt|;_;|tot",
        r":'\(",
        r"huhu++",
        r"hix++",
    ),
}
# Prefilter on the first character to avoid trying every pattern at every position.
_EMOTICON_START = "[-:=;^xhkt]"


def trim_whitespace(text: ColumnOrName) -> Column:
    """Remove Unicode whitespace from both ends; Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(SPACE_CHARACTERS))


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, f"{SPACE}++", " "))


def split_words(text: ColumnOrName) -> Column:
    """Split on whitespace into non-empty tokens."""
    return regexp_extract_all(text, lit(f"{NOT_SPACE}++"), 0)


def split_words_and_tags(text: ColumnOrName) -> Column:
    """Split like :func:`split_words`, but make each tag a separate token even without surrounding whitespace."""
    return split_words(regexp_replace(text, TAG_PATTERN, " $0 "))


def lower_or_empty(text: ColumnOrName) -> Column:
    """Lowercase the text; null becomes the empty string."""
    return lower(coalesce(text, lit("")))


def normalize_basic(text: ColumnOrName) -> Column:
    """Lowercase and collapse whitespace; null becomes the empty string."""
    return collapse_whitespace(lower_or_empty(text))


def strip_links_and_mentions(text: ColumnOrName) -> Column:
    """Remove links up to the next whitespace, then ``@name`` mentions, even inside words."""
    without_links = regexp_replace(text, f"(?:http|www){NOT_SPACE}++", "")
    return regexp_replace(without_links, f"@{WORD}++", "")


def tag_emoticons(text: ColumnOrName) -> Column:
    """Replace emoticons with space-padded tags, matching case-insensitively and even inside words."""
    for tag, patterns in EMOTICONS.items():
        text = regexp_replace(
            text, f"(?iu)(?={_EMOTICON_START})(?:{'|'.join(patterns)})", f" {tag} "
        )
    return text


def collapse_letter_runs(text: ColumnOrName) -> Column:
    """Collapse runs of a lowercase letter to two, normalizing elongated spellings while preserving emphasis."""
    return regexp_replace(text, rf"(.)\1(?=[{REPEATABLE_LETTERS}])\1++", "$1$1")


def collapse_emoji_runs(text: ColumnOrName) -> Column:
    """Collapse runs of the same non-BMP code point, typically an emoji, to a single occurrence."""
    return regexp_replace(text, rf"([{NON_BMP_RANGE}])\1++", "$1")


def blank_noise(text: ColumnOrName) -> Column:
    """Replace each character with a space, except word characters, whitespace, emoji and expressive punctuation."""
    return regexp_replace(
        text, rf"[^\p{{L}}\p{{N}}_{SPACE}{NON_BMP_RANGE}<>!?\-+()\[\]]", " "
    )


def collapse_word_runs(text: ColumnOrName) -> Column:
    """Deduplicate consecutive identical words separated by single spaces."""
    return regexp_replace(text, rf"(?<!{WORD})({WORD}++)(?: \1(?!{WORD}))++", "$1")


def tighten_tags(text: ColumnOrName) -> Column:
    """Remove whitespace around a single word inside angle brackets."""
    return regexp_replace(text, f"<{SPACE}*+({WORD}++){SPACE}*+>", "<$1>")
