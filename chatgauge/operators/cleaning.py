"""Normalize chat text so that models and reports treat spelling variants as the same term."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chatgauge.functions import text as steps
from chatgauge.functions.common import ColumnOrName
from chatgauge.functions.slang import tag_slang
from chatgauge.operators.dictionary import Dictionary
from chatgauge.operators.lexicon import Lexicon


def replace_words(
    df: DataFrame,
    text: ColumnOrName,
    dictionary: Dictionary,
    output: str,
    ignore_case: bool = False,
) -> DataFrame:
    """Replace dictionary words in a single pass and add the result, joined by single spaces, as ``output``.

    Text is split on whitespace, so attached punctuation prevents a match and multi-word phrases never match.
    """
    keys = expr("transform(_words, word -> lower(word))" if ignore_case else "_words")
    with_matches = dictionary.look_up(
        df.withColumn("_words", steps.split_words(text)), keys, "_found"
    )
    replaced = expr(
        "array_join(zip_with(_found, _words, (found, word) -> coalesce(found, word)), ' ')"
    )
    return with_matches.withColumn(output, replaced).drop("_words", "_found")


def clean_text(
    df: DataFrame,
    lexicon: Lexicon,
    text: str = "message",
    output: str = "cleaned",
    denoise: bool = False,
) -> DataFrame:
    """Add the cleaned text as ``output``. Null text becomes an empty string.

    Step order matters: gaming terms may expand to abbreviations, which may expand to slang. Tags are added after
    lowercasing, so they cannot be confused with user-typed ones. ``denoise`` also collapses repeated emoji and
    blanks out stray punctuation.
    """
    prepared = steps.strip_links_and_mentions(steps.lower_or_empty(text))
    prepared = steps.collapse_letter_runs(steps.tag_emoticons(prepared))
    if denoise:
        prepared = steps.blank_noise(steps.collapse_emoji_runs(prepared))
    if lexicon.plain_words:
        df = replace_words(df, prepared, lexicon.plain_words, output)
    else:
        df = replace_words(df, prepared, lexicon.gamer, output, ignore_case=True)
        df = replace_words(df, output, lexicon.teencode, output)
    normalized = steps.tighten_tags(
        steps.collapse_word_runs(tag_slang(output, lexicon.slang))
    )
    return df.withColumn(output, steps.collapse_whitespace(normalized))
