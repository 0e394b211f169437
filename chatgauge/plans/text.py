"""Text cleaning (full pipeline and individual steps), token encoding and augmentation for the labelled corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from chatgauge.functions import text as steps
from chatgauge.functions.augment import add_typos, delete_words
from chatgauge.functions.slang import tag_slang
from chatgauge.models.subwords import encode_subwords
from chatgauge.operators import cleaning
from chatgauge.operators.encoding import encode_tokens, load_vocabulary
from chatgauge.plans import inputs
from chatgauge.sources.tables import read_repartitioned, read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "labeled_chat").select(
        "row_id", "message"
    )


def _apply_cleaning_step(spark: SparkSession, data_dir: str, step: Column) -> DataFrame:
    return read_table(spark, data_dir, "labeled_chat").select(
        "row_id", step.alias("cleaned")
    )


def text_basic_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase messages and normalize their whitespace."""
    return _apply_cleaning_step(spark, data_dir, steps.normalize_basic("message"))


def strip_urls_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove URLs and @mentions from messages."""
    return _apply_cleaning_step(
        spark, data_dir, steps.strip_links_and_mentions("message")
    )


def emoticon_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace laughing and sad emoticons with tags."""
    return _apply_cleaning_step(spark, data_dir, steps.tag_emoticons("message"))


def char_flood_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive repeats of a letter to two occurrences."""
    return _apply_cleaning_step(spark, data_dir, steps.collapse_letter_runs("message"))


def emoji_flood_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive repeats of an emoji to one occurrence."""
    return _apply_cleaning_step(spark, data_dir, steps.collapse_emoji_runs("message"))


def noise_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace everything except words, whitespace, emoji and expressive punctuation with spaces."""
    return _apply_cleaning_step(spark, data_dir, steps.blank_noise("message"))


def word_flood_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive repeats of a word to one occurrence."""
    return _apply_cleaning_step(spark, data_dir, steps.collapse_word_runs("message"))


def tag_tighten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip extra whitespace inside angle-bracket tags."""
    return _apply_cleaning_step(spark, data_dir, steps.tighten_tags("message"))


def slang_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace slang and profanity with tags."""
    tagged_col = tag_slang("message", inputs.read_lexicon(spark, data_dir).slang)
    return _messages(spark, data_dir).select("row_id", tagged_col.alias("cleaned"))


def gamer_terms_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace gaming terms with plain words (case-insensitive)."""
    replacements = inputs.read_lexicon(spark, data_dir).gamer
    replaced_df = cleaning.replace_words(
        _messages(spark, data_dir), "message", replacements, "cleaned", ignore_case=True
    )
    return replaced_df.drop("message")


def teencode_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand chat abbreviations (case-sensitive)."""
    replacements = inputs.read_lexicon(spark, data_dir).teencode
    return cleaning.replace_words(
        _messages(spark, data_dir), "message", replacements, "cleaned"
    ).drop("message")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full cleaning pipeline to each message."""
    return cleaning.clean_text(
        _messages(spark, data_dir), inputs.read_lexicon(spark, data_dir)
    ).drop("message")


def token_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each cleaned message as 128 token IDs with an attention mask."""
    vocabulary = load_vocabulary(read_table(spark, data_dir, "model_tokens"))
    return encode_tokens(clean_text(spark, data_dir), vocabulary).drop("cleaned")


def subword_encode(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode each cleaned message as 128 subword IDs with an attention mask, for external transformer training.

    ``tokenizer_file`` defaults to ``tokenizer.json`` in ``data_dir``.
    """
    tokenizer_file = tokenizer_file or f"{data_dir}/tokenizer.json"
    return encode_subwords(clean_text(spark, data_dir), tokenizer_file).drop("cleaned")


def augment_keyboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean messages and add an ``augmented`` column with adjacent-key typos."""
    lexicon = inputs.read_lexicon(spark, data_dir)
    cleaned_df = cleaning.clean_text(_messages(spark, data_dir), lexicon).drop(
        "message"
    )
    return cleaned_df.withColumn(
        "augmented", add_typos("cleaned", "row_id", lexicon.keyboard)
    )


def augment_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean messages and add an ``augmented`` column with 20% of the words randomly deleted."""
    return clean_text(spark, data_dir).withColumn(
        "augmented", delete_words("cleaned", "row_id")
    )
