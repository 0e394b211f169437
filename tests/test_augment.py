"""Tests for seeded text augmentation. The inline sample texts are synthetic."""

import math

import pytest

from chatgauge.frames import create_small_df
from chatgauge.functions.augment import add_typos, delete_words
from chatgauge.functions.text import TAGS
from chatgauge.plans import inputs, text
from tests.support import assert_same_rows, collect_sorted_tuples


def is_protected(word):
    return any(tag in word for tag in TAGS)


def assert_rate_near_20_percent(count, total):
    assert abs(count / total - 0.2) < 2 / math.sqrt(total)


def test_deletion_drops_20_percent_of_words_and_preserves_tags(spark, data_dir):
    n_eligible = n_deleted = 0
    for cleaned, augmented in collect_sorted_tuples(
        text.augment_delete(spark, data_dir), "cleaned", "augmented"
    ):
        before, after = cleaned.split(), augmented.split()
        remaining = iter(before)
        assert augmented == " ".join(after) and all(word in remaining for word in after)
        assert list(filter(is_protected, after)) == list(filter(is_protected, before))
        n_eligible += sum(not is_protected(word) for word in before)
        n_deleted += len(before) - len(after)
    assert_rate_near_20_percent(n_deleted, n_eligible)


def test_typos_substitute_adjacent_keys_in_20_percent_of_words(spark, data_dir):
    adjacent_keys = inputs.read_lexicon(spark, data_dir).keyboard
    n_eligible = n_changed = 0
    for cleaned, augmented in collect_sorted_tuples(
        text.augment_keyboard(spark, data_dir), "cleaned", "augmented"
    ):
        for before, after in zip(cleaned.split(" "), augmented.split(" "), strict=True):
            typos = [
                (original, replacement)
                for original, replacement in zip(before, after, strict=True)
                if original != replacement
            ]
            n_replaceable_chars = (
                0
                if is_protected(before)
                else sum(character in adjacent_keys for character in before)
            )
            assert len(typos) in (
                0,
                min(n_replaceable_chars, math.ceil(len(before) / 10)),
            )
            assert all(
                replacement in adjacent_keys[original]
                for original, replacement in typos
            )
            n_eligible += n_replaceable_chars > 0
            n_changed += bool(typos)
    assert_rate_near_20_percent(n_changed, n_eligible)


def test_typo_count_scales_with_word_length_in_code_points(spark):
    words = ["a" * 10, "a" * 11, "😀" * 9 + "aa", "😀" * 30 + "a", "a<SAD>", "é", ""]
    df = create_small_df(spark, list(enumerate(words)), "row_id bigint, text string")
    results = collect_sorted_tuples(
        df, "row_id", add_typos("text", "row_id", {"a": "a s"}, rate=1.0)
    )
    assert [word.count("s") for _, word in results] == [1, 2, 2, 1, 0, 0, 0]
    assert [word.replace("s", "a") for _, word in results] == words


def test_augmentation_depends_on_seed_and_row_but_not_partitioning(spark):
    input_df = spark.range(300).selectExpr("id", "'aa ab ba aaa aba' AS text")

    def augment(df, seed):
        typos = add_typos("text", "id", {"a": "qs"}, seed=seed)
        return df.select(
            "id",
            typos.alias("typed"),
            delete_words("text", "id", seed=seed).alias("kept"),
        )

    assert_same_rows(
        augment(input_df.repartition(5), 1), augment(input_df.coalesce(1), 1)
    )
    seed1_rows, seed2_rows = (
        collect_sorted_tuples(augment(input_df, seed), "id", "typed", "kept")
        for seed in (1, 2)
    )
    assert seed1_rows != seed2_rows
    assert all(
        any(word not in remaining_text.split() for _, _, remaining_text in seed1_rows)
        for word in "aa ab ba aaa aba".split()
    )


def test_rejects_out_of_range_rate(spark):
    with pytest.raises(ValueError, match="rate"):
        delete_words("text", "id", rate=20)
