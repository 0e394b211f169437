"""Test text cleaning against hand-computed cases and a plain Python reference. All chat text is synthetic."""

import random

import pytest
from hypothesis import given, settings, strategies

from chatgauge.frames import create_small_df
from chatgauge.functions import text as steps
from chatgauge.functions.slang import tag_slang
from chatgauge.operators.cleaning import clean_text, replace_words
from chatgauge.operators.dictionary import (
    InlineDictionary,
    JoinedDictionary,
    load_dictionary,
)
from chatgauge.operators.encoding import encode_tokens
from chatgauge.operators.lexicon import load_lexicon
from tests import plain_cleaner
from tests.support import apply_to_texts, table, collect_sorted_tuples

TEXT_FRAGMENTS = [
    *" \t\n\r\xa0\u2009\u3000\u200b\x85\x1c   ",
    *":=-()[]<>^_;'@.,~!?+$\\",
    *"aáđkKxdDhiuto2²\u0301😀🏽𝐳⭐",
    *[
        "ha",
        "hi",
        "hu",
        "tt",
        "www",
        "http",
        "zel",
        "ZEL",
        "zel ",
        "vam ",
        "qo",
        " qo ",
        "aaa",
        "😀😀",
        ":(",
        "t_t",
    ],
]
GAMER = {"qo": "vam  zel", "<laugh>": "<LAUGH>", "two words": "never", "<SAD>": "never"}
TEENCODE = {"vam": "vamos dik", "zel": "zeal", "<SAD>": "< SAD >", "QO": "never"}
SLANG = {"dik zeal": "<INTENSITY>", "dik": "<PROFANITY>", "zeal~": "<INTENSITY>"}


def generate_random_texts(count, fragments=TEXT_FRAGMENTS, seed=7):
    rng = random.Random(seed)
    return ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(count)]


def make_lexicon(spark, max_inline=100, **entries_by_kind):
    entries = [
        (kind, *entry) for kind, pairs in entries_by_kind.items() for entry in pairs
    ]
    rows = [(index, *entry) for index, entry in enumerate(entries)]
    return load_lexicon(table(spark, "lexicon", rows[::-1]), max_inline)


def make_indexed_df(spark, texts, column="message"):
    return create_small_df(
        spark, list(enumerate(texts)), f"row_id bigint, {column} string"
    )


def collect_cleaned_texts(spark, lexicon, texts, **options):
    return [
        text
        for _, text in collect_sorted_tuples(
            clean_text(make_indexed_df(spark, texts), lexicon, **options),
            "row_id",
            "cleaned",
        )
    ]


@pytest.mark.parametrize(
    "step",
    [
        "strip_links_and_mentions",
        "tag_emoticons",
        "collapse_letter_runs",
        "collapse_emoji_runs",
        "blank_noise",
        "collapse_word_runs",
        "tighten_tags",
    ],
)
def test_cleaning_step_matches_reference(spark, step):
    texts = (
        generate_random_texts(20_000)
        + generate_random_texts(20_000, ":=-()]^_;'<>xdhaiukto")
        + generate_random_texts(5_000, "a𝐳 -<>")
    )
    expected = [getattr(plain_cleaner, step)(text) for text in texts]
    assert expected != texts
    assert apply_to_texts(spark, getattr(steps, step)("text"), [*texts, None]) == [
        *expected,
        None,
    ]


def test_collapse_letter_runs_covers_exactly_the_vietnamese_letters(spark):
    letters = [chr(code) for code in [*range(0x30, 0x250), *range(0x1E00, 0x1F00)]]
    collapsed = apply_to_texts(
        spark, steps.collapse_letter_runs("text"), [letter * 3 for letter in letters]
    )
    assert {text[0] for text in collapsed if len(text) == 2} == plain_cleaner.LETTERS


def test_whitespace_list_and_regex_match_same_characters(spark):
    characters = [chr(code) for code in range(0x3100)]
    for expr in (steps.trim_whitespace("text"), steps.collapse_whitespace("text")):
        results = apply_to_texts(spark, expr, characters)
        assert (
            "".join(
                character
                for character, result in zip(characters, results)
                if not result
            )
            == steps.SPACE_CHARACTERS
        )


def test_normalize_basic_preserves_zero_width_characters_and_accents(spark):
    texts = [None, " \t\u3000", " ĐẸP\xa0\r\n A\u0301\u200b "]
    assert apply_to_texts(spark, steps.normalize_basic("text"), texts) == [
        "",
        "",
        "đẹp a\u0301\u200b",
    ]


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(
    strategies.dictionaries(
        strategies.text("abÁ𝐳 ~.]\\&^-", min_size=1, max_size=3)
        | strategies.text("abp", min_size=1, max_size=2),
        strategies.sampled_from(["<P>", "<P>", "<I>", "a", "$1\\"]),
        max_size=6,
    )
)
def test_tag_slang_matches_sequential_reference(spark, entries):
    texts = generate_random_texts(400, [*"abAáp𝐳\u0301 ~.  ", *entries])
    expected = [plain_cleaner.tag_slang(text, entries) for text in texts]
    assert apply_to_texts(spark, tag_slang("text", entries), texts) == expected


def test_earlier_slang_entry_takes_precedence_over_leftmost_match(spark):
    entries = {"b c": "<FIRST>", "a b": "<SECOND>"}
    assert apply_to_texts(spark, tag_slang("text", entries), ["a b ccc", "A BB c"]) == [
        "a <FIRST>",
        "<SECOND> c",
    ]


def test_tag_slang_handles_large_dictionary(spark):
    entries = {f"phrase {i}x": f"<T{i}>" for i in range(1_500)}
    texts = ["phrase 0x, phrase 750xx and PHRASE 1499X", None]
    assert apply_to_texts(spark, tag_slang("text", entries), texts) == [
        "<T0>, <T750> and <T1499>",
        None,
    ]


def test_clean_text_matches_hand_computed_cases(spark):
    lexicon = make_lexicon(
        spark,
        gamer=[("bug", "old"), ("bug", "lỗi game")],
        teencode=[("ko", "không"), ("dc", "được"), ("game", "trò chơi")],
        slang=[("zvl", "<PROFANITY>"), ("qm", "<PROFANITY>"), ("zvl", "<INTENSITY>")],
    )
    cases = {
        None: "",
        "@an Hay ZVLLLL :)) http://a.example": "hay <INTENSITY> <LAUGH>",
        "ko dc, ko dc": "không dc, không được",
        "bug qmmm": "lỗi trò chơi <PROFANITY>",
        "đẹppppp": "đẹpp",
        "alo alo\talo": "alo",
        "huhuu T_T": "<SAD> <SAD>",
        "hahaha < SAD >": "<LAUGH> ha <sad>",
        "vui 😀😀😀 ...": "vui 😀😀😀 ...",
    }
    assert collect_cleaned_texts(spark, lexicon, list(cases)) == list(cases.values())
    assert collect_cleaned_texts(spark, lexicon, ["vui 😀😀😀 ..."], denoise=True) == [
        "vui 😀"
    ]


@pytest.mark.parametrize(
    ("max_inline", "kind"), [(100, InlineDictionary), (3, JoinedDictionary)]
)
def test_clean_text_matches_reference_with_inline_and_joined_lookups(
    spark, max_inline, kind
):
    lexicon = make_lexicon(
        spark,
        max_inline,
        gamer=GAMER.items(),
        teencode=TEENCODE.items(),
        slang=SLANG.items(),
    )
    assert isinstance(lexicon.gamer, kind) and isinstance(lexicon.teencode, kind)
    texts = [None, *generate_random_texts(4_000)]
    assert collect_cleaned_texts(spark, lexicon, texts) == [
        plain_cleaner.clean(text, GAMER, TEENCODE, SLANG) for text in texts
    ]


def test_whitespace_replacement_leaves_no_empty_token(spark):
    assert collect_cleaned_texts(
        spark, make_lexicon(spark, gamer=[("um", "\t")]), ["go um go"]
    ) == ["go"]


def test_clean_text_handles_very_long_repetitions(spark):
    texts = [
        "spam " * 100_000,
        "a" * 500_000,
        ":(" * 100_000,
        "!" * 500_000,
        " " * 500_000,
    ]
    assert collect_cleaned_texts(spark, make_lexicon(spark), texts) == [
        "spam",
        "aa",
        "<SAD>",
        "!" * 500_000,
        "",
    ]


@pytest.mark.parametrize("max_inline", [100, 1])
def test_replace_words_preserves_nulls_and_case_of_unmatched_words(spark, max_inline):
    dictionary = make_lexicon(
        spark, max_inline, gamer=[("gg", "Good gg"), ("x", "y")]
    ).gamer
    df = make_indexed_df(spark, [None, "\xa0", "GG Wp\tgg gg!"])
    for ignore_case, expected in [
        (True, "Good gg Wp Good gg gg!"),
        (False, "GG Wp Good gg gg!"),
    ]:
        replaced_df = replace_words(df, "message", dictionary, "out", ignore_case)
        assert collect_sorted_tuples(replaced_df, "row_id", "out") == [
            (0, None),
            (1, ""),
            (2, expected),
        ]


@pytest.mark.parametrize("max_inline", [100, 1])
def test_encode_tokens_adds_special_tokens_pads_and_truncates(spark, max_inline):
    vocabulary = load_dictionary(
        create_small_df(spark, [("a", 7), ("<SAD>", 9)], "key string, value bigint"),
        max_inline,
    )
    texts = ["", "a<SAD>,", "<sad>", "a b a b a b"]
    encoded_df = encode_tokens(
        make_indexed_df(spark, texts, "cleaned"), vocabulary, length=6
    )
    assert collect_sorted_tuples(
        encoded_df, "row_id", "input_ids", "attention_mask"
    ) == [
        (0, [0, 2, 1, 1, 1, 1], [1, 1, 0, 0, 0, 0]),
        (1, [0, 7, 9, 3, 2, 1], [1, 1, 1, 1, 1, 0]),
        (2, [0, 3, 2, 1, 1, 1], [1, 1, 1, 0, 0, 0]),
        (3, [0, 7, 3, 7, 3, 2], [1, 1, 1, 1, 1, 1]),
    ]
