"""Test BPE encoding and decoding against the tokenizers library."""

import json
import os
import random
import struct

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from chatgauge.frames import create_small_df
from chatgauge.llm import bpe, queries
from chatgauge.llm.texts import Texts
from tests.llm.plain import sha256
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_adds_columns,
    make_documents_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import collect_dicts, collect_sorted_tuples


@pytest.fixture(scope="module")
def vocabulary(spark):
    return queries.load_default_vocabulary(spark)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


def assert_matches_tokenizer(vocabulary, tokenizer, texts):
    codec = bpe.Codec(vocabulary)
    ids, offsets = codec.encode(Texts.of(pa.array(texts)))
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    spans = zip(texts, offsets, offsets[1:], expected)
    assert [
        text
        for text, start, end, encoding in spans
        if ids[start:end].tolist() != encoding.ids
    ][:3] == []
    assert codec.decode(ids, offsets) == texts


def test_encodes_random_edge_case_strings(vocabulary, tokenizer):
    fragments = [
        *" \t\n\r\x0b\x1c\x85\xa0\u2003\u200b'!.01aAsté中😀\x00",
        "  ",
        "'ll",
        "'S",
        "<|endoftext|>",
        "<|",
        " the",
    ]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    assert_matches_tokenizer(vocabulary, tokenizer, texts)


def test_handles_merge_ties_and_very_long_word(vocabulary, tokenizer):
    runs = [
        unit * count for unit in (*"a0.-=*_ \né", "ab", "ÃÂ") for count in range(1, 140)
    ]
    assert_matches_tokenizer(
        vocabulary, tokenizer, [*runs, generate_text(1, 40_000).replace(" ", "")]
    )


def test_encodes_randomly_concatenated_tokens(vocabulary, tokenizer):
    rng = random.Random(2)
    words = [
        token_bytes.decode()
        for token_bytes in vocabulary.spellings
        if token_bytes.isalpha()
    ]
    assert_matches_tokenizer(
        vocabulary, tokenizer, ["".join(rng.choices(words, k=3)) for _ in range(10_000)]
    )


def test_unicode_pretokenization_matches_reference(vocabulary, tokenizer):
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_matches_tokenizer(
        vocabulary, tokenizer, [f"{character}'s" for character in characters]
    )


def test_does_not_emit_tokens_unreachable_by_merges(tokenizer):
    config = json.loads(tokenizer.to_str())
    byte_vocab = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if token_id < 256
    }
    config["model"] |= {
        "vocab": byte_vocab | {"ab": 256, "bc": 257, "abc": 258},
        "merges": ["a b", "b c", "a bc"],
    }
    config["added_tokens"] = []
    assert_matches_tokenizer(
        bpe.Vocabulary.parse(config),
        Tokenizer.from_str(json.dumps(config)),
        ["abc", "bcabcab"],
    )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.load_vocabulary(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_encode_decode_round_trip_in_spark(spark, vocabulary, tokenizer):
    encoded_df = bpe.encode(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, generate_text(2, 200_000))], 2),
        vocabulary,
        round_trip=True,
    )
    for row in collect_dicts(
        encoded_df.withColumn("again", bpe.decode("token_ids", vocabulary))
    ):
        assert row["token_ids"] == tokenizer.encode(row["text"] or "").ids
        assert row["n_tokens"] == len(row["token_ids"])
        assert row["decoded"] == row["again"] == (row["text"] or "")


def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary, tokenizer):
    rng = random.Random(3)
    sequences = [
        [rng.randrange(rng.choice([256, 51_000])) for _ in range(9)] for _ in range(500)
    ]
    df = create_small_df(
        spark,
        [(ids,) for ids in [*sequences, [50256], None, [None, -1, 64]]],
        "ids array<int>",
    )
    decoded = (
        df.select(bpe.decode(col("ids"), vocabulary)).toArrow().column(0).to_pylist()
    )
    assert decoded == [
        *tokenizer.decode_batch(sequences, skip_special_tokens=False),
        "<|endoftext|>",
        "",
        "a",
    ]


def test_handles_edge_case_rows_and_column_conflicts(spark, vocabulary):
    assert_adds_columns(
        spark,
        lambda docs: bpe.encode(docs, vocabulary),
        ["token_ids", "n_tokens"],
        ["decoded"],
    )


def test_token_digests_match_reference(spark, data_dir, tokenizer):
    expected = []
    for doc_id, text in read_parquet_rows(data_dir, "documents", "doc_id", "text"):
        ids = tokenizer.encode(text or "").ids
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(struct.pack(f"<{len(ids)}I", *ids)),
                sha256(text or ""),
            )
        )
    assert collect_sorted_tuples(queries.token_digests(spark, data_dir), "*") == sorted(
        expected
    )
