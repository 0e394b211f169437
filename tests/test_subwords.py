"""Test subword tokenization by round-tripping token IDs back to text."""

import pytest
from tokenizers import Tokenizer, decoders, models, pre_tokenizers, processors

from chatgauge.functions.text import TAGS
from chatgauge.jobs.corpus import build_training_sets
from chatgauge.models.labeler import ModelLoadError
from chatgauge.plans import text
from tests.support import collect_sorted_tuples

START, PADDING, END = 0, 1, 2


@pytest.fixture
def tokenizer():
    """Return a byte-level BPE tokenizer with a synthetic vocabulary and two merges."""
    tokens = [
        "<s>",
        "<pad>",
        "</s>",
        *sorted(pre_tokenizers.ByteLevel.alphabet()),
        "ng",
        "nh",
    ]
    bpe_tokenizer = Tokenizer(
        models.BPE(
            {token: token_id for token_id, token in enumerate(tokens)},
            [("n", "g"), ("n", "h")],
        )
    )
    bpe_tokenizer.add_special_tokens(tokens[:3])
    bpe_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    bpe_tokenizer.decoder = decoders.ByteLevel()
    bpe_tokenizer.post_processor = processors.BertProcessing(
        ("</s>", END), ("<s>", START)
    )
    return bpe_tokenizer


def test_ids_decode_to_cleaned_text_and_each_tag_is_one_token(
    spark, data_dir, tokenizer, tmp_path
):
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    encoded_df = text.subword_encode(spark, data_dir, str(tmp_path / "tokenizer.json"))
    rows = collect_sorted_tuples(
        encoded_df.join(text.clean_text(spark, data_dir), "row_id"),
        "cleaned",
        "input_ids",
        "attention_mask",
    )
    first_tag_id = tokenizer.get_vocab_size()
    tokenizer.add_tokens(list(TAGS))
    assert {mask[-1] for _, _, mask in rows} == {0, 1}
    for cleaned, ids, mask in rows:
        num_tokens = sum(mask)
        assert mask == [1] * num_tokens + [0] * (128 - num_tokens)
        assert (ids[0], ids[num_tokens - 1 :]) == (
            START,
            [END] + [PADDING] * (128 - num_tokens),
        )
        if num_tokens < 128:
            assert tokenizer.decode(ids) == cleaned
            assert sum(token_id >= first_tag_id for token_id in ids) == sum(
                map(cleaned.count, TAGS)
            )


def test_training_sets_can_use_a_subword_tokenizer(
    spark, tiny_dir, tokenizer, tmp_path
):
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    training_df = build_training_sets(
        spark, tiny_dir, str(tmp_path), ["sentiment"], str(tmp_path / "tokenizer.json")
    )
    tokenizer.add_tokens(list(TAGS))
    rows = collect_sorted_tuples(
        training_df.filter("attention_mask[127] = 0"), "cleaned", "input_ids"
    )
    assert rows and all(tokenizer.decode(ids) == cleaned for cleaned, ids in rows)


def test_missing_tokenizer_fails_fast(spark, tiny_dir, tmp_path):
    with pytest.raises(ModelLoadError):
        text.subword_encode(spark, tiny_dir, str(tmp_path / "tokenizer.json"))
