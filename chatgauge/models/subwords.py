"""Encoding cleaned text with a transformer's subword tokenizer. Requires ``tokenizers`` on every node."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from chatgauge.functions.text import TAGS
from chatgauge.models.labeler import ModelLoadError
from chatgauge.operators.encoding import SEQUENCE_LENGTH
from chatgauge.sources.storage import Folder

MAX_TOKENIZER_BYTES = 128 << 20
# The padding tokens of the common tokenizer families.
_PADDING_TOKENS = ("<pad>", "[PAD]", "<|endoftext|>")


def load_tokenizer(
    tokenizer_json: bytes, max_length: int, padded_length: int | None = None
):
    """Load a tokenizer from JSON. It pads to ``padded_length`` if set, otherwise to the batch's longest sequence."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.enable_truncation(max_length)
    padding_ids = [
        token_id
        for token_id in map(tokenizer.token_to_id, _PADDING_TOKENS)
        if token_id is not None
    ]
    tokenizer.enable_padding(
        pad_id=padding_ids[0] if padding_ids else 0, length=padded_length
    )
    return tokenizer


def _encode(
    batches: Iterator[pa.Array], tokenizer_json: bytes, length: int
) -> Iterator[pa.Array]:
    tokenizer = load_tokenizer(tokenizer_json, length, length)
    tokenizer.add_tokens(list(TAGS))
    for texts in batches:
        encodings = tokenizer.encode_batch(texts.to_pylist())
        columns = [
            [encoding.ids for encoding in encodings],
            [encoding.attention_mask for encoding in encodings],
        ]
        arrays = [pa.array(column, pa.list_(pa.int64())) for column in columns]
        yield pa.StructArray.from_arrays(arrays, ["input_ids", "attention_mask"])


def encode_subwords(
    df: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``input_ids`` and ``attention_mask`` for the ``cleaned`` text, padded or truncated to ``length``.

    The four text cleaning tags are appended to the tokenizer's vocabulary as one token each. A model trained on
    the result needs four extra rows in its embedding table.
    """
    spark = df.sparkSession
    file = Folder(spark, tokenizer_file)
    if not file.exists() or file.size() > MAX_TOKENIZER_BYTES:
        raise ModelLoadError(
            f"{tokenizer_file} is missing, or too large to be a tokenizer"
        )
    folder, filename = posixpath.split(tokenizer_file)
    tokenizer_json_bc = spark.sparkContext.broadcast(
        Folder(spark, folder or ".").read(filename)
    )

    @arrow_udf("input_ids array<bigint>, attention_mask array<bigint>")
    def subword_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode(batches, tokenizer_json_bc.value, length)

    return df.withColumn("_encoded", subword_ids("cleaned")).selectExpr(
        "* EXCEPT (_encoded)", "_encoded.*"
    )
