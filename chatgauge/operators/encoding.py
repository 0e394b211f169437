"""Encode cleaned text and labels as numeric model inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, row_number

from chatgauge.frames import broadcast_if_small
from chatgauge.functions.text import split_words_and_tags
from chatgauge.operators.dictionary import Dictionary, load_dictionary

START_ID = 0
PADDING_ID = 1
END_ID = 2
UNKNOWN_ID = 3
SEQUENCE_LENGTH = 128


def load_vocabulary(model_tokens: DataFrame) -> Dictionary:
    """Load a dictionary that maps tokens to token ids."""
    return load_dictionary(model_tokens.selectExpr("token AS key", "token_id AS value"))


def encode_tokens(
    df: DataFrame, vocabulary: Dictionary, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``input_ids`` and ``attention_mask`` for the ``cleaned`` text, both padded or truncated to ``length``."""
    if length < 2:
        raise ValueError("a sequence needs room for its start and end")
    tokens = F.slice(split_words_and_tags("cleaned"), 1, length - 2)
    unpadded_ids = f"concat(array({START_ID}L), transform(_ids, id -> coalesce(id, {UNKNOWN_ID}L)), array({END_ID}L))"
    padding_length = f"{length - 2} - size(_ids)"
    return vocabulary.look_up(df, tokens, "_ids").selectExpr(
        "* EXCEPT (_ids)",
        f"concat({unpadded_ids}, array_repeat({PADDING_ID}L, {padding_length})) AS input_ids",
        f"concat(array_repeat(1L, size(_ids) + 2), array_repeat(0L, {padding_length})) AS attention_mask",
    )


def build_label_map(df: DataFrame, keys: Sequence[str] = ("dataset",)) -> DataFrame:
    """Assign zero-based ids to each key's labels in code point order. Only the distinct labels are sorted."""
    labels = df.filter("label IS NOT NULL").select(*keys, "label").distinct()
    return labels.withColumn(
        "label_id", row_number().over(Window.partitionBy(*keys).orderBy("label")) - 1
    )


def encode_labels(
    df: DataFrame, label_map: DataFrame, keys: Sequence[str] = ("dataset",)
) -> DataFrame:
    """Add ``label_id`` and the per-key ``class_count``. Materialize ``label_map`` first; it is read more than once."""
    class_counts = label_map.groupBy(*keys).agg(expr("int(count(*)) AS class_count"))
    with_ids = df.join(broadcast_if_small(label_map), [*keys, "label"], "left")
    encoded = with_ids.join(broadcast_if_small(class_counts), list(keys), "left")
    return encoded.selectExpr(
        *df.columns, "label_id", "coalesce(class_count, 0) AS class_count"
    )
