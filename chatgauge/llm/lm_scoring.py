"""Language-model scoring with a byte-level context-tree weighting model and an add-one word unigram baseline.

Both models are tables that grow with the corpus, so neither is broadcast. Each shard looks up only the words and
byte n-grams that it contains, and aggregates the results per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from chatgauge.llm.arrays import (
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from chatgauge.llm.context_tree import code_lengths
from chatgauge.llm.scratch import lasting, scratch
from chatgauge.llm.shards import ShardingConfig, Shards, unpack_responses
from chatgauge.llm.texts import NON_SPACE, Columns, Texts, Words

MAX_DEPTH = 6

# This byte never occurs in UTF-8. It pads the context before a text and is encoded once as the end-of-text marker.
_BOUNDARY_BYTE = 0xFF
_SCORE_SCHEMA = "doc_id bigint, learned boolean, n_bytes bigint, bits double, n_tokens bigint, n_known bigint, base_score double"


def score_texts(
    docs: DataFrame,
    learn_from: Column,
    depth: int = 3,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Train on the rows that satisfy ``learn_from``, then score the full ``text`` of every row, with A-Z lowercased.

    Returns, for every row, its ``doc_id``, whether it was used for training (``learned``), and:

    - ``score``, the log10 probability of the text's UTF-8 bytes and end-of-text marker under context-tree weighting
      with contexts of up to ``depth`` bytes; ``bits_per_byte``, the equivalent code length per byte, counting the
      marker as a byte; and ``n_bytes``.
    - ``base_score``, the log10 probability of its tokens under a unigram model with add-one smoothing and one
      out-of-vocabulary slot. Tokens are the words split on ASCII whitespace, compared by 64-bit hash, plus one
      end-of-text marker. ``n_tokens`` counts them, ``n_known`` counts those seen in training, and ``train_tokens`` is
      the total number of training tokens.

    A null or empty text contains only the end-of-text marker. Rows where ``learn_from`` is null are excluded from
    training. Duplicate rows are trained on and scored once per occurrence. With no training data, each byte costs
    eight bits. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must be from 0 to {MAX_DEPTH}")

    def count_occurrences(_: int, rows: pa.Table) -> Iterator[Columns]:
        is_train = rows["learned"].to_numpy()
        words = _Occurrences.of_words(rows)
        ngrams = _Occurrences.of_grams(rows, depth)
        # Word rows have a null gram. The end-of-text marker has both a null gram and a null key.
        yield {
            "key": ngrams.keys.view(np.int64),
            "gram": ngrams.values.view(np.int64),
            "count": ngrams.count(is_train),
        }
        yield {
            "key": words.keys.view(np.int64),
            "gram": pa.nulls(len(words.keys)),
            "count": words.count(is_train),
        }
        yield {"key": [None], "gram": [None], "count": [int(is_train.sum())]}

    corpus = docs.select(
        col("doc_id").cast("bigint"),
        "text",
        coalesce(learn_from, lit(False)).alias("learned"),
    )
    with scratch(docs.sparkSession) as store:
        shards = Shards.of(corpus, store, sharding)
        partial_counts = shards.map(
            count_occurrences, "key bigint, gram bigint, count bigint"
        )
        counts = store(
            partial_counts.groupBy("key", "gram").agg(F.sum("count").alias("count"))
        )
        token_counts = counts.filter("gram IS NULL")
        n_train_tokens, vocab_size, n_end_tokens = token_counts.selectExpr(
            "nvl(sum(count), 0)",
            "count_if(count > 0)",
            "nvl(sum(count) FILTER (WHERE key IS NULL), 0)",
        ).first()
        word_table = token_counts.filter("key IS NOT NULL").selectExpr(
            "key", "count AS value"
        )
        ngram_table = store(
            code_lengths(counts.filter("gram IS NOT NULL"), depth, store).toDF(
                "key", "value"
            )
        )
        word_responses = shards.look_up(
            lambda rows: _Occurrences.of_words(rows).keys, word_table
        )
        ngram_responses = shards.look_up(
            lambda rows: _Occurrences.of_grams(rows, depth).keys, ngram_table
        )
        responses = store(
            word_responses.withColumn("words", lit(True)).union(
                ngram_responses.withColumn("words", lit(False))
            )
        )

        def score_shard(
            _: int, rows: pa.Table, shard_responses: pa.Table
        ) -> Iterator[Columns]:
            words = _Occurrences.of_words(rows)
            ngrams = _Occurrences.of_grams(rows, depth)
            word_counts = unpack_responses(
                shard_responses.filter(shard_responses["words"]), np.float64
            )
            bits = unpack_responses(
                shard_responses.filter(pc.invert(shard_responses["words"])), np.float64
            )
            denominator = n_train_tokens + vocab_size + 1
            yield {
                "doc_id": rows["doc_id"],
                "learned": rows["learned"],
                "n_bytes": ngrams.sizes - 1,
                "bits": ngrams.add_up(bits),
                "n_tokens": words.sizes + 1,
                "n_known": words.add_up(word_counts > 0).astype(np.int64)
                + (n_end_tokens > 0),
                "base_score": words.add_up(np.log10((word_counts + 1) / denominator))
                + math.log10((n_end_tokens + 1) / denominator),
            }

        scores = lasting(shards.deliver(responses, score_shard, _SCORE_SCHEMA))
    derived_columns = {
        "train_tokens": lit(n_train_tokens).cast("bigint"),
        "score": -col("bits") * math.log10(2),
        "bits_per_byte": col("bits") / (col("n_bytes") + 1),
    }
    return scores.withColumns(derived_columns).drop("bits")


class _Occurrences:
    """A shard's words or byte n-grams: distinct ``values`` sorted by hash (``keys``) and per-text counts (``sizes``)."""

    def __init__(self, chunks: list[tuple[pa.DictionaryArray, np.ndarray]]):
        dict_values = np.concatenate(
            [encoded.dictionary.to_numpy() for encoded, _ in chunks]
        )
        self.keys, first_idx, inverse_idx = np.unique(
            mix64(dict_values), return_index=True, return_inverse=True
        )
        self.values = dict_values[first_idx]
        self.sizes = np.concatenate([sizes for _, sizes in chunks])
        offsets = lengths_to_offsets([len(encoded.dictionary) for encoded, _ in chunks])
        self._chunks = [
            (key_idx, encoded.indices.to_numpy(), sizes)
            for key_idx, (encoded, sizes) in zip(
                np.split(inverse_idx, offsets[1:-1]), chunks
            )
        ]

    @classmethod
    def of_words(cls, rows: pa.Table) -> _Occurrences:
        """Extract the word hashes from each text."""
        tokenized = (
            Words(chunk, NON_SPACE) for chunk in Texts.of(rows["text"]).chunks()
        )
        return cls(
            [
                (pa.array(words.hashes).dictionary_encode(), words.counts)
                for words in tokenized
            ]
        )

    @classmethod
    def of_grams(cls, rows: pa.Table, depth: int) -> _Occurrences:
        """Extract one n-gram for each byte and end-of-text marker, with ``depth`` bytes of preceding context."""
        chunks = []
        for chunk in Texts.of(rows["text"]).chunks():
            pad_positions = np.concatenate(
                [np.repeat(chunk.offsets[:-1], depth), chunk.offsets[1:]]
            )
            padded = np.insert(chunk.lower().data, pad_positions, _BOUNDARY_BYTE)
            ngram_starts = concat_ranges(
                chunk.offsets[:-1] + (depth + 1) * np.arange(len(chunk)),
                chunk.lengths + 1,
            )
            ngrams = sliding_uint64(padded)[ngram_starts] & np.uint64(
                256 ** (depth + 1) - 1
            )
            chunks.append((pa.array(ngrams).dictionary_encode(), chunk.lengths + 1))
        return cls(chunks)

    def count(self, row_mask: np.ndarray) -> np.ndarray:
        """Count the occurrences of each distinct value in the texts selected by ``row_mask``."""
        counts = np.zeros(len(self.keys), np.int64)
        row_offset = 0
        for key_idx, codes, sizes in self._chunks:
            selected_codes = codes[
                np.repeat(row_mask[row_offset : row_offset + len(sizes)], sizes)
            ]
            counts[key_idx] += np.bincount(selected_codes, minlength=len(key_idx))
            row_offset += len(sizes)
        return counts

    def add_up(self, weights: np.ndarray) -> np.ndarray:
        """Sum the weights of the occurrences in each text, given one weight per distinct value."""
        sums = [
            np.bincount(segment_ids(sizes), weights[key_idx][codes], len(sizes))
            for key_idx, codes, sizes in self._chunks
        ]
        return np.concatenate(sums)
