"""Build model-ready train and test sets from hand-labelled text."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chatgauge.frames import broadcast_if_small, union_all
from chatgauge.functions.labels import TASKS
from chatgauge.models.subwords import encode_subwords
from chatgauge.operators.cleaning import clean_text
from chatgauge.operators.corpus import label_distribution, prepare_chat_corpus
from chatgauge.operators.datasets import CHAT, DATASETS, CUSTOM, Dataset
from chatgauge.operators.encoding import encode_tokens, build_label_map, load_vocabulary
from chatgauge.operators.lexicon import load_lexicon
from chatgauge.operators.splitting import split_rows
from chatgauge.sources.labeled_csv import empty_as_null
from chatgauge.sources.storage import materialize, write_and_read
from chatgauge.sources.tables import (
    SCHEMAS,
    read_repartitioned,
    read_table,
    choose_partition_count,
)

logger = logging.getLogger(__name__)


def prepare_corpus(raw_df: DataFrame, output: str) -> DataFrame:
    """Write the prepared chat ``corpus`` under ``output``, with a ``profile`` of its size and label frequencies."""
    corpus = write_and_read(prepare_chat_corpus(raw_df), f"{output}/corpus")
    label_distribution({"corpus": (corpus, TASKS)}).write.parquet(f"{output}/profile")
    logger.info(
        "prepared %d rows; their label frequencies are in %s/profile",
        corpus.count(),
        output,
    )
    return corpus


def read_chat_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and prepare the chat corpus, repartitioned for cleaning. Empty strings become null to match CSV input."""
    corpus = prepare_chat_corpus(empty_as_null(read_table(spark, data_dir, CHAT.table)))
    num_partitions = choose_partition_count(spark, data_dir, CHAT.table)
    return corpus.repartition(num_partitions, "row_id") if num_partitions else corpus


def read_prepared_corpus(spark: SparkSession, prepared: str) -> DataFrame:
    """Read the corpus that :func:`prepare_corpus` wrote under ``prepared``."""
    return spark.read.schema(SCHEMAS[CHAT.table]).parquet(f"{prepared}/{CUSTOM.table}")


def split_datasets(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    prepared: str | None = None,
) -> dict[str, DataFrame]:
    """Return the labelled rows of each named dataset, with ``cleaned`` and ``split_name`` columns.

    If ``prepared`` is given, its corpus is included as the ``own`` dataset. The cleaned text is materialized because
    splitting and training read it many times.
    """
    if not (names or prepared) or not DATASETS.keys() >= set(names):
        raise ValueError(
            f"choose one or more datasets from {list(DATASETS)}, not {list(names)}"
        )

    def read_dataset(dataset: Dataset) -> DataFrame:
        if dataset is CUSTOM:
            return read_prepared_corpus(spark, prepared)
        return (
            read_chat_corpus(spark, data_dir)
            if dataset is CHAT
            else read_repartitioned(spark, data_dir, dataset.table)
        )

    datasets = [
        *(DATASETS[name] for name in dict.fromkeys(names)),
        *([CUSTOM] if prepared else []),
    ]
    labelled = union_all(
        dataset.harmonize(read_dataset(dataset)).filter("label IS NOT NULL")
        for dataset in datasets
    )
    lexicon = load_lexicon(read_table(spark, data_dir, "lexicon"))
    cleaned = materialize(
        clean_text(labelled, lexicon, "text").drop("text"),
        "cleaned-datasets",
        "dataset",
    )

    def assign_splits(dataset: Dataset) -> DataFrame:
        dataset_df = cleaned.filter(col("dataset") == dataset.name)
        if dataset.split:
            return dataset_df.withColumnRenamed("given_split", "split_name")
        return split_rows(dataset_df.drop("given_split"))

    return {dataset.name: assign_splits(dataset) for dataset in datasets}


def build_training_sets(
    spark: SparkSession,
    data_dir: str,
    output: str,
    names: Sequence[str] = tuple(DATASETS),
    tokenizer_file: str | None = None,
    prepared: str | None = None,
) -> DataFrame:
    """Write ``label_maps`` and the encoded ``sets``, the latter partitioned by dataset and split.

    Text is encoded with the served models' vocabulary, or with a subword tokenizer if ``tokenizer_file`` is given.
    """
    df = union_all(split_datasets(spark, data_dir, names, prepared).values())
    label_map = write_and_read(build_label_map(df), f"{output}/label_maps")
    columns = ["dataset", "row_id", "split_name", "label", "label_id", "cleaned"]
    with_label_ids = df.join(
        broadcast_if_small(label_map), ["dataset", "label"]
    ).select(columns)
    if tokenizer_file:
        encoded = encode_subwords(with_label_ids, tokenizer_file)
    else:
        encoded = encode_tokens(
            with_label_ids, load_vocabulary(read_table(spark, data_dir, "model_tokens"))
        )
    return write_and_read(encoded, f"{output}/sets", "dataset", "split_name")
