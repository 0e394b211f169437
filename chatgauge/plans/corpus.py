"""Queries that load, clean, profile, split and encode the labelled corpora."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatgauge.frames import union_all
from chatgauge.functions.labels import TASKS
from chatgauge.jobs.corpus import build_training_sets, prepare_corpus
from chatgauge.operators import corpus
from chatgauge.operators.cleaning import clean_text
from chatgauge.operators.datasets import CHAT, EMOTION, SENTIMENT
from chatgauge.operators.encoding import encode_labels, build_label_map
from chatgauge.operators.splitting import split_rows
from chatgauge.plans import inputs
from chatgauge.sources.labeled_csv import (
    empty_as_null,
    read_labeled_csv,
    write_labeled_csv,
)
from chatgauge.sources.storage import new_work_dir, write_and_read
from chatgauge.sources.tables import read_repartitioned, read_table


def labeled_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the labelled chat through CSV, preserving commas, quotes and line endings."""
    csv_dir = new_work_dir(spark, "labeled-csv")
    write_labeled_csv(read_repartitioned(spark, data_dir, "labeled_chat"), csv_dir)
    return read_labeled_csv(spark, csv_dir)


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the labelled chat and count the occurrences of each row."""
    return corpus.deduplicate_rows(read_table(spark, data_dir, "labeled_chat"))


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the labelled chat by message, keeping the first row."""
    return corpus.deduplicate_by_message(read_table(spark, data_dir, "labeled_chat"))


def label_exclude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop labelled chat rows that have an interaction type in the emotion column."""
    return corpus.drop_mislabelled(read_table(spark, data_dir, "labeled_chat"))


def corpus_cleaning_audit(
    spark: SparkSession, data_dir: str, size: int = 200
) -> DataFrame:
    """Return raw and cleaned text for the last ``size`` CSV rows, after dropping duplicate and mislabelled rows."""
    valid_df = corpus.drop_mislabelled(
        corpus.deduplicate_rows(labeled_csv_scan(spark, data_dir))
    )
    return clean_text(
        corpus.get_last_rows(valid_df, size).select("row_id", "message"),
        inputs.read_lexicon(spark, data_dir),
    )


def chat_corpus_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the loaded CSV by message, drop mislabelled rows and write the result with a label profile."""
    return prepare_corpus(
        labeled_csv_scan(spark, data_dir), new_work_dir(spark, "chat-corpus")
    )


def corpus_head(spark: SparkSession, data_dir: str, size: int = 13_000) -> DataFrame:
    """Return the first ``size`` rows of the prepared corpus in file order, for fixed-size experiments."""
    labelled = empty_as_null(read_table(spark, data_dir, "labeled_chat"))
    return corpus.get_first_rows(corpus.prepare_chat_corpus(labelled), size)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and label frequencies for every label column of the three corpora."""
    columns = {
        CHAT.table: TASKS,
        SENTIMENT.table: [SENTIMENT.label],
        EMOTION.table: [EMOTION.label],
    }
    return corpus.label_distribution(
        {name: (read_table(spark, data_dir, name), columns[name]) for name in columns}
    )


def dataset_harmonize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three corpora under a common text and label schema. Only the chat corpus is deduplicated."""
    chat = corpus.deduplicate_rows(
        read_table(spark, data_dir, CHAT.table).select("row_id", CHAT.text, CHAT.label)
    )
    external = (
        dataset.harmonize(read_table(spark, data_dir, dataset.table))
        for dataset in (SENTIMENT, EMOTION)
    )
    return union_all([CHAT.harmonize(chat), *external])


def label_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each dataset's label map from its distinct labels across train and test, indexed in sorted order."""
    sources = (
        dataset.harmonize(read_table(spark, data_dir, dataset.table))
        for dataset in (CHAT, SENTIMENT, EMOTION)
    )
    return build_label_map(union_all(sources))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the label maps to a table and use them to add a label id to every harmonised row."""
    label_maps = write_and_read(
        label_domain(spark, data_dir), new_work_dir(spark, "label-maps")
    )
    return encode_labels(
        dataset_harmonize(spark, data_dir).select("dataset", "row_id", "label"),
        label_maps,
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a reproducible random 80/20 train/test split to the labelled chat, with an exact test size."""
    return split_rows(
        read_table(spark, data_dir, "labeled_chat").select("row_id", "emotion")
    )


def training_sets_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, label-encode, clean and tokenise the three corpora, and write them as train and test sets."""
    return build_training_sets(spark, data_dir, new_work_dir(spark, "training-sets"))
