"""Classifier training on the labelled corpora."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatgauge.jobs import experiments, training
from chatgauge.jobs.corpus import read_chat_corpus, split_datasets
from chatgauge.models.designs import DESIGNS
from chatgauge.operators.datasets import CHAT, DATASETS
from chatgauge.plans import inputs
from chatgauge.sources.storage import new_work_dir
from chatgauge.sources.tables import read_table


def _load_chat_emotion_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_datasets(spark, data_dir, [CHAT.name])[CHAT.name]


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the chat emotion classifier on cleaned text and return train and test predictions."""
    predictions_df = training.train_and_predict(
        _load_chat_emotion_splits(spark, data_dir), new_work_dir(spark, "emotion-model")
    )
    return predictions_df.selectExpr(
        "row_id", "label", "split_name", "predicted", "confidence"
    )


def train_focal_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the chat emotion classifier with focal loss for six epochs and return its learning curve."""
    return training.focal_learning_curve(
        _load_chat_emotion_splits(spark, data_dir), new_work_dir(spark, "focal-model")
    )


def train_with_augmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how typo and word-deletion augmentation of the training set affects the chat emotion classifier."""
    splits_df = _load_chat_emotion_splits(spark, data_dir)
    adjacent_keys = inputs.read_lexicon(spark, data_dir).keyboard
    return experiments.compare_augmentation(
        splits_df, adjacent_keys, new_work_dir(spark, "augmentation")
    )


def train_embedding_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the toxicity and emotion heads on the frozen encoders and return train and test predictions."""
    corpus_df = read_chat_corpus(spark, data_dir)
    tokens_df = read_table(spark, data_dir, "model_tokens")
    predictions_df = training.refit_heads(
        corpus_df, tokens_df, new_work_dir(spark, "heads")
    )
    return predictions_df.selectExpr(
        "task", "row_id", "label", "split_name", "predicted"
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for each model on all three datasets.

    The models are numbered in this order: naive Bayes, logistic regression, focal loss.
    """
    models = {
        f"model_{index}": model_spec
        for index, model_spec in enumerate(DESIGNS, start=1)
    }
    datasets = split_datasets(spark, data_dir, list(DATASETS))
    return experiments.compare_models(
        datasets, models, new_work_dir(spark, "model-comparison")
    )
