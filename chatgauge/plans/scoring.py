"""Inference with the served models, plus pooling, classification and label decoding of encoder outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lower

from chatgauge.functions import vectors
from chatgauge.functions.labels import TASKS
from chatgauge.jobs.labelling import label_with_batch_fallback
from chatgauge.models.exported import ExportedModels
from chatgauge.models.stored import model_input
from chatgauge.operators.outputs import apply_heads, add_class_names, decode_logits
from chatgauge.operators.wire import POSITION_COLUMNS, decode_records
from chatgauge.plans import inputs
from chatgauge.sources.storage import new_work_dir
from chatgauge.sources.tables import read_repartitioned, read_table


def enrich_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each record's emotion, toxicity and interaction type with the three stored models."""
    messages = decode_records(read_repartitioned(spark, data_dir, "chat_wire"))
    return (
        inputs.load_served_models(spark, data_dir)
        .label(messages)
        .selectExpr(*POSITION_COLUMNS, *TASKS)
    )


def enrich_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label records with truncation disabled. A batch with a message over the length limit gets fallback labels."""
    models = inputs.load_served_models(spark, data_dir, truncate=False)
    return label_with_batch_fallback(
        read_repartitioned(spark, data_dir, "chat_wire"),
        models,
        new_work_dir(spark, "labels"),
    )


def label_with_exported_models(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Predict each record's three labels with ONNX models from ``model_folder`` (default: ``data_dir/onnx_models``)."""
    models = ExportedModels(spark, model_folder or f"{data_dir}/onnx_models")
    labelled = models.label(
        decode_records(read_repartitioned(spark, data_dir, "chat_wire"))
    )
    return labelled.selectExpr(*POSITION_COLUMNS, *TASKS, "inference_error")


def classify_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted interaction type and its confidence for each hand-labelled message."""
    task = "interaction_type"
    scorer = inputs.load_served_models(spark, data_dir, [task]).scorer
    return scorer.score(
        read_repartitioned(spark, data_dir, "labeled_chat"),
        model_input(lower("message")),
    ).select(
        "row_id",
        "bag.token_count",
        scorer[task].class_index.alias("class_index"),
        scorer[task].label.alias("predicted"),
        scorer[task].confidence.alias("confidence"),
    )


def classify_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict toxicity and emotion class probabilities for each hand-labelled message."""
    tasks = ["toxicity", "emotion"]
    scorer = inputs.load_served_models(spark, data_dir, tasks).scorer
    return scorer.score(
        read_repartitioned(spark, data_dir, "labeled_chat"),
        model_input(lower("message")),
    ).select(
        "row_id",
        *(scorer[task].probabilities.alias(f"{task}_probabilities") for task in tasks),
    )


def _read_pooled_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    sentence_vector = vectors.masked_mean_pool("token_vectors", "attention_mask")
    return read_repartitioned(spark, data_dir, "model_outputs").withColumn(
        "sentence_vector", sentence_vector
    )


def embedding_mean_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sentence embedding for each forward pass by mean pooling its non-padding token vectors."""
    return _read_pooled_outputs(spark, data_dir).selectExpr(
        "output_id",
        "bigint(size(array_remove(attention_mask, 0L))) AS real_tokens",
        "sentence_vector",
    )


def embedding_pool_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentence embeddings with first-token, unmasked mean and concatenated mean-max pooling."""
    outputs = read_repartitioned(spark, data_dir, "model_outputs")
    return outputs.withColumn("mean_vector", vectors.mean_pool("token_vectors")).select(
        "output_id",
        vectors.first_token_pool("token_vectors").alias("first_token"),
        "mean_vector",
        concat("mean_vector", vectors.max_pool("token_vectors")).alias("mean_max"),
    )


def classify_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pooled encoder output with the stored classification head for its task."""
    predictions = apply_heads(
        _read_pooled_outputs(spark, data_dir),
        read_table(spark, data_dir, "model_heads"),
    )
    return predictions.selectExpr("output_id", "task", "class_index", "predicted")


def softmax_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each forward pass's logits to probabilities and add the top class's index, confidence and name."""
    outputs, heads = (
        read_table(spark, data_dir, name) for name in ("model_outputs", "model_heads")
    )
    predictions = decode_logits(outputs, heads)
    return predictions.selectExpr(
        "output_id", "probabilities", "class_index", "confidence", "predicted"
    )


def label_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each forward pass's ground truth label index to its class name, or null if no class matches."""
    outputs, heads = (
        read_table(spark, data_dir, name) for name in ("model_outputs", "model_heads")
    )
    return add_class_names(
        outputs.select("output_id", "task", "label_index"),
        heads,
        "label_index",
        "label",
    )
