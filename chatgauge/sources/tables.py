"""Schemas and readers for the input tables, each stored as a ``<name>.parquet`` file or directory in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from chatgauge.sources.storage import Folder

MESSAGE_SCHEMA = "id string, video_id string, author string, message string, ts timestamp, platform string"
LABEL_SCHEMA = "emotion string, toxicity string, interaction_type string"
ARRIVAL_SCHEMA = (
    "topic string, partition_no int, record_offset bigint, arrived_at timestamp"
)

SCHEMAS = {
    "chat_wire": f"{ARRIVAL_SCHEMA}, record_key binary, record_value binary",
    "chat_history": f"{MESSAGE_SCHEMA}, {LABEL_SCHEMA}",
    "captures": (
        "capture_id bigint, video_input string, topic string, started_at timestamp, http_status int, "
        "video_response string"
    ),
    "chat_pages": (
        "page_id bigint, capture_id bigint, page_token string, fetched_at timestamp, http_status int, body string"
    ),
    "signal_polls": "poll_id bigint, cache_key string, polled_at timestamp, payload string",
    "labeled_chat": f"row_id bigint, message string, {LABEL_SCHEMA}",
    "sentiment_corpus": "row_id bigint, data_text string, class_label string, split_name string",
    "emotion_corpus": "row_id bigint, sentence string, emotion string, dataset string, type_name string",
    "model_outputs": (
        "output_id bigint, task string, model_name string, label_index int, attention_mask array<bigint>, "
        "token_vectors array<array<float>>, logits array<float>"
    ),
    "lexicon": "entry_no bigint, kind string, term string, replacement string",
    "model_tokens": (
        "token string, token_id bigint, interaction_vector array<float>, toxicity_vector array<float>, "
        "emotion_vector array<float>"
    ),
    "model_heads": "task string, class_index int, class_name string, weights array<float>, bias float",
}

# A Parquet row group is the smallest scan split, and each task needs enough input to justify its startup overhead.
_ROW_GROUP_BYTES = 128 << 20
_MIN_TASK_BYTES = 96 << 10


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def choose_partition_count(spark: SparkSession, data_dir: str, name: str) -> int | None:
    """Return the partition count to use for expensive per-row work on a table, such as parsing or scoring.

    Repartitioning only helps when a table has too few row groups to use all cores. Otherwise, return ``None``.
    """
    size_bytes = Folder(spark, table_path(data_dir, name)).size()
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        num_partitions
        if num_partitions > 1 and size_bytes < num_cores * _ROW_GROUP_BYTES // 2
        else None
    )


def repartition_scan(scan_df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition a Parquet scan evenly. Hashing the row position avoids the sort in a round-robin repartition."""
    return scan_df.repartition(
        num_partitions, xxhash64("_metadata.file_size", "_metadata.row_index")
    )


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work. Only small tables are repartitioned to increase parallelism."""
    df = read_table(spark, data_dir, name)
    num_partitions = choose_partition_count(spark, data_dir, name)
    return repartition_scan(df, num_partitions) if num_partitions else df
