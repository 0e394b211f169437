"""Loaders for the lexicon, models and recorded topics in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from chatgauge.functions.labels import TASKS
from chatgauge.functions.links import VideoSite
from chatgauge.models.stored import StoredModels
from chatgauge.operators.lexicon import Lexicon, load_lexicon
from chatgauge.sources.tables import read_table, table_path
from chatgauge.sources.topics import FileTopics
from chatgauge.streaming.replay import ReplayRate, replay

# Default video site for the links in ``captures``. Queries can override it.
ARCHIVED_SITE = VideoSite("vidtube.example", "vdt.example")


def read_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Load the dictionaries from the ``lexicon`` table."""
    return load_lexicon(read_table(spark, data_dir, "lexicon"))


def load_served_models(
    spark: SparkSession,
    data_dir: str,
    tasks: Sequence[str] = TASKS,
    truncate: bool = True,
) -> StoredModels:
    """Load the models from ``model_tokens`` and ``model_heads``, failing fast if any cannot be loaded."""
    tokens, heads = (
        read_table(spark, data_dir, name) for name in ("model_tokens", "model_heads")
    )
    return StoredModels(tokens, heads, tasks, truncate)


def open_recorded_topics(
    spark: SparkSession, data_dir: str, pace: ReplayRate = ReplayRate()
) -> FileTopics:
    """Open the ``chat_wire`` records as topics that replay at the given rate."""
    return replay(spark, table_path(data_dir, "chat_wire"), pace)
