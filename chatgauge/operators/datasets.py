"""Map the three labelled sources to one schema: ``dataset``, ``row_id``, ``text``, ``label`` and ``given_split``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit


@dataclass(frozen=True)
class Dataset:
    """A source table with its text column, label column and, if it is pre-split, its split column."""

    name: str
    table: str
    text: str
    label: str
    split: str | None = None

    def harmonize(self, df: DataFrame) -> DataFrame:
        """Project the source rows onto the common schema without changing their values."""
        return df.select(
            lit(self.name).alias("dataset"),
            "row_id",
            expr(f"{self.text} AS text"),
            expr(f"{self.label} AS label"),
            expr(f"string({self.split or 'NULL'}) AS given_split"),
        )


CHAT = Dataset("chat", "labeled_chat", "message", "emotion")
SENTIMENT = Dataset(
    "sentiment", "sentiment_corpus", "data_text", "class_label", "split_name"
)
EMOTION = Dataset("emotion", "emotion_corpus", "sentence", "emotion")
# A prepared corpus supplied by the user, which can be stored at any location.
CUSTOM = Dataset("own", "corpus", "message", "emotion")
DATASETS = {dataset.name: dataset for dataset in (CHAT, SENTIMENT, EMOTION)}
