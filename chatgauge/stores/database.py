"""JDBC sink that writes history to a SQL database for reporting tools."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from chatgauge.stores.tables import CommitId


@dataclass(frozen=True)
class DatabaseTable:
    """Appends rows over JDBC using at most ``connections`` concurrent tasks.

    Writes are at-least-once: a retried micro-batch appends its rows again. Readers can deduplicate using the commit ID
    stored in each row.
    """

    url: str = field(repr=False)
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def append(self, df: DataFrame, commit: CommitId) -> None:
        """Insert the rows with their ``stream_id`` and ``trigger_id``, creating the table if it does not exist."""
        output_df = df.withColumns(
            {
                "stream_id": lit(commit.writer),
                "trigger_id": lit(commit.number).cast("long"),
            }
        )
        properties = {"numPartitions": str(self.connections), **self.properties}
        output_df.write.jdbc(self.url, self.table, mode="append", properties=properties)
