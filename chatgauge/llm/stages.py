"""Run a curation pipeline, checkpointing every stage's output so that the run can be resumed and audited."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit

from chatgauge.frames import union_all
from chatgauge.llm.scratch import consuming
from chatgauge.llm.tables import read_corpus_table
from chatgauge.sources.storage import Folder
from chatgauge.sources.tables import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_INPUT_TABLES = ("documents", "labels", "benchmark")
_MANIFEST_FILE = "_run.json"


class StagedRun:
    """A pipeline of named ``stages`` over the documents in ``data_dir``, each writing ``<output>/<number>_<name>``.

    A stage's table is published only once fully written. A failed stage leaves a staging directory that is never read.
    """

    def __init__(
        self,
        spark: SparkSession,
        stages: Sequence[tuple[str, Stage]],
        data_dir: str,
        output: str,
    ):
        self._spark = spark
        self._data_dir = data_dir.rstrip("/")
        self._folder = Folder(spark, output)
        self._names = [name for name, _ in stages]
        self._stages = {
            f"{number}_{name}": stage for number, (name, stage) in enumerate(stages, 1)
        }

    def finish(self) -> DataFrame:
        """Run the stages that have no output yet, and return the final stage's table.

        Raise ``ValueError`` if the run was started with different stages, data directory or input table sizes.
        """
        self._claim_output()
        docs = read_corpus_table(self._spark, self._data_dir, "documents")
        for table_name, stage in self._stages.items():
            if not self._folder.holds(table_name):
                staging_name = self._folder.draft_name()
                with consuming(self._spark):
                    stage(self._spark, docs, self._data_dir).write.parquet(
                        f"{self._folder.path}/{staging_name}"
                    )
                self._folder.publish(staging_name, table_name)
            docs = self._read(table_name)
        return docs

    def funnel(self) -> DataFrame:
        """Count the ``documents`` and ``text_bytes`` after each ``step`` of a finished run; step 0 is the input."""
        metrics = count("*").alias("documents"), expr(
            "nvl(sum(octet_length(text)), 0) AS text_bytes"
        )
        return union_all(
            table.agg(lit(step).alias("step"), lit(name).alias("stage"), *metrics)
            for step, (name, table) in enumerate(
                zip(["input", *self._names], self._tables())
            )
        )

    def dropped(self) -> DataFrame:
        """Return each ``doc_id`` filtered out by a finished run, with the ``stage`` that dropped its last row.

        Null ids count as one id. The text column is not read.
        """
        doc_steps = union_all(
            table.select("doc_id", lit(step).alias("step"))
            for step, table in enumerate(self._tables())
        )
        dropped_docs = (
            doc_steps.groupBy("doc_id")
            .agg(F.max("step").alias("passed"))
            .filter(col("passed") < len(self._names))
        )
        return dropped_docs.select(
            "doc_id", get(lit(self._names), "passed").alias("stage")
        )

    def _read(self, table_name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder.path}/{table_name}")

    def _tables(self) -> list[DataFrame]:
        return [
            read_corpus_table(self._spark, self._data_dir, "documents"),
            *map(self._read, self._stages),
        ]

    def _claim_output(self) -> None:
        inputs = (
            Folder(self._spark, table_path(self._data_dir, name))
            for name in _INPUT_TABLES
        )
        manifest = {
            "stages": self._names,
            "input_bytes": {
                table.path: table.size() for table in inputs if table.exists()
            },
        }
        if self._folder.holds(_MANIFEST_FILE):
            if json.loads(self._folder.read(_MANIFEST_FILE)) != manifest:
                raise ValueError(
                    f"{self._folder.path} was begun with other stages or inputs; choose a new output"
                )
        elif self._folder.names():
            raise ValueError(
                f"{self._folder.path} holds other files; choose a new output"
            )
        else:
            self._folder.create(_MANIFEST_FILE, json.dumps(manifest).encode())
