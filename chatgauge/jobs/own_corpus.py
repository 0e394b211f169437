"""Train, save and evaluate a classifier on user-supplied labelled CSV files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chatgauge.frames import broadcast_if_small
from chatgauge.functions.labels import TASKS
from chatgauge.jobs.corpus import prepare_corpus, split_datasets
from chatgauge.jobs.training import train_and_predict
from chatgauge.models.designs import DEFAULT_DESIGN
from chatgauge.models.examples import ModelSize
from chatgauge.operators.datasets import CUSTOM
from chatgauge.operators.encoding import build_label_map
from chatgauge.operators.metrics import compute_class_counts, compute_overall_scores
from chatgauge.operators.splitting import IS_TEST
from chatgauge.sources.labeled_csv import read_unnumbered_csv
from chatgauge.sources.storage import write_and_read

logger = logging.getLogger(__name__)


def train_on_csv(
    spark: SparkSession,
    csv_path: str,
    text_column: str,
    label_column: str,
    output: str,
    data_dir: str,
    design: str = DEFAULT_DESIGN,
    size: ModelSize = ModelSize(),
) -> DataFrame:
    """Train a classifier on the files at ``csv_path``, which need no ID column and may use any line endings.

    Records are numbered from 1 in file name order and deduplicated by text. The first record for each text is kept
    unless its label is missing or a known labelling error, and is cleaned with the lexicon in ``data_dir``.

    Writes the prepared ``corpus`` (reusable by other training jobs), the ``label_map``, the train and test ``sets``,
    the ``model``, its ``predictions`` and a ``report`` of test metrics under ``output``. Returns every retained record
    with its split and predicted label.
    """
    raw_df = read_unnumbered_csv(
        spark, csv_path, [text_column, label_column], first_row_id=1
    )
    null_labels = {
        task: lit(None).cast("string") for task in TASKS if task != CUSTOM.label
    }
    corpus = prepare_corpus(
        raw_df.toDF("row_id", CUSTOM.text, CUSTOM.label).withColumns(null_labels),
        output,
    )
    df = split_datasets(spark, data_dir, [], prepared=output)[CUSTOM.name]
    labels = write_and_read(build_label_map(df), f"{output}/label_map")
    splits = write_and_read(
        df.join(broadcast_if_small(labels), ["dataset", "label"]),
        f"{output}/sets",
        "split_name",
    )
    scored = train_and_predict(splits, f"{output}/model", design, size).drop("cleaned")
    predictions = write_and_read(scored, f"{output}/predictions")

    class_counts = compute_class_counts(
        predictions.filter(IS_TEST).filter("predicted IS NOT NULL"), ["dataset"]
    )
    if metrics := write_and_read(
        compute_overall_scores(class_counts, ["dataset"]), f"{output}/report"
    ).first():
        logger.info(
            "test accuracy %(accuracy)s, macro F1 %(f1_macro)s, weighted F1 %(f1_weighted)s",
            metrics.asDict(),
        )
    texts = corpus.selectExpr("row_id", f"{CUSTOM.text} AS text")
    return predictions.join(texts, "row_id").selectExpr(
        "row_id AS record_no", "text", "label", "label_id", "split_name", "predicted"
    )
