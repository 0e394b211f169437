"""Training jobs for individual models. Rows marked as test in ``split_name`` are never used for fitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit, posexplode

from chatgauge.frames import run_in_parallel, create_small_df, union_all
from chatgauge.functions.labels import TASKS, normalize_label
from chatgauge.models.classifier import build_combined_scorer, text_features
from chatgauge.models.designs import DEFAULT_DESIGN, fit_classifier
from chatgauge.models.examples import (
    ModelSize,
    label_counts,
    label_index,
    prepared_examples,
)
from chatgauge.models.focal import FocalSettings, fit_focal
from chatgauge.models.heads import fit_head
from chatgauge.models.stored import add_sentence_vectors
from chatgauge.operators.cleaning import clean_text
from chatgauge.operators.lexicon import load_lexicon
from chatgauge.operators.metrics import add_example_losses
from chatgauge.operators.outputs import apply_heads
from chatgauge.operators.splitting import IS_TEST, IS_TRAIN, split_rows
from chatgauge.sources.storage import materialize, write_and_read
from chatgauge.sources.tables import table_path

HEAD_TASKS = ("toxicity", "emotion")


def train_and_predict(
    df: DataFrame,
    output: str,
    design: str = DEFAULT_DESIGN,
    size: ModelSize = ModelSize(),
) -> DataFrame:
    """Fit and save a classifier that predicts ``label`` from ``cleaned``.

    Returns every input row with ``predicted`` and ``confidence`` columns added.
    """
    classifier = fit_classifier(df.filter(IS_TRAIN), design, size)
    classifier.save(df.sparkSession, output)
    scorer = build_combined_scorer(df.sparkSession, {design: classifier})
    return scorer.score(df, text_features(size.slots)).select(
        *df.columns,
        scorer[design].label.alias("predicted"),
        scorer[design].confidence.alias("confidence"),
    )


def focal_learning_curve(
    df: DataFrame,
    output: str,
    settings: FocalSettings = FocalSettings(),
    size: ModelSize = ModelSize(),
) -> DataFrame:
    """Train with focal loss, save the final model and return the mean loss per split and epoch, starting at epoch 0.

    The models from all epochs are scored together in a single pass over the data.
    """
    spark = df.sparkSession
    test_counts = label_counts(df.filter(IS_TEST), size.max_classes)
    with prepared_examples(df.filter(IS_TRAIN), size) as examples:
        models = fit_focal(
            examples,
            settings,
            [label for label in test_counts if label not in examples.labels],
        )
    models[-1].save(spark, output)

    labels = models[-1].head.labels
    scorer = build_combined_scorer(
        spark, {str(epoch): model for epoch, model in enumerate(models)}
    )
    logits = array(*(scorer[str(epoch)].scores for epoch in range(len(models))))
    scored = scorer.score(
        df.withColumn("label_index", label_index(labels)), text_features(size.slots)
    )
    epoch_logits = scored.select(
        "split_name", "label_index", posexplode(logits).alias("epoch", "logits")
    )
    losses = (
        add_example_losses(epoch_logits, settings.alpha, settings.gamma)
        .groupBy("epoch")
        .agg(
            expr(f"avg(focal) FILTER (WHERE {IS_TRAIN}) AS train_loss"),
            expr(f"avg(focal) FILTER (WHERE {IS_TEST}) AS test_loss"),
        )
    )
    sizes = (len(labels), examples.size, sum(test_counts.values()))
    schema = "epoch int, class_count int, train_rows bigint, test_rows bigint"
    return create_small_df(
        spark, [(epoch, *sizes) for epoch in range(len(models))], schema
    ).join(losses, "epoch", "left")


def _select_task_examples(corpus: DataFrame, task: str) -> DataFrame:
    return corpus.filter(f"{task} IS NOT NULL").withColumn(
        "label", normalize_label(task)
    )


def refit_heads(
    corpus: DataFrame, tokens: DataFrame, output: str, tasks: Sequence[str] = HEAD_TASKS
) -> DataFrame:
    """Fit new classification heads on the frozen encoders in ``tokens``, write them as a table and score every row."""

    def refit_head(task: str) -> tuple[DataFrame, DataFrame]:
        embedded = add_sentence_vectors(
            _select_task_examples(corpus, task), tokens, task
        )
        projected = embedded.select(
            lit(task).alias("task"), "row_id", "label", "sentence_vector"
        )
        task_df = split_rows(materialize(projected, "sentence-vectors"))
        return task_df, fit_head(task_df.filter(IS_TRAIN), task)

    task_dfs, heads = zip(*run_in_parallel(refit_head, tasks).values(), strict=True)
    return apply_heads(union_all(task_dfs), write_and_read(union_all(heads), output))


def train_labelers(
    corpus: DataFrame,
    lexicon_entries: DataFrame,
    output: str,
    design: str = DEFAULT_DESIGN,
    size: ModelSize = ModelSize(),
) -> None:
    """Fit one classifier per task on all hand-labelled rows, and save them for ``TrainedModels`` to serve."""
    lexicon = load_lexicon(
        write_and_read(lexicon_entries, table_path(output, "lexicon"))
    )
    cleaned = materialize(clean_text(corpus, lexicon).drop("message"), "cleaned-corpus")

    def fit_and_save(task: str) -> None:
        fit_classifier(_select_task_examples(cleaned, task), design, size).save(
            corpus.sparkSession, f"{output}/{task}"
        )

    run_in_parallel(fit_and_save, TASKS)
