"""Experiments that train several classifiers and evaluate them on the same test set.

Metrics are computed from the saved predictions, so the two are always consistent.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, struct

from chatgauge.frames import run_in_parallel, create_small_df, union_all
from chatgauge.functions.augment import add_typos, delete_words
from chatgauge.models.classifier import (
    TextClassifier,
    build_combined_scorer,
    text_features,
)
from chatgauge.models.designs import DEFAULT_DESIGN, DESIGNS, fit_design
from chatgauge.models.examples import ModelSize, label_counts, prepared_examples
from chatgauge.operators.metrics import (
    class_report,
    compute_class_counts,
    compute_overall_scores,
)
from chatgauge.operators.splitting import IS_TEST, IS_TRAIN
from chatgauge.sources.storage import write_and_read

# Augmentations per variant. Each one adds a modified copy of every training row.
AUGMENTATION_VARIANTS = {
    "none": (),
    "keyboard": ("keyboard",),
    "delete": ("delete",),
    "both": ("keyboard", "delete"),
}


def _predict_test_split(
    df: DataFrame, classifiers: Mapping[str, TextClassifier], name_column: str
) -> DataFrame:
    scorer = build_combined_scorer(df.sparkSession, classifiers)
    structs = [
        struct(lit(name).alias(name_column), scorer[name].label.alias("predicted"))
        for name in classifiers
    ]
    scored = scorer.score(
        df.filter(IS_TEST), text_features(next(iter(classifiers.values())).slots)
    )
    return scored.select("dataset", "row_id", "label", inline(array(*structs)))


def _count_predictions(predictions: DataFrame, keys: list[str]) -> DataFrame:
    """Count non-null predictions per class. A model with no training rows predicts null, so it gets no metrics."""
    return compute_class_counts(predictions.filter("predicted IS NOT NULL"), keys)


def _with_scores(
    sizes: DataFrame, class_counts: DataFrame, keys: list[str]
) -> DataFrame:
    return sizes.join(compute_overall_scores(class_counts, keys), keys, "left").drop(
        "example_count"
    )


def compare_models(
    datasets: Mapping[str, DataFrame],
    models: Mapping[str, str],
    output: str,
    size: ModelSize = ModelSize(),
) -> DataFrame:
    """Train each of ``models`` (name to design) on each split dataset, and return one row of test metrics per pair.

    Writes ``models/<dataset>/<name>``, ``predictions`` and ``class_report`` under ``output``.
    """
    if not models or not DESIGNS.keys() >= set(models.values()):
        raise ValueError(
            f"choose one or more designs from {list(DESIGNS)}, not {list(models.values())}"
        )

    def run_experiment(dataset: str) -> tuple[DataFrame, tuple]:
        df = datasets[dataset]
        with prepared_examples(df.filter(IS_TRAIN), size) as examples:
            classifiers = run_in_parallel(
                lambda name: fit_design(examples, models[name]), models
            )
        for name, classifier in classifiers.items():
            classifier.save(df.sparkSession, f"{output}/models/{dataset}/{name}")
        test_counts = label_counts(df.filter(IS_TEST), size.max_classes)
        stats = (
            dataset,
            list(models),
            examples.size,
            sum(test_counts.values()),
            [*{*examples.labels, *test_counts}],
        )
        return _predict_test_split(df, classifiers, "model_name"), stats

    predictions, stats = zip(
        *run_in_parallel(run_experiment, datasets).values(), strict=True
    )
    keys = ["dataset", "model_name"]
    class_counts = _count_predictions(
        write_and_read(union_all(predictions), f"{output}/predictions"), keys
    )
    schema = "dataset string, model_name array<string>, train_rows bigint, test_rows bigint, labels array<string>"
    runs = create_small_df(class_counts.sparkSession, stats, schema).withColumn(
        "model_name", explode("model_name")
    )
    classes = runs.selectExpr(*keys, "explode(labels) AS label")
    class_report(class_counts, classes, keys).write.parquet(f"{output}/class_report")
    return _with_scores(
        runs.selectExpr("* EXCEPT (labels)", "size(labels) AS class_count"),
        class_counts,
        keys,
    )


def augment_training_set(
    train_df: DataFrame, keyboard: Mapping[str, str], variant: str
) -> DataFrame:
    """Return the training rows plus their augmented copies for a variant in :data:`AUGMENTATION_VARIANTS`."""
    texts = [col("cleaned")]
    if "keyboard" in AUGMENTATION_VARIANTS[variant]:
        texts.append(add_typos("cleaned", "row_id", keyboard))
    if "delete" in AUGMENTATION_VARIANTS[variant]:
        texts.append(delete_words("cleaned", "row_id"))
    return train_df.withColumn("cleaned", explode(array(*texts)))


def compare_augmentation(
    df: DataFrame,
    keyboard: Mapping[str, str],
    output: str,
    design: str = DEFAULT_DESIGN,
    size: ModelSize = ModelSize(),
) -> DataFrame:
    """Train ``design`` once per augmentation variant, write the test ``predictions`` and return their metrics.

    The input is split before augmentation, so augmented copies of test texts cannot leak into training.
    """

    def train_variant(variant: str) -> tuple[TextClassifier, int]:
        with prepared_examples(
            augment_training_set(df.filter(IS_TRAIN), keyboard, variant), size
        ) as examples:
            return fit_design(examples, design), examples.size

    trained = run_in_parallel(train_variant, AUGMENTATION_VARIANTS)
    predictions = _predict_test_split(
        df, {variant: model for variant, (model, _) in trained.items()}, "variant"
    )
    class_counts = _count_predictions(
        write_and_read(predictions, f"{output}/predictions"), ["variant"]
    )
    test_count = df.filter(IS_TEST).count()
    sizes = [
        (variant, train_count, test_count)
        for variant, (_, train_count) in trained.items()
    ]
    schema = "variant string, train_rows bigint, test_rows bigint"
    return _with_scores(
        create_small_df(df.sparkSession, sizes, schema), class_counts, ["variant"]
    )
