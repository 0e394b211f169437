"""Tests for training, covering held-out accuracy and saved artifacts. The inline texts are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, expr

from chatgauge.frames import create_small_df
from chatgauge.functions.labels import TASKS
from chatgauge.jobs import experiments, training
from chatgauge.jobs.corpus import read_chat_corpus, split_datasets
from chatgauge.models.classifier import (
    TextClassifier,
    TrainedModels,
    build_combined_scorer,
    text_features,
)
from chatgauge.models.designs import DESIGNS, fit_classifier
from chatgauge.models.examples import ModelSize
from chatgauge.models.focal import FocalSettings, logit_gradient
from chatgauge.models.labeler import ModelLoadError
from chatgauge.models.stored import StoredModels
from chatgauge.operators.splitting import IS_TEST, IS_TRAIN
from chatgauge.operators.wire import POSITION_COLUMNS
from chatgauge.plans import inputs, live, scoring
from chatgauge.sources.tables import read_table
from tests.support import (
    apply_to_texts,
    assert_same_rows,
    collect_dicts,
    table,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def datasets(spark, data_dir):
    return split_datasets(spark, data_dir, ["chat", "sentiment", "emotion"])


def make_train_test_df(spark, train=(), test=()):
    rows = [*((*row, "train") for row in train), *((*row, "test") for row in test)]
    schema = (
        "dataset string, row_id bigint, cleaned string, label string, split_name string"
    )
    return create_small_df(
        spark, [("toy", row_id, *row) for row_id, row in enumerate(rows)], schema
    )


def accuracy_gain_over_majority(pairs):
    num_correct = sum(label == predicted for label, predicted in pairs)
    return (num_correct - max(Counter(label for label, _ in pairs).values())) / len(
        pairs
    )


def test_classifier_beats_majority_baseline_and_matches_after_reload_with_join_scoring(
    spark, datasets, tmp_path, monkeypatch
):
    predictions_df = training.train_and_predict(datasets["chat"], str(tmp_path))
    assert (
        accuracy_gain_over_majority(
            collect_sorted_tuples(predictions_df.filter(IS_TEST), "label", "predicted")
        )
        > 0.2
    )
    assert (
        predictions_df.filter("confidence > 0 AND confidence <= 1").count()
        == datasets["chat"].count()
    )
    monkeypatch.setattr("chatgauge.models.token_vectors.MAX_BROADCAST_VALUES", 10)
    scorer = build_combined_scorer(
        spark, {"saved": TextClassifier.load(spark, str(tmp_path))}
    )
    rescored_df = scorer.score(datasets["chat"], text_features()).select(
        "row_id", scorer["saved"].label.alias("predicted")
    )
    assert_same_rows(rescored_df, predictions_df.select("row_id", "predicted"))


@pytest.mark.parametrize("design", DESIGNS)
def test_held_out_rows_do_not_leak_into_training(spark, tmp_path, design):
    train = [
        ("good 😀", "joy"),
        ("so good!", "joy"),
        ("good", "joy"),
        ("bad <SAD>", "sad"),
        ("bad, <SAD>", "sad"),
    ]
    test = [("secret", "fear")] * 9 + [("", "fear"), ("very<SAD> bad", "sad")]
    predictions_df = training.train_and_predict(
        make_train_test_df(spark, train, test), str(tmp_path / "with"), design
    )
    training.train_and_predict(
        make_train_test_df(spark, train), str(tmp_path / "without"), design
    )
    model_with_test, model_without_test = (
        TextClassifier.load(spark, str(tmp_path / name)) for name in ("with", "without")
    )
    assert model_with_test.head.labels == ["joy", "sad"]
    (train_slots,) = apply_to_texts(
        spark, text_features(cleaned="text"), ["good 😀 so ! bad <SAD> ,"]
    )
    assert sorted(model_with_test.vocabulary.to_pylist()) == sorted(train_slots)
    assert np.sort(model_with_test.weights) == pytest.approx(
        np.sort(model_without_test.weights)
    )
    assert all(
        label == predicted
        for label, predicted in collect_sorted_tuples(
            predictions_df.filter("label != 'fear'"), "label", "predicted"
        )
    )


@pytest.mark.parametrize(
    ("train", "expected"),
    [
        ([], (None, None)),
        ([("a", "x")], ("x", 1.0)),
        ([("", "x"), ("", "y"), (" ", "y"), ("", "y")], ("y", 0.75)),
    ],
)
def test_handles_degenerate_training_sets(spark, tmp_path, train, expected):
    predictions_df = training.train_and_predict(
        make_train_test_df(spark, train, [("a", "z")]), str(tmp_path), "logistic"
    )
    assert collect_sorted_tuples(
        predictions_df.filter(IS_TEST), "predicted", "confidence"
    ) == [pytest.approx(expected)]


@pytest.mark.parametrize("gamma", [0, 0.5, 2])
def test_focal_gradient_equals_finite_differences(gamma):
    logits = np.random.default_rng(1).normal(size=(6, 3))
    labels = np.arange(6) % 3

    def focal_loss(values):
        p = (np.exp(values) / np.exp(values).sum(axis=1, keepdims=True))[
            np.arange(6), labels
        ]
        return -0.2 * (1 - p) ** gamma * np.log(p)

    numerical_gradient = [
        (focal_loss(logits + step) - focal_loss(logits - step)) / 2e-6
        for step in np.eye(3) * 1e-6
    ]
    assert logit_gradient(logits, labels, 0.2, gamma) == pytest.approx(
        np.transpose(numerical_gradient), abs=1e-8
    )


def test_focal_loss_starts_at_chance_and_decreases(spark, datasets, tmp_path):
    curve = collect_sorted_tuples(
        training.focal_learning_curve(datasets["chat"], str(tmp_path)), "*"
    )
    num_classes = datasets["chat"].select("label").distinct().count()
    split_sizes = [
        datasets["chat"].filter(split).count() for split in (IS_TRAIN, IS_TEST)
    ]
    chance_loss = 0.2 * (1 - 1 / num_classes) ** 2 * math.log(num_classes)
    assert [row[:4] for row in curve] == [
        (epoch, num_classes, *split_sizes) for epoch in range(7)
    ]
    assert curve[0][4:] == pytest.approx((chance_loss, chance_loss))
    assert max(curve[-1][4:]) < 0.5 * chance_loss
    assert len(TextClassifier.load(spark, str(tmp_path)).head.labels) == num_classes


def test_focal_training_converges_on_large_dataset_sorted_by_label(spark, tmp_path):
    examples_df = spark.range(150_000).selectExpr(
        "id AS row_id",
        "string(id div 50000) AS label",
        "concat('cue', id div 50000, '_', id % 40, ' filler', id % 29989) AS cleaned",
        "if(id % 7 = 0, 'test', 'train') AS split_name",
    )
    curve = collect_sorted_tuples(
        training.focal_learning_curve(
            examples_df, str(tmp_path), FocalSettings(epochs=2)
        ),
        "epoch",
        "test_loss",
    )
    assert curve[2][1] < curve[1][1] < 0.1 * curve[0][1]


def test_focal_learning_curve_is_independent_of_partition_count(
    spark, datasets, tmp_path
):
    def compute_curve(num_partitions):
        repartitioned_df = datasets["chat"].repartition(num_partitions)
        return training.focal_learning_curve(
            repartitioned_df, f"{tmp_path}/{num_partitions}", FocalSettings(epochs=2)
        )

    assert_same_rows(compute_curve(1), compute_curve(8))


def test_classifier_learns_all_200_000_tokens_and_saves_hash_slot_count(
    spark, tmp_path
):
    examples_df = spark.range(200_000).selectExpr(
        "id AS row_id", "string(id % 2) AS label", "concat('token', id) AS cleaned"
    )
    fit_classifier(examples_df, size=ModelSize(slots=1 << 30)).save(
        spark, str(tmp_path)
    )
    loaded_model = TextClassifier.load(spark, str(tmp_path))
    features = text_features(loaded_model.slots)
    assert {
        slot for (slot,) in collect_sorted_tuples(examples_df, explode(features))
    } == set(loaded_model.vocabulary.to_pylist())
    scorer = build_combined_scorer(spark, {"saved": loaded_model})
    assert (
        scorer.score(examples_df, features)
        .filter(scorer["saved"].label == col("label"))
        .count()
        > 199_900
    )


def test_exceeding_max_classes_raises(spark):
    with pytest.raises(ValueError, match="at most 2 distinct labels"):
        fit_classifier(
            make_train_test_df(spark, [("a", label) for label in "xyz"]),
            size=ModelSize(max_classes=2),
        )


def test_refitted_heads_beat_majority_baseline_and_can_be_served(
    spark, data_dir, tmp_path
):
    chat_df = read_chat_corpus(spark, data_dir)
    tokens_df = read_table(spark, data_dir, "model_tokens")
    predictions_df = training.refit_heads(chat_df, tokens_df, str(tmp_path / "heads"))
    heads_df = spark.read.parquet(str(tmp_path / "heads"))
    assert heads_df.dtypes == read_table(spark, data_dir, "model_heads").dtypes
    served_df = StoredModels(tokens_df, heads_df, training.HEAD_TASKS).label(
        chat_df.filter("message IS NOT NULL")
    )
    for task in training.HEAD_TASKS:
        task_predictions_df = predictions_df.filter(col("task") == task)
        test_pairs = collect_sorted_tuples(
            task_predictions_df.filter(IS_TEST), "label", "predicted"
        )
        assert len(test_pairs) == math.ceil(
            chat_df.filter(f"{task} IS NOT NULL").count() / 5
        )
        assert accuracy_gain_over_majority(test_pairs) > 0.1
        assert (
            task_predictions_df.join(served_df, "row_id")
            .filter(f"predicted != {task}")
            .isEmpty()
        )


def compute_accuracies(spark, path, *keys):
    predictions_df = spark.read.parquet(str(path / "predictions"))
    accuracy_pct = expr("100 * count_if(label = predicted) / count(*)")
    return {
        row[:-1]: row[-1]
        for row in collect_sorted_tuples(
            predictions_df.groupBy(*keys).agg(accuracy_pct), "*"
        )
    }


def test_model_comparison_report_matches_saved_outputs(spark, datasets, tmp_path):
    report = collect_dicts(
        experiments.compare_models(
            datasets, {design: design for design in DESIGNS}, str(tmp_path)
        )
    )
    expected_accuracies = compute_accuracies(spark, tmp_path, "dataset", "model_name")
    class_counts = Counter(
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "class_report")), "dataset", "model_name"
        )
    )
    assert len(report) == len(expected_accuracies) == 9
    for row in report:
        key = (row["dataset"], row["model_name"])
        assert row["accuracy"] == pytest.approx(expected_accuracies[key], abs=0.0051)
        assert row["accuracy"] > row["majority_pct"] + 15
        assert row["class_count"] == class_counts[key]
        assert TextClassifier.load(
            spark, str(tmp_path.joinpath("models", *key))
        ).head.labels


def test_metrics_are_null_when_train_or_test_split_is_empty(spark, tmp_path):
    rows = [("a", "x"), ("a", "y")]
    single_split_datasets = {
        "no_test": make_train_test_df(spark, train=rows),
        "no_train": make_train_test_df(spark, test=rows),
    }
    report_df = experiments.compare_models(
        single_split_datasets, {"m": "naive_bayes"}, str(tmp_path)
    )
    assert collect_sorted_tuples(report_df, "*") == [
        ("no_test", "m", 2, 0, 2, *[None] * 4),
        ("no_train", "m", 0, 2, 2, *[None] * 4),
    ]


def test_augmentation_variants_share_test_split(spark, data_dir, datasets, tmp_path):
    chat_df = datasets["chat"]
    keyboard = inputs.read_lexicon(spark, data_dir).keyboard
    report = collect_dicts(
        experiments.compare_augmentation(chat_df, keyboard, str(tmp_path))
    )
    expected_accuracies = compute_accuracies(spark, tmp_path, "variant")
    train_count = chat_df.filter(IS_TRAIN).count()
    train_sizes = {row["variant"]: row["train_rows"] for row in report}
    assert train_sizes == {
        "none": train_count,
        "keyboard": 2 * train_count,
        "delete": 2 * train_count,
        "both": 3 * train_count,
    }
    for row in report:
        assert row["test_rows"] == chat_df.filter(IS_TEST).count()
        assert row["accuracy"] == pytest.approx(
            expected_accuracies[row["variant"],], abs=0.0051
        )
        assert row["accuracy"] > row["majority_pct"] + 20


def test_trained_and_served_stream_labels_agree_above_majority_baseline(
    spark, data_dir
):
    trained_rows, served_rows = (
        collect_sorted_tuples(query(spark, data_dir), *POSITION_COLUMNS, *TASKS)
        for query in (live.train_and_serve_stream, scoring.enrich_messages)
    )
    assert [row[:3] for row in trained_rows] == [row[:3] for row in served_rows]
    for column in (3, 4, 5):
        assert (
            accuracy_gain_over_majority(
                [
                    (served[column], trained[column])
                    for served, trained in zip(served_rows, trained_rows)
                ]
            )
            > 0.03
        )


def test_serving_reuses_training_preprocessing_and_falls_back_on_missing_text_or_model(
    spark, tmp_path
):
    examples = [
        ("good", "Joy "),
        ("good!", "joy"),
        ("bad", "anger"),
        ("bad!", "anger"),
        ("so bad", "anger"),
    ]
    chat_df = table(
        spark,
        "labeled_chat",
        [(row_id, *row, None, "reaction") for row_id, row in enumerate(examples)],
    )
    training.train_labelers(
        chat_df, table(spark, "lexicon", [(1, "gamer", "gg", "good")]), str(tmp_path)
    )
    messages_df = create_small_df(spark, [(None,), ("GGGG",)], "message string")
    assert collect_sorted_tuples(
        TrainedModels(spark, str(tmp_path)).label(messages_df), "message", *TASKS
    ) == [
        (None, "neutral", "unknown", "other"),
        ("GGGG", "joy", "unknown", "reaction"),
    ]
    with pytest.raises(ModelLoadError):
        TrainedModels(spark, str(tmp_path / "elsewhere"))
