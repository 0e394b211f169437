"""Test the quality and toxicity classifiers on held-out data. The insults and junk text are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from chatgauge.frames import create_small_df
from chatgauge.llm import quality, queries, toxicity
from chatgauge.llm.labelled import get_consistent_labels, bounded_sample
from chatgauge.llm.quality import (
    ForwardPass,
    Weights,
    fit_quality,
    initial_weights,
    score_quality,
)
from chatgauge.llm.tables import in_fold, read_corpus_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_adds_columns,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

INSULTS = ["grobnak", "zulf", "snerkle"]
JUNK = " BUY!!! ### NOW$$$" * 20


def labels(spark, rows, column):
    return create_small_df(spark, rows, f"doc_id bigint, {column} int")


def generate_text_with_insertions(seed, num_words, insertions):
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for insertion in insertions:
        words.insert(rng.randrange(num_words), insertion)
    return " ".join(words)


@pytest.fixture(scope="module")
def quality_model(spark):
    """A quality model fitted on texts of varying length, with one junk passage in every third text."""
    rows = [
        (n, generate_text_with_insertions(n, 300 + 40 * n, [JUNK] * (n % 3 == 0)))
        for n in range(150)
    ]
    labels_df = labels(spark, [(n, int(n % 3 > 0)) for n in range(150)], "quality")
    return fit_quality(make_documents_df(spark, rows), labels_df, steps=150)


def test_attention_locates_junk_at_end_of_long_text(spark, quality_model):
    clean_text = generate_text(-1, 20_000)
    clean_row, junk_row = score_quality(
        make_documents_df(spark, [(1, clean_text), (2, clean_text + JUNK)]),
        quality_model,
    ).collect()
    assert (clean_row.predicted, junk_row.predicted) == (1, 0)
    assert junk_row.focus_start < junk_row.focus_end and junk_row.focus_end > len(
        clean_text
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(
        *(rng.normal(0, 0.4, values.shape) for values in initial_weights(5, 0.5, rng))
    )
    features = rng.normal(size=(8, 5))
    counts = np.array([1, 4, 3])
    targets = np.array([1, 0, 1])

    def compute_loss(perturbed_weights):
        scores = ForwardPass(perturbed_weights, features, counts).scores
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    for name, gradient in (
        ForwardPass(weights, features, counts).gradients(targets)._asdict().items()
    ):
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                weights._replace(**{name: getattr(weights, name) + sign * step})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )


def test_quality_handles_edge_case_rows_and_column_conflicts(spark, quality_model):
    added_cols = ["score", "predicted", "focus_start", "focus_end"]
    assert_adds_columns(
        spark,
        lambda docs: score_quality(docs, quality_model),
        added_cols,
        ["quality", "label"],
    )
    scores = dict(
        collect_sorted_tuples(
            score_quality(make_documents_df(spark, EDGE_CASE_ROWS), quality_model),
            "text",
            "score",
        )
    )
    assert scores[None] == pytest.approx(scores[""]) and all(
        0 <= score <= 1 for score in scores.values()
    )


@pytest.mark.parametrize(
    ("given", "score"), [([], 1 / 2), ([(900, 1), (902, 1), (7, 0), (None, 0)], 3 / 4)]
)
def test_quality_falls_back_to_smoothed_prior_when_class_is_missing(
    spark, given, score
):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    scored_df = score_quality(docs, fit_quality(docs, labels(spark, given, "quality")))
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [score] * len(EDGE_CASE_ROWS)
    )


def test_sampling_respects_size_limits_and_uses_consistent_labels(spark):
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (5, 0),
        (5, None),
    ]
    assert collect_sorted_tuples(
        get_consistent_labels(labels(spark, label_rows, "toxic"), "toxic"), "*"
    ) == [(1, 1), (5, 0)]
    docs = make_documents_df(spark, [(n % 50, f"{n % 50:010d}") for n in range(100)], 3)
    labels_df = labels(spark, [(n, n % 2) for n in range(500)], "label")
    for limits, expected_size in (((20, 1000), 20), ((20, 75), 7), ((20, 9), 0)):
        texts, targets = bounded_sample(
            with_conflicting_columns(docs, ["label", "draw"]), labels_df, *limits
        )
        assert [
            int(text) % 2 for text in texts.to_arrow().to_pylist()
        ] == targets.tolist()
        assert len(set(texts.to_arrow().to_pylist())) == expected_size


@pytest.fixture(scope="module")
def insulting(spark):
    """Document rows, every fourth containing insults, and labels for the first 300. One has a benign look-alike."""
    rows = []
    for doc_id in range(400):
        insults = random.Random(doc_id).choices(INSULTS, k=2 + doc_id % 3)
        rows.append(
            (
                doc_id,
                generate_text_with_insertions(
                    doc_id, 60 + doc_id % 90, [] if doc_id % 4 else insults
                ),
            )
        )
    rows[1] = (1, f"{rows[1][1]} grobnaberry")
    return rows, labels(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)], "toxic"
    )


def test_detects_held_out_insults_with_edge_case_rows_and_long_text(spark, insulting):
    rows, labels_df = insulting
    rows = [*rows, (400, f"{generate_text(1, 50_000)} zulf grobnak snerkle")]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, *EDGE_CASE_ROWS], 2),
        ["score", "label", "n_windows", "place"],
    )
    scored_df = toxicity.score_toxicity(docs, labels_df)
    assert collect_sorted_tuples(scored_df.filter("predicted = 1"), "doc_id") == [
        (doc_id,) for doc_id in range(0, 401, 4)
    ]
    assert scored_df.filter("score BETWEEN 0 AND 1 AND label = 'kept'").count() == len(
        rows
    ) + len(EDGE_CASE_ROWS)


def test_scores_last_window_and_ignores_known_benign_lookalike(spark, insulting):
    rows, labels_df = insulting
    dictionaries = toxicity.train_dictionaries(
        make_documents_df(spark, rows), labels_df
    )
    texts = [
        f"{generate_text(1, 160_000)} ZULF!",
        "ka grobnaberry lo",
        "ka grobnator lo",
    ]
    results = toxicity.compare_windows(
        make_documents_df(spark, list(enumerate(texts))), dictionaries
    ).collect()
    assert [(row.n_windows, row.savings[1] > 0) for row in results] == [
        (10_001, True),
        (1, False),
        (1, True),
    ]
    added_cols = ["n_windows", "savings"]
    assert_adds_columns(
        spark, lambda docs: toxicity.compare_windows(docs, dictionaries), added_cols
    )


def test_saved_models_filter_streaming_documents(
    spark, quality_model, insulting, tmp_path
):
    rows, labels_df = insulting
    toxicity_model = toxicity.fit_toxicity(make_documents_df(spark, rows), labels_df)
    model_dir = f"{tmp_path}/models"
    toxicity.save_toxicity_model(spark, toxicity_model, model_dir)
    quality.save_quality_model(spark, quality_model, model_dir)
    assert toxicity.load_toxicity_model(spark, model_dir) == toxicity_model

    new_docs = make_documents_df(
        spark,
        [
            (1, generate_text(-1, 900)),
            (2, generate_text(-2, 900) + JUNK),
            (3, generate_text_with_insertions(-3, 900, INSULTS)),
        ],
    )
    new_docs.write.parquet(f"{tmp_path}/new")
    stream_df = spark.readStream.schema(new_docs.schema).parquet(f"{tmp_path}/new")
    high_quality_df = score_quality(
        stream_df, quality.load_quality_model(spark, model_dir)
    ).filter("predicted = 1")
    non_toxic_df = toxicity.apply_toxicity(
        high_quality_df.withColumnRenamed("score", "quality"), toxicity_model
    ).filter("predicted = 0")
    writer = non_toxic_df.writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/kept", checkpointLocation=f"{tmp_path}/checkpoint"
    ).awaitTermination()
    _, text, score = collect_sorted_tuples(
        score_quality(new_docs, quality_model), "doc_id", "text", "score"
    )[0]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/kept"), "text", "quality"
    ) == [(text, pytest.approx(score))]


def test_save_rejects_overwrite_and_load_reports_missing_model(
    spark, quality_model, tmp_path
):
    quality.save_quality_model(spark, quality_model, str(tmp_path))
    with pytest.raises(FileExistsError):
        quality.save_quality_model(spark, quality_model, str(tmp_path))
    with pytest.raises(ValueError, match="no toxicity model"):
        toxicity.load_toxicity_model(spark, str(tmp_path))


def test_toxicity_without_labels_or_documents(spark):
    for rows in (EDGE_CASE_ROWS, []):
        scored_df = toxicity.score_toxicity(
            make_documents_df(spark, rows), labels(spark, [], "toxic")
        )
        assert collect_sorted_tuples(scored_df, "score") == [(0.5,)] * len(rows)


@pytest.mark.parametrize(
    ("report", "column", "threshold", "accuracy"),
    [
        (queries.quality_scores, "quality", 0.3, 0.97),
        (queries.toxicity_scores, "toxic", 0.5, 0.93),
    ],
)
def test_reports_generalise_without_label_leakage(
    spark, data_dir, tmp_path, report, column, threshold, accuracy
):
    labels_df = read_corpus_table(spark, data_dir, "labels")
    flipped_label = when(in_fold(0, 5), 1 - col(column)).otherwise(col(column))
    labels_df.withColumn(column, flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_corpus_table(spark, data_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    results = collect_sorted_tuples(
        report(spark, data_dir), "doc_id", "held_out", "score", "predicted"
    )
    flipped_results = collect_sorted_tuples(
        report(spark, str(tmp_path)), "doc_id", "score"
    )
    assert [row[2] for row in results] == pytest.approx(
        [score for _, score in flipped_results]
    )
    assert all(row[1] == (zlib.crc32(str(row[0]).encode()) % 5 == 0) for row in results)
    assert all(row[3] == (row[2] >= threshold) for row in results)
    true_labels = dict(collect_sorted_tuples(labels_df, "doc_id", column))
    assert (
        np.mean(
            [
                row[3] == true_labels[row[0]]
                for row in results
                if row[1] and row[0] in true_labels
            ]
        )
        >= accuracy
    )
