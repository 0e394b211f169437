"""Classifier training algorithms available to experiments."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.sql import DataFrame

from chatgauge.models.classifier import TextClassifier
from chatgauge.models.examples import Examples, ModelSize, prepared_examples
from chatgauge.models.focal import fit_focal
from chatgauge.models.linear import Head


def _fit_naive_bayes(examples: Examples) -> TextClassifier:
    """Fit naive Bayes from per-class token counts in a single pass over the data."""
    model = NaiveBayes(labelCol="label_index").fit(examples.rows)
    return examples.classifier(
        Head(examples.labels, model.pi.tolist()), model.theta.toArray()
    )


def _fit_logistic(examples: Examples) -> TextClassifier:
    """Fit regularised softmax regression with cross-entropy loss, using full-batch L-BFGS."""
    model = LogisticRegression(
        labelCol="label_index",
        family="multinomial",
        standardization=False,
        regParam=1 / examples.size,
        maxIter=25,
    ).fit(examples.rows)
    head = Head(examples.labels, model.interceptVector.toArray().tolist())
    return examples.classifier(head, model.coefficientMatrix.toArray())


def _fit_focal(examples: Examples) -> TextClassifier:
    """Fit length-normalised token weights with focal loss, using mini-batches."""
    return fit_focal(examples)[-1]


DESIGNS: dict[str, Callable[[Examples], TextClassifier]] = {
    "naive_bayes": _fit_naive_bayes,
    "logistic": _fit_logistic,
    "focal": _fit_focal,
}
DEFAULT_DESIGN = "naive_bayes"


def fit_design(examples: Examples, design: str) -> TextClassifier:
    """Fit one of :data:`DESIGNS` to prepared examples."""
    return (
        examples.prior_classifier()
        if examples.is_trivial
        else DESIGNS[design](examples)
    )


def fit_classifier(
    train_df: DataFrame, design: str = DEFAULT_DESIGN, size: ModelSize = ModelSize()
) -> TextClassifier:
    """Fit a classifier to a DataFrame with ``row_id``, ``cleaned`` text and non-null ``label`` columns."""
    with prepared_examples(train_df, size) as examples:
        return fit_design(examples, design)
