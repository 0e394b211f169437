"""Fitting a new linear head on the sentence vectors of a frozen encoder."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from chatgauge.frames import create_small_df
from chatgauge.models.examples import label_counts, label_index
from chatgauge.sources.tables import SCHEMAS


def fit_head(train: DataFrame, task: str) -> DataFrame:
    """Fit softmax regression from ``sentence_vector`` to ``label`` and return the task's new ``model_heads`` rows."""
    labels = list(label_counts(train))
    if len(labels) > 1:
        dataset = train.select(
            label_index(labels).alias("label"),
            array_to_vector("sentence_vector").alias("features"),
        )
        model = LogisticRegression(
            family="multinomial", regParam=1e-3, maxIter=20, tol=1e-4
        ).fit(dataset)
        weights, bias = (
            model.coefficientMatrix.toArray(),
            model.interceptVector.toArray(),
        )
    else:
        vector_dim = len(train.first()["sentence_vector"]) if labels else 0
        weights, bias = np.zeros((len(labels), vector_dim)), np.zeros(len(labels))
    rows = [
        (task, index, label, weights[index].tolist(), float(bias[index]))
        for index, label in enumerate(labels)
    ]
    return create_small_df(train.sparkSession, rows, SCHEMAS["model_heads"])
