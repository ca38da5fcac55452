"""One wellbeing model for every person, fitted on that person's own diary.

All people are fitted in one distributed pass: a person's labelled days, at most one
per calendar day, become one row, and a task runs a small least-squares or logistic fit on
each of its rows. No person's days reach another's model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylog.operators.daily import MODEL_FEATURES
from daylog.operators.logistic import cross_entropy_sums, newton_fit
from daylog.operators.model import feature_columns, is_test_column
from daylog.session import ship_package

MODEL_SCHEMA = (
    "user_id long, label string, task string, n_train long, n_test long, score double, top_features array<string>"
)
TOP_FEATURES = 10


def least_squares(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Coefficients of smallest norm among the best fits, and the intercept; ``x`` has no constant."""
    mean = x.mean(axis=0)
    coefficients = np.linalg.lstsq(x - mean, y - y.mean(), rcond=None)[0]
    return coefficients, float(y.mean() - coefficients @ mean)


def regression_result(x: np.ndarray, y: np.ndarray, test: np.ndarray) -> tuple[float | None, list[str]]:
    """R squared on the test days (None if their labels do not vary), and the strongest features."""
    coefficients, intercept = least_squares(x[~test, :-1], y[~test])
    order = np.argsort(-np.abs(coefficients), kind="stable")[:TOP_FEATURES]
    spread = float(((y[test] - y[test].mean()) ** 2).sum())
    missed = float(((y[test] - x[test, :-1] @ coefficients - intercept) ** 2).sum())
    score = None if np.ptp(y[test]) == 0 else round(1.0 - missed / spread, 3)
    return score, [MODEL_FEATURES[i] for i in order]


def classification_accuracy(x: np.ndarray, codes: np.ndarray, test: np.ndarray) -> float:
    """Share of the test days whose label is predicted; only labels of training days can be."""
    known, y = np.unique(codes[~test], return_inverse=True)
    weights = newton_fit(lambda w: cross_entropy_sums(x[~test], y, w), len(known), x.shape[1])
    predicted = known[np.argmax(x[test] @ weights.T, axis=1)]
    return round(float((predicted == codes[test]).mean()), 3)


def person_model(x: np.ndarray, test: np.ndarray, ratings: dict[str, tuple[np.ndarray, np.ndarray]]) -> tuple:
    """The model of one person, as the columns of the result that follow the person.

    ``x`` has a row per day; for each label, ``ratings`` has the days' values and whether they are known.
    """
    label = "wellbeing" if ratings["wellbeing"][1].any() else "mood"
    y, known = ratings[label]
    x, test, y = x[known], test[known], y[known]
    values, codes = np.unique(y, return_inverse=True)
    regression = label == "wellbeing" and len(values) > 3
    score, top = None, None
    if test.any() and len(np.unique(codes[~test])) > 1:
        if regression:
            score, top = regression_result(x, y, test)
        else:
            score = classification_accuracy(x, codes, test)
    task = "regression" if regression else "classification"
    return label, task, int((~test).sum()), int(test.sum()), score, top


def person_models(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The models of people (user_id, days), each from that person's days alone."""
    names = ["label", "task", "n_train", "n_test", "score", "top_features"]
    types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.string())]
    for people in batches:
        if not len(people):
            continue
        ends = np.cumsum(people["days"].value_lengths().to_numpy())
        days = people["days"].flatten()
        features = days.field("features").flatten().to_numpy().reshape(len(days), -1)
        x = np.column_stack([features, np.ones(len(days))])
        test = days.field("is_test").to_numpy(zero_copy_only=False)
        moods = days.field("mood").dictionary_encode()
        # Numbers in the order of the labels.
        order = np.argsort(np.argsort(moods.dictionary.to_numpy(zero_copy_only=False)))
        values = {
            "wellbeing": days.field("wellbeing").fill_null(0.0).to_numpy(),
            "mood": np.append(order, -1)[moods.indices.fill_null(-1).to_numpy()],
        }
        known = {label: days.field(label).is_valid().to_numpy(zero_copy_only=False) for label in values}
        models = []
        for own in map(slice, [0, *ends[:-1]], ends):
            models.append(person_model(x[own], test[own], {label: (v[own], known[label][own]) for label, v in values.items()}))
        columns = [pa.array(column, kind) for column, kind in zip(zip(*models, strict=True), types, strict=True)]
        yield pa.record_batch([people["user_id"], *columns], ["user_id", *names])


def personal_wellbeing_models(labelled: DataFrame, seed: int = 42) -> DataFrame:
    """One row per person with a rated day: label, task, split sizes, held-out score and strongest features.

    The label is ``wellbeing`` if any day has a score, else ``mood``. ``score`` and
    ``top_features`` are NULL where the training days are missing or all alike, or there
    are no test days.
    """
    ship_package(labelled.sparkSession)
    rated = labelled.where(F.col("wellbeing").isNotNull() | F.col("mood").isNotNull())
    features = F.array(*feature_columns()).alias("features")
    day = F.struct("date", "wellbeing", "mood", is_test_column(seed).alias("is_test"), features)
    people = rated.groupBy("user_id").agg(F.array_sort(F.collect_list(day)).alias("days"))
    return people.mapInArrow(person_models, MODEL_SCHEMA)
