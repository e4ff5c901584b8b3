"""Bounded training samples and score calibration for the classifiers."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, length

from orderflow.llm.arrays import sigmoid
from orderflow.llm.corpus import key_columns, settle, text_bytes, uniform
from orderflow.operators.joins import lookup

# Maximum fraction of a sample's byte budget that a single text may use.
_MAX_TEXT_SHARE = 0.25
_NEWTON_STEPS = 200
# L2 regularization strength, as a pseudo-count of texts. Keeps coefficients finite under perfect separation.
_RIDGE_PSEUDO_COUNT = 0.01
_LOGISTIC_BLEND_WEIGHT = 0.1


@dataclass(frozen=True)
class Sample:
    """Distinct labelled texts in random order. ``weights`` holds the number of corpus texts each one represents."""

    texts: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.texts)

    def take(self, rows: np.ndarray) -> Sample:
        return Sample(self.texts[rows], self.labels[rows], self.weights[rows])

    def split(self, stride: int) -> tuple[Sample, Sample]:
        """Split into training and calibration sets, holding out one in every ``stride`` texts per class.

        Classes with fewer than ``stride`` texts are included in both sets.
        """
        train_mask = np.ones(len(self), bool)
        holdout_mask = np.ones(len(self), bool)
        for label in np.unique(self.labels):
            class_rows = np.flatnonzero(self.labels == label)
            if len(class_rows) >= stride:
                holdout_mask[class_rows] = (
                    np.arange(len(class_rows)) % stride == stride - 1
                )
                train_mask[class_rows] = ~holdout_mask[class_rows]
        return self.take(train_mask), self.take(holdout_mask)


def sample_by_column(
    docs: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> Sample:
    """Sample documents with a non-null ``label_col``."""
    examples = docs.select(
        *_doc_metadata_columns(), col(label_col).alias("label")
    ).where("label IS NOT NULL")
    return _draw_stratified_sample(docs, examples, max_rows, max_bytes)


def sample_by_table(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> Sample:
    """Sample documents whose ``label_col`` is 0 or 1 in the ``labels`` table, joined on ``doc_id``."""
    valid_labels = labels.where(col(label_col).isin(0, 1)).select(
        "doc_id", col(label_col).cast("int").alias("label")
    )
    return _draw_stratified_sample(
        docs,
        docs.select(*_doc_metadata_columns()).join(valid_labels.distinct(), "doc_id"),
        max_rows,
        max_bytes,
    )


def _doc_metadata_columns() -> list[Column]:
    return [*key_columns(), length(text_bytes()).alias("n_bytes")]


def _draw_stratified_sample(
    docs: DataFrame, examples: DataFrame, max_rows: int, max_bytes: int
) -> Sample:
    """Draw a roughly class-balanced sample from the metadata rows, then fetch only the sampled texts."""
    examples = settle(
        examples.select("text_key", "n_bytes", "label").distinct(), "examples"
    )
    class_sizes = settle(
        examples.groupBy("label").agg(count("*").alias("class_size")), "classes"
    )
    approx_rank = uniform("text_key") * col("class_size")
    candidates = lookup(examples, class_sizes, "label").where(approx_rank <= max_rows)
    candidates = candidates.where(col("n_bytes") <= _MAX_TEXT_SHARE * max_bytes)
    sampled = (
        candidates.orderBy(approx_rank, "text_key", "label")
        .limit(max_rows)
        .toArrow()
        .to_pandas()
    )
    sampled = sampled[sampled["n_bytes"].cumsum() <= max_bytes].sort_values(
        ["text_key", "label"]
    )

    sampled_keys = broadcast(
        docs.sparkSession.createDataFrame(
            pa.table({"text_key": sampled["text_key"].to_numpy()})
        )
    )
    keyed_texts = docs.select(*key_columns(), text_bytes().alias("text")).drop("doc_id")
    sampled_texts = (
        keyed_texts.join(sampled_keys, "text_key", "left_semi").distinct().toArrow()
    )
    text_by_key = dict(
        zip(sampled_texts["text_key"].to_pylist(), sampled_texts["text"].to_pylist())
    )
    weights = sampled["class_size"] / sampled.groupby("label")["text_key"].transform(
        "size"
    )
    return Sample(
        np.array([text_by_key[key] for key in sampled["text_key"]], object),
        sampled["label"].to_numpy(),
        weights.to_numpy(),
    )


@dataclass(frozen=True)
class PlattCalibration:
    """A logistic mapping from raw classifier scores to probabilities (Platt, 1999)."""

    slope: float
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores.astype(np.float64) + self.intercept)

    @classmethod
    def fit(cls, scores: np.ndarray, sample: Sample) -> PlattCalibration:
        """Fit to the sample's labels with damped Newton steps, reweighting to match the corpus distribution."""
        weights = sample.weights / sample.weights.sum()
        ridge = _RIDGE_PSEUDO_COUNT / len(sample)
        mean = float(scores.mean())
        std = float(scores.std()) or 1.0
        features = np.column_stack([(scores - mean) / std, np.ones(len(scores))])
        coefs = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(features @ coefs)
            gradient = features.T @ (weights * (probs - sample.labels)) + ridge * coefs
            hessian = (
                features.T * (weights * probs * (1 - probs))
            ) @ features + ridge * np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            coefs -= step / max(1.0, np.abs(step).max())
        return cls(float(coefs[0] / std), float(coefs[1] - coefs[0] * mean / std))


@dataclass(frozen=True)
class IsotonicCalibration:
    """Isotonic regression calibration (Zadrozny and Elkan, 2002), suited to clustered scores.

    The logistic fit is blended in with a small weight to preserve the ranking of scores within a step.
    """

    values: np.ndarray
    chances: np.ndarray
    logistic: PlattCalibration

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        isotonic_probs = np.interp(scores, self.values, self.chances)
        return isotonic_probs + _LOGISTIC_BLEND_WEIGHT * (
            self.logistic(scores) - isotonic_probs
        )

    @classmethod
    def fit(cls, scores: np.ndarray, sample: Sample) -> IsotonicCalibration:
        """Fit with the pool adjacent violators algorithm, merging steps until positive rates strictly increase."""
        unique_scores, codes = np.unique(scores, return_inverse=True)
        totals = zip(
            unique_scores,
            np.bincount(codes, sample.weights * sample.labels),
            np.bincount(codes, sample.weights),
        )
        steps: list[_Step] = []
        for score, positive_weight, weight in totals:
            step = _Step(score, score, positive_weight, weight)
            while (
                steps
                and steps[-1].positive * step.weight >= step.positive * steps[-1].weight
            ):
                previous = steps.pop()
                step = _Step(
                    previous.first,
                    score,
                    previous.positive + step.positive,
                    previous.weight + step.weight,
                )
            steps.append(step)
        edges = np.ravel([(step.first, step.last) for step in steps])
        probs = np.repeat([step.positive / step.weight for step in steps], 2)
        return cls(edges, probs, PlattCalibration.fit(scores, sample))


class _Step(NamedTuple):
    first: float
    last: float
    positive: float
    weight: float
