"""Toxicity grades by cumulative-link ordinal regression on sparse word features.

The features are counts of marker words, which the labelled texts single out. The model has
one weight per word and one threshold per severity step; all steps share the
weights, so ``P(grade > k) = sigmoid(w . x - threshold_k)`` falls with ``k``. The expected
severity of a text is the sum of these probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import labelled_sample, map_columns, read_columns, saved

WORD = re.compile(r"\w+")
#: Most labelled documents that the model is fitted on.
TRAINING_ROWS = 20_000
#: Number of marker words from which a toxic text counts as severe, and as very severe.
SEVERE_FROM = (3, 6)
SCHEMA = "doc_id long, severity double, grade int, p_toxic double, toxic boolean"


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[str, float]
    thresholds: np.ndarray

    def exceedance(self, text: str | None) -> np.ndarray:
        """``P(grade > k)`` for each severity step ``k``; an empty or null text has no words."""
        score = sum(self.weights.get(word, 0.0) for word in WORD.findall((text or "").lower()))
        return _sigmoid(score - self.thresholds)


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def fit_severity(features: list[Counter], grades: np.ndarray, penalty: float = 1.0,
                 steps: int = 400) -> SeverityModel:
    """Fit shared weights and ordered thresholds by maximum likelihood with an L2 penalty.

    ``features`` counts the features of each text; ``grades`` are whole numbers from 0.
    Without at least two different grades the model has no features and gives every text the
    only grade seen.
    """
    names = sorted(set().union(*features)) if features else []
    top = int(grades.max(initial=0))
    if top == 0 or grades.min() == top:
        return SeverityModel({}, np.full(max(top, 1), -40.0 if top else 40.0))
    at = {name: i for i, name in enumerate(names)}
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    cols = np.array([at[w] for f in features for w in f], dtype=np.int64)
    size = np.array([n for f in features for n in f.values()], dtype=float)
    above = [(grades > k).mean() for k in range(top)]
    cuts = np.array([np.log((1 - p + 1e-3) / (p + 1e-3)) for p in above])
    params = np.concatenate([np.zeros(len(names)), cuts])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    step_of = np.arange(top)
    for t in range(1, steps + 1):
        weights, cuts = params[:len(names)], np.sort(params[len(names):])
        score = np.bincount(rows, weights[cols] * size, minlength=len(features))
        exceed = np.hstack([np.ones((len(score), 1)), _sigmoid(score[:, None] - cuts), np.zeros((len(score), 1))])
        slope = exceed * (1 - exceed)
        index = np.arange(len(score))
        mass = np.maximum(exceed[index, grades] - exceed[index, grades + 1], 1e-9)
        by_score = (slope[index, grades] - slope[index, grades + 1]) / mass
        by_cut = np.array([(slope[:, k + 1] * ((grades == k) * 1.0 - (grades == k + 1)) / mass).sum() for k in step_of])
        gradient = np.concatenate([
            penalty * weights - np.bincount(cols, by_score[rows] * size, minlength=len(names)), -by_cut])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        params = np.concatenate([weights, cuts])
        params -= 0.1 * (1 - t / (steps + 1)) * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
    return SeverityModel(dict(zip(names, params[:len(names)].tolist())), np.sort(params[len(names):]))


def marker_words(counted: DataFrame, least: int = 4, ratio: float = 15.0) -> set[str]:
    """Words that at least ``least`` toxic texts hold, and toxic texts ``ratio`` times as often as
    others. ``counted`` has the ``words`` of each text with their counts, and its ``label`` (0 or 1)."""
    size = counted.agg(F.coalesce(F.sum("label"), F.lit(0)).alias("toxic"), F.count("*").alias("all")).first()
    toxic, others = max(size["toxic"], 1), max(size["all"] - size["toxic"], 1)
    held = (counted.select(F.explode(F.map_keys("words")).alias("word"), "label").groupBy("word")
            .agg(F.sum("label").alias("toxic"), F.count("*").alias("all")))
    strong = held.where((F.col("toxic") >= least) & (
        F.col("toxic") / toxic >= ratio * (F.col("all") - F.col("toxic") + 0.5) / others))
    return {row.word for row in strong.select("word").collect()}


def fit_from_labels(sample: DataFrame) -> SeverityModel:
    """Fit on ``(text, label)`` rows whose label marks toxic texts (1) and others (0).

    Severity grades: 0 for texts not marked; marked ones get 1 to 3 by how many marker words
    they hold. Only the marker words and their counts leave the executors.
    """
    def count(texts, labels):
        return [Counter(WORD.findall((t or "").lower())) for t in texts], [int(v > 0) for v in labels]

    counted = saved(map_columns(sample, count, "words map<string,int>, label int"))
    markers = marker_words(counted)

    def mark(words, labels):
        return [{w: k for w, k in found if w in markers} for found in words], labels

    rows = map_columns(counted, mark, "words map<string,int>, label int").collect()
    held, toxic = [Counter(r.words) for r in rows], np.array([r.label for r in rows], dtype=np.int64)
    total = np.array([h.total() for h in held], dtype=np.int64)
    return fit_severity(held, toxic * (1 + sum((total >= k).astype(np.int64) for k in SEVERE_FROM)))


def grade_toxicity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """One row per row of ``documents`` (``doc_id``, ``text``): expected ``severity``, likeliest
    ``grade``, ``p_toxic`` (probability of any grade above 0) and ``toxic`` (0.5 or more).

    Null and empty texts are graded like a text without marker words. Repeated rows stay;
    other columns are ignored; an empty table gives an empty result.
    """
    def grade(ids, texts):
        exceed = [model.exceedance(t) for t in texts]
        # the probability of a grade is what is exceeded below it and not above it
        grades = [int(np.argmax(-np.diff(e, prepend=1.0, append=0.0))) for e in exceed]
        return (ids, [float(e.sum()) for e in exceed], grades,
                [float(e[0]) for e in exceed], [bool(e[0] >= 0.5) for e in exceed])

    return map_columns(documents.select("doc_id", "text"), grade, SCHEMA)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Severity of every stored document, by a model fitted on the stored labels."""
    documents = read_columns(spark, base_dir, "documents", "doc_id", "text")
    labels = read_columns(spark, base_dir, "labels", "doc_id", "toxic")
    return grade_toxicity(documents, fit_from_labels(labelled_sample(documents, labels, "toxic", TRAINING_ROWS)))


def without_toxic(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """The rows of ``documents`` whose text isn't toxic, with all their columns."""
    labels = read_columns(spark, base_dir, "labels", "doc_id", "toxic")
    model = fit_from_labels(labelled_sample(documents, labels, "toxic", TRAINING_ROWS))
    fields = documents.schema
    text_at = fields.names.index("text")

    def keep(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                mask = [bool(model.exceedance(t)[0] < 0.5) for t in part.column(text_at).to_pylist()]
                yield part.filter(mask)

    return documents.mapInArrow(keep, fields)
