"""Text quality by regularised quadratic discriminant analysis of document statistics.

Each class of labelled texts is modelled as a normal distribution over transformed
statistics of a document. Class covariances are shrunk towards their diagonal; the
Cholesky factors are computed once, when the model is fitted. The difference of the two
Mahalanobis log densities, scaled to a probability, is the score.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import labelled_sample, map_columns, read_columns

#: Most labelled documents that the model is fitted on.
TRAINING_ROWS = 20_000
SHRINKAGE = 0.05
PREDICT_FROM = 0.3
SCHEMA = "doc_id long, held_out boolean, score double, predicted int"

_KIND = np.zeros(256, dtype=np.int64)  # 0 letters and others, 1 capitals, 2 digits, 3 blanks, 4 marks, 5 symbols
_KIND[65:91], _KIND[48:58] = 1, 2
_KIND[[9, 10, 13, 32]] = 3
_KIND[[ord(c) for c in ".,;:'\"()?-"]] = 4
_KIND[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = 5


def document_statistics(text: str | None) -> list[float]:
    """Transformed statistics of a whole text; null counts as empty."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    size = max(len(raw), 1)
    kinds = np.bincount(_KIND, np.bincount(raw, minlength=256), minlength=6) / size
    words = (text or "").split()
    n = max(len(words), 1)
    seen = Counter(words)
    lines = [x for x in (text or "").split("\n") if x]
    plain = sum(k for w, k in seen.items() if w.isalpha())
    pairs = len(set(zip(words, words[1:])))
    low = lambda x: float(np.log(x + 0.01))
    return [
        float(np.log1p(len(words))), low(kinds[1]), low(kinds[2]), low(kinds[4]), low(kinds[5]),
        float(np.log1p(sum(map(len, seen)) / max(len(seen), 1))),
        low(max(seen.values(), default=0) / n), low(1 - len(seen) / n), low(1 - pairs / max(n - 1, 1)),
        low(1 - plain / n), low(1 - len(set(lines)) / max(len(lines), 1)), float(np.log1p(n / max(len(lines), 1))),
    ]


@dataclass(frozen=True)
class QualityModel:
    """``means``, inverse Cholesky ``factors`` and log determinants per class (0, 1), and the
    ``scale`` and ``shift`` that turn a log-density difference into log odds."""

    means: np.ndarray
    factors: np.ndarray
    log_dets: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def difference(self, x: np.ndarray) -> np.ndarray:
        dense = [-0.5 * ((f @ (x - m).T) ** 2).sum(0) - 0.5 * d
                 for m, f, d in zip(self.means, self.factors, self.log_dets)]
        return dense[1] - dense[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * _damped(self.difference(x)) + self.shift, -35, 35)))


def _damped(x: np.ndarray) -> np.ndarray:
    """Monotone; keeps far outliers of the normal model in the range of the others."""
    return np.sign(x) * np.log1p(np.abs(x))


def fit_quality(x: np.ndarray, y: np.ndarray, shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit both classes; with a class of fewer than two rows, both share one distribution and
    the score is the share of label 1."""
    share = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
    width = x.shape[1]
    if min(np.bincount(y, minlength=2)) < 2:
        return QualityModel(np.zeros((2, width)), np.stack([np.eye(width)] * 2), np.zeros(2), 0.0,
                            float(np.log(share / (1 - share))))
    means, factors, dets = [], [], []
    floor = 1e-3 * x.var(0).mean() + 1e-6
    for label in (0, 1):
        own = x[y == label]
        cov = np.cov(own.T, bias=True)
        cov = (1 - shrinkage) * cov + shrinkage * np.diag(np.diag(cov)) + floor * np.eye(width)
        root = np.linalg.cholesky(cov)
        means.append(own.mean(0))
        factors.append(np.linalg.inv(root))
        dets.append(2 * np.log(np.diag(root)).sum())
    model = QualityModel(np.array(means), np.array(factors), np.array(dets))
    return QualityModel(model.means, model.factors, model.log_dets, *_log_odds(_damped(model.difference(x)), y))


def _log_odds(z: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic regression of ``y`` on ``z``, by Newton steps."""
    design, beta = np.stack([z, np.ones_like(z)], 1), np.array([0.5, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (p * (1 - p) + 1e-6)[:, None]).T @ design + 1e-2 * np.eye(2)
        move = np.linalg.solve(hessian, design.T @ (y - p) - 1e-2 * beta)
        beta = beta + np.clip(move, -1, 1)
        if np.abs(move).max() < 1e-8:
            break
    return max(float(beta[0]), 1e-3), float(beta[1])


def fit_from_labels(sample: DataFrame) -> QualityModel:
    """Fit on ``(text, label)`` rows; only the statistics leave the executors."""
    rows = map_columns(sample, lambda texts, labels: ([document_statistics(t) for t in texts], [int(v > 0) for v in labels]),
                       "x array<double>, y int").collect()
    width = len(document_statistics(""))
    return fit_quality(np.array([r.x for r in rows]).reshape(-1, width), np.array([r.y for r in rows], dtype=np.int64))


def held_out():
    """True for the fifth of the documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """One row per row of ``documents``: ``score`` from 0 to 1 (higher: better text) and
    ``predicted`` (1 from a score of 0.3). Null texts count as empty and get a score too;
    repeated rows stay; other columns are ignored; an empty table gives an empty result."""
    def score(ids, texts, out):
        s = model.score(np.array([document_statistics(t) for t in texts]))
        return ids, out, s.tolist(), [int(v >= PREDICT_FROM) for v in s]

    return map_columns(documents.select("doc_id", "text", held_out()), score, SCHEMA)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every stored document; labels of held-out documents are never read."""
    documents = read_columns(spark, base_dir, "documents", "doc_id", "text")
    labels = read_columns(spark, base_dir, "labels", "doc_id", "quality").where(~held_out())
    return score_quality(documents, fit_from_labels(labelled_sample(documents, labels, "quality", TRAINING_ROWS)))
