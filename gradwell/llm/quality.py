"""Text quality from positive and unlabelled examples.

Texts known to be good are the trusted positives; everything else is unlabelled
web text, a mixture of good and bad.  A small network is fitted by minimising the
non-negative unbiased risk (Kiryo et al., 2017)

    prior * R+(positives) + max(0, R-(unlabelled) - prior * R-(positives))

so no text has to be labelled as bad.  The model reads only the form of a text:
shares of character classes, word lengths and repetition.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from gradwell.llm.rows import text_or_empty

#: Byte classes whose shares are features: letters, digits, white space and every
#: punctuation mark of ASCII by itself; bytes of longer characters count as one class.
_CLASSES = [range(97, 123), range(65, 91), range(48, 58), (32, 9), (10, 13), range(128, 256)]
_CLASSES += [(b,) for b in range(33, 127) if not chr(b).isalnum()]
_BYTE_CLASS = np.zeros((256, len(_CLASSES)))
for _k, _bytes in enumerate(_CLASSES):
    _BYTE_CLASS[list(_bytes), _k] = 1.0
N_FEATURES = len(_CLASSES) + 5


def features(text: str) -> np.ndarray:
    """The form of a text as numbers of similar size; an empty text gives zeros."""
    raw = np.frombuffer(text.encode(), np.uint8)
    out = np.zeros(N_FEATURES)
    words = text.split()
    if not words:
        return out
    shares = np.bincount(raw, minlength=256) @ _BYTE_CLASS / len(raw)
    out[: len(_CLASSES)] = np.sqrt(shares)
    n = len(words)
    distinct = len(set(words))
    lines = text.split("\n")
    sentences = text.split(". ")
    # log distinct / log n hardly depends on the length of natural text
    out[len(_CLASSES) :] = (
        1.0,
        np.log1p(distinct) / np.log1p(n),
        len(set(lines)) / len(lines),
        len(set(sentences)) / len(sentences),
        np.log1p(len(text) / n) / 3,
    )
    return out


def feature_matrix(texts: list[str]) -> np.ndarray:
    return np.stack([features(t) for t in texts]) if texts else np.zeros((0, N_FEATURES))


@dataclass
class QualityModel:
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray

    def _layer(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.tanh(np.hstack([z, np.ones((len(z), 1))]) @ self.hidden)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The estimated chance that each text is good."""
        h = np.hstack([self._layer(x), np.ones((len(x), 1))])
        return 1 / (1 + np.exp(-np.clip(h @ self.output, -30, 30)))


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, units: int = 16, steps: int = 1500, seed: int = 7
) -> QualityModel:
    """Fit by full-batch Adam on the non-negative risk with the sigmoid loss."""
    rng = np.random.default_rng(seed)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    model = QualityModel(
        mean, scale, rng.normal(0, 1 / np.sqrt(N_FEATURES), (N_FEATURES + 1, units)), rng.normal(0, 0.3, units + 1)
    )
    with_one = lambda x: np.hstack([np.clip((x - mean) / scale, -8, 8), np.ones((len(x), 1))])
    x = np.vstack([with_one(positive), with_one(unlabelled)])
    n = len(positive)
    first, second = [np.zeros_like(model.hidden), np.zeros_like(model.output)], [
        np.zeros_like(model.hidden),
        np.zeros_like(model.output),
    ]
    for t in range(1, steps + 1):
        a = np.tanh(x @ model.hidden)
        h = np.hstack([a, np.ones((len(a), 1))])
        p = 1 / (1 + np.exp(-np.clip(h @ model.output, -30, 30)))
        # sigmoid loss: a positive costs 1 - p, a negative costs p
        negative_risk = p[n:].mean() - prior * p[:n].mean()
        slope = p * (1 - p)
        pull = np.empty_like(p)
        if negative_risk >= 0:
            pull[:n] = -2 * prior / n
            pull[n:] = 1 / (len(p) - n)
        else:  # the corrected step: raise the negative risk back to zero
            pull[:n] = prior / n
            pull[n:] = -1 / (len(p) - n)
        d = pull * slope
        grads = [
            x.T @ (np.outer(d, model.output[:-1]) * (1 - a * a)) + 1e-5 * model.hidden,
            h.T @ d + 1e-5 * model.output,
        ]
        for k, (w, g) in enumerate(zip((model.hidden, model.output), grads)):
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            w -= 0.02 * (first[k] / (1 - 0.9**t)) / (np.sqrt(second[k] / (1 - 0.999**t)) + 1e-8)
    return model


def train(
    docs: DataFrame,
    labels: DataFrame,
    learnable: Column,
    max_positive: int = 15_000,
    max_unlabelled: int = 30_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel | None:
    """Fit the model on a bounded, repeatable sample of texts.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good).  ``learnable`` is a
    condition on ``doc_id`` that training rows must meet.  At most
    ``max_positive`` good texts and ``max_unlabelled`` other learnable texts are
    read, chosen by a hash of their ids; the class prior is the share of good
    texts among the learnable labelled ones.  Returns None when there is nothing
    to learn from: no good text, or no text at all.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "quality").filter(
        learnable & F.col("quality").isNotNull()
    )
    prior = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    order = F.xxhash64("doc_id")
    ids = docs.select(F.col(id_col).cast("long").alias("doc_id")).filter(learnable)
    good = known.filter("quality = 1").select("doc_id", F.lit(True).alias("good")).orderBy(order).limit(max_positive)
    other = ids.orderBy(order).limit(max_unlabelled).select("doc_id", F.lit(False).alias("good"))
    chosen = good.unionByName(other)  # bounded by the two limits
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))
    sample = (
        texts.join(F.broadcast(chosen), "doc_id")
        .select("good", _features_of(F.col("text")).alias("x"))
        .toArrow()
    )
    x = np.asarray(sample["x"].combine_chunks().flatten(), dtype=np.float64).reshape(-1, N_FEATURES)
    is_good = np.asarray(sample["good"].combine_chunks().to_numpy(zero_copy_only=False), dtype=bool)
    if not is_good.any() or is_good.all():
        return None
    return fit_positive_unlabelled(x[is_good], x[~is_good], min(prior, 0.99))


@F.arrow_udf(ArrayType(FloatType()))
def _features_of(text: pa.Array) -> pa.Array:
    x = feature_matrix(text.to_pylist()).astype(np.float32)
    offsets = np.arange(0, x.size + 1, N_FEATURES, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(x.ravel()))


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """The score of each text, from 0 to 1; one half for all without a model."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(feature_matrix(texts.to_pylist())), pa.float64())

    return F.lit(0.5) if model is None else score(text)


def score_documents(
    docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``doc_id``, ``score`` and ``predicted`` (1 from one half on).

    Null texts score like empty ones.  Rows without an id and repeated rows are
    scored like any other; other columns are ignored.
    """
    scored = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), quality_score(text_or_empty(text_col), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, model: QualityModel | None, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the model does not reject, unchanged."""
    return docs.filter(quality_score(text_or_empty(text_col), model) >= 0.5)
