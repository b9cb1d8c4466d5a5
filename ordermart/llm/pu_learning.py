"""Learning from positive and unlabelled texts.

Negative examples are rarely collected with care; positives are.  The risk of a
classifier can still be estimated without negatives: unlabelled text is a
mixture of both classes, so what positives would add to its loss as negatives,
weighted by their share (the class prior), is subtracted.  An estimate below
zero is a sign of overfitting and is not followed further (the non-negative
risk estimator).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.hashing import Texts, text_blocks

#: Distinct features of each text of a block.
Features = Callable[[Texts], Iterator[np.ndarray]]


class Model(NamedTuple):
    """A linear classifier over hashed features; ``names`` is sorted."""

    names: np.ndarray
    weights: np.ndarray
    bias: float


def fixed_sample(docs: DataFrame, ids: DataFrame, rows: int) -> DataFrame:
    """The texts of at most ``rows`` of the documents that ``ids`` names, always
    the same ones: those of smallest hashed ``doc_id``.  Of rows that share an
    id one is taken; rows without an id are left out."""
    ids = ids.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.join(F.broadcast(ids), "doc_id").dropDuplicates(["doc_id"]).select("text")


def _featured(texts: DataFrame, features: Features) -> tuple[np.ndarray, np.ndarray]:
    """All features of a bounded sample, and where each text's begin."""
    def extract(batches):
        for batch in batches:
            rows = [own.view(np.int64) for texts in text_blocks(batch.column(0)) for own in features(texts)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.int64()))], ["features"])

    rows = texts.mapInArrow(extract, "features array<long>").toArrow().column(0).combine_chunks()
    if isinstance(rows, pa.ChunkedArray):
        rows = pa.concat_arrays(rows.chunks) if rows.num_chunks else pa.array([], pa.list_(pa.int64()))
    offsets = np.asarray(rows.offsets) if len(rows) else np.zeros(1, dtype=np.int32)
    return rows.flatten().to_numpy(zero_copy_only=False).view(np.uint64), offsets - offsets[0]


def fit(positive: DataFrame, unlabelled: DataFrame, prior: float, features: Features, least_texts: int = 8,
        least_contrast: float = 3.0, steps: int = 400, rate: float = 0.1, decay: float = 0.03) -> Model:
    """Minimise the non-negative risk of a linear model with logistic loss.

    ``positive`` and ``unlabelled`` are bounded samples with a column ``text``;
    ``prior`` is the share of positives among unlabelled texts.  Features count
    if at least ``least_texts`` texts have them and their shares in the two
    samples differ by ``least_contrast`` standard errors.  ``decay`` holds weights
    back, the less the more positives there are.  Without positives or
    unlabelled texts the model answers with the prior for every text.
    """
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    bias = float(np.log(prior / (1 - prior)))
    (p, p_at), (u, u_at) = _featured(positive, features), _featured(unlabelled, features)
    n_p, n_u = len(p_at) - 1, len(u_at) - 1
    none = np.empty(0, dtype=np.uint64)
    if not n_p or not n_u:
        return Model(none, np.empty(0), bias)
    names, column = np.unique(np.concatenate((p, u)), return_inverse=True)
    in_p = np.bincount(column[:len(p)], minlength=len(names))
    in_u = np.bincount(column[len(p):], minlength=len(names))
    share = (in_p + in_u) / (n_p + n_u)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n_p + 1 / n_u))
    kept = (in_p + in_u >= least_texts) & (np.abs(in_p / n_p - in_u / n_u) >= least_contrast * error)
    row = np.repeat(np.arange(n_p + n_u), np.concatenate((np.diff(p_at), np.diff(u_at))))
    live = kept[column]
    row, column = row[live], (np.cumsum(kept) - 1)[column[live]]
    names = names[kept]

    weights = np.zeros(len(names) + 1)
    weights[-1] = bias
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    is_p = np.arange(n_p + n_u) < n_p
    for step in range(1, steps + 1):
        z = np.bincount(row, weights=weights[column], minlength=n_p + n_u) + weights[-1]
        chance = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_negative = np.logaddexp(0, z)
        negative_risk = as_negative[~is_p].mean() - prior * as_negative[is_p].mean()
        slope = np.where(is_p, -prior / n_p * chance, chance / n_u)
        if negative_risk >= 0:
            slope += np.where(is_p, -prior / n_p * (1 - chance), 0)
        else:
            slope = -slope
        gradient = np.append(np.bincount(column, weights=slope[row], minlength=len(names)), slope.sum())
        gradient[:-1] += decay / n_p * weights[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return Model(names, weights[:-1], float(weights[-1]))


def score(text: Column, model: Model, features: Features) -> Column:
    """The model's estimate, from 0 to 1, that a text is positive."""
    @F.arrow_udf("double")
    def estimate(column: pa.Array) -> pa.Array:
        out = [model.bias + _total(own, model) for texts in text_blocks(column) for own in features(texts)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(out, dtype=float), -30, 30))))

    return estimate(text)


def _total(own: np.ndarray, model: Model) -> float:
    if not len(model.names) or not len(own):
        return 0.0
    at = np.minimum(np.searchsorted(model.names, own), len(model.names) - 1)
    return float(model.weights[at[model.names[at] == own]].sum())
