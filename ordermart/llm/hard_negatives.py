"""Mining hard negatives: for an anchor and each of its nearest rows of the same
label, the rows of other labels that come closest without coming closer.

Both searches ask for the best rows whose inner product with an anchor lies in a
window.  A fixed sample of the rows gives every window its threshold, which is
lowered until the sample fills the window; all rows then meet the anchors in a
join on that threshold.  The join indexes only the leading dimensions of a row,
up to where the norm of the remaining ones can't reach the threshold any more.
Partial scores over the indexed dimensions leave few pairs to finish.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.tables import stored
from ordermart.llm.vectors import matrix, scaled, usable

#: Most rows and anchors that meet in one group.
ROWS, ANCHORS = 32_000, 4_000
#: Rows in the sample that sets the thresholds.
SAMPLE = 4_000
#: Anchors that share an index, and pairs that are scored at a time.
TOGETHER, PAIRS = 256, 1 << 20
#: No score is beyond these.
LOWEST, HIGHEST = -(1 << 62), 1 << 62


def hard_negatives(table: DataFrame, anchor_every: int = 100, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """Columns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows whose id is divisible by ``anchor_every``.  An anchor's
    positives are the other rows of its label with the largest scores.  For each
    positive follow the best ``negatives`` rows of other labels whose score is
    at most the positive's and at least ``least_percent`` % of it.  A score is
    the inner product of two vectors whose entries became ``floor(256 * entry)``;
    it must fit a long.  Ties go to the smaller id.

    Rows with a null id or label, or a null, empty or not wholly finite vector
    take no part.  Shorter vectors are filled up with zeros.  Repeated ids count
    row by row, but no row is paired with an anchor of its own id.  Anchors
    without positives and positives without negatives give no rows.  Further
    columns are ignored.
    """
    rows = (table.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(F.col(label_col).cast("string")).alias("label"),
                         F.col(vector_col).alias("x"), F.col(label_col).isNotNull().alias("labelled"))
            .where(F.col("id").isNotNull() & F.col("labelled") & usable(F.col("x"))).drop("labelled"))
    rows = stored(scaled(rows, "x", by=256).withColumn("row", F.monotonically_increasing_id()), "negative-candidates")
    anchors = rows.where(F.col("id") % anchor_every == 0).withColumnRenamed("row", "anchor")
    any_score = anchors.withColumn("low", F.array(F.lit(LOWEST))).withColumn("high", F.array(F.lit(HIGHEST)))
    near = stored(best_in_windows(rows, any_score, positives, same_label=True), "positives")

    # Each positive opens a window below its score; a missing or negative score gives one that nothing fits.
    scores = near.groupBy("anchor").agg(F.array(*(F.max(F.when(F.col("rank") == i + 1, F.col("score"))) for i in range(positives))).alias("high"))
    low = F.transform("high", lambda p: F.when(p >= 0, F.ceil(p * least_percent / F.lit(100).cast("decimal(3,0)")).cast("long")).otherwise(HIGHEST))
    windows = anchors.join(scores.select("anchor", F.transform("high", lambda p: F.coalesce(p, F.lit(LOWEST))).alias("high"), low.alias("low")), "anchor")
    far = best_in_windows(rows, windows, negatives, same_label=False)
    near = near.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(near, ["anchor", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def best_in_windows(rows: DataFrame, anchors: DataFrame, most: int, same_label: bool) -> DataFrame:
    """Columns ``anchor, anchor_id, window, id, score, rank``: for every anchor
    and window the ``most`` rows of largest score in it.

    ``rows`` has ``row, id, label, x``; ``anchors`` has ``anchor, id, label, x``
    and the arrays ``low`` and ``high`` with the limits of its windows.  Rows are
    cut into parts and anchors into groups of bounded size, which meet one by
    one.  A meeting returns at most ``most`` rows for each window.
    """
    sample = rows.orderBy(F.xxhash64("row")).limit(SAMPLE).select("id", "label", "x").toArrow()

    def lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = matrix(sample["x"])
        for batch in batches:
            if not batch.num_rows:
                continue
            q, low, high = (matrix(batch[name]) for name in ("x", "low", "high"))
            scores, low = _products(q, known), low.copy()
            own = batch["label"].to_numpy()[:, None] == sample["label"].to_numpy()
            allowed = (own == same_label) & (batch["id"].to_numpy()[:, None] != sample["id"].to_numpy())
            for w in range(low.shape[1]) if len(known) >= most else ():
                fits = np.where(allowed & (scores >= low[:, w:w + 1]) & (scores <= high[:, w:w + 1]), scores, LOWEST)
                low[:, w] = np.maximum(low[:, w], np.partition(fits, -most, axis=1)[:, -most])
            lengths = pa.array(np.arange(len(low) + 1, dtype=np.int32) * low.shape[1])
            yield batch.set_column(batch.schema.get_field_index("low"), "low", pa.ListArray.from_arrays(lengths, pa.array(low.ravel())))

    anchors = anchors.select("anchor", "id", "label", "x", "low", "high")
    anchors = stored(anchors.mapInArrow(lower, anchors.schema), "anchor-windows")
    parts, groups = (max(1, -(-t.count() // size)) for t, size in ((rows, ROWS), (anchors, ANCHORS)))
    left = rows.select("id", "label", "x", (F.col("row") % parts).cast("int").alias("part"),
                       F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    right = anchors.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
                           (F.col("anchor") % groups).cast("int").alias("group"))

    def meet(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = [np.empty((5, 0), dtype=np.int64)]
        if len(rows) and len(anchors):
            found += _meet(rows, anchors, most, same_label)
        return pa.table(list(np.concatenate(found, axis=1)), ["anchor", "anchor_id", "window", "id", "score"])

    found = left.groupBy("part", "group").cogroup(right.groupBy("part", "group")).applyInArrow(
        meet, "anchor long, anchor_id long, window long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= most)


def _products(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exact inner products; as doubles where those hold them, which is faster."""
    if (_norms(q)[:, 0].max(initial=0) * _norms(x)[:, 0].max(initial=0)) < 2 ** 53:
        return (q.astype(float) @ x.T.astype(float)).astype(np.int64)
    return q @ x.T


def _norms(x: np.ndarray) -> np.ndarray:
    """Entry i, k is the norm of row i without its first k dimensions."""
    squares = np.zeros((len(x), x.shape[1] + 1))
    squares[:, :-1] = np.cumsum(x[:, ::-1].astype(float) ** 2, axis=1)[:, ::-1]
    return np.sqrt(squares) * (1 + 1e-12)  # rounding mustn't make it smaller


def _meet(rows: pa.Table, anchors: pa.Table, most: int, same_label: bool) -> Iterator[np.ndarray]:
    """The best rows of one part for each window of one group of anchors."""
    x, q, low, high = matrix(rows["x"]), matrix(anchors["x"]), matrix(anchors["low"]), matrix(anchors["high"])
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    anchor, anchor_ids, anchor_labels = (anchors[name].to_numpy() for name in ("anchor", "id", "label"))
    # Large dimensions first: partial scores then say more.
    order = np.argsort(-(x.astype(float) ** 2).sum(0))
    x, q = x[:, order], q[:, order]
    x_norms, q_norms = _norms(x), _norms(q)
    least, largest = np.where(low <= high, low, HIGHEST).min(1), np.where(low <= high, high, LOWEST).max(1)
    for label in np.unique(anchor_labels):
        mine = np.flatnonzero((anchor_labels == label) & (least <= largest))
        theirs = np.flatnonzero((labels == label) == same_label)
        # Anchors whose thresholds are alike, given their length, share an index.
        mine = mine[np.argsort(least[mine] / np.maximum(q_norms[mine, 0], 1))]
        for some in np.array_split(mine, -(-len(mine) // TOGETHER)) if len(mine) else ():
            found = []
            for i, j, score in _candidates(x, q, x_norms, q_norms, theirs, some, least, largest):
                other = ids[i] != anchor_ids[j]
                found.append(np.stack((i[other], j[other], score[other])))
            i, j, score = np.concatenate(found, axis=1) if found else np.empty((3, 0), dtype=np.int64)
            for w in range(low.shape[1]):
                fits = np.flatnonzero((score >= low[j, w]) & (score <= high[j, w]))
                fits = fits[np.lexsort((ids[i[fits]], -score[fits], j[fits]))]
                place = np.arange(len(fits)) - np.searchsorted(j[fits], j[fits])
                fits = fits[place < most]
                yield np.stack((anchor[j[fits]], anchor_ids[j[fits]], np.full(len(fits), w), ids[i[fits]], score[fits]))


def _candidates(x: np.ndarray, q: np.ndarray, x_norms: np.ndarray, q_norms: np.ndarray, rows: np.ndarray, some: np.ndarray,
                least: np.ndarray, largest: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, anchor and exact score of all pairs that can lie between ``least`` and ``largest``."""
    # How many leading dimensions of a row must be indexed so that the others can't reach the threshold alone.
    indexed = (x_norms[rows] * q_norms[some].max(0) >= least[some].min()).sum(1)
    rows = rows[np.argsort(indexed, kind="stable")]
    indexed = np.sort(indexed)
    rows, indexed = rows[indexed > 0], np.minimum(indexed[indexed > 0], x.shape[1])
    step = max(1, PAIRS // len(some))
    for start in range(0, len(rows), step):
        part, k = rows[start:start + step], indexed[start:start + step][-1]
        partial = _products(x[part, :k], q[some, :k])
        rest = x_norms[part, k, None] * q_norms[some, k]
        i, j = np.nonzero((partial + rest >= least[some]) & (partial - rest <= largest[some]))
        score, i, j = partial[i, j], part[i], some[j]
        for a in range(0, len(i) if k < x.shape[1] else 0, PAIRS // 64):
            b = a + PAIRS // 64
            score[a:b] += (x[i[a:b], k:] * q[j[a:b], k:]).sum(1)
        yield i, j, score
