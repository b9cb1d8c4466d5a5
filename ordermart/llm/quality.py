"""Quality of web text, learned from trusted texts and unlabelled text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm import pu_learning
from ordermart.llm.hashing import Texts, mix, prefix_sums, range_hashes, word_bounds

#: Steps in which shares are told apart; finer near 0, where most of them lie.
_STEPS = np.array([0, 1e-9, 0.002, 0.005, 0.01, 0.02, 0.04, 0.07, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])


def _marks(chars: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(chars)] = True
    return out


_SIGNS = {"symbol": _marks(b"#$%&*+/<=>@\\^_`{|}~"), "stop": _marks(b".!?"), "comma": _marks(b",;:"),
          "bracket": _marks(b"()[]\"'"), "digit": _marks(b"0123456789"), "capital": _marks(bytes(range(65, 91))),
          "line": _marks(b"\n"), "bar": _marks(b"|"), "loud": _marks(b"!")}


def layout_features(texts: Texts) -> Iterator[np.ndarray]:
    """What a text looks like, in any language: shares of kinds of signs, of
    repeated, distinct, short and long words, and its length, each in steps."""
    start, end, owner = word_bounds(texts)
    count = len(texts.bounds) - 1
    h = range_hashes(prefix_sums(texts.data, lower=True), start, end)
    words = np.maximum(np.bincount(owner, minlength=count), 1)
    size = np.maximum(np.diff(texts.bounds), 1)
    per_word = lambda marked: np.bincount(owner[marked], minlength=count) / words
    repeated = np.concatenate(([False], (h[1:] == h[:-1]) & (owner[1:] == owner[:-1])))[:len(h)]
    begin = np.searchsorted(owner, np.arange(count + 1)).tolist()
    distinct = np.array([len(np.unique(h[a:b])) for a, b in zip(begin, begin[1:])]) / words
    last = texts.data[end - 1]
    shares = [per_word(repeated), distinct, per_word(end - start <= 3), per_word(end - start > 12),
              per_word(_SIGNS["symbol"][last]), per_word(_SIGNS["stop"][last]), per_word(_SIGNS["comma"][last]),
              per_word(_SIGNS["capital"][texts.data[start]])]
    for marks in _SIGNS.values():
        total = np.concatenate(([0], np.cumsum(marks[texts.data])))
        shares.append((total[texts.bounds[1:]] - total[texts.bounds[:-1]]) / size)
    steps = [np.searchsorted(_STEPS, share, side="right") for share in shares] + [np.log2(words).astype(np.int64)]
    kind = np.arange(len(steps), dtype=np.uint64) * np.uint64(64)
    for row in np.stack(steps, axis=1).astype(np.uint64) + kind:
        yield mix(row + np.uint64(1))


def quality_model(docs: DataFrame, labels: DataFrame, positives: int = 8_000, unlabelled: int = 16_000) -> pu_learning.Model:
    """Learn from the texts of ``docs`` that ``labels`` marks as good.

    At most ``positives`` trusted texts and ``unlabelled`` other texts are used,
    chosen by hashed id.  The class prior is the share of good texts among all
    labelled ones.  Labels without a value are ignored; without any, every text
    is judged by the prior.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    prior = known.agg(F.avg("quality")).first()[0] or 0.0
    good = known.where("quality = 1")
    return pu_learning.fit(pu_learning.fixed_sample(docs, good, positives), pu_learning.fixed_sample(docs, docs, unlabelled),
                           prior, layout_features)


def quality(text: Column, model: pu_learning.Model) -> Column:
    """From 0 to 1, how likely a text is worth training on; empty and null texts
    are judged by their lack of words."""
    return pu_learning.score(text, model, layout_features)
