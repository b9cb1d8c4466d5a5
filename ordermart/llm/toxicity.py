"""Toxic texts, learned from confirmed examples and unlabelled text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm import pu_learning
from ordermart.llm.hashing import LOWER, Texts, mix, prefix_sums, range_hashes, word_bounds

#: Letters, digits and all bytes of other scripts.
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[b for b in range(256) if LOWER[b] in b"abcdefghijklmnopqrstuvwxyz0123456789" or b >= 0x80]] = True
STEM = 5


def word_features(texts: Texts) -> Iterator[np.ndarray]:
    """The distinct words of each text and, for compounds and endings, the
    first bytes of its longer words."""
    start, end, owner = word_bounds(texts, _LETTER[texts.data])
    sums = prefix_sums(texts.data, lower=True)
    words = range_hashes(sums, start, end)
    long = end - start > STEM
    stems = mix(range_hashes(sums, start[long], start[long] + STEM) + np.uint64(1))
    numbers = np.arange(len(texts.bounds))
    begin, begin_long = np.searchsorted(owner, numbers), np.searchsorted(owner[long], numbers)
    for i in range(len(numbers) - 1):
        yield np.unique(np.concatenate((words[begin[i]:begin[i + 1]], stems[begin_long[i]:begin_long[i + 1]])))


def toxicity_model(docs: DataFrame, labels: DataFrame, positives: int = 4_000, unlabelled: int = 8_000) -> pu_learning.Model:
    """Learn from the texts of ``docs`` that ``labels`` marks as toxic.

    At most ``positives`` confirmed examples and ``unlabelled`` other texts are
    used, chosen by hashed id.  The class prior is the share of toxic texts
    among all labelled ones.  Labels without a value are ignored; without any,
    every text is judged by the prior.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    toxic = known.where("toxic = 1")
    return pu_learning.fit(pu_learning.fixed_sample(docs, toxic, positives), pu_learning.fixed_sample(docs, docs, unlabelled),
                           prior, word_features)


def toxicity(text: Column, model: pu_learning.Model) -> Column:
    """From 0 to 1, how likely a text is toxic; empty and null texts get the
    model's base rate."""
    return pu_learning.score(text, model, word_features)
