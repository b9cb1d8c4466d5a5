"""Token counts of texts without building tokens.

Greedy longest-match tokenising restarts after every token, so it reads parts of
a word again and again.  Here the vocabulary's trie also has failure links: when
no longer token fits, the node says how many tokens the matcher would have put
out by then and where it stands.  Each byte is read once, and only the numbers
are added up.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.hashing import text_blocks

#: Words whose counts a task remembers.
REMEMBERED = 500_000


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """The tokens of a rank file, one base64 token and its rank per line.  The
    default is the English byte-level vocabulary in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class LongestMatch:
    """Counts the tokens of a word by greedy longest match.

    Every single byte counts as a token, whether ``tokens`` has it or not, so
    each word can be matched.  Node 0 is the trie's root; the child of node v by
    byte c is ``child[v << 8 | c]``.
    """

    def __init__(self, tokens: Iterable[bytes]):
        self.child: dict[int, int] = {}
        self.popped, self.link = [0], [0]
        ends, nodes = {0}, [(0, 0, 0)]
        for token in {*tokens, *(bytes([c]) for c in range(256))}:
            v = 0
            for c in token:
                step = v << 8 | c
                if step not in self.child:
                    self.child[step] = len(self.popped)
                    nodes.append((v, c, len(self.popped)))
                    self.popped.append(0), self.link.append(0)
                v = self.child[step]
            ends.add(v)
        depth = [0] * len(nodes)
        for parent, _, v in nodes[1:]:
            depth[v] = depth[parent] + 1
        for parent, c, v in sorted(nodes[1:], key=lambda node: depth[node[2]]):
            if v in ends:
                self.popped[v] = 1
            else:
                count, at = self.popped[parent], self.link[parent]
                while at << 8 | c not in self.child:
                    count, at = count + self.popped[at], self.link[at]
                self.popped[v], self.link[v] = count, self.child[at << 8 | c]

    def count(self, word: bytes) -> int:
        child, popped, link = self.child, self.popped, self.link
        at = total = 0
        for c in word:
            while (step := at << 8 | c) not in child:
                total += popped[at]
                at = link[at]
            at = child[step]
        while at:
            total += popped[at]
            at = link[at]
        return total


class _Remembered(dict):
    """Counts by word; a word is counted with the space before it."""

    def __init__(self, matcher: LongestMatch):
        super().__init__()
        self.matcher = matcher

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = count = self.matcher.count(b" " + word)
        return count


def count_tokens(docs: DataFrame, vocabulary: Iterable[bytes] | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``<id_col>, n_words, n_tokens``, one row per document.

    Words are split at ASCII white space and matched with one space before
    them, as byte-level vocabularies mark the start of a word.  Null and blank
    texts have no tokens.  Null or repeated ids are kept as they are; further
    columns are ignored.
    """
    tokens = list(vocabulary if vocabulary is not None else read_vocabulary())

    def count(batches):
        known = _Remembered(LongestMatch(tokens))
        for batch in batches:
            words, totals = [], []
            for texts in text_blocks(batch.column(1)):
                data = texts.data.tobytes()
                for a, b in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist()):
                    own = data[a:b].split()
                    words.append(len(own))
                    totals.append(sum(map(known.__getitem__, own)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), pa.array(totals, pa.int64())],
                                             [id_col, "n_words", "n_tokens"])

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                           T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(count, schema)
