"""Count the pieces of a greedy longest-match tokenizer in time linear in the text.

The vocabulary's byte strings form a trie.  For each of its nodes two things
are worked out beforehand: the failure link, where matching goes on when the
next byte has no edge, and how many pieces are finished on the way there.  A
word's length in pieces is the sum of these numbers; no piece is ever built.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from issuelab.llm.words import slices, split

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
LONG_WORD = 512


def read_vocabulary(path: str) -> list[bytes]:
    """Pieces of a rank file: one base64 string and its rank in each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class PieceCounter:
    """Longest-match automaton over bytes; bytes that no piece starts with count as one piece each."""

    def __init__(self, vocabulary: list[bytes]):
        edges: list[dict[int, int]] = [{}]
        final = {0: False}
        for piece in {*vocabulary, *(bytes([b]) for b in range(256))}:
            at = 0
            for byte in piece:
                if byte not in edges[at]:
                    edges[at][byte] = len(edges)
                    edges.append({})
                at = edges[at][byte]
            final[at] = True
        self.edges = edges
        self.link = [0] * len(edges)
        self.pops = [0] * len(edges)
        queue = deque([0])
        while queue:
            up = queue.popleft()
            for byte, node in edges[up].items():
                queue.append(node)
                if final.get(node):
                    self.pops[node] = 1
                    continue
                at, done = self.link[up], self.pops[up]
                while byte not in edges[at]:
                    at, done = self.link[at], done + self.pops[at]
                self.link[node], self.pops[node] = edges[at][byte], done
        keys = np.array([(at << 8 | byte, node) for at, out in enumerate(edges) for byte, node in out.items()], np.int64)
        keys = keys[np.argsort(keys[:, 0])]
        self.keys, self.nodes = keys[:, 0].copy(), keys[:, 1].copy()
        self.np_link, self.np_pops = np.array(self.link), np.array(self.pops)

    def count_one(self, word: bytes) -> int:
        edges, link, pops, at, done = self.edges, self.link, self.pops, 0, 0
        for byte in word:
            while byte not in edges[at]:
                done += pops[at]
                at = link[at]
            at = edges[at][byte]
        while at:
            done += pops[at]
            at = link[at]
        return done

    def count(self, words: list[bytes]) -> np.ndarray:
        """Pieces of each word; the words advance side by side, one byte a step."""
        out = np.zeros(len(words), np.int64)
        size = np.fromiter(map(len, words), np.int64, len(words))
        for i in np.flatnonzero(size > LONG_WORD):
            out[i] = self.count_one(words[i])
        order = np.flatnonzero(size <= LONG_WORD)
        order = order[np.argsort(-size[order], kind="stable")]
        size = size[order]
        start = np.concatenate([[0], np.cumsum(size)[:-1]]) if len(size) else size
        data = np.frombuffer(b"".join([words[i] for i in order]), np.uint8).astype(np.int64)
        at, done = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        for step in range(int(size.max(initial=0))):
            active = int(np.searchsorted(-size, -step))
            byte, todo = data[start[:active] + step], np.arange(active)
            while len(todo):
                key = at[todo] << 8 | byte[todo]
                slot = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                there = self.keys[slot] == key
                at[todo[there]] = self.nodes[slot[there]]
                todo = todo[~there]
                done[todo] += self.np_pops[at[todo]]
                at[todo] = self.np_link[at[todo]]
        while (left := np.flatnonzero(at)).size:
            done[left] += self.np_pops[at[left]]
            at[left] = self.np_link[at[left]]
        out[order] = done
        return out


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, n_words, n_tokens`` for every row of ``docs`` (``doc_id, text``).

    A word is a run of characters other than ASCII white space; it is matched
    with a blank before it, as the vocabulary spells words inside a text.  Null
    and empty texts have no tokens.  ``vocabulary`` is a rank file; by default
    the multilingual one in the folder that ``TOKENIZER_DIR`` names.  It is
    read once here and sent to the tasks, about 1 MB.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(pieces.value)
        for batch in batches:
            for part in slices(batch, "text"):
                row, code, words = split(part.column("text"))
                each = counter.count([b" " + w.encode() for w in words])
                n = part.num_rows
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.bincount(row, minlength=n), pa.int64()),
                     pa.array(np.bincount(row, each[code], n).astype(np.int64))], ["doc_id", "n_words", "n_tokens"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, n_words bigint, n_tokens bigint")
