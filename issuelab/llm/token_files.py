"""Write token ids of a corpus as compact binary files, and read them back.

The ids of a vocabulary are renumbered by how often the corpus has them, so
that the frequent ones fit into one byte.  A document's numbers are packed in
one to four bytes each.  How many bytes each takes stands apart from them, two
bits a number, so that a reader finds all lengths by table lookup and never
branches on the data.

A written corpus is a folder with two Parquet tables:

* ``documents``: ``doc_id, part, place, n_tokens, controls, data``, in ascending
  ``doc_id`` order.  ``controls`` holds two bits for each token, low bits first, one
  less than its bytes; ``data`` the little-endian bytes.  ``place`` counts the tokens
  before the document in its file part; parts follow each other by number.
* ``vocabulary``: ``number, id``, what each packed number stands for.
"""

from __future__ import annotations

import os
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from issuelab.llm.words import slices, split
from issuelab.session import checkpoint_dir

VOCABULARY = "word_bpe_49k.json"
END = 2
#: Words whose ids a worker remembers from task to task, some 150 MB: the first ones it meets, among them the frequent ones.
REMEMBERED = 600_000
#: Texts handed to the tokenizer at once; what it returns for each takes far more room than the ids.
TOGETHER = 5_000
#: Punctuation after a Latin letter, at a word's end.  A blank before it changes no id, and fewer words differ.
CLOSING = r"([a-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{FF}])([.,;:!?]+)(\s|$)"
#: Text encoded at once; a word that it holds often is looked up once.
TEXT_BYTES = 12 << 20
ID = np.dtype("<u4")
#: Bytes of the four numbers that each control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1


class WordEncoder:
    """Ids of texts by a tokenizer that never joins words, each distinct word encoded once.

    Such a tokenizer drops white space and lower-cases, so a text's ids are
    those of its words one after another.  A text that may hold a special
    token's name is encoded as it is.
    """

    def __init__(self, tokenizer: Tokenizer, kind: np.dtype):
        self.tokenizer, self.kind = tokenizer, kind
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        code = self.kind.char
        return [array(code, e.ids).tobytes() for i in range(0, len(texts), TOGETHER)
                for e in self.tokenizer.encode_batch_fast(texts[i:i + TOGETHER], add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as the bytes of ``kind``; a null text has none."""
        texts = pc.fill_null(texts, "")
        special = pc.match_substring(texts, "<|").to_numpy(zero_copy_only=False)
        plain = pc.ascii_lower(pc.if_else(pa.array(special), "", texts))
        row, code, words = split(pc.replace_substring_regex(plain, CLOSING, r"\1 \2\3"))
        ids = [self.known.get(w) for w in words]
        new = [i for i, known in enumerate(ids) if known is None]
        for i, found in zip(new, self._ids([words[i] for i in new]), strict=True):
            ids[i] = found
        if len(self.known) < REMEMBERED:
            self.known.update((words[i], ids[i]) for i in new)
        each = np.array(ids, object)[code] if words else np.zeros(0, object)
        ends = np.cumsum(np.bincount(row, minlength=len(texts)))
        out = [b"".join(each[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        for i in np.flatnonzero(special):
            out[i] = self._ids([texts[int(i)].as_py()])[0]
        return out


@lru_cache(maxsize=1)
def _worker_encoder(vocabulary: str, kind: str) -> WordEncoder:
    return WordEncoder(Tokenizer.from_str(vocabulary), np.dtype(kind))


def _encode(docs: DataFrame, vocabulary: str, kind: np.dtype, end: int) -> DataFrame:
    rules, last = docs.sparkSession.sparkContext.broadcast(vocabulary), np.array(end, kind).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(rules.value, kind.str)
        for batch in batches:
            for part in slices(batch, "text", TEXT_BYTES):
                ids = [i + last for i in encoder.encode(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, ids binary")


def _values(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column in one array, and how many each row has."""
    sizes = pc.binary_length(column).to_numpy(zero_copy_only=False) // kind.itemsize
    return np.frombuffer(b"".join(column.to_pylist()), kind), sizes.astype(np.int64)


def _binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A binary column whose rows take so many bytes of ``data`` in turn."""
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def pack(numbers: np.ndarray, sizes: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control and data bytes of each document; ``numbers`` holds those of all, ``sizes`` how many each has."""
    length = 1 + (numbers > 0xFF).astype(np.int64) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    quads = -(-sizes // 4)
    slots = np.zeros(4 * int(quads.sum()), np.uint8)
    slots[np.arange(len(numbers)) + np.repeat(4 * _starts(quads) - _starts(sizes), sizes)] = length - 1
    controls = (slots.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    place, data = _starts(length), np.zeros(int(length.sum()), np.uint8)
    for byte in range(4):
        there = length > byte
        data[place[there] + byte] = numbers[there] >> np.uint32(8 * byte) & np.uint32(0xFF)
    ends = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], np.cumsum(sizes)])]
    return _binary(controls, quads), _binary(data, np.diff(ends))


def unpack(controls: pa.Array, data: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all documents, from what ``pack`` made."""
    bits, quads = _values(controls, np.dtype(np.uint8))
    packed, _ = _values(data, np.dtype(np.uint8))
    length = LENGTHS[bits].ravel()[np.arange(int(sizes.sum())) + np.repeat(4 * _starts(quads) - _starts(sizes), sizes)]
    place, numbers = _starts(length), np.zeros(len(length), ID)
    for byte in range(4):
        there = length > byte
        numbers[there] |= packed[place[there] + byte].astype(ID) << np.uint32(8 * byte)
    return numbers


def _rank_ids(encoded: DataFrame, kind: np.dtype) -> np.ndarray:
    """The ids that occur, most frequent first; never more than the vocabulary has."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for part in slices(batch, "ids"):
                seen = np.bincount(_values(part.column("ids"), kind)[0], minlength=len(total))
                seen[:len(total)] += total
                total = seen
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["id", "n"])

    counts = encoded.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    return counts.sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy(np.int64)


def write_tokens(docs: DataFrame, folder: str, vocabulary: str | None = None, end: int = END) -> None:
    """Encode ``docs`` (``doc_id, text``) and write them to ``folder``, which must not exist, by ascending ``doc_id``.

    ``vocabulary`` is the file of a tokenizer that drops white space; by default one in the
    folder that ``TOKENIZER_DIR`` names.  It is read once here and sent to the tasks, a few MB.
    ``end`` is added to each document; null and empty texts hold nothing else.  Rows
    without an id come first; rows that repeat an id follow each other by their tokens' checksum.
    Extra columns are left out.  The texts are encoded once, to a table in the checkpoint folder.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        rules = file.read()
    most = max(end, *Tokenizer.from_str(rules).get_vocab().values())
    kind = np.dtype("<u2") if most < 1 << 16 else ID
    spark, scratch = docs.sparkSession, f"{checkpoint_dir(docs.sparkSession)}/encoded-{uuid.uuid4().hex}"
    _encode(docs, rules, kind, end).write.option("compression", "zstd").parquet(scratch)
    encoded = spark.read.parquet(scratch)
    ranked = _rank_ids(encoded, kind)
    number = np.zeros(most + 1, ID)
    number[ranked] = np.arange(len(ranked))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, "ids"):
                ids, sizes = _values(rows.column("ids"), kind)
                controls, data = pack(number[ids], sizes)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(sizes), part, np.int32)), pa.array(before + _starts(sizes)), pa.array(sizes),
                     controls, data], ["doc_id", "part", "place", "n_tokens", "controls", "data"])
                before += int(sizes.sum())

    order = ["doc_id", "_checksum"]
    (encoded.withColumn("_checksum", F.crc32("ids")).repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "ids")
     .mapInArrow(run, "doc_id bigint, part int, place bigint, n_tokens bigint, controls binary, data binary")
     .write.parquet(f"{folder}/documents"))
    spark.createDataFrame(list(enumerate(ranked.tolist())), "number int, id bigint").coalesce(1).write.parquet(f"{folder}/vocabulary")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in ``folder``.

    ``start`` counts the tokens of all documents before it, ``ids`` are
    little-endian 32-bit integers.
    """
    rows = spark.read.parquet(f"{folder}/documents")
    ranked = spark.read.parquet(f"{folder}/vocabulary").orderBy("number").toArrow().column("id").to_numpy().astype(ID)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "data"):
                sizes = part.column("n_tokens").to_numpy()
                ids = ranked[unpack(part.column("controls"), part.column("data"), sizes)]
                yield pa.RecordBatch.from_arrays([*part.columns[:4], _binary(ids.view(np.uint8), ID.itemsize * sizes)],
                                                 ["doc_id", "part", "place", "n_tokens", "ids"])

    # One row for each file part, whatever the number of documents.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(F.col("part").alias("_part")).agg(F.sum("n_tokens").alias("_n"))
              .select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    decoded = rows.select("doc_id", "part", "place", "n_tokens", "controls", "data").mapInArrow(
        run, "doc_id bigint, part int, place bigint, n_tokens bigint, ids binary")
    return (decoded.join(F.broadcast(before), F.col("part") == F.col("_part"))
            .select("doc_id", (F.col("_before") + F.col("place")).alias("start"), "n_tokens", "ids"))
