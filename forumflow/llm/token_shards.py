"""Token ids in training order: sequences of equal length in shards that are read front to back.

A shard is a file of records of one length, so record n starts at byte n * `record_bytes(length)`
and a stopped reader goes on from there. A record holds the doc_id that its first token comes from
and that token's number in the document (two 8-byte integers), then the token ids (two bytes each,
all little-endian) and a line feed. The file's number, part-NNNNN, is the shard's.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from forumflow.llm.texts import mix
from forumflow.session import require_checkpoint_dir, ship_package

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SEQUENCE_TOKENS = 2048
# Bytes of text that go to one shard on average.
SHARD_TEXT = 32 << 20
# Sequences are numbered by the task that makes them: task * TASK_SEQUENCES + number within the task.
MOST_TASKS, TASK_SEQUENCES = 1_000_000, 1 << 32
PLACES = MOST_TASKS * TASK_SEQUENCES
_HEADER = np.dtype([("doc_id", "<i8"), ("token", "<i8")])
# Words whose ids a worker remembers before it starts afresh.
_REMEMBERED = 400_000


class Encoder:
    """Token ids of texts as little-endian 16-bit integers; the id after the vocabulary's last ends a text."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.end = max(table.values()) + 1
        if self.end >= 1 << 16:
            raise ValueError("the vocabulary must fit 16-bit ids with one to spare")
        self.encoding = tiktoken.Encoding("shards", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.end_bytes = self.end.to_bytes(2, "little")
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u2").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of the text and its end. No token reaches over a single space's left edge, so words are looked up one by one."""
        if "  " in text:
            return self.ids(text) + self.end_bytes
        first, *words = text.split(" ")
        known = self.known
        if len(known) > _REMEMBERED:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = self.ids(" " + word)
        return b"".join([self.ids(first), *map(known.__getitem__, words), self.end_bytes])


def shuffled(index: np.ndarray, count: int, key: int) -> np.ndarray:
    """The place of each index below `count` in an order that `key` fixes; no two share a place.

    A Feistel network permutes all numbers of an even number of bits; an index that comes out at
    `count` or above walks on through it until it is inside.
    """
    half = np.uint64(max(1, ((count - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out, outside = index.astype(np.uint64), np.arange(len(index))
    while len(outside):
        left, right = out[outside] >> half, out[outside] & mask
        for turn in range(4):
            left, right = right, left ^ (mix(right ^ mix(np.full(1, (key * 4 + turn) % (1 << 64), dtype=np.uint64))) & mask)
        out[outside] = left << half | right
        outside = outside[out[outside] >= count]
    return out.astype(np.int64)


def record_bytes(length: int) -> int:
    return _HEADER.itemsize + 2 * length + 1


def sequences(documents: DataFrame, ranks: bytes, length: int, key: int) -> DataFrame:
    """(place, record): all documents' ids one after another, cut every `length` tokens.

    Only the last sequence of a task is filled up, with end marks.
    """
    ship_package(documents.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = Encoder(ranks), TaskContext.get().partitionId()
        if task >= MOST_TASKS:
            raise ValueError(f"more than {MOST_TASKS} tasks")
        made, filled, head = 0, bytearray(), b""

        def batch(records: list[bytes]) -> pa.RecordBatch:
            index = task * TASK_SEQUENCES + np.arange(made - len(records), made)
            return pa.RecordBatch.from_arrays([pa.array(shuffled(index, PLACES, key)), pa.array(records, pa.binary())], ["place", "record"])

        for rows in batches:
            records = []
            for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1), strict=True):
                ids, at = encoder.encode(text.as_py()), 0
                while at < len(ids):
                    if not filled:
                        head = np.array((-1 if doc_id is None else doc_id, at // 2), dtype=_HEADER).tobytes()
                    part = ids[at : at + 2 * length - len(filled)]
                    filled += part
                    at += len(part)
                    if len(filled) == 2 * length:
                        records.append(head + filled)
                        filled.clear()
                        made += 1
            yield batch(records)
        if filled:
            made += 1
            yield batch([head + filled + encoder.end_bytes * (length - len(filled) // 2)])

    return documents.select(F.col("doc_id").cast("long"), "text").where("text IS NOT NULL").mapInArrow(cut, "place long, record binary")


def write_token_shards(documents: DataFrame, path: str, vocabulary: str, length: int = SEQUENCE_TOKENS, shard_text: int = SHARD_TEXT, key: int = 0) -> None:
    """Write the token ids of `documents` (doc_id, text) in a random order to shards in the new folder `path`.

    `vocabulary` is a file of token ranks that the driver reads. The order follows from `key` and
    from how the documents' files are split into tasks, so a lost task makes the same records again.
    A null text gives nothing, an empty one its end mark; repeated rows are each written.
    """
    with open(vocabulary, "rb") as file:
        ranks = file.read()
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // shard_text + 1
    (sequences(documents, ranks, length, key)
     .repartitionById(shards, F.expr(f"int(place div {PLACES // shards + 1}L)")).sortWithinPartitions("place")
     .select(F.col("record").cast("string")).write.option("lineSep", "\n").text(path))


def read_token_shards(spark: SparkSession, path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per sequence: shard, position in the shard, doc_id and number of the first token, and the ids."""
    ship_package(spark)
    stride = record_bytes(length)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for shard, content in zip(rows.column(0).to_pylist(), rows.column(1), strict=True):
                data = np.frombuffer(content.as_buffer(), dtype=np.uint8).reshape(-1, stride)
                for at in range(0, len(data), 512):
                    some = data[at : at + 512]
                    heads = np.ascontiguousarray(some[:, : _HEADER.itemsize]).view(_HEADER)[:, 0]
                    ids = np.ascontiguousarray(some[:, _HEADER.itemsize : -1]).view("<u2").astype(np.int32).ravel()
                    tokens = pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * length, ids)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([shard] * len(some), pa.int32()), pa.array(np.arange(at, at + len(some))), pa.array(heads["doc_id"]), pa.array(heads["token"]), tokens],
                        ["shard", "position", "doc_id", "first_token", "tokens"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select(F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("int"), "content").mapInArrow(
        split, "shard int, position long, doc_id long, first_token long, tokens array<int>")


def token_shards(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Write all documents as token shards below the shared checkpoint folder, and return their sequences.

    `folder` holds the vocabulary file; it defaults to the environment variable TOKENIZER_DIR.
    """
    spark = documents.sparkSession
    path = os.path.join(require_checkpoint_dir(spark), "forumflow", f"token-shards-{uuid.uuid4().hex[:12]}")
    write_token_shards(documents, path, os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return read_token_shards(spark, path)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as sequences of 2,048 token ids in training order."""
    return token_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
