"""Phrases: runs of words that occur together more often than apart, per language.

A word is known by a 64-bit id and a run of words by its packed ids. Before counting, the packed key is
permuted so that it can be turned back: its leading bits, the quotient, then spread evenly and say which
filter an entry belongs to, and the remainder is stored in full. Each task keeps such a filter, sorted, with
one exact counter per entry; filters of the same quotient are merged across tasks.

A run can only be frequent if the runs inside it are. Two-word runs are therefore counted only over frequent
words, and longer ones only over frequent shorter ones. These are looked up in a bit table of fixed size:
a chance hit there costs a needless counter, never a wrong result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import count as count_up

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from forumflow.llm.texts import Texts, mix, powers, slices
from forumflow.operators.topk import top_k
from forumflow.session import materialize, ship_package

SLICE_BYTES = 1 << 20
ENTRIES = 1 << 20  # counters a task collects before it sorts them into its filter
BUCKET_WORDS = 1 << 21  # words of the corpus for each filter that is merged in one task
TABLE_BITS = 26  # the bit table has 2^26 places, 8 MB

_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_GAP = _BREAK.copy()
_GAP[list(b" \t")] = True


def word_runs(texts: Texts, langs: list[str], seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, id and piece of every word; ids depend on language, word and seed, pieces are numbered throughout."""
    solid = np.zeros(len(texts.data) + 2, dtype=bool)
    solid[1:-1] = ~_GAP[texts.data]
    first, last = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    inner = texts.offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(texts.data))]
    first[inner], last[inner - 1] = solid[1:-1][inner], solid[1:-1][inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    base = 0x9E3779B97F4A7C15 + 4 * seed
    rolled = np.zeros(len(texts.data) + 1, dtype=np.uint64)
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(base))
    np.cumsum(codes[texts.data] * powers(base, len(texts.data)), out=rolled[1:])
    ids = (rolled[ends] - rolled[starts]) * powers(pow(base, -1, 1 << 64), len(rolled))[starts]
    of_text = np.searchsorted(texts.offsets, starts, "right") - 1
    lang_codes = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in set(langs)}
    ids = mix(mix(ids) + np.array([lang_codes[lang] for lang in langs], dtype=np.uint64)[of_text])
    return starts, ends, ids, np.cumsum(_BREAK[texts.data])[starts] + of_text


def permuted(keys: np.ndarray) -> np.ndarray:
    """Packed word ids (words x runs) with the first one masked by a hash of the others; applied twice it restores them."""
    mask = np.zeros(keys.shape[1], dtype=np.uint64)
    for word in keys[1:]:
        mask = mix(mask * np.uint64(0xD6E8FEB86659FD93) + word)
    return np.concatenate([keys[:1] ^ mask, keys[1:]])


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries sorted by key, with the counters of equal keys added up."""
    order = np.argsort(keys[0])
    for again in (False, True):
        ordered = keys[:, order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (ordered[:, 1:] != ordered[:, :-1]).any(axis=0)
        if again or (new[1:] == (ordered[0, 1:] != ordered[0, :-1])).all():
            break
        order = np.lexsort(keys[::-1])  # different keys share their first word
    first = np.flatnonzero(new)
    return ordered[:, first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


class CountingFilter:
    """Exact counters of permuted keys, sorted; recent entries wait unsorted until there are enough."""

    def __init__(self, words: int):
        self.parts = [(np.zeros((words, 0), dtype=np.uint64), np.zeros(0, dtype=np.int64))]
        self.waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts))
        self.waiting += len(counts)
        if self.waiting >= max(ENTRIES, len(self.parts[0][1])):
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray]:
        self.parts = [merged(np.concatenate([k for k, _ in self.parts], axis=1), np.concatenate([c for _, c in self.parts]))]
        self.waiting = 0
        return self.parts[0]


def _packed(found: CountingFilter, bits: int) -> Iterator[pa.RecordBatch]:
    """A row per quotient: the remainders without the quotient's whole bytes, and the counters."""
    keys, counts = found.settle()
    quotient = (keys[0] >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(counts), dtype=np.int64)
    kept = 8 - bits // 8
    cuts = np.flatnonzero(np.diff(quotient, prepend=-1)).tolist()
    for a, b in zip(cuts, [*cuts[1:], len(counts)]):
        head = np.ascontiguousarray(keys[0, a:b]).view(np.uint8).reshape(-1, 8)[:, :kept]
        values = [[int(quotient[a])], [head.tobytes()], [keys[1:, a:b].tobytes()], [counts[a:b].tobytes()]]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, values, [pa.int32(), *[pa.binary()] * 3])), ["quotient", "head", "rest", "counts"])


def _unpacked(row: dict, words: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    counts = np.frombuffer(row["counts"], dtype=np.int64)
    kept, whole = 8 - bits // 8, np.zeros((len(counts), 8), dtype=np.uint8)
    whole[:, :kept] = np.frombuffer(row["head"], dtype=np.uint8).reshape(-1, kept)
    head = whole.view(np.uint64).reshape(1, -1)
    if kept < 8:
        head |= np.uint64(row["quotient"] >> bits % 8 << 8 * kept)
    return np.concatenate([head, np.frombuffer(row["rest"], dtype=np.uint64).reshape(words - 1, -1)]), counts


def _word_counts(texts: DataFrame, seed: int) -> DataFrame:
    """(lang, word, id, n) for every word of (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for part in slices(batch.column("text"), SLICE_BYTES):
                part = part.lower()
                own = langs[part.first : part.first + len(part)]
                starts, ends, ids, _ = word_runs(part, own, seed)
                # Sorted by id and length, so that a collision inside the slice is not counted as one word.
                order = np.lexsort((ends - starts, ids))
                new = np.ones(len(order), dtype=bool)
                new[1:] = (np.diff(ids[order]) != 0) | (np.diff((ends - starts)[order]) != 0)
                first = np.flatnonzero(new)
                data, at = part.data.tobytes(), order[first]
                words = [data[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
                of_text = np.searchsorted(part.offsets, starts[at], "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([own[i] for i in of_text.tolist()], pa.string()), pa.array(words, pa.binary()).cast(pa.string()),
                     pa.array(ids[at].view(np.int64)), pa.array(np.diff(np.append(first, len(order))))], ["lang", "word", "id", "n"])

    return texts.mapInArrow(count, "lang string, word string, id long, n long").groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))


def _bit_table(keys: DataFrame) -> np.ndarray:
    """Bits set for the leading bits of the column `key`: 2^TABLE_BITS of them, whatever the number of keys."""
    place = F.shiftrightunsigned("key", 64 - TABLE_BITS)
    words = keys.select(F.shiftright(place, 6).alias("at"), F.expr("1L") .alias("one"), place.alias("place")) \
        .groupBy("at").agg(F.expr("bit_or(shiftleft(1L, CAST(place & 63 AS INT)))").alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), dtype=np.uint64)
    table[words["at"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def _in_table(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - TABLE_BITS)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _frequent_runs(texts: DataFrame, words: int, shorter: DataFrame, seed: int, bits: int, least: int) -> DataFrame:
    """(ids, n): runs of `words` words that occur `least` times or more; `shorter` has the `key` of those one word shorter."""
    table = texts.sparkSession.sparkContext.broadcast(_bit_table(shorter))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = CountingFilter(words)
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for part in slices(batch.column("text"), SLICE_BYTES):
                _, _, ids, piece = word_runs(part.lower(), langs[part.first : part.first + len(part)], seed)
                inner = len(ids) - words + 2  # runs that are one word shorter
                if inner < 2:
                    continue
                known = _in_table(table.value, permuted(np.stack([ids[i : i + inner] for i in range(words - 1)]))[0])
                at = np.flatnonzero(known[:-1] & known[1:] & (piece[: inner - 1] == piece[words - 1 :]))
                found.add(permuted(np.stack([ids[at + i] for i in range(words)])), np.ones(len(at), dtype=np.int64))
                if len(found.parts[0][1]) > 4 * ENTRIES:
                    yield from _packed(found, bits)
                    found = CountingFilter(words)
        yield from _packed(found, bits)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = CountingFilter(words)
        for batch in batches:
            for row in range(batch.num_rows):
                found.add(*_unpacked({name: batch.column(name)[row].as_py() for name in batch.schema.names}, words, bits))
        keys, counts = found.settle()
        often = counts >= least
        keys = keys[:, often]
        yield pa.RecordBatch.from_arrays([pa.array(list(permuted(keys).T.astype(np.int64)), pa.list_(pa.int64())), pa.array(keys[0].view(np.int64)),
                                          pa.array(counts[often])], ["ids", "key", "n"])

    filters = texts.mapInArrow(count, "quotient int, head binary, rest binary, counts binary")
    out = filters.repartitionById(1 << bits, "quotient").mapInArrow(merge, "ids array<long>, key long, n long")
    return materialize(out, f"runs-of-{words}")


def phrases(documents: DataFrame, least: int = 30, longest: int = 4, covered: int = 80, top: int = 2000) -> DataFrame:
    """The `top` phrases of each language in `documents` (text, lang): (lang, rank, phrase, a, l, r, n, score).

    Texts are split at line ends and . , ; : ! ? and then into words at spaces and tabs; A-Z are lower-cased.
    A phrase has 2 to `longest` words and occurs `least` times or more (a). Cut in two parts that occur l and
    r times it scores floor(2000000 a / (l + r)); its weakest cut counts, the earliest of equal ones. Phrases
    are left out if a longer one around them occurs at least `covered` percent as often. n counts the words of
    the language. A null lang is `und`, a null text is empty, repeated rows count each time, other columns
    are ignored. Equal scores are ranked by a, then by the phrase's bytes.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")
    for seed in count_up():
        words = materialize(_word_counts(texts, seed), "words")
        if words.groupBy("id").count().where("count > 1").isEmpty():  # else two words share an id: draw new ones
            break
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    total = words.agg(F.sum("n")).first()[0] or 0
    bits = math.ceil(math.log2(max(1, total / BUCKET_WORDS)))
    often = words.where(F.col("n") >= least)
    runs = [often.select(F.array("id").alias("ids"), F.col("id").alias("key"), "n")]
    for length in range(2, longest + 1):
        runs.append(_frequent_runs(texts, length, runs[-1], seed, bits, least))
    known = runs[0].select("ids", "n")
    for found in runs[1:]:
        known = known.union(found.select("ids", "n"))
    known = materialize(known, "runs")
    longer = known.where("size(ids) > 2").selectExpr("ids", "n", "explode(sequence(2, size(ids) - 1)) AS length") \
        .selectExpr("ids", "n", "length", "explode(sequence(1, size(ids) - length + 1)) AS start") \
        .groupBy(F.expr("slice(ids, start, length)").alias("ids")).agg(F.max("n").alias("around"))
    kept = known.where("size(ids) > 1").withColumnRenamed("n", "a").join(longer, "ids", "left") \
        .where(f"around IS NULL OR 100 * around < {covered} * a").drop("around")
    cuts = kept.selectExpr("ids", "a", "explode(sequence(1, size(ids) - 1)) AS k").selectExpr(
        "ids", "a", "k", "slice(ids, 1, k) AS head", "slice(ids, k + 1, size(ids)) AS tail")
    for part, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(known.select(F.col("ids").alias(part), F.col("n").alias(name)), part)
    scored = cuts.withColumn("score", F.expr("(CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(20, 0))) div CAST(l + r AS DECIMAL(20, 0))"))
    weakest = scored.groupBy("ids", "a").agg(F.expr("min(struct(score, k, l, r))").alias("cut"))
    spelled = weakest.select("ids", "a", "cut", F.posexplode("ids").alias("place", "id")).join(often.select("id", "lang", "word"), "id") \
        .groupBy("ids", "a", "cut", "lang").agg(F.expr("array_join(transform(sort_array(collect_list(struct(place, word))), x -> x.word), ' ')").alias("phrase"))
    ranked = top_k(spelled.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), ["lang"],
                   [F.desc("score"), F.desc("a"), F.asc("phrase")], top, F.col("phrase"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents."""
    return phrases(spark.read.parquet(f"{data_dir}/documents.parquet"))
