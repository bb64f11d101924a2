"""Find benchmark texts inside documents, also with a few edits."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from forumflow.llm.texts import Texts, arrow_udf, mix, slices

# Characters in a q-gram, for benchmark texts under SHORT characters and for others; edits allowed per character of a benchmark text.
SHORT_Q, Q = 4, 12
SHORT = 24
EDIT_RATE = 0.05
# Benchmark texts are sought in blocks of this many characters, one pass over the documents for each.
BLOCK_CHARACTERS = 4_000_000
# Hits that are counted at a time.
HITS = 1 << 20
_TABLE_BITS = 24
_FACTOR = 0x9E3779B97F4A7C15


def characters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Code points and text offsets after lower-casing A-Z and making each run of white space one space."""
    data = texts.lower().data
    space = (data == 32) | ((data >= 9) & (data <= 13))
    again = np.zeros(len(data), dtype=bool)
    again[1:] = space[1:] & space[:-1]
    inner = texts.offsets[1:-1]
    again[inner[inner < len(data)]] = False
    data = np.where(space, np.uint8(32), data)[~again]
    starts = np.zeros(len(again) + 1, dtype=np.int64)
    np.cumsum(~again & ((texts.data & 0xC0) != 0x80), out=starts[1:])
    return np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32), starts[texts.offsets]


def gram_hashes(codes: np.ndarray, q: int = Q) -> np.ndarray:
    """Hash of the `q` characters from each position on; runs of one, two, four and eight are put together."""
    if len(codes) < q:
        return np.zeros(0, dtype=np.uint64)
    runs, size, out, done = codes.astype(np.uint64), 1, np.zeros(len(codes) - q + 1, dtype=np.uint64), 0
    while size <= q:
        if q & size:
            out = out * np.uint64(pow(_FACTOR, size, 1 << 64)) + runs[done : done + len(out)]
            done += size
        runs, size = runs[:-size] * np.uint64(pow(_FACTOR, size, 1 << 64)) + runs[size:], 2 * size
    return mix(out)


@dataclass
class Index:
    """The q-grams of benchmark texts: sorted hashes, and the text and position of each."""

    q: int
    codes: list[np.ndarray]
    budgets: np.ndarray
    hashes: np.ndarray
    items: np.ndarray
    places: np.ndarray
    table: np.ndarray

    @staticmethod
    def of(codes: list[np.ndarray], q: int) -> Index:
        sizes = np.array([len(c) for c in codes], dtype=np.int64)
        grams = [gram_hashes(c, q) for c in codes]
        hashes = np.concatenate([np.zeros(0, dtype=np.uint64), *grams])
        order = np.argsort(hashes, kind="stable")
        table = np.zeros(1 << _TABLE_BITS, dtype=bool)
        table[hashes >> np.uint64(64 - _TABLE_BITS)] = True
        return Index(
            q, codes, np.minimum((EDIT_RATE * sizes).astype(np.int64), np.maximum(0, (sizes - q) // q)), hashes[order],
            np.repeat(np.arange(len(codes)), [len(g) for g in grams])[order],
            np.concatenate([np.zeros(0, dtype=np.int64), *[np.arange(len(g)) for g in grams]])[order], table)

    def bands(self, hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(text, item, band) columns and their hits; a q-gram that both sides repeat often is counted step by step."""
        at = np.flatnonzero(self.table[hashes >> np.uint64(64 - _TABLE_BITS)])
        first, last = (np.searchsorted(self.hashes, hashes[at], side) for side in ("left", "right"))
        at, first, times = at[last > first], first[last > first], (last - first)[last > first]
        cuts = np.flatnonzero(np.diff(np.cumsum(times) // HITS, prepend=0)).tolist()
        parts = [(np.zeros((3, 0), dtype=np.int64), np.zeros(0, dtype=np.int64))]
        for a, b in zip([0, *cuts], [*cuts, len(at)], strict=True):
            hit = np.repeat(first[a:b] - np.cumsum(times[a:b]) + times[a:b], times[a:b]) + np.arange(times[a:b].sum())
            here = np.repeat(at[a:b], times[a:b])
            text, item = np.searchsorted(offsets, here, "right") - 1, self.items[hit]
            band = (here - self.places[hit]) // (self.budgets[item] + 1)
            both = np.stack([np.concatenate([text, text]), np.concatenate([item, item]), np.concatenate([band, band - 1])])
            parts.append(_summed(both, np.ones(both.shape[1], dtype=np.int64)))
        return _summed(np.concatenate([k for k, _ in parts], axis=1), np.concatenate([c for _, c in parts]))

    def find(self, codes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, edits) for every benchmark text that a text holds within its budget.

        A copy with k edits keeps at least length - q + 1 - k * q of an item's q-grams, on diagonals
        (place in the text less place in the item) at most k apart. Hits are counted in bands of
        2 * (k + 1) diagonals, each overlapping half of the next, so one band holds them all.
        """
        best: dict[tuple[int, int], int] = {}
        keys, counts = self.bands(gram_hashes(codes, self.q), offsets)
        for (text, item, band), count in zip(keys.T.tolist(), counts.tolist(), strict=True):
            budget = int(self.budgets[item])
            if count >= len(self.codes[item]) - self.q + 1 - budget * self.q and best.get((text, item), budget + 1) > 0:
                edits = banded_edits(self.codes[item], codes[offsets[text] : offsets[text + 1]], band * (budget + 1) - int(offsets[text]) - budget, 2 * (budget + 1) + 2 * budget)
                if edits <= budget:
                    best[text, item] = min(edits, best.get((text, item), edits))
        return ((text, item, edits) for (text, item), edits in best.items())


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different columns of `keys` with the sum of their counts."""
    if not len(counts):
        return keys, counts
    order = np.lexsort(keys[::-1])
    keys = keys[:, order]
    new = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)]))
    return keys[:, new], np.add.reduceat(counts[order], new)


@dataclass
class Benchmark:
    """A block of benchmark texts: long and short ones in an index each, and those too short for any q-gram as they are."""

    indexes: list[tuple[Index, np.ndarray]]
    tiny: list[tuple[int, np.ndarray]]

    @staticmethod
    def of(items: list[str]) -> Benchmark:
        codes = []
        for item in items:
            raw = np.frombuffer(item.strip().encode(), dtype=np.uint8)
            codes.append(characters(Texts(0, raw, np.array([0, len(raw)])))[0])
        sizes = np.array([len(c) for c in codes])
        groups = [(Q, np.flatnonzero(sizes >= SHORT)), (SHORT_Q, np.flatnonzero((sizes >= SHORT_Q) & (sizes < SHORT)))]
        return Benchmark([(Index.of([codes[i] for i in at], q), at) for q, at in groups if len(at)],
                         [(i, codes[i]) for i in np.flatnonzero((sizes > 0) & (sizes < SHORT_Q)).tolist()])

    def find(self, texts: Texts) -> Iterator[tuple[int, int, int]]:
        """(text, item, edits) for every benchmark text that a text holds."""
        codes, offsets = characters(texts)
        for index, numbers in self.indexes:
            for text, item, edits in index.find(codes, offsets):
                yield text, int(numbers[item]), edits
        for item, own in self.tiny:
            count = max(0, len(codes) - len(own) + 1)
            at = np.flatnonzero(np.logical_and.reduce([codes[j : j + count] == code for j, code in enumerate(own)]))
            text = np.searchsorted(offsets, at, "right") - 1
            for i in np.unique(text[at + len(own) <= offsets[text + 1]]).tolist():
                yield i, item, 0


def banded_edits(item: np.ndarray, text: np.ndarray, diagonal: int, width: int) -> int:
    """Fewest edits that turn `item` into some part of `text`, over paths within `width` diagonals from `diagonal` on."""
    far = len(item) + width + 1
    padded = np.full(len(item) + width, -1, dtype=np.int64)
    low, high = max(0, diagonal), min(len(text), diagonal + len(padded))
    if high > low:
        padded[low - diagonal : high - diagonal] = text[low:high]
    steps = np.arange(width)
    # Row i holds, per diagonal d, the edits between the first i characters and a part of the text ending before i + d.
    row = np.where((steps + diagonal >= 0) & (steps + diagonal <= len(text)), 0, far)
    for i, code in enumerate(item.tolist()):
        change = row + (padded[i : i + width] != code)
        change[:-1] = np.minimum(change[:-1], row[1:] + 1)
        row = np.minimum.accumulate(change - steps) + steps
    ends = steps + diagonal + len(item)
    return int(np.where((ends >= 0) & (ends <= len(text)), row, far).min(initial=far))


def _found(items: list[str]) -> Column:
    index = Benchmark.of(items)

    @arrow_udf("array<struct<item:int,edits:int>>")
    def found(text: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(text))]
        for s in slices(text):
            for i, item, edits in index.find(s):
                out[s.first + i].append({"item": item, "edits": edits})
        return pa.array(out, pa.list_(pa.struct([("item", pa.int32()), ("edits", pa.int32())])))

    return found("text")


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple]]:
    """Benchmark rows (item_id, text) in blocks of bounded size; only one block is held at a time."""
    block, size = [], 0
    for row in benchmark.where("text IS NOT NULL").select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits): the benchmark texts that each document holds, with at most one edit per 20 characters.

    Case (A-Z) and the kind and amount of white space don't count. Null and blank texts match nothing;
    repeated rows are each reported.
    """
    out = documents.sparkSession.createDataFrame([], documents.select("doc_id").schema.add(benchmark.schema["item_id"]).add("edits", "integer"))
    for block in _blocks(benchmark):
        found = documents.select("doc_id", F.explode(_found([text for _, text in block])).alias("found"))
        names = documents.sparkSession.createDataFrame([(n, i) for n, (i, _) in enumerate(block)], f"n int, item_id {benchmark.schema['item_id'].dataType.simpleString()}")
        out = out.union(found.join(names, F.expr("found.item = n")).select("doc_id", "item_id", "found.edits"))
    return out


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `documents` that hold no benchmark text; null and empty texts hold none. All columns stay."""
    for block in _blocks(benchmark):
        documents = documents.where(F.size(_found([text for _, text in block])) == 0)
    return documents


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark text found in every document."""
    return benchmark_matches(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
