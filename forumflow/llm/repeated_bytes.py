"""Remove byte strings that occur elsewhere in the corpus too, exactly and over all documents.

Every string of LENGTH bytes has an anchor: the place within it where the hash of the next
ANCHOR bytes is smallest. Equal strings have their anchor at the same distance from their start, so
the anchors are a sample of the corpus's suffixes that covers all copies wherever they stand. Strings
with one anchor follow each other, and such a run is treated as one: suffixes are put into buckets by
their first ANCHOR bytes, buckets with one suffix are dropped, and whole runs that agree are settled
by their hash alone. Only runs that share an anchor but differ around it, at the ends of copies, are
compared string by string.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from forumflow.llm.texts import BASE_INVERSE, Texts, arrow_udf, inside, mix, powers, slices, span_hashes
from forumflow.session import materialize

LENGTH = 200
ANCHOR = 100


def string_hashes(rolling: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` bytes from each position on."""
    count = len(rolling) - size
    return mix((rolling[size:] - rolling[:-size]) * powers(BASE_INVERSE, len(rolling))[:count])


def anchored_runs(texts: Texts) -> tuple[np.ndarray, ...]:
    """(text, start, strings, key, span) of every run of strings with one anchor.

    `start` is a byte position in the slice, `strings` how many strings start from there on, `key`
    the anchor's hash and `span` that of all bytes of the run.
    """
    count = len(texts.data) - LENGTH + 1
    if count <= 0:
        return (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.uint64),) * 2
    rolling = texts.rolling()
    keys, low = string_hashes(rolling, ANCHOR), np.uint64((1 << 32) - 1)
    # The position breaks ties, so the smallest value also says where it stands.
    least, size, window = keys & ~low | np.arange(len(keys), dtype=np.uint64), 1, LENGTH - ANCHOR + 1
    while 2 * size <= window:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    least = np.minimum(least[:count], least[window - size : window - size + count])
    at = np.flatnonzero(inside(texts.offsets, LENGTH))
    anchors = (least[at] & low).astype(np.int64)
    first = np.ones(len(at), dtype=bool)
    first[1:] = (anchors[1:] != anchors[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(first)
    starts, strings = at[first], np.diff(np.append(first, len(at)))
    text = np.searchsorted(texts.offsets, starts, "right") - 1
    return text, starts, strings, keys[anchors[first]], span_hashes(rolling, starts, starts + strings + LENGTH - 1)


def _runs(documents: DataFrame) -> DataFrame:
    """(row_key, start, strings, key, span) of all runs; `start` counts from the text's first byte."""

    @arrow_udf("array<struct<start:int,strings:int,key:long,span:long>>")
    def runs(text: pa.Array) -> pa.Array:
        out = []
        for s in slices(text):
            of_text, starts, strings, keys, spans = anchored_runs(s)
            fields = [(starts - s.offsets[of_text]).astype(np.int32), strings.astype(np.int32), keys.view(np.int64), spans.view(np.int64)]
            ends = np.searchsorted(of_text, np.arange(len(s) + 1)).astype(np.int32)
            out.append(pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(map(pa.array, fields), names=["start", "strings", "key", "span"])))
        return pa.chunked_array(out, _RUNS).combine_chunks()

    return documents.select("row_key", F.explode(runs("text")).alias("run")).select("row_key", "run.*")


_RUNS = pa.list_(pa.struct([("start", pa.int32()), ("strings", pa.int32()), ("key", pa.int64()), ("span", pa.int64())]))


def _strings(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """(row_key, start, at, string): the hash of each string of the given runs, `at` counted from the run's start."""
    wanted = runs.groupBy(F.col("row_key").alias("wanted_key")).agg(F.collect_list(F.struct("start", "strings")).alias("runs"))

    @arrow_udf("array<struct<start:int,strings:array<long>>>")
    def hashes(text: pa.Array, runs: pa.Array) -> pa.Array:
        out, runs = [], runs.to_pylist()
        for s in slices(text):
            found = string_hashes(s.rolling(), LENGTH).view(np.int64)
            out += [[{"start": r["start"], "strings": found[a + r["start"] : a + r["start"] + r["strings"]]} for r in runs[s.first + i]]
                    for i, a in enumerate(s.offsets[:-1].tolist())]
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("strings", pa.list_(pa.int64()))])))

    found = documents.join(wanted, F.expr("row_key = wanted_key")).select("row_key", F.explode(hashes("text", "runs")).alias("run"))
    return found.select("row_key", "run.start", F.posexplode("run.strings").alias("at", "string"))


def repeated_strings(documents: DataFrame) -> DataFrame:
    """(row_key, start, strings): where strings of LENGTH bytes start that occur elsewhere too.

    `documents` has row_key and text. A run of neighbouring starts may be given in several rows.
    """
    keys = materialize(_runs(documents).groupBy("key").agg(
        F.count("*").alias("n"), (F.min("span") != F.max("span")).alias("mixed")).where("n > 1").select(F.col("key").alias("shared_key"), "mixed"), "anchors")
    shared = materialize(_runs(documents).join(keys, F.expr("key = shared_key")).drop("shared_key"), "runs")
    spans = materialize(shared.where("mixed").groupBy("key", "span").agg(
        F.count("*").alias("n"), F.min(F.struct("row_key", "start", "strings")).alias("run")).select("key", "span", "n", "run.*"), "spans")
    # A span that occurs once can still share some strings with the other spans around its anchor.
    strings = materialize(_strings(documents, spans), "strings")
    twice = materialize(strings.groupBy(F.col("string").alias("same")).count().where("count > 1").select("same"), "same")
    partly = strings.join(twice, F.expr("string = same"), "left_semi").select("row_key", F.expr("start + at AS start"), F.lit(1).alias("strings"))
    whole = shared.where("NOT mixed").select("row_key", "start", "strings")
    copies = spans.where("n > 1").select(F.col("key").alias("k"), F.col("span").alias("s"))
    return whole.union(shared.where("mixed").join(copies, F.expr("key = k AND span = s"), "left_semi").select("row_key", "start", "strings")).union(partly)


def remove_repeated(documents: DataFrame) -> DataFrame:
    """One row (doc_id, kept, n_bytes, n_removed, n_spans) per row of `documents` (doc_id, text).

    `kept` holds the text's UTF-8 bytes without those that lie in a string of LENGTH bytes which
    also starts anywhere else, in this text or another; such strings may overlap, none reaches over
    the end of a text, and all are judged on the input, so no copy of a repeated passage stays.
    `n_spans` counts the removed stretches. A null text is empty; texts under LENGTH bytes stay
    whole; whole repeated rows are copies of each other.
    """
    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    found = repeated_strings(rows).groupBy(F.col("row_key").alias("found_key")).agg(F.collect_list(F.struct("start", "strings")).alias("runs"))
    kinds = {"kept": pa.binary(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64()}

    @arrow_udf("struct<kept:binary,n_bytes:long,n_removed:long,n_spans:long>")
    def cut(text: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for s in slices(text):
            edges = np.zeros(len(s.data) + 1, dtype=np.int32)
            own = runs[s.first : s.first + len(s)]
            pairs = own.flatten()
            if len(pairs):
                starts = pairs.field("start").to_numpy() + np.repeat(s.offsets[:-1], own.value_lengths().fill_null(0).to_numpy())
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + pairs.field("strings").to_numpy() + LENGTH - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            for a, b in zip(s.offsets[:-1].tolist(), s.offsets[1:].tolist(), strict=True):
                part = gone[a:b]
                spans = int(part[:1].sum() + (part[1:] & ~part[:-1]).sum())
                out.append((s.data[a:b][~part].tobytes(), b - a, int(part.sum()), spans))
        columns = zip(*out, strict=True) if out else [[]] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))

    return rows.join(found, F.expr("row_key = found_key"), "left").select("doc_id", cut("text", "runs").alias("cut")).select("doc_id", "cut.*")


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a digest of what is left."""
    cut = remove_repeated(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
