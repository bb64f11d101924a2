"""Near-duplicate documents by SimHash fingerprints, found with a multi-index over their halves."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from forumflow.llm.components import connected_components
from forumflow.llm.texts import arrow_udf, slices
from forumflow.session import materialize

SEED = 42
_VOTES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority vote of the shingles' XXH64 values, bit by bit; 0 for a text without words.

    A-Z are lower-cased, words are joined by single spaces, a repeated shingle votes again, and
    a text shorter than one shingle is a single shingle.
    """
    text = b" ".join(text.lower().split())
    if not text:
        return 0
    gaps = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(text)]
    spans = list(zip(starts[: max(1, len(starts) - shingle + 1)], ends[shingle - 1 :] or ends[-1:], strict=True))
    votes, digest = np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(spans), _VOTES_AT_ONCE):
        hashes = np.array([digest(text[a:b], SEED) for a, b in spans[at : at + _VOTES_AT_ONCE]], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * votes > len(spans)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) of every row; the fingerprint is a signed 64-bit integer."""

    @arrow_udf("long")
    def of(text: pa.Array) -> pa.Array:
        return pa.array([fingerprint(s.text(i), shingle) for s in slices(text) for i in range(len(s))], pa.int64())

    return documents.select("doc_id", of("text").alias("fingerprint"))


def _keys(distance: int, flips: int) -> str:
    """SQL for the keys under which a fingerprint is stored (flips 0) or looked up (flips 1).

    Two fingerprints that differ in `distance` bits or fewer differ in at most distance // 2 bits
    of the upper half, or in at most (distance - 1) // 2 bits of the lower half. A difference of
    n = 0, 1 or 2 bits within a half is met by flipping n // 2 bits on the stored side and the
    other bits on the side that looks up. The half and n are part of the key.
    """
    keys = []
    for half, (value, most) in enumerate((("shiftrightunsigned(fingerprint, 32)", distance // 2), ("fingerprint & 4294967295", (distance - 1) // 2))):
        for n in range(most + 1):
            tag = f"{(half * 3 + n) << 32}L"
            flipped = n - n // 2 if flips else n // 2
            keys.append(f"transform(sequence(0, 31), i -> {tag} | (({value}) ^ shiftleft(1L, i)))" if flipped else f"array({tag} | ({value}))")
    return f"explode(concat({', '.join(keys)}))"


def near_pairs(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Pairs a < b of different fingerprints that differ in `distance` bits or fewer (5 at most).

    Each fingerprint has dozens of keys, which Spark's size estimate leaves out. Both sides are
    therefore shuffled and merged; by the estimate, Spark would gather all keys on the driver.
    """
    if not 0 <= distance <= 5:
        raise ValueError("distance must be from 0 to 5: the index stores halves within two bits")
    differ = "bit_count(a ^ b)"
    half = "bit_count(if(key >= 12884901888L, (a ^ b) & 4294967295, shiftrightunsigned(a ^ b, 32)))"
    sought = fingerprints.selectExpr("fingerprint AS a", f"{_keys(distance, 1)} AS key")
    stored = fingerprints.selectExpr("fingerprint AS b", f"{_keys(distance, 0)} AS key")
    met = F.expr(f"a < b AND {differ} <= {distance} AND {half} = pmod(shiftright(key, 32), 3)")
    return sought.join(stored.hint("merge"), "key").where(met).select("a", "b")


def simhash_groups(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) per row of `documents` (doc_id, text).

    Documents are linked when their fingerprints differ in `distance` bits or fewer;
    `component_id` is the smallest doc_id that links lead to, the document's own included. A null
    or empty text has fingerprint zero and is linked like any other; repeated rows stay; a null
    doc_id gets its group's smallest id. Copies are reduced to one fingerprint before the search,
    so only different fingerprints are compared.
    """
    prints = materialize(fingerprints(documents, shingle), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "fingerprints")
    roots = connected_components(near_pairs(distinct.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    grouped = materialize(distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "groups")
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The rows of `documents` whose doc_id is the smallest of its SimHash group.

    Rows that share a doc_id are one document and stay or go together; rows without one stay.
    """
    groups = simhash_groups(documents, shingle, distance)
    gone = materialize(groups.where("doc_id != component_id").select("doc_id").distinct(), "gone")
    return documents.join(gone, "doc_id", "left_anti")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash groups of all documents: four-word shingles, four bits."""
    return simhash_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle=4, distance=4)
