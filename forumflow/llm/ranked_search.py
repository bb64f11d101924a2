"""Ranked search: for each item of a query table the documents whose terms match it best.

Many documents look alike once only the items' own terms are kept. Such a bag, the counts of these
terms together with the document's length factor, fixes every score, so equal bags form a class that
is scored once, and only classes that reach some item's result are expanded into documents again.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII, A-Z lower-cased. With
N documents that hold a term, L terms in them, n in this one, df documents holding the term and tf
occurrences of it here, an occurrence of a term in the item adds

    floor(1000 ln((2N + 2) / (2df + 1))) * (10^9 tf div (1000 tf + 12 m)),  m = 75 + 25 n N div L

to the document's score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from forumflow.llm.texts import arrow_udf
from forumflow.operators.topk import top_k
from forumflow.session import materialize, ship_package

TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Items are searched in blocks of about this many bytes of text, so that what tasks are given about
# them stays bounded. Postings are expanded in steps of about this many numbers.
BLOCK_BYTES = 4 << 20
STEP = 1 << 21


def term_counts(text: bytes) -> Counter:
    """Occurrences of each term of an UTF-8 text."""
    return Counter(map(re.Match.group, TERM.finditer(text.translate(LOWER))))


def _bags(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts): all terms of a document counted, those in `numbers` listed in order."""

    @arrow_udf("struct<n: bigint, terms: array<int>, counts: array<bigint>>")
    def bag(text: pa.Array) -> pa.Array:
        lengths, terms, counts = [], [], []
        for value in text.cast(pa.large_binary()):
            found = term_counts(value.as_py() or b"")
            known = sorted((numbers[term], count) for term, count in found.items() if term in numbers)
            lengths.append(found.total())
            terms.append([number for number, _ in known])
            counts.append([count for _, count in known])
        return pa.StructArray.from_arrays([pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                           pa.array(counts, pa.list_(pa.int64()))], ["n", "terms", "counts"])

    return documents.select("doc_id", bag("text").alias("bag")).select("doc_id", "bag.*")


class Postings:
    """For each term number the items that hold it, with the term's weight times its occurrences there."""

    def __init__(self, items: list[Counter], numbers: dict[bytes, int], weights: np.ndarray):
        found = sorted((numbers[term], i, count) for i, item in enumerate(items) for term, count in item.items())
        term, self.item, count = np.array(found, dtype=np.int64).reshape(-1, 3).T
        self.gain = weights[term] * count
        self.offsets = np.searchsorted(term, np.arange(len(numbers) + 1))
        self.items = len(items)

    def scores(self, row: np.ndarray, term: np.ndarray, match: np.ndarray) -> np.ndarray:
        """Scores (rows x items) from the matches of terms in rows, numbered from 0."""
        out = np.zeros((int(row[-1]) + 1) * self.items if len(row) else 0, dtype=np.int64)
        starts, lengths = self.offsets[term], np.diff(self.offsets)[term]
        at = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
        np.add.at(out, np.repeat(row * self.items, lengths) + self.item[at], np.repeat(match, lengths) * self.gain[at])
        return out.reshape(-1, self.items)


def _best_classes(classes: DataFrame, postings: Postings, k: int) -> DataFrame:
    """(item, score, bag, first_doc): each task's k best classes per item, equal scores by first_doc."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, first = batch.column("terms"), batch.column("first_doc").to_numpy()
            sizes = np.diff(terms.offsets.to_numpy())
            term = terms.flatten().to_numpy()
            count = batch.column("counts").flatten().to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            match = 10**9 * count // (1000 * count + 12 * batch.column("m").to_numpy()[row])
            work = np.cumsum(np.bincount(row, np.diff(postings.offsets)[term], len(sizes)) + postings.items)
            cuts = np.flatnonzero(np.diff(work // STEP, prepend=0)).tolist()
            for a, b in zip([0, *cuts], [*cuts, len(sizes)]):
                inside = slice(*np.searchsorted(row, [a, b]))
                scores = postings.scores(row[inside] - a, term[inside], match[inside])
                found = []
                for item in range(postings.items):
                    hits = np.flatnonzero(scores[:, item] > 0)
                    hits = hits[np.lexsort((first[a + hits], -scores[hits, item]))[:k]]
                    found.append((np.full(len(hits), item), scores[hits, item], a + hits))
                item, score, at = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(score, pa.int64()),
                                                  batch.column("bag").take(pa.array(at)), batch.column("first_doc").take(pa.array(at))],
                                                 ["item", "score", "bag", "first_doc"])

    return classes.mapInArrow(search, "item int, score long, bag long, first_doc long")


def _search_block(documents: DataFrame, ids: list, items: list[Counter], k: int) -> DataFrame | None:
    numbers = {term: i for i, term in enumerate(sorted({term for item in items for term in item}))}
    bags = materialize(_bags(documents, numbers), "bags")
    all_docs, all_terms = bags.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    if not all_docs or not numbers:
        return None
    holding = np.zeros(len(numbers), dtype=np.int64)
    for r in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[r.term] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * all_docs + 2) / (2 * df + 1))) for df in holding.tolist()], dtype=np.int64)
    bags = bags.where("size(terms) > 0").selectExpr(
        "doc_id", "terms", "counts", f"75 + (25 * n * {all_docs}) div {all_terms} AS m").withColumn("bag", F.xxhash64("m", "terms", "counts"))
    # The hash finds equal bags and names their class; grouping by the values as well keeps others apart.
    classes = bags.groupBy("bag", "m", "terms", "counts").agg(F.min("doc_id").alias("first_doc"))
    best = materialize(top_k(_best_classes(classes, Postings(items, numbers, weights), k), ["item"],
                             [F.desc("score"), F.asc("first_doc"), F.asc("bag")], k, F.col("first_doc")), "best-classes")
    reached = best.select("bag", F.col("first_doc").alias("doc_id")).distinct()
    same = ["bag", "m", "terms", "counts"]
    values = bags.join(reached, ["bag", "doc_id"]).select(*same, F.col("doc_id").alias("first_doc")).distinct()
    members = top_k(bags.join(values, same).select("bag", "first_doc", "doc_id"), ["bag", "first_doc"], [F.asc("doc_id")], k,
                    F.col("doc_id"), rank_name="place")
    found = top_k(best.drop("rank").join(members, ["bag", "first_doc"]), ["item"], [F.desc("score"), F.asc("doc_id")], k, F.col("doc_id"))
    names = documents.sparkSession.createDataFrame(list(enumerate(ids)), T.StructType([
        T.StructField("item", T.IntegerType()), T.StructField("item_id", T.LongType())]))
    return found.join(names, "item").select("item_id", "rank", "doc_id", "score")


def ranked_search(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The `k` best `documents` (doc_id, text) for each of `items` (item_id, text): (item_id, rank, doc_id, score).

    Only scores above 0 count; equal scores are ranked by ascending doc_id, so ranks from 1 on are unique.
    A null or empty text has no terms. Rows without an id are left out. Equal rows of `items` count once,
    and the texts of one item_id are searched together; each row of `documents` is a document of its own.
    Other columns are ignored. The items are read in blocks of bounded size, each against all documents.
    """
    ship_package(documents.sparkSession)
    documents = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    items = items.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        texts: dict[int, Counter] = {}
        for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            texts.setdefault(r.item_id, Counter()).update(term_counts(r.text.encode()))
        part = _search_block(documents, list(texts), list(texts.values()), k)
        found = found if part is None else found.union(part) if blocks > 1 else part
    return found


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
