"""Score texts with a probabilistic suffix tree over words, kept as a Spark table.

A context of up to DEPTH words is a state of the tree if some words follow it more often than the
next shorter context says, by more than chance. A token's probability comes from the longest state
that ends right before it; words that the state does not keep get the probability of the next
shorter one, and at the root the share of the word itself.

The table holds one value per run of words (`gram`), chosen so that a text's score is the sum of
the values of all its runs: a run that ends in a kept next word corrects what the shorter state
says, and a run that is a state adds the weight of what it does not keep. So texts are scored by an
equi-join and a sum, and the tree grows with the corpus: every run that occurs MIN_COUNT times is tested.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from forumflow.llm.texts import Texts, arrow_udf, mix, slices
from forumflow.session import apply_required_conf, materialize, ship_package

DEPTH = 3
# A run of words seen less often says nothing that the divergence test could keep.
MIN_COUNT = 4
DISCOUNT = 0.75
# Runs with at least this share of all tokens are looked up in memory, at most 1 / share per length; all others by a join.
COMMON_SHARE = 2e-6
# Size of the filter that spares lookups of absent runs. A full filter lets all of them through, which changes no result.
FILTER_BITS = 27
COUNTED_TOGETHER = 1 << 20
# Runs are looked up a part of the keys at a time, so that the shuffle files of all of them never fill the disks at once.
# Each part has a column of its own, so a lookup reads and holds no keys but its own.
LOOKUP_PARTS = 4
# Stands for the end of a text, which counts as a token.
END = np.uint64(1)


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of each text and of its end, and where each text starts."""
    lowered = texts.lower()
    words = lowered.words()
    out = np.full(len(words.starts) + len(texts), END, dtype=np.uint64)
    out[np.arange(len(words.starts)) + words.texts()] = words.hashes(lowered)
    return out, words.offsets + np.arange(len(texts) + 1)


def joined(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Key of a run of words from those of the run without its last and without its first word."""
    return mix(context * np.uint64(0xD6E8FEB86659FD93) + shorter)


def runs(found: np.ndarray, size: int) -> np.ndarray:
    """Key of the `size` tokens that end at each token, also where they reach into the text before."""
    for _ in range(size - 1):
        found = joined(np.roll(found, 1), found)
    return found


def long_enough(starts: np.ndarray, size: int) -> np.ndarray:
    """Places of the tokens at which a run of `size` tokens of the same text ends."""
    return np.flatnonzero(np.arange(starts[-1]) - np.repeat(starts[:-1], np.diff(starts)) >= size - 1)


def find(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Place of each key in the sorted `known`, or -1."""
    if not len(known):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, at, -1)


def key_filter(grams: DataFrame) -> np.ndarray:
    """A bit set for every `gram`: 2^FILTER_BITS bits, however many there are."""
    at = F.expr(f"shiftrightunsigned(gram, {64 - FILTER_BITS + 6})").alias("at")
    rows = grams.groupBy(at).agg(F.expr("bit_or(shiftleft(1L, int(gram & 63)))").alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
    out[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return out


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False only for keys that were not put in the filter."""
    return (bits[keys >> np.uint64(65 - len(bits).bit_length())] >> (keys & np.uint64(63)) & np.uint64(1)).astype(bool)


_RARE = pa.struct([("gram", pa.int64()), ("times", pa.int32())])
RARE = [f"rare_{part}" for part in range(LOOKUP_PARTS)]


def repeats_counted(texts: np.ndarray, grams: np.ndarray, size: int) -> pa.ListArray:
    """For each of `size` texts its different `grams`, each with how often it occurs; `texts` has the text of each gram."""
    order = np.lexsort((grams, texts))
    texts, grams = texts[order], grams[order]
    first = np.flatnonzero(np.diff(texts, prepend=-1).astype(bool) | (grams != np.roll(grams, 1)))
    times = np.diff(first, append=len(grams)).astype(np.int32)
    found = pa.StructArray.from_arrays([pa.array(grams[first].view(np.int64)), pa.array(times)], fields=list(_RARE))
    return pa.ListArray.from_arrays(np.searchsorted(texts[first], np.arange(size + 1)).astype(np.int32), found)


def _counted(documents: DataFrame, names: list[str], keys) -> DataFrame:
    """How often each combination of the arrays `names` that `keys(texts)` returns occurs in all texts.

    Tasks add up COUNTED_TOGETHER tokens before the shuffle, so no key sends more rows than that allows.
    Most runs of words are rare: adding up a whole task's once more would cost more than it saves.
    """
    ship_package(documents.sparkSession)

    def added(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
        parts.clear()  # else the tokens are held twice while they are sorted
        _, first, n = np.unique(reduce(joined, columns), return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([*(pa.array(c[first].view(np.int64)) for c in columns), pa.array(n)], [*names, "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for rows in batches:
            for texts in slices(rows.column(0)):
                parts.append(keys(texts))
                size += len(parts[-1][0])
                if size >= COUNTED_TOGETHER:
                    yield added(parts)
                    size = 0
        if parts:
            yield added(parts)

    counts = documents.select("text").mapInArrow(count, ", ".join(f"{name} long" for name in [*names, "n"]))
    return counts.repartition(*names).groupBy(*names).agg(F.sum("n").alias("n"))


def word_counts(documents: DataFrame) -> DataFrame:
    """(gram, n): how often each word and the end of a text occur."""
    return _counted(documents, ["gram"], lambda texts: [tokens(texts)[0]])


def run_counts(documents: DataFrame, size: int, often: np.ndarray) -> DataFrame:
    """(gram, context, shorter, n) of runs of `size` tokens: all but the last token, all but the first, and how often.

    Only runs that occur MIN_COUNT times are returned. `often` is a filter of the next shorter ones that do;
    a run can't occur more often than its parts.
    """

    def keys(texts: Texts) -> list[np.ndarray]:
        found, starts = tokens(texts)
        at, parts = long_enough(starts, size), runs(found, size - 1)
        held = may_hold(often, parts)
        at = at[held[at - 1] & held[at]]
        return [parts[at - 1], parts[at]]

    @arrow_udf("long")
    def gram(context: pa.Array, shorter: pa.Array) -> pa.Array:
        return pa.array(joined(context.to_numpy().view(np.uint64), shorter.to_numpy().view(np.uint64)).view(np.int64))

    return _counted(documents, ["context", "shorter"], keys).where(f"n >= {MIN_COUNT}").select(gram("context", "shorter").alias("gram"), "context", "shorter", "n")


def grow(documents: DataFrame, counts: DataFrame, total: int, unknown: float) -> DataFrame:
    """The tree learned from all texts: (gram, n, word_n, value), `word_n` null for runs of several words.

    `counts` are the texts' word counts, `total` their sum, `unknown` the share kept for new words. A context
    keeps a next word if that raises the log likelihood by more than half the logarithm of `total`, and is a
    state if it keeps any.
    A text's score is the logarithm of `unknown` for each token plus the values of all its runs.
    """
    telling = f"n * (after - before) > 0.5 * ln({max(total, 2)}D)"
    share = f"ln({1 - unknown}D * n / {max(total, 1)})"
    known = counts.where(f"n >= {MIN_COUNT}").selectExpr("gram", "n", f"{share} AS chance")
    values = [counts.selectExpr("gram", "n", "n AS word_n", f"{share} - ln({unknown}D) AS value")]
    for size in range(2, DEPTH + 2):
        # `before` is what the next shorter context says about the last word, `after` what this one says.
        grams = materialize(
            run_counts(documents, size, key_filter(known))
            .join(known.selectExpr("gram AS shorter", "chance AS before"), "shorter")
            .join(known.selectExpr("gram AS context", "n AS times"), "context")
            .selectExpr("gram", "context", "n", "times", "before", f"ln((n - {DISCOUNT}D) / times) AS after"), f"runs-{size}")
        states = materialize(
            grams.where(telling).groupBy("context").agg(
                F.max("times").alias("times"), F.expr("1 - sum(exp(after))").alias("unseen"), F.expr("1 - sum(exp(before))").alias("unseen_before"))
            .where("unseen > 1e-9 AND unseen_before > 1e-9")
            .selectExpr("context", "times", "ln(unseen / unseen_before) AS rest"), f"states-{size}")
        grams = grams.join(states.select("context", "rest"), "context", "left")
        known = grams.selectExpr("gram", "n", f"if(rest IS NOT NULL AND {telling}, after, before + coalesce(rest, 0)) AS chance")
        values += [grams.where(f"rest IS NOT NULL AND {telling}").selectExpr("gram", "n", "NULL AS word_n", "after - before - rest AS value"),
                   states.selectExpr("context AS gram", "times AS n", "NULL AS word_n", "rest AS value")]
    return reduce(DataFrame.union, values).groupBy("gram").agg(F.max("n").alias("n"), F.max("word_n").alias("word_n"), F.sum("value").alias("value"))


def lookups(texts: np.ndarray, grams: np.ndarray, size: int) -> list[pa.ListArray]:
    """`repeats_counted` for each of the LOOKUP_PARTS parts of the keys."""
    part = grams.view(np.int64) % LOOKUP_PARTS
    return [repeats_counted(texts[part == i], grams[part == i], size) for i in range(LOOKUP_PARTS)]


def score_texts(documents: DataFrame, training: str) -> DataFrame:
    """Score every row of `documents` (doc_id, text) with a tree learned from the rows where `training` (SQL) holds.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score. Both scores are
    log10 probabilities of the text's lower-cased (A-Z) words and its end: `base_score` of a unigram
    model that adds one to each count, `score` of the tree, which gives new words together the share
    of training tokens that occurred once. A null text is empty and only ends; where `training` is
    null a row is held out; repeated rows are learned and scored each. Without any training row
    every token is new.
    """
    learned = documents.where(training)
    counts = materialize(word_counts(learned), "word-counts")
    total, distinct, once = (int(v or 0) for v in counts.agg(F.sum("n"), F.count("*"), F.sum(F.expr("if(n = 1, 1, 0)"))).first())
    unknown = (once + 0.5) / (total + 1) if total else 1.0
    tree = materialize(grow(learned, counts, total, unknown), "suffix-tree")
    common = tree.where(F.col("n") >= COMMON_SHARE * total).selectExpr("gram", "coalesce(word_n, 0) AS word_n", "value").toArrow()
    keys = common["gram"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, bases, values = keys[order], np.log10(common["word_n"].to_numpy()[order] + 1.0), common["value"].to_numpy()[order]
    longer = key_filter(tree.where("word_n IS NULL"))

    @arrow_udf(f"struct<n_tokens:long,known:long,base:double,chance:double,{','.join(f'{name}:array<struct<gram:long,times:int>>' for name in RARE)}>")
    def scored(text: pa.Array) -> pa.Array:
        out = []
        for s in slices(text):
            found, starts = tokens(s)
            known, base, chance, places, rare = np.zeros(len(found), dtype=np.int64), np.zeros(len(found)), np.zeros(len(found)), [], []
            for size in range(1, DEPTH + 2):
                at, own = long_enough(starts, size), runs(found, size)
                if size > 1:
                    at = at[may_hold(longer, own[at])]
                place = find(own[at], keys)
                here, place = at[place >= 0], place[place >= 0]
                chance[here] += values[place]
                if size == 1:
                    known[here], base[here] = 1, bases[place]
                at = np.setdiff1d(at, here, assume_unique=True)
                places.append(at)
                rare.append(own[at])
            rare = lookups(np.searchsorted(starts, np.concatenate(places), "right") - 1, np.concatenate(rare), len(s))
            sums = [pa.array(np.add.reduceat(v, starts[:-1])) for v in (known, base, chance)]
            out.append(pa.StructArray.from_arrays([pa.array(np.diff(starts)), *sums, *rare], fields=list(_SCORED)))
        return pa.chunked_array(out, _SCORED).combine_chunks()

    # The row numbers are written with the table, so they stay the same when it is read again.
    texts = materialize(documents.select(
        "doc_id", (~F.coalesce(F.expr(training), F.lit(False))).alias("held_out"), F.monotonically_increasing_id().alias("row"), scored("text").alias("s")
    ).select("doc_id", "held_out", "row", "s.*"), "scored")
    found = [materialize(texts.selectExpr("row", f"inline({name})").join(tree.where(f"pmod(gram, {LOOKUP_PARTS}) = {part}"), "gram").groupBy(F.col("row").alias("rare_row")).agg(
        F.sum(F.expr("if(word_n IS NULL, 0, times)")).alias("rare_known"), F.sum(F.expr("times * log10(coalesce(word_n, 0) + 1)")).alias("rare_base"),
        F.sum(F.expr("times * value")).alias("rare_chance")),
        f"looked-up-{part}") for part, name in enumerate(RARE)]
    rare = reduce(DataFrame.union, found).groupBy("rare_row").agg(*[F.sum(name).alias(name) for name in ("rare_known", "rare_base", "rare_chance")])
    return texts.join(rare, F.expr("row = rare_row"), "left").select(
        "doc_id", "held_out", "n_tokens", F.expr("known + coalesce(rare_known, 0)").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        F.expr(f"base + coalesce(rare_base, 0) - n_tokens * log10({total + distinct + 1}D)").alias("base_score"),
        F.expr(f"(n_tokens * ln({unknown}D) + chance + coalesce(rare_chance, 0)) / ln(10D)").alias("score"))


_SCORED = pa.struct([("n_tokens", pa.int64()), ("known", pa.int64()), ("base", pa.float64()), ("chance", pa.float64()),
                     *((name, pa.list_(_RARE)) for name in RARE)])
TRAINING = "crc32(coalesce(CAST(doc_id AS STRING), '')) % 7 != 2"


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, learned from about six in seven of them."""
    apply_required_conf(spark)
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), TRAINING)
