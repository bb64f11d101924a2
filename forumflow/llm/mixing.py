"""Mix sources to target weights by repeating or leaving out documents at random."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from forumflow.session import materialize

# A Poisson count is drawn as the sum of counts with means up to this, so that exp(-mean) keeps its precision.
MEAN_AT_ONCE = 16.0
# Counts above this have a chance below 2^-53 at that mean.
MOST_AT_ONCE = 80


def source_sizes(documents: DataFrame) -> DataFrame:
    """(source, size): characters of each source's texts, plus one per document for its end."""
    return documents.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("size"))


def smoothed_weights(sizes: DataFrame, exponent: float) -> DataFrame:
    """(source, weight) with weights of size^exponent: 1 keeps the shares, 0 makes them equal."""
    return sizes.select("source", F.pow(F.col("size").cast("double"), F.lit(exponent)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame, epochs: float = 1.0) -> DataFrame:
    """(source, rate): how often a source's documents must occur on average.

    The mix then has `epochs` times the characters of all sources, dealt out in proportion to the
    weights. Sources without a positive weight are not in the result.
    """
    weights = weights.where("weight > 0").select(F.col("source").alias("of"), "weight")
    known = materialize(sizes.join(weights, F.expr("source <=> of"), "left"), "sizes")
    all_weights, all_sizes = known.agg(F.sum("weight"), F.sum("size")).first()
    budget = epochs * float(all_sizes or 0) / (all_weights or 1.0)
    return known.where("weight IS NOT NULL").select("source", (F.lit(budget) * F.col("weight") / F.col("size")).alias("rate"))


def _copies(seed: int) -> tuple[str, str]:
    """SQL for the distribution `chances` of a source, and for a row's Poisson count: a hash gives a uniform number, which is looked up there."""
    share = f"rate / ceil(rate / {MEAN_AT_ONCE})"
    # Chances of at most 0, 1, 2, ... copies, each from the one before.
    chances = f"""aggregate(sequence(1, {MOST_AT_ONCE}),
        named_struct('p', exp(-({share})), 'sums', array(exp(-({share})))),
        (s, k) -> named_struct('p', s.p * ({share}) / k, 'sums', array_append(s.sums, element_at(s.sums, -1) + s.p * ({share}) / k)),
        s -> s.sums)"""
    uniform = f"shiftrightunsigned(xxhash64({seed}, j, row_key), 11) / 9007199254740992D"
    return chances, f"aggregate(sequence(1L, ceil(rate / {MEAN_AT_ONCE})), 0, (n, j) -> n + size(filter(chances, c -> c <= {uniform})))"


def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = 0, copy_column: str | None = "copy") -> DataFrame:
    """Repeat each row of `documents` (doc_id, text, source) by a Poisson count, in a new random order.

    `rates` has the mean count of each source (source, rate). The count follows from the seed, the
    document's id and text alone, so a lost task draws it again alike; whole repeated rows get the
    same count each. A null source is a source like any other, a document whose source has no
    rate is left out. All columns stay, and `copy_column` numbers a document's copies from 1; with None
    there is no such column.

    The rates are written first: where they are small they are broadcast and no text moves for the join.
    Rows then move once, to the place that a hash of document and copy gives them.
    """
    chances, copies = _copies(seed)
    rates = materialize(rates.where("rate > 0").select(F.col("source").alias("rate_source"), "rate", F.expr(chances).alias("chances")), "rates")
    rows = documents.select(
        F.struct(*[c for c in documents.columns if c != copy_column]).alias("document"), "source", F.xxhash64("doc_id", "text").alias("row_key"))
    return (
        rows.join(rates, F.expr("source <=> rate_source"))
        .select("document", "row_key", F.expr(f"explode(sequence(0, {copies}))").alias("copy")).where("copy > 0")
        .withColumn("place", F.xxhash64(F.lit(seed + 1), "row_key", "copy"))
        .repartition("place").sortWithinPartitions("place").select("document.*", *([F.col("copy").alias(copy_column)] if copy_column else [])))


def balanced_mix(documents: DataFrame, exponent: float = 0.5, epochs: float = 1.0, seed: int = 0,
                 copy_column: str | None = "copy") -> DataFrame:
    """Mix all sources with weights of size^exponent, which repeats small sources and thins large ones."""
    sizes = materialize(source_sizes(documents), "sizes")
    return mix_sources(documents, repetition_rates(sizes, smoothed_weights(sizes, exponent), epochs), seed, copy_column)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, mixed to the square root of their sources' sizes."""
    return balanced_mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
