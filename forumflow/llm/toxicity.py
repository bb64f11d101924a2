"""Toxic documents, found by a chain of linear classifiers over the words of a text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from forumflow.llm.texts import Texts, arrow_udf, slices, span_hashes
from forumflow.session import materialize

# A model is fitted on this many labelled documents at most, drawn by a hash of their id, and knows this many words and word beginnings.
SAMPLE_ROWS = 8_000
VOCABULARY = 600
BEGINNINGS = (4, 5, 6)
FOLDS = 4
PENALTY = 0.3


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every word and of the first bytes of longer words, which inflected insults share.

    Words are lower-cased (A-Z) and end at white space and ASCII punctuation.
    """
    lowered = texts.lower()
    words, rolling = lowered.words(punctuation=True), lowered.rolling()
    of_text, found = [words.texts()], [span_hashes(rolling, words.starts, words.ends)]
    for size in BEGINNINGS:
        longer = np.flatnonzero(words.ends - words.starts > size)
        of_text.append(of_text[0][longer])
        found.append(span_hashes(rolling, words.starts[longer], words.starts[longer] + size) ^ np.uint64(size))
    return np.concatenate(of_text), np.concatenate(found)


def known_features(texts: Texts, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, number) of the features of each text that are in the sorted vocabulary, once each."""
    of_text, found = features(texts)
    at = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
    hit = vocabulary[at] == found
    pairs = np.unique(of_text[hit] * len(vocabulary) + at[hit])
    return pairs // len(vocabulary), pairs % len(vocabulary)


def fit_logistic(inputs: np.ndarray, labels: np.ndarray, steps: int = 12) -> np.ndarray:
    """Weights of a penalised logistic regression by Newton's method; the last column is the constant."""
    weights = np.zeros(inputs.shape[1])
    penalty = np.full(inputs.shape[1], PENALTY)
    penalty[-1] = 1e-3
    for _ in range(steps):
        chance = _chance(inputs @ weights)
        slope = inputs.T @ (labels - chance) - penalty * weights
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


@dataclass
class Chain:
    """One linear model per category; each also sees the probabilities of the categories before it."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    models: list[np.ndarray]

    def predict(self, present: np.ndarray) -> np.ndarray:
        """Probabilities (text, category) from the 0/1 matrix (text, word)."""
        out = np.zeros((len(present), len(self.models)))
        for i, weights in enumerate(self.models):
            out[:, i] = _chance(present @ weights[: present.shape[1]] + out[:, :i] @ weights[present.shape[1] : -1] + weights[-1])
        return out


def fit_chain(present: np.ndarray, labels: np.ndarray, folds: np.ndarray, categories: Sequence[str], vocabulary: np.ndarray) -> Chain:
    """Fit the categories in turn; later ones learn from probabilities that models of other folds gave.

    `labels` is (text, category) with NaN where a label is missing; such rows are left out for that category.
    """
    earlier, models = np.zeros((len(present), 0)), []
    for i in range(len(categories)):
        inputs = np.hstack([present, earlier, np.ones((len(present), 1))])
        known = ~np.isnan(labels[:, i])
        models.append(fit_logistic(inputs[known], labels[known, i]))
        if i + 1 < len(categories):
            held_out = np.zeros(len(present))
            for fold in range(FOLDS):
                weights = fit_logistic(inputs[known & (folds != fold)], labels[known & (folds != fold), i])
                held_out[folds == fold] = _chance(inputs[folds == fold] @ weights)
            earlier = np.hstack([earlier, held_out[:, None]])
    return Chain(tuple(categories), vocabulary, models)


def train(documents: DataFrame, labels: DataFrame, categories: Sequence[str], sample_rows: int = SAMPLE_ROWS, vocabulary_size: int = VOCABULARY) -> Chain:
    """Fit a chain on at most `sample_rows` labelled documents; `labels` has doc_id and a 0/1 column per category.

    The vocabulary holds the features that tell a category's documents from others best, as many per category.
    """
    sample = labels.where(" OR ".join(f"{c} IS NOT NULL" for c in categories)).where("doc_id IS NOT NULL").select(
        F.col("doc_id").alias("labelled_id"), *[F.col(c).cast("double").alias(f"y{i}") for i, c in enumerate(categories)]
    ).orderBy(F.xxhash64("labelled_id"), *[f"y{i}" for i in range(len(categories))]).limit(sample_rows)
    names = [f"y{i}" for i in range(len(categories))]
    rows = materialize(documents.select("doc_id", "text").join(
        materialize(sample, "labels"), F.expr("doc_id = labelled_id")).select("doc_id", "text", *names), "sample")

    @arrow_udf("array<long>")
    def distinct(text: pa.Array) -> pa.Array:
        out = []
        for t in slices(text):
            of_text, found = features(t)
            order = np.lexsort((found, of_text))
            of_text, found = of_text[order], found[order].view(np.int64)
            out += map(np.unique, np.split(found, np.searchsorted(of_text, np.arange(1, len(t)))))
        return pa.array(out, pa.list_(pa.int64()))

    totals = rows.agg(*[F.expr(f"sum(if({y} = {v}, 1, 0))") for y in names for v in (0, 1)]).first()
    counts = rows.select(F.explode(distinct("text")).alias("word"), *names).groupBy("word").agg(
        *[F.expr(f"sum(if({y} = {v}, 1, 0))").alias(f"{y}_{v}") for y in names for v in (0, 1)])
    chosen: set[int] = set()
    for i, y in enumerate(names):
        without, with_label = (totals[2 * i] or 0) + 1, (totals[2 * i + 1] or 0) + 1
        # Chi-square of the word's presence against the label, up to a factor that all words share.
        a, b, n = f"{y}_1", f"{y}_0", without + with_label
        strength = f"pow({a} * {without}D - {b} * {with_label}D, 2) / (({a} + {b}) * ({n} - {a} - {b} + 1D))"
        chosen.update(r.word for r in counts.orderBy(F.expr(strength).desc(), "word").limit(max(1, vocabulary_size // len(names))).collect())
    vocabulary = np.sort(np.array(list(chosen) or [0], dtype=np.int64).view(np.uint64))
    found = rows.select(F.expr("pmod(xxhash64(doc_id), 2147483647)").alias("draw"), _present(vocabulary)("text").alias("present"), *names).toPandas()
    present = np.zeros((len(found), len(vocabulary)))
    for i, at in enumerate(found["present"]):
        present[i, at] = 1
    return fit_chain(present, found[names].to_numpy(dtype=float), found["draw"].to_numpy() % FOLDS, categories, vocabulary)


def _present(vocabulary: np.ndarray):
    @arrow_udf("array<int>")
    def present(text: pa.Array) -> pa.Array:
        out = []
        for s in slices(text):
            of_text, word = known_features(s, vocabulary)
            out += np.split(word.astype(np.int32), np.searchsorted(of_text, np.arange(1, len(s))))
        return pa.array(out, pa.list_(pa.int32()))

    return present


def chances(chain: Chain) -> Column:
    """The chain's probabilities for the column `text`, as an array in the order of its categories."""

    @arrow_udf("array<double>")
    def of(text: pa.Array) -> pa.Array:
        out = []
        for s in slices(text):
            present = np.zeros((len(s), len(chain.vocabulary)))
            present[known_features(s, chain.vocabulary)] = 1
            out += list(chain.predict(present))
        return pa.array(out, pa.list_(pa.float64()))

    return of("text")


def flag_toxic(documents: DataFrame, labels: DataFrame, categories: Sequence[str] = ("quality", "toxic"), threshold: float = 0.5) -> DataFrame:
    """(doc_id, one probability per category, toxic) for every row of `documents` (doc_id, text).

    The chain runs through `categories`, columns of `labels`; `toxic` is true where the last one's
    probability is over `threshold`. A null or empty text has no words and gets the model's constant;
    without any labels nothing is toxic.
    """
    chain = train(documents, labels, categories)
    return documents.select("doc_id", chances(chain).alias("p")).select(
        "doc_id", *[F.col("p")[i].alias(f"p_{c}") for i, c in enumerate(categories)], (F.element_at("p", -1) > threshold).alias("toxic"))


def without_toxic(documents: DataFrame, labels: DataFrame, categories: Sequence[str] = ("quality", "toxic"), threshold: float = 0.5) -> DataFrame:
    """The rows of `documents` that `flag_toxic` would not flag."""
    return documents.where(F.element_at(chances(train(documents, labels, categories)), -1) <= threshold)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return flag_toxic(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
