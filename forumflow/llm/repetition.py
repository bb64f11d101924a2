"""Quality rules that measure how much of a text lies in repeated word runs and lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from forumflow.llm.texts import Texts, arrow_udf, inside, mix, shingle_hashes, slices, span_hashes

# Largest share of a text's word characters that may lie in repeated runs of n words.
RUN_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
# Largest share that may lie in lines equal to an earlier line.
LINE_LIMIT = 0.30
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
MEASURES = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "dup_line_chars": "long", **{f"dup_{n}_gram_chars": "long" for n in RUN_LIMITS},
}


def _totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values between each pair of neighbouring offsets."""
    sums = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[offsets])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs twice or more."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The columns of MEASURES, one value per text."""
    words, rolling = texts.words(), texts.rolling()
    hashes, of_text = span_hashes(rolling, words.starts, words.ends), words.texts()
    points = np.zeros(len(texts.data) + 1, dtype=np.int64)
    np.cumsum((texts.data & 0xC0) != 0x80, out=points[1:])
    chars = points[words.ends] - points[words.starts]
    out = {"n_words": words.counts(), "word_chars": _totals(chars, words.offsets), "n_symbols": _totals(_SYMBOLS[texts.data], texts.offsets)}

    shortest = min(RUN_LIMITS)
    candidates = inside(words.offsets, shortest)
    for n in range(shortest, max(RUN_LIMITS) + 1):
        # A run can only be repeated where both its shorter runs are.
        if n > shortest:
            candidates = repeated[:-1] & repeated[1:]
        at = np.flatnonzero(candidates)
        keys = shingle_hashes(hashes, n)[at] if len(at) else np.zeros(0, dtype=np.uint64)
        repeated = np.zeros(len(candidates), dtype=bool)
        repeated[at] = _repeated(keys ^ mix(of_text[at].astype(np.uint64) + np.uint64(1)))
        at = np.flatnonzero(repeated)
        edges = np.zeros(len(hashes) + 1, dtype=np.int64)
        edges[at] += 1
        edges[at + n] -= 1
        covered = np.cumsum(edges[:-1]) > 0
        if n == shortest:
            out["n_repeat_words"] = _totals(covered, words.offsets)
        out[f"dup_{n}_gram_chars"] = _totals(np.where(covered, chars, 0), words.offsets)

    breaks = np.flatnonzero(texts.data == 10)
    starts = np.concatenate([texts.offsets[:-1], breaks + 1])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.sort(np.concatenate([texts.offsets[1:], breaks]))
    # An empty text or last line shares its start with the next text; only lines with a word count.
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    some = last > first
    starts, ends, first, last = starts[some], ends[some], first[some], last[some]
    line_text = of_text[first]
    keys = span_hashes(rolling, starts, ends) ^ mix(line_text.astype(np.uint64) + np.uint64(1))
    again = np.ones(len(keys), dtype=bool)
    again[np.unique(keys, return_index=True)[1]] = False
    sums = np.zeros(len(chars) + 1, dtype=np.int64)
    np.cumsum(chars, out=sums[1:])
    out["n_dup_lines"] = np.bincount(line_text[again], minlength=len(texts))
    out["dup_line_chars"] = np.bincount(line_text[again], (sums[last] - sums[first])[again], len(texts)).astype(np.int64)
    return out


def repetition_rules(documents: DataFrame) -> DataFrame:
    """One row per row of `documents` (doc_id, text): its measures and whether it is kept.

    Words are runs of anything but white space. `n_repeat_words` counts the words in runs of five
    that occur twice or more in the text, the first run included; `dup_N_gram_chars` the characters
    of words in repeated runs of N; `n_dup_lines` the lines equal to an earlier line, lines without
    a word left out. `base_failed` marks texts under 10 words or with over 20 % repeated words;
    `kept` also needs every share to stay within RUN_LIMITS and LINE_LIMIT. A null or empty text
    has no words and fails; repeated rows are judged each by itself.
    """

    @arrow_udf("struct<" + ",".join(f"{name}:{kind}" for name, kind in MEASURES.items()) + ">")
    def measures(text: pa.Array) -> pa.Array:
        parts = [measure(s) for s in slices(text)]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([p[name] for p in parts] or [[]]), pa.int64()) for name in MEASURES], names=list(MEASURES))

    measured = documents.select("doc_id", measures("text").alias("m")).select("doc_id", "m.*")
    failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    within = [f"dup_{n}_gram_chars <= {most} * word_chars" for n, most in RUN_LIMITS.items()]
    return measured.withColumn("base_failed", F.expr(failed)).withColumn(
        "kept", F.expr(f"NOT base_failed AND {' AND '.join(within)} AND dup_line_chars <= {LINE_LIMIT} * word_chars"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
