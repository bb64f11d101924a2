"""Token shards: an exact round trip, and a permutation that misses and repeats nothing."""

import os
from collections import defaultdict

import numpy as np
import pytest

from forumflow.llm.token_shards import VOCABULARY_FILE, Encoder, read_token_shards, record_bytes, shuffled, write_token_shards

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
TEXTS = ["One two  three", "", None, "é ü\n\nß", "x" * 9000, "a b c " * 4000, " \n \t end ", "don't stop 1234 !?", "twin", "twin", "\x00\x0a\x0a"]


@pytest.mark.parametrize("count", [1, 2, 5, 64, 1000, 4097])
def test_every_place_is_taken_once(count):
    places = shuffled(np.arange(count), count, key=count)
    assert sorted(places.tolist()) == list(range(count))
    assert count < 64 or not np.array_equal(places, shuffled(np.arange(count), count, key=1))


def test_ids_are_those_of_the_whole_text():
    with open(VOCABULARY, "rb") as file:
        encoder = Encoder(file.read())
    for text in filter(None, [*TEXTS, "a\n b", "a \nb", "a \t b c\n", "it's  odd \n\n here", " lead", "trail "]):
        assert encoder.encode(text) == encoder.ids(text) + encoder.end_bytes, text[:40]
        assert encoder.encoding.decode(np.frombuffer(encoder.ids(text), "<u2").tolist()) == text


def test_round_trip(spark, tmp_path):
    rows = [(i, t, i) for i, t in enumerate(TEXTS * 20)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, place int").repartition(3).sortWithinPartitions("doc_id")
    path, length = str(tmp_path / "shards"), 64
    write_token_shards(documents, path, VOCABULARY, length=length, shard_text=100_000)
    with open(VOCABULARY, "rb") as file:
        encoder = Encoder(file.read())
    out = read_token_shards(spark, path, length).collect()
    assert len({r.shard for r in out}) > 3 and all(len(r.tokens) == length for r in out)
    assert sum(os.path.getsize(tmp_path / "shards" / f) for f in os.listdir(path) if f.startswith("part-")) == len(out) * record_bytes(length)
    positions = defaultdict(list)
    for r in out:
        positions[r.shard].append(r.position)
    assert all(sorted(p) == list(range(len(p))) for p in positions.values())
    # Put each document together again from the sequences that follow its first token.
    ids = {i: np.frombuffer(encoder.encode(t), "<u2").tolist() for i, t, _ in rows if t is not None}
    found = {(r.doc_id, r.first_token): r.tokens for r in out}
    assert len(found) == len(out)
    for (doc_id, token), tokens in found.items():
        own = ids[doc_id][token:token + length]
        assert tokens[:len(own)] == own
    ends = sum(t == encoder.end for r in out for t in r.tokens)
    assert 0 <= ends - len(ids) < 3 * length
    joined = sum(len(i) for i in ids.values())
    assert len(out) * length - joined == ends - len(ids)


def test_empty_table(spark, tmp_path):
    write_token_shards(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), VOCABULARY)
    assert read_token_shards(spark, str(tmp_path / "none")).count() == 0
