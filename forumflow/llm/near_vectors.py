"""Near-duplicate embeddings: vectors of one label that point in almost the same direction.

Unit vectors with a cosine of at least c lie within e = sqrt(2 - 2c) of each other. All vectors are
sorted by the cells, e wide, of a grid over their leading principal axes (epsilon grid order), and cut
into short intervals of that sequence. The join starts with each label as a whole and goes down level by
level: a pair of intervals is split further only while the boxes around them are within e of each other.
The pairs of short intervals left at the end are compared vector by vector.

Equal vectors are compared once, however many there are, and a pair of intervals reports one row per
vector with its number of links and a vector it is tied to, never the links themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from forumflow.llm.components import connected_components
from forumflow.session import materialize, ship_package

AXES = 6  # grid and boxes use this many principal axes
SAMPLE = 20_000  # vectors that the axes are taken from; they decide what can be skipped, not what is found
INTERVAL = 1024  # most vectors in one of the shortest intervals
FANOUT_BITS = 3  # an interval spans up to 8 of the next level
SLACK = 1e-9  # allowance for rounding when boxes are compared

USABLE = ("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0 AND exists(embedding, x -> x != 0) "
          "AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")


def _units(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # keeps squares of very large and small values in range
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each length of vector its principal axes as columns, from up to `SAMPLE` of `vectors`."""
    found: dict[int, list] = {}
    for r in vectors.select("embedding").limit(SAMPLE).collect():
        found.setdefault(len(r.embedding), []).append(r.embedding)
    out = {}
    for size, rows in found.items():
        units = _units(pa.array(rows, pa.list_(pa.float64())))
        out[size] = np.linalg.eigh(np.atleast_2d(np.cov(units.T, bias=True)))[1][:, ::-1][:, :AXES]
    return out


def _places(units: np.ndarray, axes: dict[int, np.ndarray]) -> np.ndarray:
    """Coordinates on the axes; 0 where a length has fewer axes or none in the sample."""
    out = np.zeros((len(units), AXES))
    basis = axes.get(units.shape[1], np.zeros((units.shape[1], 0)))
    out[:, : basis.shape[1]] = units @ basis
    return out


def _intervals(distinct: DataFrame, reach: float) -> DataFrame:
    """(label, size, part, seq, ids, copies, units, low, high): short intervals of the vectors in grid order."""
    axes = principal_axes(distinct)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            cell = np.zeros((len(sizes), AXES), dtype=np.int32)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                cell[at] = np.floor(_places(_units(batch.column("embedding").take(pa.array(at))), axes) / reach)
            yield batch.append_column("cell", pa.array(list(cell), pa.list_(pa.int32())))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seq = TaskContext.get().partitionId(), 0
        for batch in batches:
            keys = list(zip(batch.column("label").to_pylist(), batch.column("size").to_pylist()))
            cuts = [i for i in range(1, len(keys)) if keys[i] != keys[i - 1]]
            for a, b in zip([0, *cuts], [*cuts, len(keys)]):
                for at in range(a, b, INTERVAL):
                    rows = batch.slice(at, min(INTERVAL, b - at))
                    units = _units(rows.column("embedding"))
                    places = _places(units, axes)
                    values = [[part], [seq], [rows.column("rep").to_pylist()], [rows.column("copies").to_pylist()], [units.tobytes()],
                              [places.min(axis=0)], [places.max(axis=0)]]
                    types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), *[pa.list_(pa.float64())] * 2]
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("label").slice(0, 1), rows.column("size").slice(0, 1), *map(pa.array, values, types)],
                        ["label", "size", "part", "seq", "ids", "copies", "units", "low", "high"])
                    seq += 1

    key = [distinct.schema["label"], T.StructField("size", T.IntegerType())]
    order = ["label", "size", "cell", "rep"]
    with_cells = distinct.mapInArrow(cells, T.StructType([*distinct.schema.fields, T.StructField("cell", T.ArrayType(T.IntegerType()))]))
    boxed = T.StructType([*key, *T._parse_datatype_string(
        "part long, seq long, ids array<long>, copies array<long>, units binary, low array<double>, high array<double>").fields])
    return with_cells.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut, boxed)


def _close_pairs(boxes: DataFrame, reach: float) -> DataFrame:
    """Pairs a <= b of intervals (label, size, node, low, high) whose boxes are within `reach`, found from the top down."""
    sides = [f"{side}{i}" for i in range(AXES) for side in ("low", "high")]
    levels = [boxes.select("label", "size", "node", *[F.col(s[:-1])[int(s[-1])].alias(s) for s in sides])]
    for _ in range(math.ceil((boxes.agg(F.max("node")).first()[0] or 0).bit_length() / FANOUT_BITS)):
        wider = [(F.min if s.startswith("low") else F.max)(s).alias(s) for s in sides]
        levels.append(levels[-1].groupBy("label", "size", F.shiftright("node", FANOUT_BITS).alias("node")).agg(*wider))
    gaps = [f"pow(greatest(x.low{i} - y.high{i}, y.low{i} - x.high{i}, 0), 2)" for i in range(AXES)]
    near = f"x.node <= y.node AND {' + '.join(gaps)} <= {reach * reach + SLACK}"
    pairs = levels[-1].selectExpr("label", "size", "node AS a", "node AS b")
    for level in reversed(levels[:-1]):
        level = level.withColumn("above", F.shiftright("node", FANOUT_BITS))
        x, y = level.alias("x"), level.alias("y")
        left = pairs.alias("p").join(x, F.expr("p.label = x.label AND p.size = x.size AND p.a = x.above"))
        both = left.join(y, F.expr("p.label = y.label AND p.size = y.size AND p.b = y.above")).where(near)
        pairs = materialize(both.selectExpr("p.label", "p.size", "x.node AS a", "y.node AS b"), "interval-pairs")
    return pairs


def spanning_roots(i: np.ndarray, j: np.ndarray, count: int) -> np.ndarray:
    """For each of `count` nodes the smallest one that the links (i, j) lead to."""
    root = np.arange(count)
    while True:
        before = root.copy()
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        root = root[root]
        if (root == before).all():
            return root


def _links(similarity: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                get = {name: batch.column(name)[r] for name in batch.schema.names}
                size, same = get["size"].as_py(), get["a"].as_py() == get["b"].as_py()
                left, right = (np.frombuffer(get[f"units_{s}"].as_buffer()).reshape(-1, size) for s in "ab")
                ids = [get[f"ids_{s}"].values.to_numpy() for s in "ab"]
                copies = [get[f"copies_{s}"].values.to_numpy() for s in "ab"]
                met = left @ right.T >= similarity
                if same:
                    np.fill_diagonal(met, False)
                i, j = np.nonzero(met)
                links = [met @ copies[1], met.T @ copies[0]]
                if same:
                    node, links, root = ids[0], links[0], spanning_roots(i, j, len(left))
                else:
                    node, links = np.concatenate(ids), np.concatenate(links)
                    root = spanning_roots(i, j + len(left), len(node))
                at = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([pa.array(node[at]), pa.array(links[at]), pa.array(node[root[at]])], ["rep", "links", "tied"])

    return compare


def vector_groups(vectors: DataFrame, similarity: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of `vectors` (vec_id, embedding, label).

    Rows are linked when their labels are equal and their cosine is `similarity` or more; `n_links`
    counts the other rows linked directly, `component_id` is the smallest vec_id that links lead to and
    `kept` marks the row that has it. Null labels, vectors that are null, empty, zero or hold null or
    non-finite components, and vectors of different lengths link with nothing. Repeated rows are links
    of each other; different vectors under one vec_id share their links. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    reach = math.sqrt(2 - 2 * similarity)
    rows = vectors.select("vec_id", "label", "embedding")
    distinct = materialize(rows.where(USABLE).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies")).withColumn("size", F.size("embedding")), "vectors")
    intervals = materialize(_intervals(distinct, reach), "intervals")
    bits = FANOUT_BITS * math.ceil((intervals.agg(F.max("seq")).first()[0] or 0).bit_length() / FANOUT_BITS)
    intervals = intervals.withColumn("node", F.shiftleft("part", bits) + F.col("seq"))
    pairs = _close_pairs(intervals, reach)
    for side in "ab":
        pairs = pairs.join(intervals.select(F.col("node").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("ids", "copies", "units")]), side)
    found = materialize(pairs.mapInArrow(_links(similarity), "rep long, links long, tied long"), "links")
    roots = connected_components(found.select("rep", "tied"))
    ties = found.groupBy("rep").agg(F.sum("links").alias("links")).join(roots.withColumnRenamed("node", "rep"), "rep", "left")
    copied = distinct.where("copies > 1").select("label", "embedding", "rep", "copies")
    out = rows.join(copied, ["label", "embedding"], "left").withColumn("rep", F.coalesce("rep", "vec_id")).join(ties, "rep", "left")
    return out.selectExpr("vec_id", "coalesce(links, 0L) + coalesce(copies - 1, 0L) AS n_links", "coalesce(root, rep) AS component_id") \
        .withColumn("kept", F.expr("vec_id <=> component_id"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.98 or more."""
    return vector_groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"), 0.98)
