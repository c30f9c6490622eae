"""Property graphs as two DataFrames: vertices ``(id, ...)`` and edges ``(src, dst, ...)``.

Degrees are aggregations over the edge table: each task counts its own edges per vertex
before the shuffle, so a hub vertex touching a large share of all edges sends one partial
count per task, not its edges. Attribute lookups join edges to vertices; the planner
broadcasts a vertex table of few bytes, and otherwise adaptive execution splits the
partitions of hub vertices.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Graph(NamedTuple):
    vertices: DataFrame
    edges: DataFrame


def with_missing_endpoints(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertices`` plus one vertex, all attributes null, for each edge endpoint not listed."""
    ends = (edges.select(F.col("src").alias("id"))
            .union(edges.select(F.col("dst").alias("id")))
            .filter(F.col("id").isNotNull()).distinct())
    missing = ends.join(vertices.select("id"), "id", "left_anti")
    return vertices.unionByName(missing, allowMissingColumns=True)


def out_degrees(edges: DataFrame, name: str = "out_degree") -> DataFrame:
    """``(id, out_degree)`` for vertices with at least one leaving edge."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias(name))


def in_degrees(edges: DataFrame, name: str = "in_degree") -> DataFrame:
    """``(id, in_degree)`` for vertices with at least one entering edge."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias(name))


def degree_table(edges: DataFrame) -> DataFrame:
    """``(id, in_degree, out_degree, degree)`` for every vertex touching an edge, in one shuffle.

    A self-loop counts once in each direction, so it adds 2 to ``degree``.
    """
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")))).alias("e"))
    return (ends.groupBy(F.col("e.id").alias("id"))
            .agg(F.sum("e.i").cast("long").alias("in_degree"), F.sum("e.o").cast("long").alias("out_degree"))
            .withColumn("degree", F.col("in_degree") + F.col("out_degree")))


def degrees(edges: DataFrame, name: str = "degree") -> DataFrame:
    """``(id, degree)``: edges entering or leaving each vertex."""
    ends = edges.select(F.explode(F.array(F.col("src"), F.col("dst"))).alias("id"))
    return ends.groupBy("id").agg(F.count("*").alias(name))


def _best(value: Column, largest: bool) -> Column:
    """Aggregate picking ``(value, id)`` with the largest (or smallest) value, ties to the smallest id."""
    key = -value if largest else value
    return F.min(F.when(value.isNotNull(), F.struct(key.alias("k"), F.col("id").alias("id"))))


def degree_extremes(table: DataFrame) -> DataFrame:
    """``(measure, id, degree)`` for max_in, max_out, max_degree and min_degree.

    ``table`` is ``degree_table``; vertices without an edge of the measured direction are
    left out of that measure. Ties go to the smallest id. One aggregation.
    """
    row = table.agg(
        _best(F.when(F.col("in_degree") > 0, F.col("in_degree")), True).alias("max_in"),
        _best(F.when(F.col("out_degree") > 0, F.col("out_degree")), True).alias("max_out"),
        _best(F.col("degree"), True).alias("max_degree"),
        _best(F.col("degree"), False).alias("min_degree"))
    return row.select(F.inline(F.array(
        F.struct(F.lit("max_in").alias("measure"), F.col("max_in.id").alias("id"),
                 (-F.col("max_in.k")).alias("degree")),
        F.struct(F.lit("max_out").alias("measure"), F.col("max_out.id").alias("id"),
                 (-F.col("max_out.k")).alias("degree")),
        F.struct(F.lit("max_degree").alias("measure"), F.col("max_degree.id").alias("id"),
                 (-F.col("max_degree.k")).alias("degree")),
        F.struct(F.lit("min_degree").alias("measure"), F.col("min_degree.id").alias("id"),
                 F.col("min_degree.k").alias("degree")))))


def degree_bins(deg: DataFrame, col: str = "degree", bins: int = 20) -> DataFrame:
    """Equal-width histogram of integer degrees: ``(bin, lower, upper, count)``.

    Bin b covers ``[lo + (b-1)w, lo + bw)`` with ``w = (hi - lo) / bins``, the last bin also
    holding ``hi``; the bin is found with integer arithmetic, so boundaries are exact. All
    bins are returned, empty ones with 0. When every degree is equal there is one bin.
    The bounds come from one aggregation and return to the driver as two numbers.
    """
    spark = deg.sparkSession
    bounds = deg.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    schema = "bin int, lower double, upper double, count bigint"
    if bounds["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    nb = 1 if lo == hi else bins
    span = hi - lo
    if span == 0:
        b = F.lit(1)
    else:
        b = F.least(F.floor((F.col(col) - F.lit(lo)) * F.lit(nb) / F.lit(span)).cast("int") + 1, F.lit(nb))
    counts = deg.groupBy(b.alias("bin")).agg(F.count("*").alias("n"))
    width = span / nb
    grid = spark.createDataFrame(
        [(i, lo + (i - 1) * width, float(hi) if i == nb else lo + i * width) for i in range(1, nb + 1)],
        "bin int, lower double, upper double")
    return (grid.join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("long").alias("count")))


def triplets(graph: Graph, attrs: list[str]) -> DataFrame:
    """Each edge with the named attributes of both endpoints as ``src_<a>`` and ``dst_<a>``.

    Endpoints missing from the vertex table get null attributes (left joins), so no edge
    is lost.
    """
    v = graph.vertices.select("id", *attrs)
    src = v.select(F.col("id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    dst = v.select(F.col("id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    return graph.edges.join(src, "src", "left").join(dst, "dst", "left")


def join_vertex_table(vertices: DataFrame, table: DataFrame, fields: list[str]) -> DataFrame:
    """Vertices left-joined to a table keyed by ``id``, with ``_matched`` telling whether a
    row matched. Extra table ids are ignored; a matched row's null fields stay null."""
    right = table.select("id", *fields, F.lit(True).alias("_matched"))
    out = vertices.join(right, "id", "left")
    return out.withColumn("_matched", F.coalesce(F.col("_matched"), F.lit(False)))


def join_vertices(vertices: DataFrame, table: DataFrame, fields: list[str], attr: str,
                  update) -> DataFrame:
    """Replace ``attr`` by ``update(attr_col, field_cols...)`` on matched vertices only."""
    joined = join_vertex_table(vertices, table, fields)
    new = update(F.col(attr), *[F.col(f) for f in fields])
    return joined.withColumn(attr, F.when(F.col("_matched"), new).otherwise(F.col(attr))) \
        .drop("_matched", *[f for f in fields if f != attr])


def outer_join_vertices(vertices: DataFrame, table: DataFrame, fields: list[str], name: str = "info",
                        default: dict | None = None) -> DataFrame:
    """Attach the matching table row as a struct ``name``; null (or ``default``) when absent.

    The default applies only to an absent row, never to null fields of a matched one.
    """
    joined = join_vertex_table(vertices, table, fields)
    record = F.struct(*[F.col(f).alias(f) for f in fields])
    fallback = (F.struct(*[F.lit(default[f]).cast(joined.schema[f].dataType).alias(f) for f in fields])
                if default is not None else F.lit(None))
    return joined.withColumn(name, F.when(F.col("_matched"), record).otherwise(fallback)) \
        .drop("_matched", *fields)


def outer_join_flat(vertices: DataFrame, table: DataFrame, fields: list[str], empty: str = "") -> DataFrame:
    """Flatten the matching row's fields into columns; ``empty`` when no row matches."""
    joined = join_vertex_table(vertices, table, fields)
    for f in fields:
        joined = joined.withColumn(f, F.when(F.col("_matched"), F.col(f)).otherwise(F.lit(empty)))
    return joined.drop("_matched")
