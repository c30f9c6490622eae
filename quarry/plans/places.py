"""Place graph jobs: metros, countries and continents linked child to parent.

Each kind has its own id range, ``vertex_id = kind_number * 2**40 + place_id``, so ids of
different kinds never collide however many places there are. A parent named by a child
but not listed becomes a vertex with null attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import graph as g
from quarry.session import run_dir
from quarry.sources.delimited import read_commented_lines
from quarry.sources.tables import read_table
from quarry.sources.text import read_escaped_text, write_delimited_text

# Field order of the comma-separated place files, cast by position.
PLACE_FILE_FIELDS = [("place_id", T.IntegerType()), ("name", T.StringType()), ("code", T.StringType()),
                     ("population", T.LongType()), ("parent_id", T.IntegerType())]

# Number of each kind of place, and the kind of its parent.
KIND_NUMBER = {"metro": 0, "country": 1, "continent": 2}
PARENT_KIND = {"metro": "country", "country": "continent"}
ID_SPAN = 1 << 40

# Example vertices: metro 1, and country 1.
DEFAULT_METRO = 1
DEFAULT_COUNTRY = ID_SPAN + 1


def _kind_number(kind_col: Column) -> Column:
    expr = F.lit(None).cast("long")
    for kind, n in KIND_NUMBER.items():
        expr = F.when(kind_col == kind, F.lit(n)).otherwise(expr)
    return expr


def _places(spark: SparkSession, folder: str, only: Column | None = None) -> DataFrame:
    """Distinct places, or those that satisfy ``only``; rows equal in (kind, place_id) are copies."""
    places = read_table(spark, folder, "geo_places")
    places = (places if only is None else places.filter(only)).distinct()
    bad = (F.col("place_id") < 0) | (F.col("place_id") >= ID_SPAN) | _kind_number(F.col("kind")).isNull()
    return places.filter(F.assert_true(~bad, "place id or kind out of range").isNull())


def read_place_files(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Parse one comma-separated file per kind of place; lines starting with '#' are skipped.

    Returns ``(kind, place_id, name, code, population, parent_id)``, one row per data line.
    """
    out = None
    for kind, path in files.items():
        rows = read_commented_lines(spark, path, PLACE_FILE_FIELDS).select(F.lit(kind).alias("kind"), "*")
        out = rows if out is None else out.unionByName(rows)
    return out


def _is_place(vid: int) -> Column:
    """Condition on place rows that vertex ``vid`` stands for; the scan can apply it."""
    kinds = {n: kind for kind, n in KIND_NUMBER.items()}
    return (F.col("kind") == F.lit(kinds.get(vid // ID_SPAN))) & (F.col("place_id") == F.lit(vid % ID_SPAN))


def _is_child(vid: int) -> Column:
    """Condition on the place rows that name vertex ``vid`` as their parent."""
    parents = {KIND_NUMBER[parent]: child for child, parent in PARENT_KIND.items()}
    return (F.col("kind") == F.lit(parents.get(vid // ID_SPAN))) & (F.col("parent_id") == F.lit(vid % ID_SPAN))


def place_graph(spark: SparkSession, folder: str, only: Column | None = None) -> g.Graph:
    """Vertices ``(vertex_id, kind, place_id, name, population, code)`` and edges
    ``(src, dst, relation)`` of the full place graph, or of the place rows that satisfy ``only``."""
    places = _places(spark, folder, only)
    listed = places.select(
        (_kind_number(F.col("kind")) * ID_SPAN + F.col("place_id").cast("long")).alias("vertex_id"),
        "kind", "place_id", "name", "population", "code")
    edges = []
    for child, parent in PARENT_KIND.items():
        rows = places.filter((F.col("kind") == child) & F.col("parent_id").isNotNull())
        edges.append(rows.select(
            (F.lit(KIND_NUMBER[child] * ID_SPAN) + F.col("place_id").cast("long")).alias("src"),
            (F.lit(KIND_NUMBER[parent] * ID_SPAN) + F.col("parent_id").cast("long")).alias("dst"),
            F.lit(f"{child}_{parent}").alias("relation")))
    edge_df = edges[0].unionByName(edges[1])
    parents = []
    for child, parent in PARENT_KIND.items():
        parents.append(places.filter((F.col("kind") == child) & F.col("parent_id").isNotNull())
                       .select(F.lit(parent).alias("kind"), F.col("parent_id").alias("place_id")))
    wanted = parents[0].unionByName(parents[1]).distinct()
    missing = wanted.join(places.select("kind", "place_id"), ["kind", "place_id"], "left_anti").select(
        (_kind_number(F.col("kind")) * ID_SPAN + F.col("place_id").cast("long")).alias("vertex_id"),
        "kind", "place_id")
    vertices = listed.unionByName(missing, allowMissingColumns=True)
    return g.Graph(vertices, edge_df)


def metro_graph(spark: SparkSession, folder: str) -> g.Graph:
    """Metro and country vertices with the metro-to-country edges."""
    full = place_graph(spark, folder)
    return g.Graph(full.vertices.filter(F.col("kind").isin("metro", "country")),
                   full.edges.filter(F.col("relation") == "metro_country"))


def place_graph_vertices(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build the place graph, write its vertex and edge tables, return the vertex table."""
    out_dir = out_dir or run_dir(spark, "place_graph")
    graph = place_graph(spark, folder)
    graph.vertices.write.mode("errorifexists").parquet(f"{out_dir}/vertices")
    graph.edges.write.mode("errorifexists").parquet(f"{out_dir}/edges")
    return spark.read.parquet(f"{out_dir}/vertices").select(
        "vertex_id", "kind", "place_id", "name", "population", "code")


def place_graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Metro-to-country and country-to-continent edges."""
    return place_graph(spark, folder).edges


def place_graph_size(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices, edges, metros and countries of the metro graph."""
    graph = metro_graph(spark, folder)
    v = graph.vertices.agg(F.count("*").alias("vertices"),
                           F.count_if(F.col("kind") == "metro").alias("metros"),
                           F.count_if(F.col("kind") == "country").alias("countries")).first()
    e = graph.edges.count()
    return spark.createDataFrame([(v["vertices"], e, v["metros"], v["countries"])],
                                 "vertices bigint, edges bigint, metros bigint, countries bigint")


def place_out_neighbors(spark: SparkSession, folder: str, vid: int = DEFAULT_METRO) -> DataFrame:
    """Targets of the edges leaving vertex ``vid``."""
    return place_graph(spark, folder, _is_place(vid)).edges.filter(F.col("src") == F.lit(vid)).select("dst")


def country_in_neighbors(spark: SparkSession, folder: str, vid: int = DEFAULT_COUNTRY) -> DataFrame:
    """Sources of the edges entering vertex ``vid``."""
    return place_graph(spark, folder, _is_child(vid)).edges.filter(F.col("dst") == F.lit(vid)).select("src")


def place_lookup(spark: SparkSession, folder: str, vid: int = DEFAULT_COUNTRY) -> DataFrame:
    """Attributes of vertex ``vid``."""
    return (place_graph(spark, folder, _is_place(vid) | _is_child(vid)).vertices.filter(F.col("vertex_id") == F.lit(vid))
            .select("vertex_id", "kind", "name", "population"))


def place_degree_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Highest in-, out- and total degree and lowest degree in the metro graph."""
    out = g.degree_extremes(g.degree_table(metro_graph(spark, folder).edges))
    return out.select("measure", F.col("id").alias("vertex_id"), F.col("degree").cast("int"))


def low_out_degree_count(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    """Vertices of the metro graph with out-degree between 1 and ``n``."""
    deg = g.out_degrees(metro_graph(spark, folder).edges)
    return deg.agg(F.count_if(F.col("out_degree") <= n).alias("vertices"))


def _country_degrees(graph: g.Graph) -> DataFrame:
    countries = graph.vertices.filter(F.col("kind") == "country").select(F.col("vertex_id").alias("id"))
    return g.in_degrees(graph.edges, "degree").join(countries, "id", "left_semi")


def country_degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Countries per number of metros (1 or more), by degree ascending."""
    deg = _country_degrees(metro_graph(spark, folder))
    return (deg.groupBy(F.col("degree").cast("int").alias("degree"))
            .agg(F.count("*").alias("countries")).orderBy("degree"))


def country_degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Share of all country vertices that have each number of metros."""
    graph = metro_graph(spark, folder)
    total = graph.vertices.filter(F.col("kind") == "country").count()
    hist = (_country_degrees(graph).groupBy(F.col("degree").cast("int").alias("degree"))
            .agg(F.count("*").alias("countries")))
    return hist.select("degree", (F.col("countries") / F.lit(total)).alias("share")).orderBy("degree")


def country_degree_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Every country with its number of metros, fewest first, ties by vertex id."""
    graph = metro_graph(spark, folder)
    countries = graph.vertices.filter(F.col("kind") == "country").select("vertex_id")
    metros = g.in_degrees(graph.edges, "metros").withColumnRenamed("id", "vertex_id")
    return (countries.join(metros, "vertex_id", "left")
            .select("vertex_id", F.coalesce("metros", F.lit(0)).cast("long").alias("metros"))
            .orderBy("metros", "vertex_id"))


def union_places(tables: dict[str, DataFrame]) -> DataFrame:
    """One table of places from a table for each kind, every row kept.

    Returns ``(kind, place_id, name, code, population, parent_id)``; attributes that a table
    lacks are null.
    """
    out = None
    for kind, table in tables.items():
        rows = table.withColumn("kind", F.lit(kind))
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out.select("kind", "place_id", "name", "code", "population", "parent_id")


def place_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Degree of every vertex of the full place graph that has an edge."""
    deg = g.degrees(place_graph(spark, folder).edges)
    return deg.select(F.col("id").alias("vertex_id"), F.col("degree").cast("int"))


def place_graph_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write a node table (id, label, class) and a directed edge table for a graph viewer.

    Both tables are written in parallel as tab-separated text with a part file per task;
    tabs and line breaks inside names are escaped.
    Returns the edge table as written.
    """
    out_dir = out_dir or run_dir(spark, "place_export")
    graph = place_graph(spark, folder)
    nodes = graph.vertices.select(F.col("vertex_id").alias("node_id"),
                                  F.coalesce("name", F.lit("")).alias("label"), F.col("kind").alias("class"))
    edges = graph.edges.select(F.concat_ws("_", F.col("src").cast("string"), F.col("dst").cast("string"))
                               .alias("edge_id"), "src", "dst")
    write_delimited_text(nodes, f"{out_dir}/nodes", escape=True)
    write_delimited_text(edges, f"{out_dir}/edges", escape=True)
    return read_escaped_text(spark, f"{out_dir}/edges", "edge_id string, src bigint, dst bigint")


def place_graph_export_nodes(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run the export and return its node table ``(node_id, label, class)`` as written."""
    out_dir = out_dir or run_dir(spark, "place_export")
    place_graph_export(spark, folder, out_dir)
    return read_escaped_text(spark, f"{out_dir}/nodes", "node_id bigint, label string, class string")


# DuckDB statements stating the same results over the raw tables, for tests.
_GRAPH = """
    p AS (SELECT DISTINCT ON (kind, place_id) * FROM geo_places),
    kn AS (SELECT * FROM (VALUES ('metro', 0), ('country', 1), ('continent', 2)) t(kind, n)),
    listed AS (SELECT kn.n * 1099511627776 + p.place_id AS vertex_id, p.kind, p.place_id, p.name,
                      p.population, p.code FROM p JOIN kn USING (kind)),
    e AS (SELECT place_id::BIGINT AS src, 1099511627776 + parent_id AS dst, 'metro_country' AS relation
          FROM p WHERE kind = 'metro' AND parent_id IS NOT NULL
          UNION ALL
          SELECT 1099511627776 + place_id, 2 * 1099511627776 + parent_id, 'country_continent'
          FROM p WHERE kind = 'country' AND parent_id IS NOT NULL),
    missing AS (SELECT DISTINCT dst AS vertex_id,
                       CASE WHEN relation = 'metro_country' THEN 'country' ELSE 'continent' END AS kind,
                       (dst % 1099511627776)::INT AS place_id
                FROM e WHERE dst NOT IN (SELECT vertex_id FROM listed)),
    v AS (SELECT * FROM listed
          UNION ALL SELECT vertex_id, kind, place_id, NULL, NULL, NULL FROM missing),
    mv AS (SELECT * FROM v WHERE kind IN ('metro', 'country')),
    me AS (SELECT * FROM e WHERE relation = 'metro_country'),
    mdeg AS (SELECT id, sum(i) AS in_degree, sum(o) AS out_degree, sum(i) + sum(o) AS degree
             FROM (SELECT src AS id, 0 AS i, 1 AS o FROM me UNION ALL SELECT dst, 1, 0 FROM me)
             GROUP BY id),
    cdeg AS (SELECT dst AS id, count(*) AS degree FROM me
             WHERE dst IN (SELECT vertex_id FROM mv WHERE kind = 'country') GROUP BY dst)
"""

PLACE_GRAPH_VERTICES_SQL = f"WITH {_GRAPH} SELECT vertex_id, kind, place_id, name, population, code FROM v"

PLACE_GRAPH_EDGES_SQL = f"WITH {_GRAPH} SELECT src, dst, relation FROM e"

PLACE_GRAPH_SIZE_SQL = f"""WITH {_GRAPH}
SELECT (SELECT count(*) FROM mv) AS vertices, (SELECT count(*) FROM me) AS edges,
       (SELECT count(*) FROM mv WHERE kind = 'metro') AS metros,
       (SELECT count(*) FROM mv WHERE kind = 'country') AS countries"""

PLACE_OUT_NEIGHBORS_SQL = f"WITH {_GRAPH} SELECT dst FROM e WHERE src = {DEFAULT_METRO}"

COUNTRY_IN_NEIGHBORS_SQL = f"WITH {_GRAPH} SELECT src FROM e WHERE dst = {DEFAULT_COUNTRY}"

PLACE_LOOKUP_SQL = f"""WITH {_GRAPH}
SELECT vertex_id, kind, name, population FROM v WHERE vertex_id = {DEFAULT_COUNTRY}"""

PLACE_DEGREE_EXTREMES_SQL = f"""WITH {_GRAPH}
SELECT * FROM (SELECT 'max_in' AS measure, id AS vertex_id, in_degree::INT AS degree FROM mdeg
               WHERE in_degree > 0 ORDER BY in_degree DESC, id LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'max_out', id, out_degree::INT FROM mdeg
               WHERE out_degree > 0 ORDER BY out_degree DESC, id LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'max_degree', id, degree::INT FROM mdeg ORDER BY degree DESC, id LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'min_degree', id, degree::INT FROM mdeg ORDER BY degree, id LIMIT 1)"""

LOW_OUT_DEGREE_COUNT_SQL = f"""WITH {_GRAPH}
SELECT count(*) AS vertices FROM mdeg WHERE out_degree BETWEEN 1 AND 1"""

COUNTRY_DEGREE_HISTOGRAM_SQL = f"""WITH {_GRAPH}
SELECT degree::INT AS degree, count(*) AS countries FROM cdeg GROUP BY degree ORDER BY degree"""

COUNTRY_DEGREE_DISTRIBUTION_SQL = f"""WITH {_GRAPH}
SELECT degree::INT AS degree,
       count(*)::DOUBLE / (SELECT count(*) FROM mv WHERE kind = 'country') AS share
FROM cdeg GROUP BY degree ORDER BY degree"""

COUNTRY_DEGREE_SORTED_SQL = f"""WITH {_GRAPH}
SELECT vertex_id, coalesce(degree, 0)::BIGINT AS metros
FROM mv LEFT JOIN cdeg ON vertex_id = id WHERE kind = 'country' ORDER BY metros, vertex_id"""

PLACE_DEGREES_SQL = f"""WITH {_GRAPH}
SELECT id AS vertex_id, count(*)::INT AS degree
FROM (SELECT src AS id FROM e UNION ALL SELECT dst FROM e) GROUP BY id"""

PLACE_GRAPH_EXPORT_SQL = f"""WITH {_GRAPH}
SELECT src::VARCHAR || '_' || dst::VARCHAR AS edge_id, src, dst FROM e"""

PLACE_GRAPH_EXPORT_NODES_SQL = f"""WITH {_GRAPH}
SELECT vertex_id AS node_id, coalesce(name, '') AS label, kind AS class FROM v"""
