"""Flight graph jobs: airports are vertices, flown legs are directed edges.

Legs may be delivered twice (same leg_id) and may lack a destination; the edge table
keeps each leg once and drops legs without a destination. Endpoints missing from the
airport list become vertices without a name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph as g
from quarry.operators import traversal
from quarry.operators.running import connections
from quarry.sources.tables import read_table

# Default record for airports without details.
NO_INFO = {"city": "NA", "code": "NA"}


def flight_edges(spark: SparkSession, folder: str,
                 cols: tuple[str, ...] = ("src", "dst", "flight")) -> DataFrame:
    """One edge per distinct leg with a destination: ``(leg_id, *cols)``.

    Copies of a leg are identical, so ``distinct`` over the kept columns keeps one row
    per leg as a hash aggregate. Jobs name only the columns they use, because columns
    under a ``distinct`` cannot be pruned from the scan afterwards.
    """
    legs = read_table(spark, folder, "flights").filter(F.col("dst").isNotNull())
    return legs.select("leg_id", *cols).distinct()


def flight_graph(spark: SparkSession, folder: str) -> g.Graph:
    """Airports plus missing leg endpoints as vertices, distinct legs as edges.

    Repeated legs do not change the set of endpoints, so the vertices are found from the
    raw legs without waiting for the leg deduplication.
    """
    legs = read_table(spark, folder, "flights").filter(F.col("dst").isNotNull()).select("src", "dst")
    airports = read_table(spark, folder, "airports").select(F.col("airport_id").alias("id"), "name")
    return g.Graph(g.with_missing_endpoints(airports, legs), flight_edges(spark, folder, ("src", "dst")))


def _info(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airport_info").select(F.col("airport_id").alias("id"), "city", "code")


def flight_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Every leg with the names of its departure and arrival airports.

    Endpoints missing from the airport list would be vertices with a null name, which is
    what the left joins of ``triplets`` give anyway, so the airport table serves as the
    vertex table and the legs are scanned once.
    """
    airports = read_table(spark, folder, "airports").select(F.col("airport_id").alias("id"), "name")
    graph = g.Graph(airports, flight_edges(spark, folder))
    return g.triplets(graph, ["name"]).select(
        "leg_id", "src", "src_name", "dst", "dst_name", "flight")


def airport_out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Legs leaving each airport."""
    return g.out_degrees(flight_edges(spark, folder, ("src",))).withColumnRenamed("id", "airport_id")


def airport_in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Legs arriving at each airport."""
    return g.in_degrees(flight_edges(spark, folder, ("dst",))).withColumnRenamed("id", "airport_id")


def airport_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Legs touching each airport; a self-loop adds 2."""
    return g.degrees(flight_edges(spark, folder, ("src", "dst"))).withColumnRenamed("id", "airport_id")


def airport_degree_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Most arriving, most leaving, most overall and least connected airport."""
    out = g.degree_extremes(g.degree_table(flight_edges(spark, folder, ("src", "dst"))))
    return out.select("measure", F.col("id").alias("airport_id"), F.col("degree").cast("long"))


def airport_degree_bins(spark: SparkSession, folder: str, bins: int = 20) -> DataFrame:
    """Airport degrees in ``bins`` equal-width bins."""
    out = g.degree_bins(g.degrees(flight_edges(spark, folder, ("src", "dst"))), "degree", bins)
    return out.withColumnRenamed("count", "airports")


def airports_with_city(spark: SparkSession, folder: str) -> DataFrame:
    """Airport names extended with ':' and the city where details exist."""
    graph = flight_graph(spark, folder)
    out = g.join_vertices(graph.vertices, _info(spark, folder), ["city"], "name",
                          lambda name, city: F.concat(name, F.lit(":"), F.coalesce(city, F.lit(""))))
    return out.select(F.col("id").alias("airport_id"), "name")


def airports_outer_info(spark: SparkSession, folder: str) -> DataFrame:
    """Each airport with its optional (city, code) record."""
    graph = flight_graph(spark, folder)
    out = g.outer_join_vertices(graph.vertices, _info(spark, folder), ["city", "code"])
    return out.select(F.col("id").alias("airport_id"), "name", "info")


def airports_info_default(spark: SparkSession, folder: str) -> DataFrame:
    """Each airport with its (city, code) record, ('NA', 'NA') when it has none."""
    graph = flight_graph(spark, folder)
    out = g.outer_join_vertices(graph.vertices, _info(spark, folder), ["city", "code"], default=NO_INFO)
    return out.select(F.col("id").alias("airport_id"), "name", "info")


def airports_flat_info(spark: SparkSession, folder: str) -> DataFrame:
    """Each airport as a flat (name, city, code) record, '' when it has no details."""
    graph = flight_graph(spark, folder)
    out = g.outer_join_flat(graph.vertices, _info(spark, folder), ["city", "code"])
    return out.select(F.col("id").alias("airport_id"), "name", "city", "code")


def fewest_legs_from_airport(spark: SparkSession, folder: str, start: int = 1042) -> DataFrame:
    """The fewest legs from ``start`` to every airport that can be reached from it."""
    return traversal.fewest_edges(flight_edges(spark, folder, ("src", "dst")), start, "legs").withColumnRenamed(
        "id", "airport_id")


def airport_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Airports by importance: legs from important airports count more."""
    graph = flight_graph(spark, folder)
    return graph.vertices.join(traversal.pagerank(graph), "id").select(F.col("id").alias("airport_id"), "name", "rank")


def flight_connections(spark: SparkSession, folder: str, hours: float = 3) -> DataFrame:
    """For every leg, the legs that leave its destination up to ``hours`` after its own departure.

    Arrival times are unknown, so departures are compared.
    """
    legs = flight_edges(spark, folder, ("src", "dst", "dep_ts"))
    return connections(legs, hours).select("leg_id", "dst", "onward_legs", "onward_airports")


# DuckDB statements stating the same results over the raw tables, for tests.
_GRAPH = """
    e AS (SELECT DISTINCT ON (leg_id) leg_id, src, dst, flight FROM flights WHERE dst IS NOT NULL),
    ends AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
    v AS (SELECT airport_id AS id, name FROM airports
          UNION ALL SELECT id, NULL FROM ends WHERE id NOT IN (SELECT airport_id FROM airports)),
    deg AS (SELECT id, sum(i) AS in_degree, sum(o) AS out_degree, sum(i) + sum(o) AS degree
            FROM (SELECT src AS id, 0 AS i, 1 AS o FROM e UNION ALL SELECT dst, 1, 0 FROM e)
            GROUP BY id)
"""

FLIGHT_TRIPLETS_SQL = f"""WITH {_GRAPH}
SELECT e.leg_id, e.src, s.name AS src_name, e.dst, d.name AS dst_name, e.flight
FROM e LEFT JOIN v s ON e.src = s.id LEFT JOIN v d ON e.dst = d.id"""

AIRPORT_OUT_DEGREES_SQL = f"WITH {_GRAPH} SELECT src AS airport_id, count(*) AS out_degree FROM e GROUP BY src"

AIRPORT_IN_DEGREES_SQL = f"WITH {_GRAPH} SELECT dst AS airport_id, count(*) AS in_degree FROM e GROUP BY dst"

AIRPORT_DEGREES_SQL = f"WITH {_GRAPH} SELECT id AS airport_id, degree::BIGINT AS degree FROM deg"

AIRPORT_DEGREE_EXTREMES_SQL = f"""WITH {_GRAPH}
SELECT * FROM (SELECT 'max_in' AS measure, id AS airport_id, in_degree::BIGINT AS degree FROM deg
               WHERE in_degree > 0 ORDER BY in_degree DESC, id LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'max_out', id, out_degree::BIGINT FROM deg
               WHERE out_degree > 0 ORDER BY out_degree DESC, id LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'max_degree', id, degree::BIGINT FROM deg ORDER BY degree DESC, id LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'min_degree', id, degree::BIGINT FROM deg ORDER BY degree, id LIMIT 1)"""

AIRPORT_DEGREE_BINS_SQL = f"""WITH {_GRAPH},
    b AS (SELECT min(degree) AS lo, max(degree) AS hi,
                 CASE WHEN min(degree) = max(degree) THEN 1 ELSE 20 END AS nb FROM deg),
    grid AS (SELECT unnest(range(1, nb + 1)) AS bin, lo, hi, nb FROM b),
    binned AS (SELECT CASE WHEN b.hi = b.lo THEN 1
                      ELSE least(floor((deg.degree - b.lo) * b.nb / (b.hi - b.lo))::INT + 1, b.nb) END AS bin
               FROM deg, b)
SELECT grid.bin::INT AS bin,
       (lo + (grid.bin - 1) * ((hi - lo)::DOUBLE / nb))::DOUBLE AS lower,
       CASE WHEN grid.bin = nb THEN hi::DOUBLE ELSE lo + grid.bin * ((hi - lo)::DOUBLE / nb) END AS upper,
       (SELECT count(*) FROM binned WHERE binned.bin = grid.bin) AS airports
FROM grid"""

_INFO = "SELECT airport_id AS id, city, code FROM airport_info"

AIRPORTS_WITH_CITY_SQL = f"""WITH {_GRAPH}
SELECT v.id AS airport_id,
       CASE WHEN i.id IS NULL THEN v.name
            WHEN v.name IS NULL THEN NULL
            ELSE v.name || ':' || coalesce(i.city, '') END AS name
FROM v LEFT JOIN ({_INFO}) i ON v.id = i.id"""

AIRPORTS_OUTER_INFO_SQL = f"""WITH {_GRAPH}
SELECT v.id AS airport_id, v.name,
       CASE WHEN i.id IS NULL THEN NULL ELSE struct_pack(city := i.city, code := i.code) END AS info
FROM v LEFT JOIN ({_INFO}) i ON v.id = i.id"""

AIRPORTS_INFO_DEFAULT_SQL = f"""WITH {_GRAPH}
SELECT v.id AS airport_id, v.name,
       CASE WHEN i.id IS NULL THEN struct_pack(city := 'NA', code := 'NA')
            ELSE struct_pack(city := i.city, code := i.code) END AS info
FROM v LEFT JOIN ({_INFO}) i ON v.id = i.id"""

AIRPORTS_FLAT_INFO_SQL = f"""WITH {_GRAPH}
SELECT v.id AS airport_id, v.name,
       CASE WHEN i.id IS NULL THEN '' ELSE i.city END AS city,
       CASE WHEN i.id IS NULL THEN '' ELSE i.code END AS code
FROM v LEFT JOIN ({_INFO}) i ON v.id = i.id"""

FLIGHT_CONNECTIONS_SQL = """
WITH e AS (SELECT DISTINCT leg_id, src, dst, dep_ts FROM flights WHERE dst IS NOT NULL)
SELECT a.leg_id, a.dst, count(b.leg_id) AS onward_legs, count(DISTINCT b.dst) AS onward_airports
FROM e a LEFT JOIN e b ON b.src = a.dst AND b.dep_ts > a.dep_ts AND b.dep_ts <= a.dep_ts + INTERVAL 3 HOUR
GROUP BY a.leg_id, a.dst"""
