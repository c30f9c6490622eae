import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from quarry.operators import graph as g
from quarry.plans import flights, places
from tests.helpers import assert_same_rows, duck_rows

FLIGHT_CASES = [
    (flights.flight_triplets, flights.FLIGHT_TRIPLETS_SQL,
     ["leg_id", "src", "src_name", "dst", "dst_name", "flight"]),
    (flights.airport_out_degrees, flights.AIRPORT_OUT_DEGREES_SQL, ["airport_id", "out_degree"]),
    (flights.airport_in_degrees, flights.AIRPORT_IN_DEGREES_SQL, ["airport_id", "in_degree"]),
    (flights.airport_degrees, flights.AIRPORT_DEGREES_SQL, ["airport_id", "degree"]),
    (flights.airport_degree_extremes, flights.AIRPORT_DEGREE_EXTREMES_SQL, ["measure", "airport_id", "degree"]),
    (flights.airport_degree_bins, flights.AIRPORT_DEGREE_BINS_SQL, ["bin", "lower", "upper", "airports"]),
    (flights.airports_with_city, flights.AIRPORTS_WITH_CITY_SQL, ["airport_id", "name"]),
    (flights.airports_outer_info, flights.AIRPORTS_OUTER_INFO_SQL, ["airport_id", "name", "info"]),
    (flights.airports_info_default, flights.AIRPORTS_INFO_DEFAULT_SQL, ["airport_id", "name", "info"]),
    (flights.airports_flat_info, flights.AIRPORTS_FLAT_INFO_SQL, ["airport_id", "name", "city", "code"]),
]

PLACE_CASES = [
    (places.place_graph_vertices, places.PLACE_GRAPH_VERTICES_SQL,
     ["vertex_id", "kind", "place_id", "name", "population", "code"]),
    (places.place_graph_edges, places.PLACE_GRAPH_EDGES_SQL, ["src", "dst", "relation"]),
    (places.place_graph_size, places.PLACE_GRAPH_SIZE_SQL, ["vertices", "edges", "metros", "countries"]),
    (places.place_out_neighbors, places.PLACE_OUT_NEIGHBORS_SQL, ["dst"]),
    (places.country_in_neighbors, places.COUNTRY_IN_NEIGHBORS_SQL, ["src"]),
    (places.place_lookup, places.PLACE_LOOKUP_SQL, ["vertex_id", "kind", "name", "population"]),
    (places.place_degree_extremes, places.PLACE_DEGREE_EXTREMES_SQL, ["measure", "vertex_id", "degree"]),
    (places.low_out_degree_count, places.LOW_OUT_DEGREE_COUNT_SQL, ["vertices"]),
    (places.country_degree_histogram, places.COUNTRY_DEGREE_HISTOGRAM_SQL, ["degree", "countries"]),
    (places.country_degree_distribution, places.COUNTRY_DEGREE_DISTRIBUTION_SQL, ["degree", "share"]),
    (places.country_degree_sorted, places.COUNTRY_DEGREE_SORTED_SQL, ["vertex_id", "metros"]),
    (places.place_degrees, places.PLACE_DEGREES_SQL, ["vertex_id", "degree"]),
    (places.place_graph_export, places.PLACE_GRAPH_EXPORT_SQL, ["edge_id", "src", "dst"]),
    (places.place_graph_export_nodes, places.PLACE_GRAPH_EXPORT_NODES_SQL, ["node_id", "label", "class"]),
]
CASES = FLIGHT_CASES + PLACE_CASES


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_matches_sql(spark, request, folder_fixture, job, sql, cols):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(job(spark, folder), duck_rows(folder, sql), cols)


def test_histogram_is_ordered(spark, sf001):
    got = [r["degree"] for r in places.country_degree_histogram(spark, sf001).collect()]
    assert got == sorted(got)


def _airports(spark):
    # Made up: a loop, two parallel legs and a leg to an unlisted airport; details without a
    # city, for one airport none, and for an id that is no airport.
    v = spark.createDataFrame([(10, "Nord"), (20, "Ost"), (30, "West")], "id long, name string")
    e = spark.createDataFrame([(10, 10, "loop"), (10, 20, "am"), (10, 20, "pm"), (30, 99, "lost")],
                              "src long, dst long, flight string")
    info = spark.createDataFrame([(10, None, "NRD"), (20, "Ostheim", "OST"), (77, "Nowhere", "NOW")],
                                 "id long, city string, code string")
    return g.Graph(v, e), info


def test_vertex_joins(spark):
    graph, info = _airports(spark)
    assert {"loop", "am", "pm"} <= {r["flight"] for r in g.triplets(graph, ["name"]).collect()}
    upd = {r["id"]: r["name"] for r in g.join_vertices(
        graph.vertices, info, ["city"], "name",
        lambda n, c: F.concat(n, F.lit("/"), F.coalesce(c, F.lit("?")))).collect()}
    assert upd == {10: "Nord/?", 20: "Ost/Ostheim", 30: "West"}
    outer = {r["id"]: r["info"] for r in g.outer_join_vertices(graph.vertices, info, ["city", "code"]).collect()}
    assert set(outer) == {10, 20, 30} and outer[30] is None
    assert outer[10].asDict() == {"city": None, "code": "NRD"}
    dflt = {r["id"]: r["info"] for r in g.outer_join_vertices(
        graph.vertices, info, ["city", "code"], default={"city": "NA", "code": "NA"}).collect()}
    assert dflt[30].asDict() == {"city": "NA", "code": "NA"} and dflt[10]["city"] is None
    flat = {r["id"]: (r["city"], r["code"]) for r in g.outer_join_flat(graph.vertices, info, ["city", "code"]).collect()}
    assert flat == {10: (None, "NRD"), 20: ("Ostheim", "OST"), 30: ("", "")}


def test_degree_goldens(spark):
    # 28 countries with metro counts giving in-degrees 1 x18, 2 x4, 3 x2, 5 x2, 9, 14.
    sizes = [1] * 18 + [2] * 4 + [3] * 2 + [5] * 2 + [9, 14]
    edges, metro = [], 0
    for country, n in enumerate(sizes):
        for _ in range(n):
            edges.append(Row(src=metro, dst=1000 + country))
            metro += 1
    assert metro == 65
    e = spark.createDataFrame(edges)
    table = g.degree_table(e)
    ext = {r["measure"]: (r["id"], r["degree"]) for r in g.degree_extremes(table).collect()}
    assert ext["max_out"][1] == 1 and ext["max_in"] == (1027, 14) and ext["max_degree"] == (1027, 14)
    assert ext["min_degree"] == (0, 1)
    assert g.out_degrees(e).filter("out_degree <= 1").count() == 65
    hist = {r["degree"]: r["n"] for r in g.in_degrees(e, "degree").groupBy("degree").agg(F.count("*").alias("n")).collect()}
    assert hist == {1: 18, 2: 4, 3: 2, 5: 2, 9: 1, 14: 1}


def test_self_loop_parallel_edges_and_bins(spark):
    e = spark.createDataFrame([Row(src=1, dst=1), Row(src=1, dst=2), Row(src=1, dst=2), Row(src=3, dst=2)])
    deg = {r["id"]: r["degree"] for r in g.degrees(e).collect()}
    assert deg == {1: 4, 2: 3, 3: 1}
    bins = g.degree_bins(g.degrees(e), bins=3).orderBy("bin").collect()
    assert [(r["bin"], r["count"]) for r in bins] == [(1, 1), (2, 0), (3, 2)]
    assert bins[-1]["upper"] == 4.0 and bins[0]["lower"] == 1.0
    one = g.degree_bins(g.degrees(spark.createDataFrame([Row(src=1, dst=2)])), bins=20).collect()
    assert [(r["bin"], r["lower"], r["upper"], r["count"]) for r in one] == [(1, 1.0, 1.0, 2)]


def test_missing_endpoints_become_vertices(spark):
    v = spark.createDataFrame([Row(id=1, name="a")])
    e = spark.createDataFrame([Row(src=1, dst=9)])
    got = {r["id"]: r["name"] for r in g.with_missing_endpoints(v, e).collect()}
    assert got == {1: "a", 9: None}


def test_export_keeps_odd_names(spark, scratch):
    from quarry.sources.tables import GEO_PLACES
    # Made up: names with every character that the export escapes.
    names = ["New\nTown", "a\tb", "back\\nslash", "\\\\\n", "", None]
    rows = [("metro", i, name, None, 10, 1) for i, name in enumerate(names)]
    spark.createDataFrame(rows, GEO_PLACES).write.parquet(f"{scratch}/geo_places.parquet")
    got = {r["node_id"]: r["label"] for r in places.place_graph_export_nodes(spark, scratch).collect()}
    assert got == {**{i: name or "" for i, name in enumerate(names)}, places.ID_SPAN + 1: ""}


@pytest.mark.parametrize("lookup", [places.place_lookup, places.place_out_neighbors, places.country_in_neighbors])
def test_lookups_filter_the_scan(spark, sf001, lookup, capsys):
    lookup(spark, sf001).explain("formatted")
    assert any("PushedFilters" in line and "_id,1)" in line for line in capsys.readouterr().out.splitlines())


def test_union_of_places_keeps_repeats(spark):
    metros = spark.createDataFrame([(1, "M", 5, 2), (1, "M", 5, 2)], "place_id int, name string, population long, parent_id int")
    countries = spark.createDataFrame([(2, "C", "CCC", None)], "place_id int, name string, code string, parent_id int")
    got = [tuple(r) for r in places.union_places({"metro": metros, "country": countries}).orderBy("place_id").collect()]
    assert got == [("metro", 1, "M", None, 5, 2)] * 2 + [("country", 2, "C", "CCC", None, None)]


def test_place_ids_out_of_range_fail(spark, scratch):
    from quarry.sources.tables import GEO_PLACES
    rows = [("country", 1, "Aland", "ALA", None, 1), ("metro", -5, "Bad", None, 10, 1)]
    spark.createDataFrame(rows, GEO_PLACES).write.parquet(f"{scratch}/geo_places.parquet")
    with pytest.raises(Exception):
        places.place_graph(spark, scratch).vertices.collect()


def test_missing_parents_become_vertices(spark, scratch):
    from quarry.sources.tables import GEO_PLACES
    rows = [("metro", 1, "M", None, 10, 7), ("metro", 1, "M", None, 10, 7), ("country", 3, "C", "CCC", None, 9)]
    spark.createDataFrame(rows, GEO_PLACES).write.parquet(f"{scratch}/geo_places.parquet")
    graph = places.place_graph(spark, scratch)
    kinds = sorted((r["vertex_id"], r["kind"], r["name"]) for r in graph.vertices.collect())
    span = places.ID_SPAN
    assert kinds == [(1, "metro", "M"), (span + 3, "country", "C"), (span + 7, "country", None),
                     (2 * span + 9, "continent", None)]
    assert sorted((r["src"], r["dst"]) for r in graph.edges.collect()) == [(1, span + 7), (span + 3, 2 * span + 9)]
