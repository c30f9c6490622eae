from quarry.plans import customers
from tests.helpers import assert_same_rows, duck_rows

COLUMNS = ["c_custkey", "c_name", "c_nationkey", "n_name"]


def test_nations_of_customers(spark, odd, scratch):
    assert_same_rows(customers.customer_nation_join(spark, odd), duck_rows(odd, customers.CUSTOMER_NATION_JOIN_SQL), COLUMNS)
    # Made up: a customer without a nation, one of an unlisted nation, one without a name.
    spark.createDataFrame([(1, "Ann", 7), (2, "Bo", None), (3, "Cy", 8), (4, None, 7)],
                          "c_custkey long, c_name string, c_nationkey int").write.parquet(f"{scratch}/customer.parquet")
    spark.createDataFrame([(7, "Norda"), (9, "Suda")], "n_nationkey int, n_name string").write.parquet(
        f"{scratch}/nation.parquet")
    got = sorted(map(tuple, customers.customer_nation_join(spark, scratch).collect()))
    assert got == [(1, "Ann", 7, "Norda"), (4, None, 7, "Norda")]
