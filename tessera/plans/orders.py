"""The order star schema behind the sales report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_run_dir
from tessera.sources.sinks import read_back, write_table

SALES_BY_MONTH_REGION_SEGMENT_SQL = """
SELECT year(o_orderdate)::INT AS year, month(o_orderdate)::INT AS month, r_name AS region, c_mktsegment AS segment,
       count(DISTINCT l_orderkey) AS orders, count(*) AS order_lines, coalesce(sum(l_quantity), 0) AS quantity,
       sum(coalesce(l_extendedprice, 0) * (1 - coalesce(l_discount, 0))) AS revenue
FROM lineitem
LEFT JOIN orders ON o_orderkey = l_orderkey
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN region ON r_regionkey = n_regionkey
GROUP BY ALL
"""


def _one_per_key(table: DataFrame, key: str) -> DataFrame:
    """One row for each key, so that joining the table repeats no fact."""
    return table.where(F.col(key).isNotNull()).dropDuplicates([key])


def order_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write customer, item, place and date dimensions and the order facts, and report sales from them.

    Every order line is a fact, also one whose order, customer or part is
    unknown; what depends on a missing row is NULL.  The report has orders,
    order lines, quantity and revenue per month, region and customer segment.
    """
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    folder = new_run_dir(spark, "order_star")

    def stored(table: DataFrame, name: str) -> DataFrame:
        write_table(table, f"{folder}/{name}")
        return read_back(spark, f"{folder}/{name}", table.schema)

    orders = _one_per_key(read("orders"), "o_orderkey").select(
        F.col("o_orderkey").alias("order_key"), F.col("o_custkey").alias("customer_key"), F.to_date("o_orderdate").alias("date_key"))
    regions = _one_per_key(read("region"), "r_regionkey").select(F.col("r_regionkey").alias("n_regionkey"), F.col("r_name").alias("region"))
    places = stored(_one_per_key(read("nation"), "n_nationkey").join(regions, "n_regionkey", "left").select(
        F.col("n_nationkey").alias("place_key"), F.col("n_name").alias("nation"), "region"), "places")
    customers = stored(_one_per_key(read("customer"), "c_custkey").select(
        F.col("c_custkey").alias("customer_key"), F.col("c_name").alias("name"), F.col("c_mktsegment").alias("segment"),
        F.col("c_nationkey").alias("place_key")), "customers")
    stored(_one_per_key(read("part"), "p_partkey").select(
        F.col("p_partkey").alias("item_key"), F.col("p_name").alias("name"), F.col("p_brand").alias("brand"), F.col("p_type").alias("type")), "items")
    dates = stored(orders.select("date_key").where(F.col("date_key").isNotNull()).distinct().select(
        "date_key", F.year("date_key").alias("year"), F.month("date_key").alias("month")), "dates")
    price = F.coalesce("l_extendedprice", F.lit(0.0)) * (1 - F.coalesce("l_discount", F.lit(0.0)))
    lines = read("lineitem").select(F.col("l_orderkey").alias("order_key"), F.col("l_partkey").alias("item_key"),
                                    F.coalesce("l_quantity", F.lit(0.0)).alias("quantity"), price.alias("revenue"))
    facts = stored(lines.join(orders, "order_key", "left").join(customers.select("customer_key", "place_key"), "customer_key", "left"), "order_lines")

    report = (facts.join(dates, "date_key", "left").join(places.select("place_key", "region"), "place_key", "left")
              .join(customers.select("customer_key", "segment"), "customer_key", "left"))
    return report.groupBy("year", "month", "region", "segment").agg(
        F.countDistinct("order_key").alias("orders"), F.count(F.lit(1)).alias("order_lines"),
        F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"))
