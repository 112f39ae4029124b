"""Range-split ranks and sequences against plain windows, with columns that only one of the branches needs."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vaultmart.operators.ranking import prefix_sums
from vaultmart.operators.sequence import sequence_metrics
from vaultmart.plans.warehouse import Warehouse


def _rows(spark):
    """400,000 rows of 50 keys, one of which holds a third, with a column that is only carried along."""
    ids = spark.range(0, 400_000, 1, 8)
    key = F.when(F.col("id") % 3 == 0, 7).otherwise(F.pmod(F.xxhash64("id"), F.lit(50)))
    return ids.select("id", key.alias("key"), F.pmod(F.hash("id"), F.lit(1000)).alias("day"), (F.col("id") % 11).alias("value"), F.sha2(F.col("id").cast("string"), 256).alias("carried"))


def test_prefix_sums_equal_a_plain_window(spark, workdir):
    order = [F.col("day"), F.col("id")]
    prefix_sums(_rows(spark), order, {"before": F.col("value")}, 16).write.parquet(f"{workdir}/sums")
    plain = F.coalesce(F.sum("value").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    found = spark.read.parquet(f"{workdir}/sums")
    assert found.count() == 400_000
    assert found.withColumn("plain", plain).where("before <> plain or carried is null").count() == 0


def test_sequences_equal_plain_windows(spark, workdir):
    order = [F.col("day"), F.col("id")]
    made = sequence_metrics(_rows(spark), "key", order, {"running": F.col("value")}, {"last": F.col("day")}, {"next": F.col("id")}, partitions=16)
    made.write.parquet(f"{workdir}/sequence")
    w = Window.partitionBy("key").orderBy(*order)
    found = spark.read.parquet(f"{workdir}/sequence").withColumns({
        "n": F.row_number().over(w), "r": F.sum("value").over(w.rowsBetween(Window.unboundedPreceding, 0)), "l": F.lag("day").over(w), "x": F.lead("id").over(w),
    })
    assert found.count() == 400_000
    assert found.where("seq <> n or running <> r or not (last <=> l) or not (next <=> x) or carried is null").count() == 0


def test_wide_table_numbers_every_customers_orders(spark):
    obt = Warehouse(spark, str(data_dir() / "sf0.01")).obt_orders
    per = obt.groupBy("customer_id").agg(F.count("*").alias("n"), F.countDistinct("customer_order_sequence").alias("d"), F.max("customer_order_sequence").alias("m"))
    assert per.where("n <> d or n <> m").count() == 0
    assert obt.where("customer_id is not null and (customer_lifetime_value is null or customer_frequency_quartile is null)").count() == 0
    assert obt.count() == obt.select("order_id").distinct().count()


def test_staging_reads_rows_of_any_date(spark, workdir):
    raw = spark.sql("""select 'a' as order_id, '{"order_id": "a", "customer_id": 1}' as raw_data, timestamp_ntz'2031-01-01 00:00:00' as ingested_at""")
    raw.write.parquet(f"{workdir}/raw_orders.parquet")
    assert [r.order_id for r in Warehouse(spark, workdir).stg_orders.collect()] == ["a"]
