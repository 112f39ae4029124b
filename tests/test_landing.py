"""Landing saved API pages and replacing bulk tables.  The pages and lines are made up for the test."""

import datetime as dt

from vaultmart import jobs


def test_two_landings_add_up_and_pages_explode(spark, tmp_path):
    pages = [(1, "products", 200, '{"products": [{"id": 5, "title": "Saw"}, {"id": 6}], "total": 2}'), (2, "users", 200, '{"users": [{"id": 7}]}'),
             (3, "users", 429, '{"message": "slow down"}'), (4, "products", 200, '{"products": []}'), (5, "users", 200, '{"users": [{"id": 7}]}')]
    spark.createDataFrame(pages, "response_id long, endpoint string, status_code int, body string").write.parquet(f"{tmp_path}/api_responses.parquet")
    for day in (1, 2):
        landed = jobs.ingest_and_append(spark, str(tmp_path), f"{tmp_path}/raw", dt.datetime(2026, 1, day, 22))
        assert sorted((r.feed, r.entity_id) for r in landed.collect()) == [("customers", 7), ("customers", 7), ("products", 5), ("products", 6)]
    products = spark.read.parquet(f"{tmp_path}/raw/raw_products")
    assert products.count() == 4 and products.where("arrived = '2026-01-02'").count() == 2


def test_a_load_replaces_the_table(spark, tmp_path):
    for n in (3, 1):
        root = f"{tmp_path}/{n}"
        lines = [("item/a.dat", i, f"{i}|code{i}|") for i in range(n)]
        spark.createDataFrame(lines, "file_path string, line_no long, line string").write.parquet(f"{root}/bulk_lines.parquet")
        assert jobs.load_item(spark, root).count() == n
        assert jobs.delimited.loaded_table(jobs._bulk_store(spark), "item").count() == n
