"""Column functions: hashes, exact percentages, labels, calendar and JSON typing."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vaultmart.functions.calendar import BatchCalendar, calendar_parts
from vaultmart.functions.hashing import compact_text, full_text, hash_diff, hash_key, link_hash_key
from vaultmart.functions.json_fields import FieldSpec, extract_fields
from vaultmart.functions.labels import order_value_tier, product_performance_tier, rfm_segment
from vaultmart.functions.numeric import exact_ratio_pct


def test_hash_key_of_one(spark):
    row = spark.range(1).select(hash_key(F.lit(1)).alias("h"), link_hash_key(F.lit("a"), F.lit("b")).alias("l")).first()
    assert row.h == "c4ca4238a0b923820dcc509a6f75849b"
    assert row.l == spark.range(1).select(F.md5(F.lit("ab"))).first()[0]


def test_compact_text_halves_keys_and_tells_all_texts_apart(spark):
    key, uuid = "c4ca4238a0b923820dcc509a6f75849b", "c4ca4238-a0b9-2382-0dcc-509a6f75849b"
    # made up for the test: texts that only look like keys
    texts = [key, uuid, key.upper(), key + "\n", "c4ca4238a-0b9-2382-0dcc-509a6f75849b", "", "-", "\x01abc", "\u00e9-1", None]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, v string").select("i", compact_text("v").alias("c"))
    rows = df.select("c", full_text("c").alias("back")).orderBy("i").collect()
    assert [r.back for r in rows] == texts
    assert len({bytes(r.c) for r in rows if r.c is not None}) == len(texts) - 1
    assert [len(r.c) for r in rows[:2]] == [17, 17]


def test_hash_diff_null_handling(spark):
    df = spark.createDataFrame([("a", None), ("a", "")], "x string, y string")
    rows = df.select(hash_diff(["x", "y"], True).alias("e"), hash_diff(["x", "y"], False).alias("n")).collect()
    assert rows[0].e == rows[1].e  # NULL counts as the empty string
    assert rows[0].n is None and rows[1].n is not None  # NULL propagates
    sep = spark.createDataFrame([("ab", "c"), ("a", "bc")], "x string, y string").select(
        hash_diff(["x", "y"], True).alias("plain"), hash_diff(["x", "y"], True, separator="|").alias("sep")
    ).collect()
    assert sep[0].plain == sep[1].plain and sep[0].sep != sep[1].sep


@pytest.mark.parametrize(
    "a,b,expected",
    [("1", "3", 33.33), ("2", "3", 66.67), ("1", "8", 12.5), ("1", "800", 0.13), ("-1", "800", -0.13),
     ("1", "-800", -0.13), ("5", "0", None), (None, "3", None), ("1", None, None), ("50", "100", 50.0),
     ("0.01", "0.03", 33.33), ("123456789.99", "0.01", 1234567899900.0)],
)
def test_exact_ratio_pct_rounds_half_up_from_exact_value(spark, a, b, expected):
    df = spark.createDataFrame([(a, b)], "a string, b string").select(
        exact_ratio_pct(F.col("a").cast("decimal(20,2)"), F.col("b").cast("decimal(20,2)")).alias("p")
    )
    assert df.first().p == expected


def test_order_value_tier(spark):
    vals = ["149.99", "150", "399.99", "400", None, "-5"]
    df = spark.createDataFrame([(v,) for v in vals], "a string").select(order_value_tier(F.col("a").cast("decimal(10,2)")))
    assert [r[0] for r in df.collect()] == ["Low Value", "Mid Value", "Mid Value", "High Value", "Low Value", "Low Value"]


def test_rfm_segment_first_rule_wins(spark):
    cases = [(5, 4, 4, "Champions"), (5, 3, 4, "Loyal Customers"), (10, 1, 1, "Recent Customers"),
             (100, 1, 4, "Big Spenders"), (200, 1, 1, "At Risk"), (100, 2, 2, "Occasional Buyers"),
             (None, 1, 1, "Occasional Buyers"), (None, 1, 4, "Big Spenders")]
    df = spark.createDataFrame([c[:3] for c in cases], "r int, f int, m int")
    got = [x[0] for x in df.select(rfm_segment(F.col("r"), F.col("f"), F.col("m"))).collect()]
    assert got == [c[3] for c in cases]


def test_product_performance_tier(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (10,), (11,)], "r int")
    got = [x[0] for x in df.select(product_performance_tier(F.col("r"))).collect()]
    assert got == ["Category Leader", "Top 3", "Top 3", "Top 10", "Top 10", "Standard"]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2024, 1, 8),), (dt.date(2021, 1, 1),)], "d date")
    rows = df.select(*calendar_parts(F.col("d"))).collect()
    assert (rows[0].day_of_week, rows[0].is_weekend, rows[0].day_name, rows[0].month_name) == (0, True, "Sun", "Jan")
    assert (rows[1].day_of_week, rows[1].is_weekend) == (1, False)
    assert rows[2].week_of_year == 53
    literal = df.select(*calendar_parts(F.col("d"), weekend_days=(1,))).collect()
    assert [r.is_weekend for r in literal] == [False, True, False]


def test_run_day_maps_arrivals_to_the_next_run(spark):
    cal = BatchCalendar(dt.date(2025, 8, 1), dt.date(2025, 8, 10))
    ts = ["2025-07-20 10:00:00", "2025-08-01 22:10:00", "2025-08-01 23:00:00", "2025-08-01 23:00:01",
          "2025-08-02 00:00:00"]
    df = spark.createDataFrame([(dt.datetime.fromisoformat(t),) for t in ts], "t timestamp_ntz")
    got = [r[0] for r in df.select(cal.run_day(F.col("t"))).collect()]
    assert got == [dt.date(2025, 8, 1), dt.date(2025, 8, 1), dt.date(2025, 8, 1), dt.date(2025, 8, 2), dt.date(2025, 8, 2)]
    assert df.select(cal.run_ts(F.lit(dt.date(2025, 8, 3)))).first()[0] == dt.datetime(2025, 8, 3, 23, 0)


SPECS = [
    FieldSpec("email", ("email",)),
    FieldSpec("n", ("n",), "integer"),
    FieldSpec("amount", ("amount",), "money"),
    FieldSpec("stock", ("stock",), "rounded_integer"),
    FieldSpec("city", ("address", "city")),
    FieldSpec("d", ("d",), "date"),
]


def test_json_fields_are_exact_and_case_sensitive(spark):
    docs = [
        '{"email": " A@x.io ", "n": 2.7, "amount": "12.505", "stock": 41.7, "address": {"city": "Åre"}, "d": "2024-02-29"}',
        '{"Email": "b@x.io", "n": null, "amount": 12.5, "stock": -41.5, "address": null}',
        '{"n": "x", "amount": -3.333, "stock": 2.5}',
    ]
    df = spark.createDataFrame([(d,) for d in docs], "j string")
    rows = extract_fields(df, "j", SPECS).collect()
    assert (rows[0].email, rows[0].n, rows[0].amount, rows[0].stock, rows[0].city, rows[0].d) == (
        " A@x.io ", 3, Decimal("12.51"), 42, "Åre", dt.date(2024, 2, 29))
    assert (rows[1].email, rows[1].n, rows[1].amount, rows[1].stock, rows[1].city) == (None, None, Decimal("12.50"), -42, None)
    assert (rows[2].n, rows[2].amount, rows[2].stock) == (None, Decimal("-3.33"), 3)


def test_json_fields_strict_mode_raises_on_bad_values(spark):
    df = spark.createDataFrame([('{"n": "x"}',)], "j string")
    with pytest.raises(Exception):
        extract_fields(df, "j", [FieldSpec("n", ("n",), "integer")], strict=True).collect()
