"""Quality rules shown both passing and failing, and quarantine records."""

import datetime as dt
import json

from vaultmart.operators import quality
from vaultmart.operators.quality import Expectation, ModelTest, relationship_orphans, unique_violations


def _tables(spark):
    a = spark.createDataFrame([(1, "x@y.z", 5.0, dt.date(2024, 1, 1)), (2, "bad", -1.0, dt.date(2026, 8, 1)),
                               (2, None, None, None), (3, "x@y.z", 7.0, dt.date(2019, 1, 1))],
                              "id int, email string, price double, d date")
    b = spark.createDataFrame([(1, 1), (2, 9), (3, None)], "bid int, a_id int")
    return {"a": a, "b": b}


def test_model_tests_count_failures_and_grade_them(spark):
    tests = [ModelTest("a", "not_null", "email"), ModelTest("a", "not_null", "id"),
             ModelTest("a", "unique", "id"), ModelTest("a", "unique", "email", "warn"),
             ModelTest("a", "accepted_range", "price", min_value=0, inclusive=False),
             ModelTest("a", "accepted_values", "email", values=("x@y.z",)),
             ModelTest("b", "relationships", "a_id", parent=("a", "id")),
             ModelTest("a", "not_null", "missing")]
    got = {(r.table_name, r.test_name, r.column_name): (r.failures, r.status)
           for r in quality.run_model_tests(_tables(spark), tests).collect()}
    assert got[("a", "not_null", "email")] == (1, "error")
    assert got[("a", "not_null", "id")] == (0, "pass")
    assert got[("a", "unique", "id")] == (1, "error")
    assert got[("a", "unique", "email")] == (1, "warn")
    assert got[("a", "accepted_range", "price")] == (1, "error")
    assert got[("a", "accepted_values", "email")] == (1, "error")
    assert got[("b", "relationships", "a_id")] == (1, "error")
    assert got[("a", "not_null", "missing")][1] == "error"


def test_expectations_and_quarantine(spark):
    tables = _tables(spark)
    suite = [
        Expectation("a", 1, "column_exists", "id"), Expectation("a", 2, "column_exists", "nope"),
        Expectation("a", 3, "unique", "id"), Expectation("a", 4, "regex", "email", regex=r"^[^@]+@[^@]+\.[^@]+$"),
        Expectation("a", 5, "row_count", None, 1, 10), Expectation("a", 6, "mean", "price", 5, 10),
        Expectation("a", 7, "between", "d", dt.date(2020, 1, 1), dt.date(2026, 8, 1)),
        Expectation("a", 8, "max", "d", dt.date(2026, 8, 1), None), Expectation("a", 9, "not_null", "email"),
        Expectation("b", 1, "contains_set", "a_id", values=(1, 2, 5)), Expectation("b", 2, "in_set", "a_id", values=(1, 2, 9)),
        Expectation("b", 3, "stdev", "a_id", 0, 1),
    ]
    res = {(r.table_name, r.rule_no): (r.success, r.unexpected_count)
           for r in quality.evaluate_expectations(tables, suite).collect()}
    assert res[("a", 1)] == (True, None) and res[("a", 2)] == (False, None)
    assert res[("a", 3)] == (False, 2)  # every row of a repeated value
    assert res[("a", 4)] == (False, 1) and res[("a", 5)] == (True, None)
    assert res[("a", 6)] == (False, None)  # mean of 5, -1, 7 is 3.67
    assert res[("a", 7)] == (False, 1) and res[("a", 8)] == (True, None) and res[("a", 9)] == (False, 1)
    assert res[("b", 1)] == (False, None) and res[("b", 2)] == (True, 0) and res[("b", 3)] == (False, None)
    results = quality.evaluate_expectations(tables, suite)
    q = quality.quarantine_records(tables, suite, results, None).collect()
    assert {r.source_table for r in q} == {"a", "b"}  # each failure names its own table
    assert all(r.dag_run_id == "unknown" for r in q)
    by_rule = {(r.source_table, r.failed_expectation, r.failed_column): r for r in q}
    assert json.loads(by_rule[("a", "expect_column_values_to_be_unique", "id")].raw_record) == [2]
    assert json.loads(by_rule[("a", "expect_column_values_to_match_regex", "email")].raw_record) == ["bad"]
    assert json.loads(by_rule[("b", "expect_column_stdev_to_be_between", "a_id")].raw_record) == []
    assert json.loads(by_rule[("a", "expect_column_mean_to_be_between", "price")].failure_details)["kwargs"] == {
        "column": "price", "min_value": 5, "max_value": 10}
    assert len(q) == 8


def test_samples_hold_the_twenty_smallest_values(spark):
    df = spark.createDataFrame([(i,) for i in range(100, 0, -1)], "v int")
    e = Expectation("t", 1, "between", "v", 0, 50)
    rec = quality.offending_values(df, e).first().raw_record
    assert json.loads(rec) == list(range(51, 71))


def test_repeated_ids_are_counted_by_half_as_many_bytes(spark):
    a, b = "c4ca4238-a0b9-2382-0dcc-509a6f75849b", "c81e728d-9d4c-2f63-6f06-7f89cc14862c"
    df = spark.createDataFrame([(x,) for x in (a, a, b, a.upper(), None, None, "", "")], "id string")
    found = unique_violations(df, "id")
    assert sorted((r.id, r.n_rows) for r in found.collect()) == [("", 2), (a, 2)]
    moved = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id#" not in moved
    orphans = relationship_orphans(df, "id", spark.createDataFrame([(a,), (None,)], "key string"), "key")
    assert orphans.columns == ["id"] and sorted(r.id for r in orphans.collect()) == ["", "", a.upper(), b]
