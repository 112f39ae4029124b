"""Declarative data-quality rules evaluated as Spark aggregates.

Two rule families:

* model tests (not_null, unique, accepted_values, accepted_range,
  relationships) count failing rows and report pass, warn or error;
* expectations (row rules, table statistics, schema checks) report success
  and the observed result, and failed ones become quarantine records.

All rules of one table that can share a scan are fused into a single
aggregate; a uniqueness rule needs its own grouping and a relationship its
own anti join.  Results are small tables (one row per rule); data rows are
never collected.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vaultmart.functions.hashing import compact_text, full_text

# ------------------------------------------------------------ model tests


@dataclass(frozen=True)
class ModelTest:
    table: str
    test: str  # not_null | unique | accepted_values | accepted_range | relationships
    column: str
    severity: str = "error"
    values: tuple = ()
    min_value: Any = None
    max_value: Any = None
    inclusive: bool = True
    parent: tuple[str, str] | None = None  # (table, column) for relationships


def out_of_range(c: Column, t: ModelTest) -> Column:
    bad = F.lit(False)
    if t.min_value is not None:
        bad = bad | ((c < F.lit(t.min_value)) if t.inclusive else (c <= F.lit(t.min_value)))
    if t.max_value is not None:
        bad = bad | ((c > F.lit(t.max_value)) if t.inclusive else (c >= F.lit(t.max_value)))
    return c.isNotNull() & bad


def not_accepted(c: Column, values: tuple) -> Column:
    return c.isNotNull() & ~c.isin(list(values))


def not_null_rows(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """One row per repeated non-NULL value with its row count."""
    text = df.schema[column].dataType == StringType()
    values = df.where(F.col(column).isNotNull()).select((compact_text(column) if text else F.col(column)).alias("__value"))
    repeated = values.groupBy("__value").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
    return repeated.select((full_text("__value") if text else F.col("__value")).alias(column), "n_rows")


def accepted_values_violations(df: DataFrame, column: str, values: tuple) -> DataFrame:
    return df.where(not_accepted(F.col(column), values)).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))


def accepted_range_rows(df: DataFrame, test: ModelTest) -> DataFrame:
    return df.where(out_of_range(F.col(test.column), test))


def relationship_orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no parent row (shuffled anti join)."""
    keys = parent.where(F.col(parent_column).isNotNull())
    rows = child.where(F.col(column).isNotNull())
    if child.schema[column].dataType == parent.schema[parent_column].dataType == StringType():
        keys = keys.select(compact_text(parent_column).alias("__parent")).distinct()
        return rows.withColumn("__child", compact_text(column)).join(keys, F.col("__child") == F.col("__parent"), "left_anti").drop("__child")
    keys = keys.select(F.col(parent_column).alias("__parent")).distinct()
    return rows.join(keys, F.col(column) == F.col("__parent"), "left_anti")


def result_status() -> Column:
    """pass, warn or error from ``failures`` and ``severity``."""
    return F.when(F.col("failures") == 0, "pass").when(F.col("severity") == "warn", "warn").otherwise("error")


def run_model_tests(tables: dict[str, DataFrame], tests: list[ModelTest]) -> DataFrame:
    """Failure count and status of every test: table_name, test_name, column_name, failures, status."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[ModelTest]] = {}
    for t in tests:
        by_table.setdefault(t.table, []).append(t)
    for table, ts in by_table.items():
        df = tables[table]
        fused = []
        for t in ts:
            if t.column not in df.columns:
                fused.append((t, F.lit(None).cast("bigint")))
            elif t.test == "not_null":
                fused.append((t, F.count_if(F.col(t.column).isNull())))
            elif t.test == "accepted_range":
                fused.append((t, F.count_if(out_of_range(F.col(t.column), t))))
            elif t.test == "accepted_values":
                fused.append((t, F.count_distinct(F.when(not_accepted(F.col(t.column), t.values), F.col(t.column)))))
        if fused:
            structs = [
                F.struct(F.lit(t.test).alias("test_name"), F.lit(t.column).alias("column_name"),
                         F.lit(t.severity).alias("severity"), e.cast("bigint").alias("failures"))
                for t, e in fused
            ]
            parts.append(df.agg(F.array(*structs).alias("r")).select(F.lit(table).alias("table_name"), F.inline("r")))
        for t in ts:
            if t.column not in df.columns or t.test not in ("unique", "relationships"):
                continue
            if t.test == "unique":
                offending = unique_violations(df, t.column)
            else:
                ptable, pcol = t.parent
                offending = relationship_orphans(df, t.column, tables[ptable], pcol)
            parts.append(offending.agg(
                F.lit(table).alias("table_name"), F.lit(t.test).alias("test_name"), F.lit(t.column).alias("column_name"),
                F.lit(t.severity).alias("severity"), F.count(F.lit(1)).cast("bigint").alias("failures"),
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "test_name", "column_name", "failures", result_status().alias("status"))


# ----------------------------------------------------------- expectations

EXPECTATION_TYPES = {
    "column_exists": "expect_column_to_exist",
    "not_null": "expect_column_values_to_not_be_null",
    "unique": "expect_column_values_to_be_unique",
    "between": "expect_column_values_to_be_between",
    "in_set": "expect_column_values_to_be_in_set",
    "regex": "expect_column_values_to_match_regex",
    "row_count": "expect_table_row_count_to_be_between",
    "mean": "expect_column_mean_to_be_between",
    "stdev": "expect_column_stdev_to_be_between",
    "max": "expect_column_max_to_be_between",
    "min": "expect_column_min_to_be_between",
    "contains_set": "expect_column_distinct_values_to_contain_set",
}
ROW_RULES = {"not_null", "unique", "between", "in_set", "regex"}
STAT_RULES = {"row_count", "mean", "stdev", "max", "min", "contains_set"}


@dataclass(frozen=True)
class Expectation:
    table: str
    rule_no: int
    kind: str
    column: str | None = None
    min_value: Any = None
    max_value: Any = None
    values: tuple = ()
    regex: str | None = None

    @property
    def expectation_type(self) -> str:
        return EXPECTATION_TYPES[self.kind]

    def kwargs(self) -> dict:
        out: dict = {}
        if self.column is not None:
            out["column"] = self.column
        if self.min_value is not None:
            out["min_value"] = _json_value(self.min_value)
        if self.max_value is not None:
            out["max_value"] = _json_value(self.max_value)
        if self.values:
            out["value_set"] = [_json_value(v) for v in self.values]
        if self.regex is not None:
            out["regex"] = self.regex
        return out


def _json_value(v):
    return v.isoformat() if isinstance(v, (dt.date, dt.datetime)) else v


def violates(e: Expectation, c: Column) -> Column:
    if e.kind == "not_null":
        return c.isNull()
    if e.kind == "between":
        bad = F.lit(False)
        if e.min_value is not None:
            bad = bad | (c < F.lit(e.min_value))
        if e.max_value is not None:
            bad = bad | (c > F.lit(e.max_value))
        return c.isNotNull() & bad
    if e.kind == "in_set":
        return c.isNotNull() & ~c.isin(list(e.values))
    if e.kind == "regex":
        return c.isNotNull() & ~c.rlike(e.regex)
    raise ValueError(e.kind)


def _within(v: Column, e: Expectation) -> Column:
    ok = v.isNotNull()
    if e.min_value is not None:
        ok = ok & (v >= F.lit(e.min_value))
    if e.max_value is not None:
        ok = ok & (v <= F.lit(e.max_value))
    return F.coalesce(ok, F.lit(False))


def evaluate_expectations(tables: dict[str, DataFrame], suite: list[Expectation]) -> DataFrame:
    """One row per expectation: table_name, rule_no, column_name, expectation_type, success,
    unexpected_count (NULL for statistics), element_count and observed_value (JSON text)."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[Expectation]] = {}
    for e in suite:
        by_table.setdefault(e.table, []).append(e)
    for table, es in by_table.items():
        df = tables[table]
        structs = []
        for e in es:
            col_name = e.column if e.column is not None else "N/A"
            missing = e.column is not None and e.column not in df.columns
            unexpected = F.lit(None).cast("bigint")
            observed = F.lit(None).cast("string")
            if e.kind == "column_exists":
                success = F.lit(not missing)
            elif missing:
                success = F.lit(False)
            elif e.kind == "row_count":
                n = F.count(F.lit(1))
                success, observed = _within(n, e), n.cast("string")
            elif e.kind in ("not_null", "between", "in_set", "regex"):
                unexpected = F.count_if(violates(e, F.col(e.column))).cast("bigint")
                success = unexpected == 0
            elif e.kind in ("mean", "stdev", "max", "min"):
                c = F.col(e.column)
                stat = {"mean": F.avg(c), "stdev": F.stddev_samp(c), "max": F.max(c), "min": F.min(c)}[e.kind]
                success, observed = _within(stat, e), stat.cast("string")
            elif e.kind == "contains_set":
                c = F.col(e.column)
                present = F.collect_set(F.when(c.isin(list(e.values)), c))
                missing_vals = F.array_except(F.array(*[F.lit(v) for v in e.values]), present)
                success, observed = F.size(missing_vals) == 0, F.to_json(F.array_sort(present))
            elif e.kind == "unique":
                success = F.lit(True)  # replaced below by the grouped count
            else:
                raise ValueError(e.kind)
            structs.append(F.struct(
                F.lit(e.rule_no).alias("rule_no"), F.lit(col_name).alias("column_name"),
                F.lit(e.expectation_type).alias("expectation_type"), success.alias("success"),
                unexpected.alias("unexpected_count"), observed.alias("observed_value"),
            ))
        fused = df.agg(F.array(*structs).alias("r"), F.count(F.lit(1)).alias("element_count")).select(
            F.lit(table).alias("table_name"), F.inline("r"), "element_count"
        )
        uniques = [e for e in es if e.kind == "unique" and e.column in df.columns]
        for e in uniques:
            dup = unique_violations(df, e.column).agg(F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("__dups"))
            dup = dup.select(F.lit(e.rule_no).alias("__rule"), "__dups")
            fused = fused.join(F.broadcast(dup), F.col("rule_no") == F.col("__rule"), "left").withColumn(
                "unexpected_count", F.coalesce(F.col("__dups"), F.col("unexpected_count"))
            ).withColumn(
                "success", F.when(F.col("__rule").isNotNull(), F.col("__dups") == 0).otherwise(F.col("success"))
            ).drop("__rule", "__dups")
        parts.append(fused)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule_no", "column_name", "expectation_type", "success", "unexpected_count",
                      "element_count", "observed_value")


def offending_values(df: DataFrame, e: Expectation, limit: int = 20) -> DataFrame:
    """The ``limit`` smallest distinct offending values of a row rule as a JSON array (one row)."""
    c = F.col(e.column)
    if e.kind == "unique":
        vals = unique_violations(df, e.column).select(c.alias("v"))
    elif e.kind == "not_null":
        vals = df.where(c.isNull()).select(c.alias("v")).limit(1)
    else:
        vals = df.where(violates(e, c)).select(c.alias("v")).distinct()
    top = vals.orderBy(F.col("v").asc_nulls_first()).limit(limit)
    return top.agg(F.to_json(F.array_sort(F.collect_list(F.struct(F.col("v")))).getField("v")).alias("raw_record"))


QUARANTINE_COLUMNS = ["source_table", "failed_expectation", "failed_column", "raw_record", "failure_details", "dag_run_id"]


def quarantine_records(tables: dict[str, DataFrame], suite: list[Expectation], results: DataFrame,
                       run_id: str | None) -> DataFrame:
    """One record per failed expectation, each naming the table it checked.

    The result table is one row per expectation, so reading it on the driver
    is bounded; samples are computed only for failed row rules, each bounded
    to 20 values.  Data rows stay where they are.
    """
    spark = results.sparkSession
    failed = [r.asDict() for r in results.where(~F.col("success")).collect()]
    by_key = {(e.table, e.rule_no): e for e in suite}
    rows = []
    samples: list[DataFrame] = []
    for i, r in enumerate(failed):
        e = by_key[(r["table_name"], r["rule_no"])]
        details = {
            "kwargs": e.kwargs(),
            "result": {
                "element_count": r["element_count"],
                "unexpected_count": r["unexpected_count"],
                "observed_value": r["observed_value"],
            },
        }
        rows.append((i, e.table, e.expectation_type, r["column_name"], json.dumps(details, sort_keys=True)))
        if e.kind in ROW_RULES and e.column in tables[e.table].columns:
            samples.append(offending_values(tables[e.table], e).select(F.lit(i).alias("__i"), "raw_record"))
    schema = "__i int, source_table string, failed_expectation string, failed_column string, failure_details string"
    base = spark.createDataFrame(rows, schema)
    if samples:
        s = samples[0]
        for p in samples[1:]:
            s = s.unionByName(p)
        base = base.join(s, "__i", "left")
    else:
        base = base.withColumn("raw_record", F.lit(None).cast("string"))
    return base.orderBy("__i").select(
        "source_table", "failed_expectation", "failed_column",
        F.coalesce(F.col("raw_record"), F.lit("[]")).alias("raw_record"),
        "failure_details",
        F.lit(run_id if run_id else "unknown").alias("dag_run_id"),
    )
