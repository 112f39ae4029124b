"""Headerless pipe-delimited warehouse extracts: tolerant typed loads with a reject list.

Lines split on '|' with no quoting; an empty field is NULL; fields map to
columns by position.  Missing trailing fields are NULL and extra fields are
dropped, so the trailing '|' every line ends with is harmless.  A line is
rejected when a non-empty field does not convert to its column's type or is
longer than the column's declared length.  All of this is a per-line map:
no shuffle, and the work spreads over the input splits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultmart.sources.store import TableStore

# Column layouts of the five warehouse tables, in file order:
# (name, type, declared length for text columns).  Types: "long", "money"
# (decimal(7,2)), "date", "text".
STORE_SALES = [
    ("ss_sold_date_sk", "long", None), ("ss_sold_time_sk", "long", None), ("ss_item_sk", "long", None),
    ("ss_customer_sk", "long", None), ("ss_cdemo_sk", "long", None), ("ss_hdemo_sk", "long", None),
    ("ss_addr_sk", "long", None), ("ss_store_sk", "long", None), ("ss_promo_sk", "long", None),
    ("ss_ticket_number", "long", None), ("ss_quantity", "long", None),
    ("ss_wholesale_cost", "money", None), ("ss_list_price", "money", None), ("ss_sales_price", "money", None),
    ("ss_ext_discount_amt", "money", None), ("ss_ext_sales_price", "money", None),
    ("ss_ext_wholesale_cost", "money", None), ("ss_ext_list_price", "money", None), ("ss_ext_tax", "money", None),
    ("ss_coupon_amt", "money", None), ("ss_net_paid", "money", None), ("ss_net_paid_inc_tax", "money", None),
    ("ss_net_profit", "money", None),
]
CUSTOMER = [
    ("c_customer_sk", "long", None), ("c_customer_id", "text", 16), ("c_current_cdemo_sk", "long", None),
    ("c_current_hdemo_sk", "long", None), ("c_current_addr_sk", "long", None),
    ("c_first_shipto_date_sk", "long", None), ("c_first_sales_date_sk", "long", None),
    ("c_salutation", "text", 10), ("c_first_name", "text", 20), ("c_last_name", "text", 30),
    ("c_preferred_cust_flag", "text", 1), ("c_birth_day", "long", None), ("c_birth_month", "long", None),
    ("c_birth_year", "long", None), ("c_birth_country", "text", 20), ("c_login", "text", 13),
    ("c_email_address", "text", 50), ("c_last_review_date_sk", "long", None),
]
ITEM = [
    ("i_item_sk", "long", None), ("i_item_id", "text", 16), ("i_rec_start_date", "date", None),
    ("i_rec_end_date", "date", None), ("i_item_desc", "text", 200), ("i_current_price", "money", None),
    ("i_wholesale_cost", "money", None), ("i_brand_id", "long", None), ("i_brand", "text", 50),
    ("i_class_id", "long", None), ("i_class", "text", 50), ("i_category_id", "long", None),
    ("i_category", "text", 50), ("i_manufact_id", "long", None), ("i_manufact", "text", 50),
    ("i_size", "text", 20), ("i_formulation", "text", 20), ("i_color", "text", 20), ("i_units", "text", 10),
    ("i_container", "text", 10), ("i_manager_id", "long", None), ("i_product_name", "text", 50),
]
STORE_RETURNS = [
    ("sr_returned_date_sk", "long", None), ("sr_return_time_sk", "long", None), ("sr_item_sk", "long", None),
    ("sr_customer_sk", "long", None), ("sr_cdemo_sk", "long", None), ("sr_hdemo_sk", "long", None),
    ("sr_addr_sk", "long", None), ("sr_store_sk", "long", None), ("sr_reason_sk", "long", None),
    ("sr_ticket_number", "long", None), ("sr_return_quantity", "long", None),
    ("sr_return_amt", "money", None), ("sr_return_tax", "money", None), ("sr_return_amt_inc_tax", "money", None),
    ("sr_fee", "money", None), ("sr_return_ship_cost", "money", None), ("sr_refunded_cash", "money", None),
    ("sr_reversed_charge", "money", None), ("sr_store_credit", "money", None), ("sr_net_loss", "money", None),
]
DATE_DIM = [
    ("d_date_sk", "long", None), ("d_date_id", "text", 16), ("d_date", "date", None),
    ("d_month_seq", "long", None), ("d_week_seq", "long", None), ("d_quarter_seq", "long", None),
    ("d_year", "long", None), ("d_dow", "long", None), ("d_moy", "long", None), ("d_dom", "long", None),
    ("d_qoy", "long", None), ("d_fy_year", "long", None), ("d_fy_quarter_seq", "long", None),
    ("d_fy_week_seq", "long", None), ("d_day_name", "text", 9), ("d_quarter_name", "text", 6),
    ("d_holiday", "text", 1), ("d_weekend", "text", 1), ("d_following_holiday", "text", 1),
    ("d_first_dom", "long", None), ("d_last_dom", "long", None), ("d_same_day_ly", "long", None),
    ("d_same_day_lq", "long", None), ("d_current_day", "text", 1), ("d_current_week", "text", 1),
    ("d_current_month", "text", 1), ("d_current_quarter", "text", 1), ("d_current_year", "text", 1),
]

# target table (first segment of the file path) -> layout
LAYOUTS = {
    "store_sales": STORE_SALES,
    "customer": CUSTOMER,
    "item": ITEM,
    "store_returns": STORE_RETURNS,
    "date_dim": DATE_DIM,
}

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _convert(field: Column, kind: str) -> Column:
    if kind == "long":
        return F.when(field.rlike(_INTEGER), field.try_cast("bigint"))
    if kind == "money":
        return F.when(field.rlike(_DECIMAL), field.try_cast("decimal(7,2)"))
    if kind == "date":
        return F.when(field.rlike(_ISO_DATE), field.try_cast("date"))
    return field


def split_fields(line: Column, n: int) -> list[Column]:
    """The first ``n`` '|'-separated fields of a line; empty and missing fields are NULL."""
    parts = F.split(line, r"\|", -1)
    return [F.nullif(F.get(parts, i), F.lit("")) for i in range(n)]


def table_of(file_path: Column) -> Column:
    """The target table of a bulk file: the first segment of its path."""
    return F.split_part(file_path, F.lit("/"), F.lit(1))


def parse_lines(lines: DataFrame, layout: list[tuple[str, str, int | None]]) -> DataFrame:
    """Typed columns of every line plus ``__rejected`` (a field failed conversion or length).

    The line is split once, the fields are taken from the split in a second
    projection and converted in a third, so no field is split or converted
    twice per line.
    """
    n = len(layout)
    split = lines.select("file_path", "line_no", "line", F.split(F.col("line"), r"\|", -1).alias("__parts"))
    fields = split.select(
        "file_path", "line_no", "line",
        *[F.nullif(F.get(F.col("__parts"), i), F.lit("")).alias(f"__f{i}") for i in range(n)],
    )
    typed = fields.select(
        "file_path", "line_no", "line",
        *[F.col(f"__f{i}") for i in range(n)],
        *[_convert(F.col(f"__f{i}"), kind).alias(name) for i, (name, kind, _) in enumerate(layout)],
    )
    rejected = F.lit(False)
    for i, (name, _, length) in enumerate(layout):
        field = F.col(f"__f{i}")
        problem = field.isNotNull() & F.col(name).isNull()
        if length is not None:
            problem = problem | (field.isNotNull() & (F.length(field) > length))
        rejected = rejected | F.coalesce(problem, F.lit(False))
    return typed.select("file_path", "line_no", "line", *[name for name, _, _ in layout], rejected.alias("__rejected"))


def lines_of(lines: DataFrame, table: str) -> DataFrame:
    """Lines of one target table (its files' path starts with '<table>/')."""
    return lines.where(F.col("file_path").startswith(f"{table}/"))


def keep_rows(parsed: DataFrame, keep: Column, columns: list[str]) -> DataFrame:
    """Rows of ``parsed`` where ``keep`` holds, projected to ``columns``.

    A plain filter on the reject flag would be pushed below the parsing
    projections with every field's conversion inlined into it, evaluating the
    split and the casts many times per line.  Emitting the kept row through a
    zero-or-one element array keeps each conversion evaluated once.
    """
    row = F.array(F.struct(*[F.col(c) for c in columns]))
    return parsed.select(F.explode(F.when(keep, row)).alias("__row")).select("__row.*")


def load_tolerant(lines: DataFrame, table: str) -> DataFrame:
    """The typed rows of ``table`` that convert; identical lines each give a row."""
    layout = LAYOUTS[table]
    parsed = parse_lines(lines_of(lines, table), layout)
    return keep_rows(parsed, ~F.col("__rejected"), [name for name, _, _ in layout])


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every line of the five tables that the typed load rejects: file_path, line_no, table_name, line."""
    out = None
    for table, layout in LAYOUTS.items():
        parsed = parse_lines(lines_of(lines, table), layout).withColumn("table_name", F.lit(table))
        rej = keep_rows(parsed, F.col("__rejected"), ["file_path", "line_no", "table_name", "line"])
        out = rej if out is None else out.unionByName(rej)
    return out


def load_counts(lines: DataFrame) -> DataFrame:
    """Per target table: lines loaded and rejected, in one pass over the lines."""
    out = None
    for table, layout in LAYOUTS.items():
        parsed = parse_lines(lines_of(lines, table), layout)
        cnt = parsed.agg(
            F.lit(table).alias("table_name"),
            F.count_if(~F.col("__rejected")).cast("bigint").alias("loaded"),
            F.count_if(F.col("__rejected")).cast("bigint").alias("rejected"),
        )
        out = cnt if out is None else out.unionByName(cnt)
    return out


def preview(lines: DataFrame, table: str = "store_sales", n_cols: int = 5, n_rows: int = 5) -> DataFrame:
    """The first ``n_cols`` fields of ``n_rows`` lines, or of all if there are fewer, as text, by position.

    Which lines appear is not fixed.
    """
    chosen = lines_of(lines, table).select("line").limit(n_rows)
    return chosen.select(*[f.alias(f"c{i}") for i, f in enumerate(split_fields(F.col("line"), n_cols))])


def replace_tables(lines: DataFrame, store: TableStore, run: dt.datetime, tables: list[str] | None = None) -> DataFrame:
    """Load typed tables (all if none are named) anew as version ``run`` of ``store``; report lines loaded and rejected per table.

    Each table's lines are parsed once; kept and rejected ones are written
    together and told apart by a flag.  ``loaded_table`` and ``loaded_rejects`` read the newest load
    only, so that earlier lines do not stay.
    """
    rows = []
    for table in tables or LAYOUTS:
        layout = LAYOUTS[table]
        parsed = parse_lines(lines_of(lines, table), layout)
        source = [F.when(F.col("__rejected"), F.col(c)).alias(c) for c in ("file_path", "line_no", "line")]
        found = parsed.select(*source, *[name for name, _, _ in layout], F.col("__rejected").alias("rejected"))
        store.write(table, run, found)
        counts = dict(store.latest(table).groupBy("rejected").count().collect())
        rows.append((table, counts.get(False, 0), counts.get(True, 0)))
    return lines.sparkSession.createDataFrame(rows, "table_name string, loaded bigint, rejected bigint")


def loaded_table(store: TableStore, table: str) -> DataFrame:
    """The typed rows of ``table`` as of the newest load."""
    return store.latest(table).where("not rejected").select(*[name for name, _, _ in LAYOUTS[table]])


def loaded_rejects(store: TableStore, table: str) -> DataFrame:
    """The lines of ``table`` that the newest load rejected."""
    return store.latest(table).where("rejected").select("file_path", "line_no", F.lit(table).alias("table_name"), "line")


def read_delimited_dir(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the bulk files below ``root`` (``<table>/<file>``), as file_path and line.

    ``line_no`` is not known when reading raw files and is NULL.
    """
    base = root.rstrip("/") + "/"
    df = spark.read.option("recursiveFileLookup", "true").text(base)
    path = F.regexp_extract(F.input_file_name(), r"([^/]+/[^/]+)$", 1)
    return df.select(path.alias("file_path"), F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"))


# Reference SQL (DuckDB) of the tolerant load over a ``bulk_lines`` view, used to test this module.
_SQL_PATTERNS = {"long": "[+-]?[0-9]+", "money": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}"}
_SQL_TYPES = {"long": "BIGINT", "money": "DECIMAL(7,2)", "date": "DATE"}


def parsed_lines_sql(table: str) -> str:
    """DuckDB SELECT of every line of ``table`` with its typed columns and a ``rejected`` flag."""
    layout = LAYOUTS[table]
    fields = ",\n    ".join(f"NULLIF(p[{i + 1}], '') AS f{i}" for i in range(len(layout)))
    typed, bad = [], []
    for i, (name, kind, length) in enumerate(layout):
        if kind == "text":
            typed.append(f"f{i} AS {name}")
        else:
            typed.append(f"CASE WHEN regexp_full_match(f{i}, '{_SQL_PATTERNS[kind]}') "
                         f"THEN TRY_CAST(f{i} AS {_SQL_TYPES[kind]}) END AS {name}")
        cond = f"(f{i} IS NOT NULL AND {name} IS NULL)"
        if length is not None:
            cond += f" OR (f{i} IS NOT NULL AND length(f{i}) > {length})"
        bad.append(cond)
    return f"""
SELECT *, ({' OR '.join(bad)}) AS rejected FROM (
  SELECT file_path, line_no, line, {', '.join(f"f{i}" for i in range(len(layout)))}, {', '.join(typed)} FROM (
    SELECT file_path, line_no, line,
    {fields}
    FROM (SELECT file_path, line_no, line, string_split(line, '|') AS p FROM bulk_lines
          WHERE starts_with(file_path, '{table}/'))))"""


def load_sql(table: str) -> str:
    cols = ", ".join(name for name, _, _ in LAYOUTS[table])
    return f"SELECT {cols} FROM ({parsed_lines_sql(table)}) WHERE NOT rejected"


def rejected_lines_sql() -> str:
    parts = [f"SELECT file_path, line_no, '{t}' AS table_name, line FROM ({parsed_lines_sql(t)}) WHERE rejected"
             for t in LAYOUTS]
    return "\nUNION ALL\n".join(parts)
