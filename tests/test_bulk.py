"""Tolerant pipe-delimited loads: ragged rows, bad values, text lengths, file round trip."""

import os
from decimal import Decimal

import datetime as dt

from vaultmart.sources import delimited


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


def test_short_long_and_bad_rows(spark):
    item = "|".join(["7", "AAAAAAAAAAAAAAAA", "2000-01-01", "", "desc", "1.50", "0.75", "3", "brand", "4", "class",
                     "5", "cat", "6", "man", "M", "f", "red", "Each", "box", "9", "name"]) + "|"
    rows = [
        ("item/a.dat", 1, item),                                  # full row with trailing '|'
        ("item/a.dat", 2, "8|BBBB|2000-01-01|"),                  # short row: padded with NULLs
        ("item/a.dat", 3, item + "extra|more|"),                  # long row: extra fields dropped
        ("item/a.dat", 4, item.replace("|1.50|", "|n/a|", 1)),    # bad number: rejected
        ("item/a.dat", 5, item.replace("AAAAAAAAAAAAAAAA", "A" * 17, 1)),  # text over its length: rejected
        ("item/b.dat", 1, item.replace("2000-01-01", "2000-13-45", 1)),   # bad date: rejected
        ("store_sales/x.dat", 1, "1|2|3|"),
    ]
    lines = _lines(spark, rows)
    loaded = delimited.load_tolerant(lines, "item").orderBy("i_item_sk").collect()
    assert len(loaded) == 3
    assert loaded[0].i_current_price == Decimal("1.50") and loaded[0].i_rec_end_date is None
    assert loaded[-1].i_item_sk == 8 and loaded[-1].i_item_desc is None
    rejects = {(r.file_path, r.line_no, r.table_name) for r in delimited.rejected_lines(lines).collect()}
    assert rejects == {("item/a.dat", 4, "item"), ("item/a.dat", 5, "item"), ("item/b.dat", 1, "item")}
    counts = {r.table_name: (r.loaded, r.rejected) for r in delimited.load_counts(lines).collect()}
    assert counts["item"] == (3, 3) and counts["store_sales"] == (1, 0) and counts["date_dim"] == (0, 0)


def test_preview_takes_first_fields_of_five_lines(spark):
    rows = [("store_sales/x.dat", i, f"{i % 3}|a||b") for i in range(1, 10)]
    out = delimited.preview(_lines(spark, rows)).collect()
    assert len(out) == 5
    assert {(r.c0, r.c1, r.c2, r.c3, r.c4) for r in out} == {(str(i), "a", None, "b", None) for i in range(3)}


def test_files_round_trip(spark, workdir):
    os.makedirs(f"{workdir}/customer")
    text = ["1|AAAAAAAAAAAAAAAB|1|2|3|4|5|Mr.|Ann|Lee|Y|1|2|1980|NORWAY|login|ann@example.test|7|", "2|X|"]
    with open(f"{workdir}/customer/part-0.dat", "w") as fh:
        fh.write("\n".join(text) + "\n")
    lines = delimited.read_delimited_dir(spark, workdir)
    loaded = delimited.load_tolerant(lines, "customer").orderBy("c_customer_sk").collect()
    assert [r.c_customer_sk for r in loaded] == [1, 2]
    assert loaded[0].c_email_address == "ann@example.test" and loaded[1].c_first_name is None
