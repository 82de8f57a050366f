"""Directory readers give the raw-row shape, exact positions included; loads run on them."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from arbor.functions.columns import post_time
from arbor.plans import loads
from arbor.sources import files, mixed
from tests.fixtures import GOLDEN_LINES, GOLDEN_META, GOLDEN_TEXTS


def make_dirs(root):
    info, text, meta = (os.path.join(root, d) for d in ("comment_info", "comment_text", "post_meta"))
    for d in (info, text, meta, os.path.join(info, "p1")):
        os.makedirs(d, exist_ok=True)
    with open(os.path.join(info, "a.json"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(GOLDEN_LINES) + "\n")
    with open(os.path.join(info, "p1", "b.json"), "w", encoding="utf-8") as fh:
        fh.write(GOLDEN_LINES[1] + "\n\n" + GOLDEN_LINES[3] + "\n")
    with open(os.path.join(info, "skip.txt"), "w", encoding="utf-8") as fh:
        fh.write(GOLDEN_LINES[0] + "\n")
    with open(os.path.join(text, "a.csv"), "w", encoding="utf-8", newline="") as fh:
        writer = csv.writer(fh)
        writer.writerow(["h_id", "message"])
        for h, m in GOLDEN_TEXTS:
            writer.writerow([h, m])
        writer.writerow(["007", "  padded, with comma  "])
    with open(os.path.join(text, "b.CSV"), "w", encoding="utf-8") as fh:
        fh.write("h_id,message\nskipped,row\n")
    pd.DataFrame(GOLDEN_META, columns=["created_time", "type", "post_h_id", "page_h_id", "name_h_id"]).to_parquet(
        os.path.join(meta, "a.parquet"))
    return info, text, meta


def test_thread_files_keep_line_numbers(spark, scratch):
    info, _, _ = make_dirs(scratch)
    rows = files.read_thread_files(spark, info).collect()
    a = sorted((r.line_no, r.line) for r in rows if r.src_file.endswith("/a.json"))
    assert a == [(i + 1, line) for i, line in enumerate(GOLDEN_LINES)]
    b = sorted((r.line_no, r.line) for r in rows if r.src_file.endswith("/b.json"))
    assert b == [(1, GOLDEN_LINES[1]), (2, ""), (3, GOLDEN_LINES[3])]
    assert any(r.src_file.endswith("skip.txt") for r in rows)
    assert all(r.landed_at is not None for r in rows)


def test_text_files_read_by_header_without_typing(spark, scratch):
    _, text, _ = make_dirs(scratch)
    rows = sorted((r.row_no, r.h_id, r.message) for r in files.read_text_files(spark, text).collect())
    expected = [(i + 1, h, m if m != "" else None) for i, (h, m) in enumerate(GOLDEN_TEXTS)]
    assert rows[:len(GOLDEN_TEXTS)] == expected
    assert rows[-1] == (len(GOLDEN_TEXTS) + 1, "007", "  padded, with comma  ")


def test_meta_files_with_nanosecond_times(spark, scratch):
    folder = os.path.join(scratch, "nanos")
    os.makedirs(folder)
    times = pd.Series(["2018-01-10 08:00:00", None], dtype="datetime64[ns]")
    pd.DataFrame({"created_time": times, "type": ["v", "p"]}).to_parquet(os.path.join(folder, "a.parquet"))
    rows = files.read_meta_files(spark, folder).orderBy("row_no").collect()
    assert [(r.created_time, r.type) for r in rows] == [("2018-01-10 08:00:00", "v"), (None, "p")]


def test_load_all_from_files(spark, scratch):
    info, text, meta = make_dirs(scratch)
    out = {r.table_name: r.rows_loaded for r in loads.load_all(
        spark, text, info, meta, location=os.path.join(scratch, "tables"), from_files=True).collect()}
    # 13 rows from a.json; b.json repeats the second line (deduplicated) and a placeholder (deduplicated)
    assert out == {"comment_text": len(GOLDEN_TEXTS) + 1, "comment_info": 13, "post_meta": 3}
    rejects = spark.read.parquet(os.path.join(scratch, "tables", "comment_info_rejects")) if os.path.isdir(
        os.path.join(scratch, "tables", "comment_info_rejects")) else spark.table("comment_info_rejects")
    assert {(os.path.basename(r.src_file), r.line_no, r.reason) for r in rejects.collect()} >= {
        ("a.json", 6, "malformed_line"), ("a.json", 7, "malformed_line")}


def test_a_failed_load_is_reported_and_leaves_the_others(spark, scratch, caplog):
    info, text, _ = make_dirs(scratch)
    out = {r.table_name: r.rows_loaded for r in loads.load_all(
        spark, text, info, os.path.join(scratch, "absent"), location=os.path.join(scratch, "more"), from_files=True).collect()}
    assert out == {"comment_text": len(GOLDEN_TEXTS) + 1, "comment_info": 13, "post_meta": None}
    assert "the load of post_meta failed" in caplog.text


def test_a_file_of_many_blocks_is_numbered_across_them(spark, scratch):
    lines = [f"line {i}" for i in range(5000)]
    with open(f"{scratch}/a.json", "w", encoding="utf-8") as file:
        file.write("\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = files.read_thread_files(spark, scratch).select("line_no", "line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, rows)) == [(i + 1, line) for i, line in enumerate(lines)]


def test_csv_files_are_read_by_column_name(spark, scratch):
    # File contents made up for this test.
    files = {"a.csv": 'h_id,message\r\n007,"a, ""b""\nc"\r\n', "b [1].csv": "message,h_id\n  x  ,2\nNA,3\n", "c.csv": '﻿n,message,at,h_id\n1,"é 🦒",now,4\n',
             "d.CSV": "h_id,message\n5,no\n", "empty.csv": ""}
    for name, text in files.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    os.mkdir(f"{scratch}/deeper")
    with open(f"{scratch}/deeper/e.csv", "w", encoding="utf-8") as file:
        file.write("h_id,message\n6,deep\n")
    found = {(r.h_id, r.message) for r in mixed.read_texts(spark, scratch).collect()}
    assert found == {("007", 'a, "b"\nc'), ("2", "  x  "), ("3", "NA"), ("4", "é 🦒")}
    assert ("6", "deep") in {(r.h_id, r.message) for r in mixed.read_texts(spark, scratch, subfolders=True).collect()}
    with open(f"{scratch}/f.csv", "w", encoding="utf-8") as file:
        file.write("id,message\n6,no id\n")
    with pytest.raises(ValueError, match="h_id"):
        mixed.read_texts(spark, scratch)


def test_parquet_files_of_different_time_types_are_read_together(spark, scratch):
    noon = dt.datetime(2018, 1, 10, 12)
    ids = pa.array(["p"])
    pq.write_table(pa.table({"created_time": ["2018-01-10T12:00:00Z"], "post_h_id": ids, "type": ["v"], "page_h_id": ids, "name_h_id": ids}), f"{scratch}/a.parquet")
    pq.write_table(pa.table({"row_no": [1], "created_time": pa.array([noon], pa.timestamp("ns")), "post_h_id": ids}), f"{scratch}/b.parquet")
    pq.write_table(pa.table({"post_h_id": ids, "created_time": pa.array([noon], pa.timestamp("us", "UTC"))}), f"{scratch}/c.parquet")
    rows = mixed.read_records(spark, scratch).select("post_h_id", post_time(F.col("created_time")).alias("at"), "name_h_id").collect()
    assert sorted(map(tuple, rows), key=str) == [("p", noon, "p"), ("p", noon, None), ("p", noon, None)]
