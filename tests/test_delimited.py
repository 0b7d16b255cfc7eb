"""Uploads of unknown layout (made-up files)."""

from __future__ import annotations

import os

import pytest

from shelfwise.sources import records
from shelfwise.sources.delimited import column_names, ingest, layouts, load_uploads
from shelfwise.sources.records import read_records


def write(folder, name, text, encoding="utf-8"):
    with open(os.path.join(folder, name), "w", encoding=encoding, newline="") as f:
        f.write(text)


def test_layouts_rejects_and_values(spark, scratch):
    write(scratch, "a.csv", 'id,name,amount\n1,"lamp, small",10.5\n2,"say ""hi""",N/A\n,,\n')
    write(scratch, "b.csv", "\ufeffMonthly upload (title line)\r\nid;name;amount\r\n3;desk;7\r\n4;NULL;8\r\n")
    write(scratch, "c.csv", "id|name|amount\n5|cup|1\n6|broken|2|extra\n7|pen|4\n")
    write(scratch, "d.csv", "")
    found = {os.path.basename(r["file"]): (r["sep"], r["header"]) for r in layouts(read_records(spark, scratch)).collect()}
    assert found == {"a.csv": (",", "id,name,amount"), "b.csv": (";", "id;name;amount"), "c.csv": ("|", "id|name|amount")}
    rows, rejects, _ = ingest(spark, scratch)
    got = {int(r["id"]): (r["name"], r["amount"]) for r in rows.collect()}
    assert got == {1: ("lamp, small", 10.5), 2: ('say "hi"', None), 3: ("desk", 7.0), 4: (None, 8.0),
                   5: ("cup", 1.0), 7: ("pen", 4.0)}
    assert dict(rows.dtypes)["amount"] == "double" and dict(rows.dtypes)["name"] == "string"
    assert [r["raw"] for r in rejects.collect()] == ["6|broken|2|extra"]


@pytest.mark.parametrize("encoding", ["utf-8", "windows-1251"])
def test_long_cyrillic_files_with_a_long_title(spark, scratch, encoding):
    """Two-byte letters fall on both even and odd offsets of a file of over 64 KB."""
    title = "".join(f"Строка заголовка {i}\n" for i in range(30))
    body = "".join(f"{i:05d};настольная лампа;{i},5\n" for i in range(4000))
    write(scratch, "even.csv", title + "код;название;цена\n" + body, encoding)
    write(scratch, "odd.csv", "x" + title + "код;название;цена\n" + body, encoding)
    rows, rejects, _ = ingest(spark, scratch)
    assert rejects.count() == 0 and rows.count() == 8000
    first = rows.orderBy("код").first()
    assert (first["код"], first["название"], first["цена"]) == ("00000", "настольная лампа", "0,5")


def test_single_column_and_odd_headers(spark, scratch):
    write(scratch, "one.csv", "name\nlamp\ndesk, white\nchair\ncup\npen\n")
    rows, rejects, _ = ingest(spark, scratch)
    assert column_names('a,,a,"b, c"', ",") == ["a", "column_2", "a_3", "b, c"]
    assert rows.columns == ["_source", "name"]
    assert {r["name"] for r in rows.collect()} | {r["raw"] for r in rejects.collect()} == {
        "lamp", "desk, white", "chair", "cup", "pen"}


def test_cells_with_line_breaks_survive(spark, scratch):
    """Also in the last cell, with blank lines and separators inside."""
    write(scratch, "a.csv", 'id,name,note\r\n9,x,"first line\r\nsecond, line\r\n\r\nend"\r\n10,"a ""b""\nc",plain\r\n11,y,\r\n')
    uploads = ingest(spark, scratch)
    assert {int(r["id"]): (r["name"], r["note"]) for r in uploads.rows.collect()} == {
        9: ("x", "first line\r\nsecond, line\r\n\r\nend"), 10: ('a "b"\nc', "plain"), 11: ("y", None)}
    assert uploads.rejects.count() == 0


def test_many_tasks_read_one_file_with_line_breaks(spark, scratch):
    """Blocks of 4 KB begin inside cells, too; records keep their order."""
    write(scratch, "a.csv", "id;note\n" + "".join(f'{i};"{"line " * (i % 9)}\n{i}\n\nend"\n' for i in range(3000)))
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for name in before:
        spark.conf.set(name, "4096")
    try:
        assert spark.read.text(scratch).select(records.F.spark_partition_id()).distinct().count() > 20
        found = read_records(spark, scratch).orderBy("line").collect()
        rows = ingest(spark, scratch).rows
        assert rows.count() == 3000
        assert rows.where("note != concat(repeat('line ', cast(id % 9 as int)), '\n', cast(id as int), '\n\nend')").count() == 0
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert [r["line"] for r in found] == [1, *range(2, 12_002, 4)]
    assert [int(r["text"].split(";")[0]) for r in found[1:]] == list(range(3000))


def test_stray_quotes_join_no_lines(spark, scratch, monkeypatch):
    write(scratch, "odd.csv", 'id,name,size\n1,pipe,2\n2,12" pipe,3\n3,rod,4\n101,"open,5\n')
    write(scratch, "even.csv", "id,name,size\n" + "".join(f'{i},5{"in" if i % 50 else chr(34)} rod,1\n' for i in range(4, 101)))
    rows, rejects, _ = ingest(spark, scratch)
    names = {int(r["id"]): r["name"] for r in rows.collect()}
    assert set(names) == set(range(1, 101))
    assert (names[2], names[50], names[51], names[100]) == ('12" pipe', '5" rod', "5in rod", '5" rod')
    assert [(r["line"], r["raw"]) for r in rejects.collect()] == [(5, '101,"open,5')]
    monkeypatch.setattr(records, "RECORD_LINES", 10)
    assert ingest(spark, scratch).rows.count() == 100


def test_encodings_titles_and_declared_types(spark, scratch):
    body = "code{0}name{0}price{0}count\n0007{0}台灯，大号{0}12.50{0}3\nNA{0}na{0}NULL{0}n/a\n0009{0} 椅子 {0}x{0}4\n"
    for number, (sep, encoding, titles) in enumerate([(",", "gbk", 20), (";", "utf-8-sig", 0), ("\t", "gbk", 1), ("|", "utf-8", 7)]):
        write(scratch, f"{number}.csv", "价目表, 三月\n" * titles + body.format(sep), encoding)
    write(scratch, "ru.csv", "code;name;price;count\n1;стол и стул;5;6\n2;Лампа;7;8\n", "windows-1251")
    uploads = ingest(spark, scratch, types={"code": "string", "price": "decimal(10,2)", "count": "bigint"}, keys=["code"])
    target = os.path.join(scratch, "loaded")
    load_uploads(uploads, target)
    rows = spark.read.parquet(f"{target}/rows")
    assert dict(rows.dtypes)["price"] == "decimal(10,2)" and dict(rows.dtypes)["count"] == "bigint"
    found = sorted((r["code"], r["name"] or "", str(r["price"]), r["count"] or 0) for r in rows.collect())
    assert found == [("0007", "台灯，大号", "12.50", 3)] * 4 + [("1", "стол и стул", "5.00", 6), ("2", "Лампа", "7.00", 8)] + [("NA", "", "None", 0)] * 4
    rejects = spark.read.parquet(f"{target}/rejects").collect()
    assert {r["reason"] for r in rejects} == {"price is no decimal(10,2)"} and len(rejects) == 4
    files = {os.path.basename(r["file"]): (r["encoding"], r["sep"], r["header_line"]) for r in spark.read.parquet(f"{target}/files").collect()}
    assert files == {"0.csv": ("gb18030", ",", 21), "1.csv": ("utf-8", ";", 1), "2.csv": ("gb18030", "\t", 2),
                     "3.csv": ("utf-8", "|", 8), "ru.csv": ("windows-1251", ";", 1)}


def test_a_record_is_parsed_once(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "w") as f:
        f.write("name,note,size\nlamp,red,1\nchair,blue,2\n")
    rows = ingest(spark, scratch).rows
    assert rows.count() == 2
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_csv") == 1
