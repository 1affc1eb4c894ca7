"""Readers and writers on small files the tests write themselves; every row in
them is made up for the test."""

import json
import os

from paddock.sinks.writers import write_parquet_partitioned
from paddock.sources import readers, schemas


def test_csv_header_keeps_text_and_binds_by_position(spark, scratch):
    path = os.path.join(scratch, "circuits.csv")
    with open(path, "w") as fh:
        fh.write("id,ref,name,loc,country,lat,lng,alt,url\n")
        fh.write('1,r1,Ring,"Town, North ",\\N,1.5,2.5,abc,u\n')
        fh.write("2,r2,Park\n")
    rows = readers.read_csv_header(spark, path, schemas.CIRCUITS).orderBy("circuitId").collect()
    assert rows[0].location == "Town, North " and rows[0].country == "\\N" and rows[0].alt is None
    assert rows[1].name == "Park" and rows[1].lat is None


def test_json_quoted_number_is_null(spark, scratch):
    path = os.path.join(scratch, "c.json")
    with open(path, "w") as fh:
        fh.write(json.dumps({"constructorId": "7", "name": "Q"}) + "\n")
        fh.write(json.dumps({"constructorId": 8, "name": 23.1}) + "\n")
    rows = readers.read_json_lines(spark, path, schemas.CONSTRUCTORS_DDL).collect()
    assert rows[0].constructorId is None and rows[1].name == "23.1"


def test_multiline_arrays_give_one_row_per_element(spark, scratch):
    folder = os.path.join(scratch, "file_date=2021-03-21")
    os.makedirs(folder)
    for i in range(2):
        with open(os.path.join(folder, f"part{i}.json"), "w") as fh:
            fh.write("[\n" + ",\n".join(json.dumps({"qualifyId": 10 * i + k, "q1": "", "q2": "\\N"})
                                         for k in range(3)) + "\n]\n")
    df = readers.read_json_multiline(spark, scratch, schemas.QUALIFYING)
    df = df.withColumn("file_date", readers.delivery_date_of_file())
    rows = df.collect()
    assert len(rows) == 6 and all(r.qualifyId is not None for r in rows)
    assert {r.file_date for r in rows} == {"2021-03-21"} and rows[0].q1 == "" and rows[0].q3 is None


def test_partitioned_overwrite_removes_absent_partitions(spark, scratch):
    path = os.path.join(scratch, "t")
    write_parquet_partitioned(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), path, "k")
    write_parquet_partitioned(spark.createDataFrame([(3, "c")], "k int, v string"), path, "k")
    assert sorted(r.k for r in spark.read.parquet(path).collect()) == [3]


def test_the_delivery_date_is_matched_once_for_each_row(spark, scratch):
    os.makedirs(f"{scratch}/2021-03-21")
    with open(f"{scratch}/2021-03-21/laps.csv", "w") as fh:
        fh.write("1,2,3,4,1:30.0,90000\n")
    dated = readers.read_csv_folder(spark, scratch, schemas.LAP_TIMES).select(readers.delivery_date_of_file().alias("date"))
    plan = dated._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(") == 1
    assert dated.first().date == "2021-03-21"
