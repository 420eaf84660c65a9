"""Text functions, layer tables, API payloads and file readers on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from strata.operators import cleaning
from strata.sources.files import read_csv, read_json
from strata.sources.layers import LayerStore


def test_mask_pii(spark):
    # Made-up personal data for the test.
    df = spark.createDataFrame(
        [("Ana Lima", " ANA@Example.com", 85432.1), ("Ana Lima", "ana@example.com ", float("nan")), (None, None, None)],
        "name string, email string, salary double",
    )
    out = cleaning.mask_pii(df).collect()
    assert out[0]["name"] == "A** L***"
    assert out[0]["email"] == out[1]["email"] and len(out[0]["email"]) == 64
    assert out[0]["salary"] == 80000.0
    assert out[2]["name"] is None and out[2]["email"] is None


def test_redaction_counts_each_replacement(spark):
    # Made-up comments with invented contact data.
    df = spark.createDataFrame(
        [(1, "mail ana.lima@corp.example.org or call +55 (11) 91234-5678, cpf 123.456.789-09"), (2, None), (3, "nada")],
        "id int, c string",
    )
    out = {r["id"]: (r["red"], r["n"]) for r in cleaning.redact_text(df, "c", "red", "n").collect()}
    assert out[1] == ("mail [EMAIL] or call [PHONE], cpf [CPF]", 3)
    assert out[2] == (None, 0)
    assert out[3] == ("nada", 0)


def test_layer_store_modes_and_unknown_layer(spark, scratch):
    store = LayerStore.under(scratch)
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    store.write(df, "gold", "t")
    store.write(df, "gold", "t", mode="append")
    store.write(df, "gold", "t", mode="ignore")
    with pytest.raises(Exception):
        store.write(df, "gold", "t", mode="error")
    assert store.read(spark, "gold", "t").count() == 2
    with pytest.raises(ValueError, match="platinum"):
        store.write(df, "platinum", "t")
    with pytest.raises(ValueError, match="platinum"):
        store.read(spark, "platinum", "t")


def test_partitioned_write_round_trips_null_keys(spark, scratch):
    store = LayerStore.under(scratch)
    df = spark.createDataFrame([(1, None), (2, 7), (3, 7)], "id bigint, part int")
    store.write(df, "silver", "p", partition_by=["part"])
    back = store.read(spark, "silver", "p", schema=df.schema).select(*df.columns)
    assert sorted(tuple(r) for r in back.collect()) == [(1, None), (2, 7), (3, 7)]
    assert dict(back.dtypes)["part"] == "int"


# Made-up API bodies: a page, a cut-off page, an error, an empty page and plain text.
BODIES = [
    (1, 200, '{"page": 1, "data": [{"employeeId": 7, "fullName": "Zé", "contact": {"email": null, "phones": ["+55 1"]},'
             ' "department": {"id": 101, "name": "Finance"}, "salary": "85.000,50", "hireDate": "2020-01-02", "active": true},'
             ' {"employeeId": 8, "salary": 1234.5, "hireDate": "02/01/2020", "extra": 1}]}'),
    (2, 200, '{"page": 2, "data": [{"employeeId": 9'),
    (3, 429, '{"error": "slow down", "retryAfter": 30}'),
    (4, 200, '{"page": 3, "data": []}'),
    (5, 500, "Internal Server Error"),
    (6, 200, None),
    (7, 200, '{"page": 1, "data": [{"employeeId": 7, "fullName": "Zé", "contact": {"email": null, "phones": ["+55 1"]},'
             ' "department": {"id": 101, "name": "Finance"}, "salary": "85.000,50", "hireDate": "2020-01-02", "active": true},'
             ' {"employeeId": 8, "salary": 1234.5, "hireDate": "02/01/2020", "extra": 1}]}'),
]


def test_csv_reader_keeps_white_space_and_nulls_bad_fields(spark, scratch):
    path = f"{scratch}/x.csv"
    with open(path, "w") as fh:
        fh.write('id,name,amount\n1," padded ",1.5\n2,,n/a\n')
    inferred = read_csv(spark, path).collect()
    assert inferred[0]["name"] == " padded " and inferred[1]["name"] is None
    typed = read_csv(spark, path, schema="id bigint, name string, amount double").collect()
    assert typed[1]["amount"] is None and typed[1]["id"] == 2


def test_json_reader_infers_sorted_columns(spark, scratch):
    path = f"{scratch}/x.json"
    with open(path, "w") as fh:
        fh.write('{"b": 1, "a": "x"}\n{"a": "y"}\n')
    df = read_json(spark, path)
    assert df.columns == ["a", "b"] and dict(df.dtypes)["b"] == "bigint"
    assert df.where(F.col("b").isNull()).count() == 1
