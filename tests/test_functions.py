import datetime as dt

from pyspark.sql import functions as F

from caterlink.functions import columns as X
from caterlink.sources.tables import SchemaMismatch, check_schema
from caterlink import schemas


def test_column_helpers(spark):
    df = spark.createDataFrame([("2025/6/1:3:05:00PM", "2025/6/1", 20250630, "123456-CAT", None)],
                               "stamp string, d string, day bigint, dept string, n string")
    row = df.select(
        X.parse_run_timestamp("stamp").alias("ts"), X.parse_date("d").alias("d"),
        X.business_day("day").alias("bd"), X.dept_cafe_number("dept").alias("prefix"),
        X.dept_cafe_number(F.lit("12-CAT")).alias("short"),
        X.concat_null_as_empty(F.lit("a"), F.lit(" "), "n", F.lit(" "), F.lit("b")).alias("c"),
        X.number_to_text(F.lit(12).cast("decimal(18,2)")).alias("t"),
        X.whole_number_text(F.lit(" 042 ")).alias("w"), X.whole_number_text(F.lit("4.2")).alias("x"),
        X.decode(F.lit("LOADED"), {"LOADED": "Success"}, "other").alias("dec"),
    ).first()
    assert row.ts == dt.datetime(2025, 6, 1, 15, 5)
    assert row.d == dt.date(2025, 6, 1) and row.bd == dt.date(2025, 6, 30)
    assert row.prefix == "123456" and row.short is None
    assert row.c == "a  b" and row.t == "12" and row.w == 42 and row.x is None
    assert row.dec == "Success"
    assert X.midnight_days_before("2025-07-01 12:00:00", 7) == dt.datetime(2025, 6, 24)


def test_schema_check_names_the_column(spark):
    declared = schemas.schema_of("wh_codes")
    wrong = spark.createDataFrame([], "dim_name string, dw_id int, code string, description string")
    try:
        check_schema("wh_codes", wrong.schema, declared)
    except SchemaMismatch as e:
        assert "dw_id" in str(e)
    else:
        raise AssertionError("a mistyped column must fail")
    missing = spark.createDataFrame([], "dim_name string, dw_id bigint, code string")
    try:
        check_schema("wh_codes", missing.schema, declared)
    except SchemaMismatch as e:
        assert "description" in str(e)
    else:
        raise AssertionError("a missing column must fail")


def test_load_star_schema_counts(spark, sf001):
    from caterlink.sources.tables import load_star_schema
    rows = {r.table_name: (r.row_count, r.column_count) for r in load_star_schema(spark, sf001).collect()}
    assert rows["wh_codes"] == (342, 4) and len(rows) == 12


def test_jdbc_options_need_bounds():
    from caterlink.sources.remote import jdbc_options
    opts = jdbc_options("jdbc:x", "t", "id", 1, 100, 4)
    assert opts["numPartitions"] == "4" and opts["partitionColumn"] == "id"
    try:
        jdbc_options("jdbc:x", "t", "id")
    except ValueError:
        pass
    else:
        raise AssertionError("a partitioned read without bounds must fail")
