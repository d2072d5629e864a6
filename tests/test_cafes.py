import datetime as dt
import decimal
import html

import pytest

from caterlink.operators import cafes as ops
from caterlink.plans import cafes
from tests.oracle import assert_same

QUERIES = ["assignments_as_of", "cafe_coordinators", "cafe_data", "dead_cafes", "open_cafes",
           "cafes_with_sales", "cafes_without_sales"]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, name, scale, request):
    root = request.getfixturevalue(scale)
    assert_same(getattr(cafes, name)(spark, root), root, getattr(cafes, name.upper() + "_SQL"))


CRM_CAFES = "id string, name string, average_num_orders_ytd decimal(18,2), open_date date, close_date date"
SALES = "b_c string, close_date date, stage_name string"


def test_only_the_cafe_without_sales_is_listed(spark):
    today = dt.date(2025, 7, 1)
    crm = spark.createDataFrame([("c1", "Test Cafe1", None, today - dt.timedelta(days=30), None),
                                 ("c2", "Test Cafe2", None, today, None)], CRM_CAFES)
    sold = spark.createDataFrame([("c1", today, "Closed Won")] * 10, SALES)
    rows = ops.cafes_without_sales(ops.open_cafes(crm, today), sold, today).collect()
    assert [(r.name, r.report_rank) for r in rows] == [("Test Cafe2", 1)]


def test_future_close_date_excludes_and_opened_today_is_listed(spark):
    today = dt.date(2025, 7, 1)
    crm = spark.createDataFrame([
        ("a", "Closing later", None, dt.date(2020, 1, 1), dt.date(2030, 1, 1)),
        ("b", "Opened today", None, today, None),
        ("c", "No open date", None, None, None)], CRM_CAFES)
    open_ = ops.open_cafes(crm, today)
    assert [r.id for r in open_.collect()] == ["b"]


D5, D9 = decimal.Decimal("5.00"), decimal.Decimal("9.00")


def test_report_ranks_nulls_first_then_id(spark):
    crm = spark.createDataFrame([
        ("b", "B", D5, dt.date(2020, 1, 1), None), ("a", "A", None, dt.date(2020, 1, 1), None),
        ("c", "C", D5, dt.date(2020, 1, 1), None), ("d", "D <&>", D9, dt.date(2020, 1, 1), None)],
        CRM_CAFES)
    ranked = ops.cafes_without_sales(ops.open_cafes(crm, "2025-07-01"),
                                     spark.createDataFrame([], SALES), "2025-06-30")
    assert [r.id for r in ranked.orderBy("report_rank").collect()] == ["a", "d", "b", "c"]
    report = ops.render_html_report(ranked, "2025-07-01").first()
    assert report.cafe_count == 4 and html.escape("D <&>", quote=True) in report.html
    assert report.html.index("<td>A</td>") < report.html.index("<td>D")


def test_empty_report_has_only_the_header(spark):
    empty = spark.createDataFrame([], CRM_CAFES + ", report_rank bigint")
    report = ops.render_html_report(empty, "2025-07-01").first()
    assert report.cafe_count == 0
    assert "Cafe Number" in report.html and "<td>" not in report.html
    assert report.subject.startswith("Cafes Without Sales for ")


SPANS = ("employee_dw_id bigint, employee_nbr string, first_name string, last_name string, "
         "span_type_code string, span_value bigint, job_desc string, dept_code string, "
         "effective_start_date timestamp_ntz, effective_end_date timestamp_ntz")


def test_coordinator_entries(spark):
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(9999, 12, 31)
    as_of = dt.datetime(2025, 7, 1, 12)
    spans = spark.createDataFrame([
        (1, "E1", "Ann", None, "JOB_CODE_DW_ID", 1, "Catering Coordinator", None, t0, t1),
        (1, "E1", "Ann", None, "DEPT_DW_ID", 2, None, "000012-CAT", t0, t1),
        (1, "E1", "Ann", None, "DEPT_DW_ID", 3, None, "000012-OPS", t0, t1),
        (2, "E2", "Bo", "Li", "JOB_CODE_DW_ID", 1, "Catering Coordinator", None, t0, None),
        (2, "E2", "Bo", "Li", "DEPT_DW_ID", 2, None, "000012-CAT", t0, t1),
        (3, "E3", "Cy", "Ng", "JOB_CODE_DW_ID", 1, "catering coordinator", None, t0, t1),
        (3, "E3", "Cy", "Ng", "DEPT_DW_ID", 2, None, "12-CAT", t0, t1)], SPANS)
    rows = ops.cafe_coordinators(spans, as_of).collect()
    assert [(r.dept_prefix, r.catering_coordinators) for r in rows] == [
        ("000012", "Ann  E1|Ann  E1")]
