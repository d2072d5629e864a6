"""Cafe feeds and the daily no-sales exception report.

The live and dead cafe feeds are the cafe dimension left-joined to its country
and to the catering coordinators in force, aggregated per six-digit department
prefix before the join.  The report side works on the CRM: open cafes minus
those with a sale closing on the report day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caterlink.functions.columns import (as_date, as_timestamp, concat_null_as_empty,
                                         dept_cafe_number, midnight_days_before,
                                         number_to_text)
from caterlink.operators.ranking import global_row_number
from caterlink.schemas import CAFE_RECORD_COLUMNS

JOB_SPAN = "JOB_CODE_DW_ID"
DEPT_SPAN = "DEPT_DW_ID"
COORDINATOR_TITLE = "Catering Coordinator"
DEAD_PATTERN = "%Dead%"


def assignments_as_of(spans: DataFrame, as_of) -> DataFrame:
    """Spans in force at ``as_of`` (both ends inclusive; a null end never matches),
    with ``assignment`` = job title or department code."""
    at = F.lit(as_timestamp(as_of))
    in_force = spans.where((F.col("effective_start_date") <= at)
                           & (F.col("effective_end_date") >= at))
    return in_force.select(
        "employee_dw_id", "employee_nbr", "first_name", "last_name", "span_type_code",
        "span_value",
        F.when(F.col("span_type_code") == JOB_SPAN, F.col("job_desc"))
         .when(F.col("span_type_code") == DEPT_SPAN, F.col("dept_code")).alias("assignment"))


def cafe_coordinators(spans: DataFrame, as_of) -> DataFrame:
    """Per six-digit department prefix, the sorted ``|``-joined list of current
    catering coordinators as ``first last number`` (nulls as empty)."""
    current = assignments_as_of(spans, as_of)
    jobs = current.where((F.col("span_type_code") == JOB_SPAN)
                         & (F.col("assignment") == COORDINATOR_TITLE)).select(
        "employee_dw_id",
        concat_null_as_empty("first_name", F.lit(" "), "last_name", F.lit(" "),
                             "employee_nbr").alias("entry"))
    depts = current.where(F.col("span_type_code") == DEPT_SPAN).select(
        "employee_dw_id", dept_cafe_number("assignment").alias("dept_prefix")).where(
        F.col("dept_prefix").isNotNull())
    pairs = jobs.join(depts, "employee_dw_id")
    return pairs.groupBy("dept_prefix").agg(
        F.array_join(F.sort_array(F.collect_list("entry")), "|").alias("catering_coordinators"))


def coordinators_at(moments: DataFrame, spans: DataFrame) -> DataFrame:
    """``moments`` (``transaction_num``, ``store_nbr``, ``closed_at``) with the catering
    coordinators that each store had at that instant, listed as by ``cafe_coordinators``.

    An employee's time as coordinator of a department is cut into months, but only those
    in which the store has moments.  Store and month then join as keys, so a moment is
    compared with the few spans of its own month and no store's history meets all its sales.
    """
    jobs = spans.where((F.col("span_type_code") == JOB_SPAN) & (F.col("job_desc") == COORDINATOR_TITLE)).select(
        "employee_dw_id", concat_null_as_empty("first_name", F.lit(" "), "last_name", F.lit(" "), "employee_nbr").alias("entry"),
        F.col("effective_start_date").alias("job_start"), F.col("effective_end_date").alias("job_end"))
    depts = spans.where(F.col("span_type_code") == DEPT_SPAN).select(
        "employee_dw_id", dept_cafe_number("dept_code").alias("store"), "effective_start_date", "effective_end_date")
    terms = jobs.join(depts, "employee_dw_id").where("job_end is not null and effective_end_date is not null").select(
        "store", "entry", F.greatest("job_start", "effective_start_date").alias("begin"),
        F.least("job_end", "effective_end_date").alias("end"))
    month = lambda c: F.year(c) * 12 + F.month(c)
    keyed = moments.select("transaction_num", "store_nbr", "closed_at", number_to_text("store_nbr").alias("store"),
                           month("closed_at").alias("month"))
    by_month = terms.join(keyed.select("store", "month").distinct(), "store").where(
        F.col("month").between(month("begin"), month("end")))
    held = (keyed.join(by_month, ["store", "month"]).where("closed_at between begin and end")
            .groupBy("transaction_num").agg(F.array_join(F.sort_array(F.collect_list("entry")), "|").alias("catering_coordinators")))
    return moments.select("transaction_num", "store_nbr", "closed_at").join(held, "transaction_num", "left")


def _cafe_record(cafes: DataFrame, wh_codes: DataFrame, coordinators: DataFrame) -> DataFrame:
    country = F.broadcast(wh_codes.where(F.col("dim_name") == "country").select(
        F.col("dw_id").alias("country_dw_id"), F.col("description").alias("country_name")))
    keyed = cafes.withColumn("dept_prefix", number_to_text("cafe_nbr"))
    joined = (keyed.join(country, "country_dw_id", "left")
              .join(coordinators, "dept_prefix", "left"))
    return joined.select(*[
        F.date_format(c, "yyyy-MM-dd").alias(c) if c in ("opened_date", "closed_date")
        else F.col("corporate_flag").alias("company") if c == "company"
        else F.col(c)
        for c in CAFE_RECORD_COLUMNS])


def live_cafes(cafes: DataFrame) -> DataFrame:
    """Numbered cafes whose status is known and does not contain ``Dead``."""
    return cafes.where((F.col("cafe_nbr") > 0) & ~F.col("cafe_status").like(DEAD_PATTERN))


def cafe_data(cafes: DataFrame, wh_codes: DataFrame, spans: DataFrame, as_of) -> DataFrame:
    """The live cafe feed, with each cafe's coordinators."""
    return _cafe_record(live_cafes(cafes), wh_codes, cafe_coordinators(spans, as_of))


def dead_cafes(cafes: DataFrame, wh_codes: DataFrame, spans: DataFrame, as_of,
               days: int = 7) -> DataFrame:
    """Cafes marked dead and changed since midnight ``days`` days before ``as_of``."""
    dead = cafes.where((F.col("cafe_nbr") > 0) & F.col("cafe_status").like(DEAD_PATTERN)
                       & (F.col("update_dttm") >= F.lit(midnight_days_before(as_of, days))))
    return _cafe_record(dead, wh_codes, cafe_coordinators(spans, as_of))


def open_cafes(crm_cafes: DataFrame, today) -> DataFrame:
    """CRM cafes with no close date and opened on or before ``today``."""
    return crm_cafes.where(F.col("close_date").isNull()
                           & (F.col("open_date") <= F.lit(as_date(today)))).select(
        "id", "name", "average_num_orders_ytd", "open_date")


def cafes_with_sales(open_: DataFrame, opportunities: DataFrame, day) -> DataFrame:
    """Ids of the given cafes with at least one CRM sale closing on ``day``; a
    semi-join, so many sales still give one row per cafe."""
    sold = opportunities.where(F.col("close_date") == F.lit(as_date(day))).select(
        F.col("b_c").alias("id"))
    return open_.select("id").join(sold, "id", "left_semi")


def cafes_without_sales(open_: DataFrame, opportunities: DataFrame, day) -> DataFrame:
    """Open cafes with no sale closing on ``day``, ranked busiest first
    (average descending, nulls first, then id)."""
    sold = opportunities.where(F.col("close_date") == F.lit(as_date(day))).select(
        F.col("b_c").alias("id"))
    idle = open_.join(sold, "id", "left_anti")
    return global_row_number(idle, [F.col("average_num_orders_ytd").desc_nulls_first(),
                                    F.col("id").asc()], "report_rank")


def html_escape(col) -> "F.Column":
    """Text with ``& < > " '`` replaced by HTML entities; null as empty."""
    c = F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"),
                        ("'", "&#39;")):
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c


def no_sales_columns():
    """Header and cell of each column of the no-sales report, in display order
    (the column headed "Cafe Number" shows the cafe's name)."""
    return (
        ("Cafe Number", F.col("name")),
        ("Average # of Daily Sales", F.col("average_num_orders_ytd").cast("string")),
        ("Open Date", F.date_format("open_date", "yyyy-MM-dd")),
    )


def render_html_table(rows: DataFrame, columns, order, subject: str) -> DataFrame:
    """One row: ``subject``, ``html`` and ``row_count``.

    ``columns`` is a sequence of (header, column expression); ``order`` the
    expressions that order the rows.  Each ``<tr>`` is rendered and escaped on
    the executors; only the finished row strings meet in the final aggregate,
    which must produce one document.  The header row is there even with no rows.
    """
    def cell(c):
        return F.concat(F.lit("<td>"), html_escape(c), F.lit("</td>"))

    keyed = rows.select(F.struct(*order).alias("_order"), F.concat(
        F.lit("<tr>"), *[cell(expr) for _, expr in columns], F.lit("</tr>")).alias("tr"))
    header = "<tr>" + "".join(
        "<th>" + h.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;") + "</th>"
        for h, _ in columns) + "</tr>"
    body = keyed.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_order", "tr"))),
                                 lambda x: x["tr"]), "").alias("body"))
    return body.select(
        F.lit(subject).alias("subject"),
        F.concat(F.lit("<table border=\"1\">" + header), F.coalesce("body", F.lit("")),
                 F.lit("</table>")).alias("html"),
        F.col("row_count").cast("bigint").alias("row_count"))


def render_html_report(ranked: DataFrame, today,
                       subject_prefix: str = "Cafes Without Sales for ") -> DataFrame:
    """The no-sales report: ``subject`` (with today's date), ``html`` in
    ``report_rank`` order and ``cafe_count``."""
    table = render_html_table(ranked, no_sales_columns(), [F.col("report_rank")],
                              subject_prefix + as_date(today).isoformat())
    return table.withColumnRenamed("row_count", "cafe_count")
