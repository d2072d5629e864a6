"""Cafe feeds and the no-sales report with their standard parameters.

Each ``*_SQL`` constant states the same result in plain SQL over the tables
registered as views under their own names; the tests compare the two.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caterlink.functions.columns import as_date
from caterlink.operators import cafes as ops
from caterlink.session import scratch_path
from caterlink.sources.tables import Tables

AS_OF = "2025-07-01 12:00:00"   # the moment the feeds describe
TODAY = "2025-07-01"            # the CRM report's "today"
REPORT_DAY = "2025-06-30"       # sales day checked by the report


def assignments_as_of(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return ops.assignments_as_of(Tables(spark, root).staff_spans, as_of)


def cafe_coordinators(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return ops.cafe_coordinators(Tables(spark, root).staff_spans, as_of)


def cafe_data(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return ops.cafe_data(t.cafes, t.wh_codes, t.staff_spans, as_of)


def dead_cafes(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return ops.dead_cafes(t.cafes, t.wh_codes, t.staff_spans, as_of)


def open_cafes(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    return ops.open_cafes(Tables(spark, root).crm_cafes, today)


def cafes_with_sales(spark: SparkSession, root: str, day=REPORT_DAY, today=TODAY) -> DataFrame:
    t = Tables(spark, root)
    return ops.cafes_with_sales(ops.open_cafes(t.crm_cafes, today), t.opportunities, day)


def cafes_without_sales(spark: SparkSession, root: str, day=REPORT_DAY,
                        today=TODAY) -> DataFrame:
    t = Tables(spark, root)
    return ops.cafes_without_sales(ops.open_cafes(t.crm_cafes, today), t.opportunities, day)


def cafes_without_sales_report(spark: SparkSession, root: str, today=TODAY,
                               outbox: str | None = None,
                               recipients: tuple[str, ...] = ()) -> DataFrame:
    """The daily report: open cafes with no sale yesterday, as subject and HTML.

    The finished message is written to ``outbox`` (a fresh folder under the
    checkpoint folder by default) with its recipients, for the mail relay to
    send; the written message is returned.
    """
    yesterday = as_date(today) - _dt.timedelta(days=1)
    report = ops.render_html_report(cafes_without_sales(spark, root, yesterday, today), today)
    out = outbox or scratch_path(spark, "cafes-without-sales-outbox")
    (report.withColumn("recipients", F.array(*[F.lit(r) for r in recipients]).cast("array<string>"))
     .coalesce(1).write.mode("errorifexists").json(out))
    return spark.read.schema("subject string, html string, cafe_count bigint").json(out)


# --- the same results in SQL -------------------------------------------------------------

_IN_FORCE_SQL = """
  effective_start_date <= TIMESTAMP '2025-07-01 12:00:00'
  AND effective_end_date >= TIMESTAMP '2025-07-01 12:00:00'"""

ASSIGNMENTS_AS_OF_SQL = f"""
SELECT employee_dw_id, employee_nbr, first_name, last_name, span_type_code, span_value,
       CASE span_type_code WHEN 'JOB_CODE_DW_ID' THEN job_desc
                           WHEN 'DEPT_DW_ID' THEN dept_code END AS assignment
FROM staff_spans WHERE {_IN_FORCE_SQL}"""

CAFE_COORDINATORS_SQL = f"""
WITH jobs AS (
  SELECT employee_dw_id,
         coalesce(first_name, '') || ' ' || coalesce(last_name, '') || ' '
           || coalesce(employee_nbr, '') AS entry
  FROM staff_spans
  WHERE span_type_code = 'JOB_CODE_DW_ID' AND job_desc = 'Catering Coordinator'
    AND {_IN_FORCE_SQL}),
depts AS (
  SELECT employee_dw_id, substr(dept_code, 1, 6) AS dept_prefix
  FROM staff_spans
  WHERE span_type_code = 'DEPT_DW_ID' AND regexp_full_match(substr(dept_code, 1, 6), '[0-9]{{6}}')
    AND {_IN_FORCE_SQL})
SELECT dept_prefix, string_agg(entry, '|' ORDER BY entry COLLATE "C") AS catering_coordinators
FROM jobs JOIN depts USING (employee_dw_id)
GROUP BY dept_prefix"""

_CAFE_RECORD_SQL = f"""
WITH coord AS ({CAFE_COORDINATORS_SQL})
SELECT c.cafe_dw_id, c.cafe_nbr, c.cafe_name, c.cafe_email,
       strftime(c.opened_date, '%Y-%m-%d') AS opened_date,
       strftime(c.closed_date, '%Y-%m-%d') AS closed_date, c.cafe_status,
       c.corporate_flag AS company, c.franchise, c.address, c.city, c.state_code,
       c.postal_code, k.description AS country_name, c.phone_nbr, c.region_name,
       c.market_name, c.district_mgrname, c.cafe_manager, coord.catering_coordinators,
       c.price_tier_code, c.district_mgremail
FROM cafes c
LEFT JOIN wh_codes k ON k.dim_name = 'country' AND k.dw_id = c.country_dw_id
LEFT JOIN coord ON coord.dept_prefix = CAST(c.cafe_nbr AS VARCHAR)
WHERE c.cafe_nbr > 0"""

CAFE_DATA_SQL = _CAFE_RECORD_SQL + " AND c.cafe_status NOT LIKE '%Dead%'"

DEAD_CAFES_SQL = (_CAFE_RECORD_SQL + " AND c.cafe_status LIKE '%Dead%'"
                  " AND c.update_dttm >= TIMESTAMP '2025-06-24 00:00:00'")

OPEN_CAFES_SQL = """
SELECT id, name, average_num_orders_ytd, open_date FROM crm_cafes
WHERE close_date IS NULL AND open_date <= DATE '2025-07-01'"""

CAFES_WITH_SALES_SQL = f"""
SELECT id FROM ({OPEN_CAFES_SQL}) o
WHERE id IN (SELECT b_c FROM opportunities WHERE close_date = DATE '2025-06-30')"""

CAFES_WITHOUT_SALES_SQL = f"""
SELECT *, row_number() OVER (ORDER BY average_num_orders_ytd DESC NULLS FIRST, id)
          AS report_rank
FROM ({OPEN_CAFES_SQL}) o
WHERE id NOT IN (SELECT b_c FROM opportunities
                 WHERE close_date = DATE '2025-06-30' AND b_c IS NOT NULL)"""
