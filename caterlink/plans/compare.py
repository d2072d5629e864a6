"""Compare extracts and their scheduled exports, with standard parameters.

Each ``*_SQL`` constant states the same result in plain SQL over the tables
registered as views under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caterlink.operators import compare as ops
from caterlink.operators.delivery import deliver_in_batches
from caterlink.session import scratch_path
from caterlink.sources.incremental import modified_last_n_days as _recent
from caterlink.sources.query import extract_by_query as _by_query
from caterlink.sources.tables import Tables

AS_OF = "2025-07-01 12:00:00"
BATCH_SIZE = 50


def modified_last_n_days(spark: SparkSession, root: str, as_of=AS_OF, days: int = 7) -> DataFrame:
    orgs = Tables(spark, root).organisations
    return _recent(orgs, "last_modified_date", as_of, days).select("id", "last_modified_date")


def compare_orgs(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return ops.compare_orgs(Tables(spark, root).organisations, as_of)


def compare_cafes(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return ops.compare_cafes(Tables(spark, root).authorisations, as_of)


def compare_users(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return ops.compare_users(Tables(spark, root).authorisations, as_of)


def unpivot_contacts(spark: SparkSession, root: str) -> DataFrame:
    return ops.unpivot_contacts(Tables(spark, root).organisations)


def compare_export(spark: SparkSession, extract: DataFrame, out_path: str | None,
                   label: str, batch_size: int = BATCH_SIZE, send=None) -> DataFrame:
    """Hand one extract's payloads to the comparer in batches of ``batch_size``.

    By default they are written, with their batch number, as JSON lines where the
    comparer reads them, and the written payloads (id, payload) are returned.  With ``send`` each
    batch goes to a live endpoint instead and the delivery outcomes are returned;
    they are checkpointed, so reading them again sends nothing.
    """
    if send is not None:
        return deliver_in_batches(ops.to_payload(extract), send, "id", batch_size).checkpoint()
    out = out_path or scratch_path(spark, label)
    ops.write_payload_batches(ops.to_payload(extract), out, batch_size)
    return spark.read.schema("id string, payload string").json(out)


def organisation_compare_export(spark: SparkSession, root: str, as_of=AS_OF,
                                out_path: str | None = None) -> DataFrame:
    return compare_export(spark, compare_orgs(spark, root, as_of), out_path, "organisation-compare")


def authorised_cafe_compare_export(spark: SparkSession, root: str, as_of=AS_OF,
                                   out_path: str | None = None) -> DataFrame:
    return compare_export(spark, compare_cafes(spark, root, as_of), out_path,
                          "authorised-cafe-compare")


def authorised_user_compare_export(spark: SparkSession, root: str, as_of=AS_OF,
                                   out_path: str | None = None) -> DataFrame:
    return compare_export(spark, compare_users(spark, root, as_of), out_path,
                          "authorised-user-compare")


# A caller's replacement for the organisation extract: the default filter without
# the finance-id test, written as Spark SQL over the CRM tables.
ORGANISATIONS_WITHOUT_FINANCE_TEST = """
SELECT * FROM organisations
WHERE last_modified_date >= TIMESTAMP_NTZ '2025-06-24 00:00:00'
  AND last_modified_date < TIMESTAMP_NTZ '2025-07-02 00:00:00'
  AND (status IS NULL OR lower(status) NOT IN ('rejected', 'requested'))"""


def extract_by_query(spark: SparkSession, root: str,
                     query: str = ORGANISATIONS_WITHOUT_FINANCE_TEST) -> DataFrame:
    """Run a caller-supplied Spark SQL extract over the CRM tables."""
    t = Tables(spark, root)
    return _by_query(spark, query, {"organisations": t.organisations,
                                    "authorisations": t.authorisations})


# --- the same results in SQL -------------------------------------------------------------

_WINDOW_SQL = """last_modified_date >= TIMESTAMP '2025-06-24 00:00:00'
  AND last_modified_date < TIMESTAMP '2025-07-02 00:00:00'"""

MODIFIED_LAST_N_DAYS_SQL = f"SELECT id, last_modified_date FROM organisations WHERE {_WINDOW_SQL}"

COMPARE_ORGS_SQL = f"""
SELECT * FROM organisations WHERE {_WINDOW_SQL}
  AND (status IS NULL OR lower(status) NOT IN ('rejected', 'requested'))
  AND cca_oracle_id IS NOT NULL"""

COMPARE_CAFES_SQL = f"""
SELECT id, cafe_oracle_id, cafe_number, cca_number, status, cca_organization_name,
       last_modified_date
FROM authorisations WHERE {_WINDOW_SQL}
  AND record_type = 'CAFE' AND lower(status) IN ('active', 'inactive')"""

COMPARE_USERS_SQL = f"""
SELECT id, status, first_name, last_name, account, user_oracle_id, cca_number,
       ccd_account_number, last_modified_date
FROM authorisations WHERE {_WINDOW_SQL}
  AND record_type = 'USER' AND lower(status) IN ('active', 'inactive')
  AND user_oracle_id IS NOT NULL"""

UNPIVOT_CONTACTS_SQL = """
SELECT * FROM (
  SELECT id, 0 AS slot, contact_name AS name, contact_email AS email, contact_phone AS phone,
         email_invoices_to_contact AS email_invoices FROM organisations
  UNION ALL
  SELECT id, 1, additional_contact_name_1, additional_contact_email_1,
         additional_contact_phone_1, email_invoices_to_additional_contact_1 FROM organisations
  UNION ALL
  SELECT id, 2, additional_contact_name_2, additional_contact_email_2,
         additional_contact_phone_2, email_invoices_to_additional_contact_2 FROM organisations
  UNION ALL
  SELECT id, 3, additional_contact_name_3, additional_contact_email_3,
         additional_contact_phone_3, email_invoices_to_additional_contact_3 FROM organisations
  UNION ALL
  SELECT id, 4, additional_contact_name_4, additional_contact_email_4,
         additional_contact_phone_4, email_invoices_to_additional_contact_4 FROM organisations)
WHERE coalesce(name, '') <> '' OR coalesce(email, '') <> '' OR coalesce(phone, '') <> ''"""

# The default caller query of extract_by_query, in plain SQL.
EXTRACT_BY_QUERY_SQL = f"""
SELECT * FROM organisations WHERE {_WINDOW_SQL}
  AND (status IS NULL OR lower(status) NOT IN ('rejected', 'requested'))"""
