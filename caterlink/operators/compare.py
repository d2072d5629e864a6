"""CRM extracts handed to the finance comparer.

Each extract keeps records changed in the last seven days (through the end of
the ``as_of`` day) and applies the CRM's case-insensitive status tests, where
a null status fails an equality test but passes an inequality test.  Payloads
are JSON objects built with ``to_json`` on the executors, nulls kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caterlink.schemas import ORGANISATION_COLUMNS
from caterlink.sources.incremental import modified_last_n_days

EXCLUDED_ORG_STATUSES = ("rejected", "requested")   # lower-cased
LIVE_AUTH_STATUSES = ("active", "inactive")         # lower-cased
AUTH_CAFE_COLUMNS = ("id", "cafe_oracle_id", "cafe_number", "cca_number", "status",
                     "cca_organization_name", "last_modified_date")
AUTH_USER_COLUMNS = ("id", "status", "first_name", "last_name", "account", "user_oracle_id",
                     "cca_number", "ccd_account_number", "last_modified_date")
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


def status_in(col: str, values: Iterable[str]) -> Column:
    """Case-insensitive equality with any of ``values``; null fails."""
    return F.lower(F.col(col)).isin(*values)


def status_not_in(col: str, values: Iterable[str]) -> Column:
    """Case-insensitive inequality with all ``values``; null passes."""
    return F.col(col).isNull() | ~F.lower(F.col(col)).isin(*values)


def compare_orgs(orgs: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Changed organisations, neither rejected nor requested, with a finance id."""
    recent = modified_last_n_days(orgs, "last_modified_date", as_of, days)
    return recent.where(status_not_in("status", EXCLUDED_ORG_STATUSES)
                        & F.col("cca_oracle_id").isNotNull()).select(*ORGANISATION_COLUMNS)


def compare_cafes(auths: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Changed authorised cafes that are active or inactive (no finance-id test)."""
    recent = modified_last_n_days(auths, "last_modified_date", as_of, days)
    return recent.where((F.col("record_type") == "CAFE")
                        & status_in("status", LIVE_AUTH_STATUSES)).select(*AUTH_CAFE_COLUMNS)


def compare_users(auths: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Changed authorised users that are active or inactive and carry a finance id."""
    recent = modified_last_n_days(auths, "last_modified_date", as_of, days)
    return recent.where((F.col("record_type") == "USER")
                        & status_in("status", LIVE_AUTH_STATUSES)
                        & F.col("user_oracle_id").isNotNull()).select(*AUTH_USER_COLUMNS)


def resolve_field(df: DataFrame, name: str) -> str:
    """The column of ``df`` named ``name``, ignoring case; an unknown name is an error."""
    by_lower = {c.lower(): c for c in df.columns}
    found = by_lower.get(name.lower())
    if found is None:
        raise ValueError(f"field {name!r} names no column")
    return found


def map_fields(df: DataFrame, mapping: Sequence[tuple[str, str]],
               key: str = "id") -> DataFrame:
    """``key`` and ``payload``: a JSON object with one member per (output name,
    source field) pair, nulls written as JSON null."""
    members = [F.col(resolve_field(df, src)).alias(out) for out, src in mapping]
    return df.select(F.col(key), F.to_json(F.struct(*members), JSON_OPTIONS).alias("payload"))


def to_payload(df: DataFrame, key: str = "id") -> DataFrame:
    """``key`` and a JSON payload of every other column, named as the column."""
    return map_fields(df, [(c, c) for c in df.columns if c != key], key)


def unpivot_contacts(orgs: DataFrame) -> DataFrame:
    """One row per organisation and filled contact slot (0 = main contact, 1-4 additional)."""
    slots = [F.struct(F.lit(0).alias("slot"), F.col("contact_name").alias("name"),
                      F.col("contact_email").alias("email"),
                      F.col("contact_phone").alias("phone"),
                      F.col("email_invoices_to_contact").alias("email_invoices"))]
    for k in range(1, 5):
        slots.append(F.struct(F.lit(k).alias("slot"),
                              F.col(f"additional_contact_name_{k}").alias("name"),
                              F.col(f"additional_contact_email_{k}").alias("email"),
                              F.col(f"additional_contact_phone_{k}").alias("phone"),
                              F.col(f"email_invoices_to_additional_contact_{k}")
                              .alias("email_invoices")))
    rows = orgs.select("id", F.inline(F.array(*slots)))

    def filled(c):
        return F.coalesce(F.col(c), F.lit("")) != ""

    return rows.where(filled("name") | filled("email") | filled("phone")).select(
        "id", F.col("slot").cast("int"), "name", "email", "phone", "email_invoices")


def write_payload_batches(payloads: DataFrame, out_path: str, batch_size: int = 50) -> None:
    """Hand payloads to the comparer as JSON lines, published together when the
    write commits.  ``batch`` numbers batches of at most ``batch_size`` records;
    a file holds many of them, whole and one after the other.  ``out_path`` must
    not exist yet; nothing is ever replaced."""
    row = F.monotonically_increasing_id()   # counts up from a multiple of 2^33 in each task
    first = row - row.bitwiseAND((1 << 33) - 1) % batch_size
    payloads.withColumn("batch", first).write.mode("errorifexists").json(out_path)
