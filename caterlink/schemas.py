"""Declared schemas of the warehouse and CRM tables, and of the feed records.

Tables are always read with these schemas; nothing is inferred from files.
Times are ``timestamp_ntz`` (the warehouse stores no zone) and money is
``decimal(18,2)``.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DataType, DateType, DecimalType,
                               IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

MONEY = "decimal(18,2)"

_AMOUNTS = ", ".join(f"{name} {MONEY}" for name in (
    "tot_txn_usd_amt", "grs_usd_amt", "net_loc_amt", "net_tot_usd_amt", "tax_usd_amt",
    "srvc_chg_usd_amt", "tip_usd_amt", "tot_txn_loc_amt", "grs_loc_amt", "net_tot_loc_amt",
    "tax_loc_amt", "srvc_chg_loc_amt", "tip_loc_amt"))

_ORG_STRINGS = [
    "cca_oracle_id", "cca_number", "status", "taxpayer_id", "set_of_books", "organization_name",
    "org_number", "subaccount_department", "org_billing_street_address",
    "org_billing_street_address_2", "org_billing_city", "org_billing_state", "org_billing_zip",
    "org_billing_country", "primary_organization_name", "primary_organization_number",
    "primary_organization_ccd_number", "primary_organization_cca_number", "primary_taxpayer_id",
    "standard_po_number", "tax_exempt_number", "requested_by_name", "contact_name",
    "contact_email", "contact_phone",
] + [f"additional_contact_{kind}_{k}" for kind in ("name", "email", "phone") for k in range(1, 5)]
_ORG_BOOLS = [
    "org_is_subaccount", "po_number_required", "send_invoices_via_email", "tax_exempt",
    "primary_org_unchanged", "email_invoices_to_contact",
] + [f"email_invoices_to_additional_contact_{k}" for k in range(1, 5)]

TABLE_DDL: dict[str, str] = {
    "wh_codes": "dim_name string, dw_id bigint, code string, description string",
    "cafes": (
        "cafe_dw_id bigint, cafe_nbr bigint, cafe_name string, cafe_email string, "
        "cafe_status string, opened_date date, closed_date date, corporate_flag string, "
        "franchise string, address string, city string, state_code string, postal_code string, "
        "phone_nbr string, region_name string, market_name string, district_mgrname string, "
        "district_mgremail string, cafe_manager string, price_tier_code string, "
        "country_dw_id bigint, update_dttm timestamp_ntz"),
    "members": (
        "catering_member_dw_id bigint, catering_cust_nbr bigint, "
        "catering_member_dw_id_xref bigint, hub_cust_id string, member_name string, "
        "version bigint, update_dttm timestamp_ntz"),
    "cafe_orders": (
        "cafe_ord_dw_id bigint, day_dw_id bigint, cafe_dw_id bigint, ord_dest_dw_id bigint, "
        "ord_src_sys_dw_id bigint, std_ord_status_dw_id bigint, catering_member_dw_id bigint, "
        "bus_segment_dw_id bigint, pos_ord_nbr bigint, pos_catering_cust_nbr bigint, "
        "pos_emp_server_id bigint, pos_cust_acct_id string, pos_on_acct_nbr string, "
        "pos_ord_comments string, pos_loyalty_card_nbr string, src_sys_ord_nbr string, "
        "pos_orig_close_dttm timestamp_ntz, insert_dttm timestamp_ntz, "
        "update_dttm timestamp_ntz, version bigint, " + _AMOUNTS),
    "order_lines": (
        "cafe_ord_line_item_dw_id bigint, cafe_ord_dw_id bigint, day_dw_id bigint, "
        "cafe_dw_id bigint, pos_ord_nbr bigint, catering_member_dw_id bigint, "
        "std_line_dw_id bigint, std_ord_status_dw_id bigint, ord_dest_dw_id bigint, "
        f"item_qty int, line_loc_amt {MONEY}, disc_loc_amt {MONEY}, "
        "update_dttm timestamp_ntz, version bigint"),
    "staff_spans": (
        "employee_dw_id bigint, employee_nbr string, first_name string, last_name string, "
        "span_type_code string, span_value bigint, job_desc string, dept_code string, "
        "effective_start_date timestamp_ntz, effective_end_date timestamp_ntz"),
    "member_merges": (
        "merge_seq string, old_catering_cust_nbr bigint, new_catering_cust_nbr bigint, "
        "status string, version bigint, load_dw_id bigint, insert_dttm timestamp_ntz, "
        "update_dttm timestamp_ntz"),
    "reassignments": (
        "reassignment_id bigint, order_date date, cafe_nbr bigint, pos_ord_nbr bigint, "
        f"dest_to string, gross_loc_amt {MONEY}, sf_processed_flag int, "
        "edw_processed_flag int, requested_by string, insert_dttm timestamp_ntz"),
    "crm_cafes": (
        "id string, name string, caf_number string, open_date date, close_date date, "
        "average_num_orders_ytd decimal(18,2), last_modified_date timestamp_ntz"),
    "opportunities": (
        f"id string, name string, stage_name string, close_date date, amount {MONEY}, "
        f"total_sale_amount {MONEY}, customer_hub_b_c_id string, b_c string, "
        "ccd_sales_number string, last_modified_date timestamp_ntz"),
    "organisations": (
        "id string, " + ", ".join(f"{c} string" for c in _ORG_STRINGS) + ", "
        + ", ".join(f"{c} boolean" for c in _ORG_BOOLS)
        + ", requested_date date, start_date date, end_date date, "
        "last_modified_date timestamp_ntz"),
    "authorisations": (
        "id string, record_type string, status string, cca_number string, "
        "cafe_oracle_id string, cafe_number string, cca_organization_name string, "
        "first_name string, last_name string, account string, user_oracle_id string, "
        "ccd_account_number string, last_modified_date timestamp_ntz"),
    "hub_clients": (
        "ccd_account_number bigint, crm_id string, client_type string, first_name string, "
        "last_name string, addresses address_list"),
    "hub_activities": (
        "customer_hub_activity_id string, ccd_account_number bigint, activity_date date, "
        "call_type string, subject string"),
    "crm_changes": (
        "name string, record_type string, merged_ccd bigint, survivor_ccd bigint, "
        f"crm_id string, start_date date, end_date date, bonus_amount {MONEY}"),
    "crm_records": (
        "id string, object_type string, external_id string, last_modified_date timestamp_ntz"),
}

WAREHOUSE_TABLES = ("wh_codes", "cafes", "members", "cafe_orders", "order_lines",
                    "staff_spans", "member_merges", "reassignments")
CRM_TABLES = ("crm_cafes", "opportunities", "organisations", "authorisations")
ALL_TABLES = WAREHOUSE_TABLES + CRM_TABLES
# Customer-hub data on its way to the CRM, changes entered there, and its other records.
EXCHANGE_TABLES = ("hub_clients", "hub_activities", "crm_changes", "crm_records")

# The 26-field sale record the CRM receives, in record order.
SALE_RECORD_DDL = (
    f"store_nbr bigint, total_amt {MONEY}, pretax_sales_amt {MONEY}, net_loc_amt {MONEY}, "
    f"pos_net_amt {MONEY}, tax_amt {MONEY}, delivery_amt {MONEY}, gratuity_amt {MONEY}, "
    f"loc_total_amt {MONEY}, loc_pretax_sales_amt {MONEY}, loc_pos_net_amt {MONEY}, "
    f"loc_tax_amt {MONEY}, loc_delivery_amt {MONEY}, loc_gratuity_amt {MONEY}, "
    "pick_dlvry string, other_info string, cust_acct bigint, pos_cust_acct bigint, "
    "pos_on_acct_nbr string, transaction_dt string, emp_nbr bigint, transaction_num bigint, "
    "src_desc string, pos_ord_num bigint, loy_card_nbr string, src_sys_ord_nbr string")

# The 22-field cafe record of the live and dead cafe feeds, in record order.
CAFE_RECORD_COLUMNS = (
    "cafe_dw_id", "cafe_nbr", "cafe_name", "cafe_email", "opened_date", "closed_date",
    "cafe_status", "company", "franchise", "address", "city", "state_code", "postal_code",
    "country_name", "phone_nbr", "region_name", "market_name", "district_mgrname",
    "cafe_manager", "catering_coordinators", "price_tier_code", "district_mgremail")

ORGANISATION_COLUMNS = tuple(["id"] + _ORG_STRINGS + _ORG_BOOLS
                             + ["requested_date", "start_date", "end_date",
                                "last_modified_date"])


_TYPES: dict[str, DataType] = {
    "bigint": LongType(), "int": IntegerType(), "string": StringType(),
    "boolean": BooleanType(), "date": DateType(), "timestamp_ntz": TimestampNTZType(),
    MONEY: DecimalType(18, 2),
    "address_list": ArrayType(StructType([
        StructField("customer_hub_id", StringType()), StructField("crm_id", StringType()),
        StructField("is_delete", BooleanType()), StructField("street", StringType()),
        StructField("city", StringType())])),
}


def struct_from_columns(columns: str) -> StructType:
    """``StructType`` from a ``name type, name type`` column list (types as above)."""
    fields = []
    for item in columns.split(", "):
        name, type_name = item.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


def schema_of(name: str) -> StructType:
    """The declared ``StructType`` of a table."""
    return struct_from_columns(TABLE_DDL[name])


def sale_record_schema() -> StructType:
    return struct_from_columns(SALE_RECORD_DDL)


def sale_record_columns() -> list[str]:
    return sale_record_schema().fieldNames()
