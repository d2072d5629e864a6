"""Writes to the CRM's record table, which holds several object types.

``crm_records`` has one row per record: ``id``, ``object_type``, ``external_id``
and ``last_modified_date``.  Each write returns the table afterwards and one
outcome per row sent; the targets are judged as they stood before the write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caterlink.functions.columns import as_timestamp
from caterlink.operators import sync
from caterlink.operators.delivery import Sender, deliver_in_batches

BATCH_SIZE = 50     # rows in one call to a live endpoint
BONUS_LOG, BONUS_PERIOD = "BonusChangeLog", "BonusPeriod"


def upsert_records(records: DataFrame, rows: DataFrame, key: str, object_type: str, as_of,
                   send: Sender | None = None):
    """Upsert rows as records of one type on ``external_id`` (one row per key).

    With ``send``, rows that match at most one record go to that live endpoint
    first, in batches of 50; those it refuses fail with its error and leave the
    table unchanged.  Returns ``(records, outcomes)`` as ``sync.upsert_by_key``.
    """
    def upsert(accepted: DataFrame):
        return sync.upsert_by_key(
            records, accepted, key,
            F.when(F.col("object_type") == object_type, F.col("external_id")),
            {"object_type": F.lit(object_type), "external_id": F.col(key)},
            entity=object_type, as_of=as_of)

    written, planned = upsert(rows)
    if send is None:
        return written, planned
    planned = planned.checkpoint()

    def with_keys(keys: DataFrame) -> DataFrame:
        return rows.join(keys.where("success").select(F.col("key").alias(key)), key, "left_semi")

    answers = sync.delivery_outcomes(
        deliver_in_batches(with_keys(planned), send, key, BATCH_SIZE)).checkpoint()
    written, _ = upsert(with_keys(answers))
    refused = answers.where("not success").select("key", F.col("errors").alias("_refusal"))
    outcomes = planned.join(refused, "key", "left").select(
        "key", "action", (F.col("success") & F.col("_refusal").isNull()).alias("success"), "id",
        F.coalesce("_refusal", "errors").alias("errors"))
    return written, outcomes


def delete_bonus_logs(records: DataFrame, logs: DataFrame):
    """Delete the bonus change logs named by ``crm_id``; an id without such a record
    fails.  Returns ``(records, outcomes)``: one ``name``, ``crm_id``, ``success``
    per row of ``logs``."""
    is_log = F.col("object_type") == BONUS_LOG
    known = records.where(is_log).select(F.col("id").alias("crm_id"), F.lit(True).alias("_known"))
    outcomes = logs.join(known, "crm_id", "left").select(
        "name", "crm_id", F.coalesce("_known", F.lit(False)).alias("success"))
    doomed = logs.select(F.col("crm_id").alias("id"), F.lit(BONUS_LOG).alias("object_type"))
    return records.join(doomed, ["id", "object_type"], "left_anti").select(*records.columns), outcomes


# --- hub clients -----------------------------------------------------------------------------

def _created_id(as_of, *place: str | Column) -> Column:
    """Id of a record created in the run of ``as_of`` for a client, or for the address
    at a position of its list: hub ids may repeat or lack, its place doesn't."""
    return sync.crm_id(f"Created {as_of}", F.concat_ws("-", *place))


def _is_created(address: Column) -> Column:
    return address["crm_id"].isNull() & ~F.coalesce(address["is_delete"], F.lit(False))


def client_changes(clients: DataFrame, as_of) -> DataFrame:
    """What to do with each client and each address of its list: ``create``,
    ``update`` or ``delete``, with its former CRM id and the one it gets."""
    changed = F.when(F.col("former_crm_id").isNull(), F.lit("create")).otherwise(F.lit("update"))
    own = clients.select(
        "ccd_account_number", sync.client_object().alias("object"),
        F.lit(None).cast("string").alias("customer_hub_id"),
        F.col("crm_id").alias("former_crm_id")).select(
        "*", changed.alias("action"),
        F.coalesce("former_crm_id", _created_id(as_of, "ccd_account_number")).alias("crm_id"))
    a = F.col("a")
    addresses = clients.select("ccd_account_number", F.posexplode("addresses").alias("i", "a")).where(
        a.isNotNull()).select(
        "ccd_account_number", F.lit("Address").alias("object"), a["customer_hub_id"].alias("customer_hub_id"),
        a["crm_id"].alias("former_crm_id"),
        F.when(F.coalesce(a["is_delete"], F.lit(False)), F.lit("delete"))
        .when(a["crm_id"].isNull(), F.lit("create")).otherwise(F.lit("update")).alias("action"),
        F.when(_is_created(a), _created_id(as_of, "ccd_account_number", "i"))
        .otherwise(a["crm_id"]).alias("crm_id"))
    return own.unionByName(addresses)


def with_created_ids(clients: DataFrame, as_of) -> DataFrame:
    """The clients with the ids of created records copied to them and their addresses."""
    new_ids = F.transform("addresses", lambda a, i: F.when(_is_created(a), a.withField(
        "crm_id", _created_id(as_of, "ccd_account_number", i))).otherwise(a))
    return clients.withColumn("addresses", new_ids).withColumn("crm_id", F.coalesce(
        "crm_id", _created_id(as_of, "ccd_account_number")))


def write_clients(records: DataFrame, changes: DataFrame, as_of):
    """Carry out ``client_changes``.  Creating succeeds; updating or deleting needs a
    record of that id and object.  Where rows both update and delete a record, it is
    deleted.  Returns ``(records, outcomes)``: the changes with ``success``."""
    known = records.select(F.col("id").alias("former_crm_id"), F.col("object_type").alias("object"),
                           F.lit(True).alias("_known"))
    created = changes.where("action = 'create'").withColumn("success", F.lit(True))
    others = changes.where("action <> 'create'").join(known, ["former_crm_id", "object"], "left")
    outcomes = created.unionByName(
        others.withColumn("success", F.coalesce("_known", F.lit(False))).drop("_known"))
    at = F.lit(as_timestamp(as_of))
    touched = changes.where("action <> 'create' AND former_crm_id IS NOT NULL").groupBy(
        F.col("former_crm_id").alias("id"), F.col("object").alias("object_type")).agg(
        F.bool_or(F.col("action") == "delete").alias("_deleted"))
    kept = records.join(touched, ["id", "object_type"], "left").where(
        "_deleted IS NULL OR NOT _deleted").select(
        "id", "object_type", "external_id",
        F.when(F.col("_deleted").isNotNull(), at).otherwise(F.col("last_modified_date"))
        .alias("last_modified_date"))
    added = changes.where("action = 'create'").select(
        F.col("crm_id").alias("id"), F.col("object").alias("object_type"),
        F.when(F.col("object") == "Address", F.col("customer_hub_id"))
        .otherwise(F.col("ccd_account_number").cast("string")).alias("external_id"),
        at.alias("last_modified_date"))
    return kept.unionByName(added), outcomes
