"""Keyed synchronisation of CRM objects, expressed as joins on target tables.

Each write returns the new target and an outcome DataFrame with one row per
key: ``key``, ``action`` (``insert``, ``update``, ``delete`` or ``fail``),
``success``, ``id`` and ``errors`` (array of ``code``/``message`` structs).
Upserts match on an external key: no match inserts, exactly one updates and
several fail, touching nothing.  CRM ids of inserted records are derived from
the entity and key, so repeating a write is idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caterlink.functions.columns import as_timestamp
from caterlink.operators.snapshots import partition_of

ERROR_TYPE = "array<struct<code:string,message:string>>"
CLIENT = "CLIENT"


def crm_id(entity: str, key) -> Column:
    """An 18-character record id derived from the entity and business key."""
    k = F.col(key) if isinstance(key, str) else key
    return F.upper(F.substring(F.sha2(F.concat_ws("|", F.lit(entity), k), 256), 1, 18))


def _no_errors() -> Column:
    return F.lit(None).cast(ERROR_TYPE)


def _error(code: str, message: str) -> Column:
    return F.array(F.struct(F.lit(code).alias("code"), F.lit(message).alias("message")))


def one_per_key(rows: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order``.  Done as an aggregate, so
    it combines map-side and a hot key never lands whole in one task."""
    cols = [c for c in rows.columns]
    picked = rows.groupBy(key).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols if c != key]), F.struct(*order)).alias("_r"))
    return picked.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols if c != key])


def upsert_by_key(target: DataFrame, rows: DataFrame, key: str, target_key: Column,
                  assign: Mapping[str, Column], entity: str, id_col: str = "id",
                  as_of=None, stamp_col: str | None = "last_modified_date"):
    """Update target records whose ``target_key`` equals the row's ``key`` (when
    exactly one does), insert rows matching none, fail rows matching several.

    ``rows`` must hold one row per key (see ``one_per_key``); ``assign`` maps
    target columns to expressions over ``rows``.  Returns ``(target, outcomes)``.
    """
    keyed = target.withColumn("_key", target_key)
    matches = keyed.where(F.col("_key").isNotNull()).groupBy("_key").agg(
        F.count(F.lit(1)).alias("_n"), F.min(id_col).alias("_id"))
    decided = rows.join(matches, rows[key] == matches["_key"], "left").withColumn(
        "action", F.when(F.col(key).isNull(), F.lit("fail"))
        .when(F.col("_n").isNull(), F.lit("insert"))
        .when(F.col("_n") == 1, F.lit("update")).otherwise(F.lit("fail")))
    outcomes = decided.select(
        F.col(key).alias("key"), "action", (F.col("action") != "fail").alias("success"),
        F.when(F.col("action") == "update", F.col("_id"))
        .when(F.col("action") == "insert", crm_id(entity, key)).alias("id"),
        F.when(F.col("action") == "fail",
               F.when(F.col(key).isNull(), _error("REQUIRED_FIELD_MISSING", key))
               .otherwise(_error("DUPLICATE_EXTERNAL_ID", "key matches several records")))
        .otherwise(_no_errors()).alias("errors"))
    stamp = {stamp_col: F.lit(as_timestamp(as_of))} if stamp_col and as_of is not None else {}
    values = {**assign, **stamp}
    updates = decided.where(F.col("action") == "update").select(
        F.col(key).alias("_key"), F.lit(True).alias("_hit"),
        *[expr.alias(f"_new_{c}") for c, expr in values.items()])
    # Records without a key never match; they bypass the join so a mass of
    # null keys cannot pile into one shuffle partition.
    unkeyed = keyed.where(F.col("_key").isNull()).select(*target.columns)
    merged = keyed.where(F.col("_key").isNotNull()).join(updates, "_key", "left").select(*[
        F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        if c in values else F.col(c) for c in target.columns]).unionByName(unkeyed)
    inserts = decided.where(F.col("action") == "insert").select(*[
        crm_id(entity, key).alias(c) if c == id_col
        else values[c].cast(target.schema[c].dataType).alias(c) if c in values
        else F.lit(None).cast(target.schema[c].dataType).alias(c)
        for c in target.columns])
    return merged.unionByName(inserts), outcomes


def touched_partitions(target: DataFrame, rows: DataFrame, key: str, target_key: Column,
                       column: str) -> list:
    """The partitions of ``target`` that hold a record with a key of ``rows``.  Only the
    key and the partition are read."""
    held = target.select(target_key.alias("_key"), partition_of(target, column).alias("_part"))
    return sorted(r[0] for r in held.join(rows.select(F.col(key).alias("_key")), "_key", "left_semi")
                  .select("_part").distinct().collect())


def update_by_id(target: DataFrame, rows: DataFrame, assign: Mapping[str, Column],
                 id_col: str = "id"):
    """Set the given fields on existing records; unknown ids fail.  Where rows
    repeat an id, one of them is written."""
    known = target.select(F.col(id_col).alias("_id")).distinct().withColumn("_known", F.lit(True))
    decided = rows.join(known, rows[id_col] == known["_id"], "left")
    outcomes = decided.select(
        F.col(id_col).alias("key"), F.lit("update").alias("action"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("success"), F.col(id_col).alias("id"),
        F.when(F.col("_known"), _no_errors()).otherwise(
            _error("ENTITY_IS_DELETED", "record not found")).alias("errors"))
    updates = rows.select(F.col(id_col).alias("_uid"), F.lit(True).alias("_hit"),
                          *[e.alias(f"_new_{c}") for c, e in assign.items()])
    updates = one_per_key(updates, "_uid", [F.xxhash64(*updates.columns)])
    merged = target.join(updates, target[id_col] == updates["_uid"], "left").select(*[
        F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(target[c]).alias(c)
        if c in assign else target[c] for c in target.columns])
    return merged, outcomes


def delete_by_id(target: DataFrame, ids: DataFrame, id_col: str = "id"):
    """Remove records by id; ids with no record fail."""
    wanted = ids.select(F.col(id_col).alias("_id")).distinct()
    known = target.select(F.col(id_col).alias("_id")).withColumn("_known", F.lit(True))
    outcomes = wanted.join(known, "_id", "left").select(
        F.col("_id").alias("key"), F.lit("delete").alias("action"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("success"), F.col("_id").alias("id"),
        F.when(F.col("_known"), _no_errors()).otherwise(
            _error("ENTITY_IS_DELETED", "record not found")).alias("errors"))
    kept = target.join(wanted, target[id_col] == wanted["_id"], "left_anti")
    return kept, outcomes


def insert_rows(target: DataFrame, rows: DataFrame, key: str, assign: Mapping[str, Column],
                entity: str, id_col: str = "id"):
    """Append records with derived ids, one for each key; returns ``(target, outcomes)``."""
    inserts = rows.select(*[
        crm_id(entity, key).alias(c) if c == id_col
        else assign[c].cast(target.schema[c].dataType).alias(c) if c in assign
        else F.lit(None).cast(target.schema[c].dataType).alias(c) for c in target.columns])
    outcomes = rows.select(F.col(key).alias("key"), F.lit("insert").alias("action"),
                           F.lit(True).alias("success"), crm_id(entity, key).alias("id"),
                           _no_errors().alias("errors"))
    existing = target.select(F.col(id_col).alias("_id"))
    fresh = inserts.join(existing, inserts[id_col] == existing["_id"], "left_anti")
    return target.unionByName(one_per_key(fresh, id_col, [F.xxhash64(*fresh.columns)])), outcomes


def outcome_counts(outcomes: DataFrame, write: str) -> DataFrame:
    """Rows, successes and failures per action of one write."""
    return outcomes.groupBy("action").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("success")).alias("succeeded"),
        F.count_if(~F.col("success")).alias("failed")).select(
        F.lit(write).alias("write"), "action", F.col("rows").cast("bigint"),
        F.col("succeeded").cast("bigint"), F.col("failed").cast("bigint"))


def route_activities(activities: DataFrame, type_map: Mapping[str, str]) -> DataFrame:
    """Tag each activity with the CRM object its call type maps to (``Task`` or
    ``Event``); unmapped call types are dropped.  The map is a literal map
    expression, so no join is needed."""
    pairs = [x for k, v in type_map.items() for x in (F.lit(k), F.lit(v))]
    lookup = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")
    return (activities.withColumn("object_type", F.try_element_at(lookup, F.col("call_type")))
            .where(F.col("object_type").isNotNull()))


def client_object(client_type: str = "client_type") -> Column:
    """``Account`` for clients of type ``CLIENT``, ``Lead`` otherwise."""
    return F.when(F.col(client_type) == CLIENT, F.lit("Account")).otherwise(F.lit("Lead"))


def clear_dirty_flags(clients: DataFrame) -> DataFrame:
    """One flag reset per distinct (CRM id, object)."""
    return clients.select("crm_id", client_object().alias("object")).distinct() \
        .withColumn("changed_in_crm", F.lit(False))


def plan_client_changes(clients: DataFrame) -> DataFrame:
    """Per client and per address: ``create`` without a CRM id, ``update`` with
    one, and ``delete`` for addresses flagged for deletion."""
    client_rows = clients.select(
        F.lit("client").alias("entity"), F.col("hub_client_id").alias("hub_id"),
        F.col("hub_client_id").alias("client_hub_id"), "crm_id",
        client_object().alias("object"),
        F.when(F.col("crm_id").isNull(), F.lit("create")).otherwise(F.lit("update"))
        .alias("change"))
    addresses = clients.select("hub_client_id", client_object().alias("object"),
                               F.explode_outer("addresses").alias("a")).where(
        F.col("a").isNotNull())
    address_rows = addresses.select(
        F.lit("address").alias("entity"), F.col("a.customer_hub_id").alias("hub_id"),
        F.col("hub_client_id").alias("client_hub_id"), F.col("a.crm_id").alias("crm_id"),
        F.lit("Address").alias("object"),
        F.when(F.coalesce(F.col("a.is_delete"), F.lit(False)), F.lit("delete"))
        .when(F.col("a.crm_id").isNull(), F.lit("create")).otherwise(F.lit("update"))
        .alias("change"))
    return client_rows.unionByName(address_rows)


class WriteFailed(RuntimeError):
    """A write whose policy is to stop at the first failed row."""


def delete_bonus_change_logs(target: DataFrame, logs: DataFrame):
    """Delete bonus change logs by id; failures are only reported."""
    return delete_by_id(target, logs)


def update_bonus_periods(target: DataFrame, periods: DataFrame,
                         assign: Mapping[str, Column]) -> DataFrame:
    """Update bonus periods by id and raise on the first failed row.

    Nothing is returned until every row is known to succeed, so a failure
    leaves the caller's target unchanged.
    """
    new_target, outcomes = update_by_id(target, periods, assign)
    first_failure = outcomes.where(~F.col("success")).select("key").first()
    if first_failure is not None:
        raise WriteFailed(f"bonus period {first_failure['key']} could not be updated")
    return new_target


def upsert_activities(tasks: DataFrame, events: DataFrame, activities: DataFrame,
                      type_map: Mapping[str, str], as_of):
    """Upsert routed activities as tasks and events on the hub activity id.

    Returns ``(tasks, events, outcomes)``; each outcome carries the ledger key
    of its activity (account, activity date and call type) as ``key`` and the
    activity id as ``activity_id``.
    """
    routed = route_activities(activities, type_map)
    one = one_per_key(routed, "customer_hub_activity_id", [F.col("activity_date"), F.col("subject")])
    assign = {"customer_hub_activity_id": F.col("customer_hub_activity_id"),
              "ccd_account_number": F.col("ccd_account_number"),
              "activity_date": F.col("activity_date"), "call_type": F.col("call_type"),
              "subject": F.col("subject")}
    results = []
    new_targets = []
    for target, object_type in ((tasks, "Task"), (events, "Event")):
        rows = one.where(F.col("object_type") == object_type)
        new_target, outcomes = upsert_by_key(target, rows, "customer_hub_activity_id",
                                             F.col("customer_hub_activity_id"), assign,
                                             entity=object_type, as_of=as_of)
        new_targets.append(new_target)
        results.append(outcomes.withColumn("object_type", F.lit(object_type)))
    outcomes = results[0].unionByName(results[1])
    ledger_key = one.select(
        F.col("customer_hub_activity_id").alias("activity_id"),
        F.concat_ws("|", F.col("ccd_account_number"), F.col("activity_date").cast("string"),
                    F.col("call_type")).alias("ledger_key"),
        F.to_json(F.struct(*[F.col(c) for c in activities.columns])).alias("payload"))
    outcomes = outcomes.join(ledger_key, outcomes["key"] == ledger_key["activity_id"], "left") \
        .drop("key").withColumnRenamed("ledger_key", "key")
    return new_targets[0], new_targets[1], outcomes


def upsert_clients(accounts: DataFrame, leads: DataFrame, addresses: DataFrame,
                   clients: DataFrame, as_of):
    """Create, then update, then delete CRM accounts, leads and addresses.

    ``clients`` has ``hub_client_id``, ``crm_id``, ``client_type``, ``name`` and
    ``addresses`` (array of ``customer_hub_id``, ``crm_id``, ``is_delete``).
    Clients of type ``CLIENT`` live on Account, others on Lead.  Returns
    ``(accounts, leads, addresses, clients, outcomes)`` where the clients and
    their addresses carry the CRM ids assigned on creation.  Each record's
    outcome is independent: one failure never stops the rest.  Where clients
    repeat a hub id, one of them is written.
    """
    clients = one_per_key(clients, "hub_client_id", [F.xxhash64(*clients.columns)]).select(*clients.columns)
    plan = plan_client_changes(clients)
    names = clients.select(F.col("hub_client_id").alias("client_hub_id"), "name")
    client_plan = plan.where(F.col("entity") == "client").join(names, "client_hub_id")
    assign = {"hub_id": F.col("hub_id"), "name": F.col("name")}
    outcomes = []
    targets = {}
    for target, obj in ((accounts, "Account"), (leads, "Lead")):
        mine = client_plan.where(F.col("object") == obj)
        created, out_c = insert_rows(target, mine.where(F.col("change") == "create"), "hub_id",
                                     assign, entity=obj)
        updated, out_u = update_by_id(
            created, mine.where(F.col("change") == "update").withColumnRenamed("crm_id", "id"),
            {"name": F.col("name")})
        targets[obj] = updated
        outcomes += [out_c.withColumn("object", F.lit(obj)),
                     out_u.withColumn("object", F.lit(obj))]
    addr_plan = plan.where(F.col("entity") == "address")
    addr_assign = {"hub_id": F.col("hub_id"), "client_hub_id": F.col("client_hub_id")}
    created, out_ac = insert_rows(addresses, addr_plan.where(F.col("change") == "create"),
                                  "hub_id", addr_assign, entity="Address")
    updated, out_au = update_by_id(
        created, addr_plan.where(F.col("change") == "update").withColumnRenamed("crm_id", "id"),
        {"client_hub_id": F.col("client_hub_id")})
    kept, out_ad = delete_by_id(
        updated, addr_plan.where(F.col("change") == "delete").withColumnRenamed("crm_id", "id"))
    outcomes += [o.withColumn("object", F.lit("Address")) for o in (out_ac, out_au, out_ad)]
    all_outcomes = outcomes[0]
    for o in outcomes[1:]:
        all_outcomes = all_outcomes.unionByName(o)
    # Copy the ids of created records back to clients and their addresses.
    created_ids = all_outcomes.where((F.col("action") == "insert") & F.col("success")).select(
        (F.col("object") == "Address").alias("_address"), F.col("key").alias("_hub"),
        F.col("id").alias("_new_id")).distinct()
    client_ids = created_ids.where("not _address").drop("_address")
    created_ids = created_ids.where("_address").drop("_address")
    with_ids = clients.join(client_ids, clients["hub_client_id"] == client_ids["_hub"], "left") \
        .withColumn("crm_id", F.coalesce("crm_id", "_new_id")).drop("_hub", "_new_id")
    exploded = with_ids.select("hub_client_id", F.posexplode_outer("addresses").alias("pos", "a"))
    fixed = exploded.join(created_ids, exploded["a.customer_hub_id"] == created_ids["_hub"],
                          "left").select(
        "hub_client_id", "pos",
        F.when(F.col("a").isNotNull(), F.struct(
            F.col("a.customer_hub_id").alias("customer_hub_id"),
            F.coalesce(F.col("a.crm_id"), F.col("_new_id")).alias("crm_id"),
            F.col("a.is_delete").alias("is_delete"))).alias("a"))
    renested = fixed.groupBy("hub_client_id").agg(
        F.filter(F.transform(F.sort_array(F.collect_list(F.struct("pos", "a"))),
                             lambda x: x["a"]), lambda x: x.isNotNull()).alias("_addresses"))
    clients_out = with_ids.join(renested, "hub_client_id", "left").withColumn(
        "addresses", F.col("_addresses")).drop("_addresses")
    return targets["Account"], targets["Lead"], kept, clients_out, all_outcomes


def reset_dirty_flags(accounts: DataFrame, leads: DataFrame, flags: DataFrame,
                      flag_col: str = "changed_in_crm"):
    """Apply ``clear_dirty_flags`` rows to the Account and Lead targets.

    Records that no longer exist fail on their own; their errors are swallowed
    and never stop the others.  Returns ``(accounts, leads, outcomes)``.
    """
    results = []
    targets = []
    for target, obj in ((accounts, "Account"), (leads, "Lead")):
        rows = flags.where(F.col("object") == obj).select(F.col("crm_id").alias("id"))
        updated, outcomes = update_by_id(target, rows, {flag_col: F.lit(False)})
        targets.append(updated)
        results.append(outcomes.withColumn("object", F.lit(obj)))
    return targets[0], targets[1], results[0].unionByName(results[1])


def upsert_cafes(target: DataFrame, cafes: DataFrame, as_of):
    """Upsert the cafe feed into CRM cafes on the cafe number (unpadded text),
    matched against the CRM number with spaces trimmed; failures are reported.  Of
    cafes sharing a number, the one changed last is sent, then the highest id."""
    keyed = cafes.withColumn("caf_key", F.col("cafe_nbr").cast("bigint").cast("string"))
    if "update_dttm" in keyed.columns:
        stamp = F.unix_micros(F.col("update_dttm").cast("timestamp"))
        one = one_per_key(keyed, "caf_key", [stamp.isNull(), -stamp, -F.col("cafe_dw_id")])
    else:
        one = one_per_key(keyed, "caf_key", [-F.col("cafe_dw_id")])
    return upsert_by_key(
        target, one, "caf_key", F.trim(F.col("caf_number")),
        {"name": F.col("cafe_name"), "caf_number": F.col("caf_key"),
         "open_date": F.to_date("opened_date"), "close_date": F.to_date("closed_date")},
        entity="Cafe", as_of=as_of)


def upsert_discounts(target: DataFrame, discounts: DataFrame, as_of,
                     discount_id: Column | None = None):
    """Upsert discount lines on a discount id (by default sale id and code;
    amounts sharing an id are summed)."""
    key = discount_id if discount_id is not None else F.concat_ws(
        "-", F.col("sale_dw_id").cast("string"), F.col("discount_code"))
    per_id = discounts.withColumn("discount_id", key).groupBy(
        "discount_id", "sale_dw_id", "discount_code").agg(
        F.sum("discount_amt").alias("discount_amt"))
    one = one_per_key(per_id, "discount_id", [F.col("sale_dw_id"), F.col("discount_code")])
    return upsert_by_key(
        target, one, "discount_id", F.col("discount_id"),
        {"discount_id": F.col("discount_id"), "discount_code": F.col("discount_code"),
         "ccd_sales_number": F.col("sale_dw_id").cast("string"),
         "discount_amount": F.col("discount_amt")}, entity="Discount", as_of=as_of)


def upsert_merge_statuses(target: DataFrame, statuses: DataFrame, as_of):
    """Upsert merge statuses on the merge name; one status per name."""
    one = one_per_key(statuses.withColumnRenamed("merge_seq", "name"), "name",
                      [F.col("status")])
    return upsert_by_key(target, one, "name", F.col("name"),
                         {"name": F.col("name"), "status": F.col("status")},
                         entity="MergeStatus", as_of=as_of)


def delete_dead_cafes(target: DataFrame, dead_numbers: DataFrame):
    """Delete the CRM cafes whose trimmed number is in ``dead_numbers``
    (column ``dead_nbr``); numbers without a record are ignored.  Returns
    ``(target, deleted_records)``."""
    doomed = target.join(dead_numbers.distinct(),
                         F.trim(target["caf_number"]) == dead_numbers["dead_nbr"],
                         "left_semi").select("id", "caf_number")
    kept, _ = delete_by_id(target, doomed)
    return kept, doomed


def delivery_outcomes(delivered: DataFrame, action: str = "upsert") -> DataFrame:
    """``deliver_in_batches`` results in the outcome shape the ledger takes."""
    return delivered.select(
        "key", F.lit(action).alias("action"), "success", "id",
        F.when(F.col("error_code").isNotNull() | F.col("error_message").isNotNull(),
               F.array(F.struct(F.col("error_code").alias("code"),
                                F.col("error_message").alias("message"))))
        .otherwise(F.lit(None).cast(ERROR_TYPE)).alias("errors"))
