import pytest

from caterlink.plans import cafes, compare, corrections, merges, sales

READ_ONLY = [
    (sales, "sale_record"), (sales, "eligible_sales"), (sales, "catering_sales_by_date"),
    (sales, "cat30_sales_by_date"), (sales, "sale_by_id"), (sales, "count_catering_sales"),
    (sales, "discounts_by_date"), (sales, "dcr_sales_to_process"),
    (sales, "sales_feed_reconciliation"), (cafes, "cafe_data"), (cafes, "dead_cafes"),
    (cafes, "cafes_without_sales"), (compare, "compare_orgs"), (compare, "unpivot_contacts"),
    (merges, "pending_merge_queue"), (merges, "settle_merge_status"),
    (corrections, "resolve_sale_keys"), (corrections, "placeholder_backlog"),
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", READ_ONLY, ids=[n for _, n in READ_ONLY])
def test_no_cartesian_or_nested_loop_join(spark, sf001, module, name):
    plan = physical_plan(getattr(module, name)(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["catering_sales_by_date", "cat30_sales_by_date",
                                  "discounts_by_date", "count_catering_sales"])
def test_change_and_day_filters_reach_the_scan(spark, sf001, name):
    text = physical_plan(getattr(sales, name)(spark, sf001))
    assert "PushedFilters" in text
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("day_dw_id" in line or "insert_dttm" in line for line in pushed)


def test_only_needed_columns_are_read(spark, sf001):
    plan = physical_plan(cafes.open_cafes(spark, sf001))
    assert "last_modified_date" not in plan.split("ReadSchema")[-1].split("\n")[0]
