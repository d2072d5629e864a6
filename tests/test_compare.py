import json

import pytest

from caterlink.operators import compare as ops
from caterlink.plans import compare
from caterlink.sources.tables import Tables
from tests.oracle import assert_same

QUERIES = ["modified_last_n_days", "compare_orgs", "compare_cafes", "compare_users",
           "unpivot_contacts"]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, name, scale, request):
    root = request.getfixturevalue(scale)
    assert_same(getattr(compare, name)(spark, root), root, getattr(compare, name.upper() + "_SQL"))


def test_status_tests_ignore_case_and_pass_null(spark, sf001):
    orgs = Tables(spark, sf001).organisations
    base = orgs.limit(1).collect()[0].asDict()
    rows = []
    for i, status in enumerate([None, "REJECTED", "requested", "Approved"]):
        rows.append({**base, "id": f"o{i}", "status": status, "cca_oracle_id": "F1",
                     "last_modified_date": __import__("datetime").datetime(2025, 6, 30)})
    df = spark.createDataFrame(rows, orgs.schema)
    kept = sorted(r.id for r in ops.compare_orgs(df, "2025-07-01 12:00:00").collect())
    assert kept == ["o0", "o3"]


def test_map_fields_matches_names_ignoring_case(spark, sf001):
    cafes = ops.compare_cafes(Tables(spark, sf001).authorisations, "2025-07-01 12:00:00")
    out = ops.map_fields(cafes, [("Number", "CAFE_NUMBER"), ("Oracle", "Cafe_Oracle_Id")])
    for row in out.collect():
        payload = json.loads(row.payload)
        assert set(payload) == {"Number", "Oracle"}


def test_map_fields_rejects_unknown_field(spark, sf001):
    cafes = ops.compare_cafes(Tables(spark, sf001).authorisations, "2025-07-01 12:00:00")
    with pytest.raises(ValueError):
        ops.map_fields(cafes, [("X", "no_such_field")])


def test_export_writes_batches_of_fifty(spark, sf01, workdir):
    out = f"{workdir}/orgs"
    written = compare.organisation_compare_export(spark, sf01, out_path=out)
    expected = compare.compare_orgs(spark, sf01).count()
    assert written.count() == expected
    sizes = [r["count"] for r in spark.read.json(out).groupBy("batch").count().collect()]
    assert sum(sizes) == expected and max(sizes) <= 50 and len(sizes) < expected / 50 + 8
    assert len(spark.read.json(out).inputFiles()) <= 8
    row = written.first()
    assert "id" not in json.loads(row.payload) and "cca_oracle_id" in json.loads(row.payload)


def test_extract_by_query_rejects_null(spark, sf001):
    from caterlink.sources.query import extract_by_query
    with pytest.raises(ValueError):
        extract_by_query(spark, None)
