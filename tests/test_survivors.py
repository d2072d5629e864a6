import random

import pytest

from caterlink.operators.survivors import survivors
from caterlink.plans import sales
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["lost_catering_sales", "sale_coordinators", "surviving_customer_sales"])
@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_matches_sql(spark, name, scale, request):
    root = request.getfixturevalue(scale)
    assert assert_same(getattr(sales, name)(spark, root), root, getattr(sales, name.upper() + "_SQL")) > 0


def walk(pointers, member):
    met = [member]
    while pointers.get(met[-1]) not in (None, met[-1]) and pointers[met[-1]] in pointers:
        member = pointers[met[-1]]
        if member in met:
            return min(met[met.index(member):])
        met.append(member)
    return met[-1]


def test_survivors_of_chains_and_circles(spark):
    rng = random.Random(8)
    pointers = {i: rng.choice([i, None, 99_999, rng.randrange(2000), rng.randrange(2000), (i * 7) % 2000]) for i in range(2000)}
    pointers |= {3000 + i: 3000 + (i + 1) % 700 for i in range(700)}       # one large circle
    pointers |= {5000 + i: 5001 + i for i in range(900)} | {5900: 3300}    # and a long way into it
    members = spark.createDataFrame(list(pointers.items()), "catering_member_dw_id long, catering_member_dw_id_xref long")
    found = {r.member: r.survivor for r in survivors(members).collect()}
    assert {m: found.get(m, m) for m in pointers} == {m: walk(pointers, m) for m in pointers}
