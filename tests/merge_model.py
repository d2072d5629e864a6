"""A plain, row-at-a-time model of the ordered merge replay, for tests only."""

import pandas as pd

PENDING = ("NEW", "INWORK", "FAIL1")


def model(merges: pd.DataFrame, members: pd.DataFrame, orders: pd.DataFrame,
          lines: pd.DataFrame):
    """Replay pending requests one by one over whole tables.

    Returns members ``{id: (pointer, version)}``, orders ``{id: (former, final)}``
    and lines ``{id: (member of last move, distinct requests)}`` for the rows
    changed at least once.
    """
    pend = merges[merges["status"].isin(PENDING)]
    reqs = (pend[["merge_seq", "old_catering_cust_nbr", "new_catering_cust_nbr"]]
            .drop_duplicates())
    reqs = sorted(reqs.itertuples(index=False),
                  key=lambda r: (r[0].encode("utf-8"), r[1], r[2]))
    owners = members.groupby("catering_cust_nbr")["catering_member_dw_id"].agg(list).to_dict()
    ptr = {int(m): (None if pd.isna(p) else int(p)) for m, p in
           zip(members["catering_member_dw_id"], members["catering_member_dw_id_xref"])}
    version = dict(zip(members["catering_member_dw_id"].astype(int),
                       members["version"].astype(int)))
    cur = {int(o): (None if pd.isna(m) else int(m)) for o, m in
           zip(orders["cafe_ord_dw_id"], orders["catering_member_dw_id"])}
    start = dict(cur)
    key_of = {int(r.cafe_ord_dw_id): (r.day_dw_id, r.pos_ord_nbr, r.cafe_dw_id)
              for r in orders.itertuples(index=False)}
    rewrites = {m: 0 for m in ptr}
    moved = set()
    ticket_moves: dict = {}
    for idx, (_seq, old, new) in enumerate(reqs):
        o_ids, n_ids = owners.get(old, []), owners.get(new, [])
        if len(o_ids) != 1 or len(n_ids) != 1:
            continue
        big_o, big_n = int(o_ids[0]), int(n_ids[0])
        for m, p in ptr.items():
            if p is not None and p == big_o:
                ptr[m] = big_n
                rewrites[m] += 1
        for o, s in cur.items():
            if s is not None and s in ptr and ptr[s] == big_n and s != big_n:
                cur[o] = big_n
                moved.add(o)
                ticket_moves.setdefault(key_of[o], {})[idx] = big_n
    member_rows = {m: (ptr[m], version[m] + rewrites[m]) for m in ptr if rewrites[m] > 0}
    order_rows = {o: (start[o], cur[o]) for o in moved}
    line_rows = {}
    for r in lines[["cafe_ord_line_item_dw_id", "day_dw_id", "pos_ord_nbr", "cafe_dw_id"]] \
            .drop_duplicates().itertuples(index=False):
        moves = ticket_moves.get((r.day_dw_id, r.pos_ord_nbr, r.cafe_dw_id))
        if moves:
            line_rows[int(r.cafe_ord_line_item_dw_id)] = (moves[max(moves)], len(moves))
    return member_rows, order_rows, line_rows


def per_name_counts(merges: pd.DataFrame, members: pd.DataFrame, orders: pd.DataFrame,
                    lines: pd.DataFrame):
    """Per pending merge name: distinct members, orders and lines its requests changed."""
    pend = merges[merges["status"].isin(PENDING)]
    reqs = (pend[["merge_seq", "old_catering_cust_nbr", "new_catering_cust_nbr"]]
            .drop_duplicates())
    reqs = sorted(reqs.itertuples(index=False),
                  key=lambda r: (r[0].encode("utf-8"), r[1], r[2]))
    owners = members.groupby("catering_cust_nbr")["catering_member_dw_id"].agg(list).to_dict()
    ptr = {int(m): (None if pd.isna(p) else int(p)) for m, p in
           zip(members["catering_member_dw_id"], members["catering_member_dw_id_xref"])}
    cur = {int(o): (None if pd.isna(m) else int(m)) for o, m in
           zip(orders["cafe_ord_dw_id"], orders["catering_member_dw_id"])}
    key_of = {int(r.cafe_ord_dw_id): (r.day_dw_id, r.pos_ord_nbr, r.cafe_dw_id)
              for r in orders.itertuples(index=False)}
    lines_of: dict = {}
    for r in lines[["cafe_ord_line_item_dw_id", "day_dw_id", "pos_ord_nbr", "cafe_dw_id"]] \
            .drop_duplicates().itertuples(index=False):
        lines_of.setdefault((r.day_dw_id, r.pos_ord_nbr, r.cafe_dw_id), set()).add(
            int(r.cafe_ord_line_item_dw_id))
    changed: dict = {}
    for seq, old, new in reqs:
        sets = changed.setdefault(seq, (set(), set(), set()))
        o_ids, n_ids = owners.get(old, []), owners.get(new, [])
        if len(o_ids) != 1 or len(n_ids) != 1:
            continue
        big_o, big_n = int(o_ids[0]), int(n_ids[0])
        for m, p in ptr.items():
            if p is not None and p == big_o:
                ptr[m] = big_n
                sets[0].add(m)
        for o, s in cur.items():
            if s is not None and s in ptr and ptr[s] == big_n and s != big_n:
                cur[o] = big_n
                sets[1].add(o)
                sets[2].update(lines_of.get(key_of[o], ()))
    return {seq: tuple(len(x) for x in sets) for seq, sets in changed.items()}
