"""Identity clusters against a brute-force union-find.

The customers and contacts in the first test are made up for it.
"""

from __future__ import annotations

import datetime as dt

from ordersmith.functions.text import UNKNOWN_EMAIL
from ordersmith.operators.identity import identity_clusters
from ordersmith.plans import queries as Q

SCHEMA = "customer_id bigint, full_name string, email string, phone string, signup_date date"


def _union_find(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_contact = {}
    for cid, _, email, phone, _ in rows:
        if email is not None and email != UNKNOWN_EMAIL:
            by_contact.setdefault(("e", email), []).append(cid)
        if phone is not None:
            by_contact.setdefault(("p", phone), []).append(cid)
    for members in by_contact.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for cid in parent:
        comps.setdefault(find(cid), []).append(cid)
    return {cid: min(members) for members in comps.values() for cid in members}


def test_long_chain_and_hub(spark):
    d = dt.date(2020, 1, 1)
    rows = []
    # A chain of 40 customers, each sharing a phone with the next (long diameter).
    for i in range(40):
        rows.append((1000 + i, "c", f"c{i}@x", f"{i // 2}" if i % 2 == 0 else f"{(i - 1) // 2}", d))
    # Alternate links by email so the chain continues across pairs.
    rows = [(cid, n, f"c{(cid - 1000 + 1) // 2}@x", p, s) for cid, n, _, p, s in rows]
    # A hub: many customers with one shared placeholder email, and isolated defaults.
    rows += [(5000 + i, "h", "not-an-email", None, d) for i in range(30)]
    rows += [(9000 + i, "u", UNKNOWN_EMAIL, None, d) for i in range(5)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["customer_id"]: r["cluster_id"] for r in identity_clusters(df).collect()}
    assert got == _union_find(rows)
    assert got[1039] == 1000 and got[5029] == 5000 and got[9003] == 9003


def test_clusters_on_tables_match_union_find(spark, sf001):
    customers = Q.clean_customers(spark, sf001)
    rows = [tuple(r) for r in customers.collect()]
    got = {r["customer_id"]: r["cluster_id"] for r in Q.customer_identity_clusters(spark, sf001).collect()}
    assert got == _union_find(rows)
