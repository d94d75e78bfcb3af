"""Identity clusters against a brute-force union-find over the same links."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from merchlens.operators.identity import connected_components
from merchlens.plans.identity import account_identity_clusters
from conftest import sf_dir


def _brute(base):
    acc = pq.read_table(f"{base}/merchant_accounts.parquet", columns=["id", "ec_crm_id_c"]).to_pylist()
    comp = pq.read_table(f"{base}/software_companies.parquet", columns=["coid", "sfdc_account_id"]).to_pylist()
    tx = pq.read_table(f"{base}/payment_txns.parquet", columns=["account_id", "client_id"]).to_pylist()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for a in acc:
        parent["A:" + a["id"]] = "A:" + a["id"]
    for c in comp:
        parent[f"C:{c['coid']}"] = f"C:{c['coid']}"
    by_key = {}
    for c in comp:
        if c["sfdc_account_id"] is not None:
            by_key.setdefault(c["sfdc_account_id"][:15], []).append(f"C:{c['coid']}")
    for a in acc:
        if a["ec_crm_id_c"] is not None:
            for c in by_key.get(a["ec_crm_id_c"][:15], []):
                union("A:" + a["id"], c)
    first = {}
    for t in tx:
        n = "A:" + t["account_id"] if t["account_id"] is not None else None
        if n is None or t["client_id"] is None or n not in parent:
            continue
        if t["client_id"] in first:
            union(first[t["client_id"]], n)
        else:
            first[t["client_id"]] = n
    return {n: find(n) for n in parent}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clusters_equal_union_find(spark, folder):
    got = {r.node: r.cluster for r in account_identity_clusters(spark, sf_dir(folder)).collect()}
    assert got == _brute(sf_dir(folder))


def test_long_chain_settles(spark):
    # A path of 300 nodes needs many plain propagation rounds; pointer
    # jumping settles it in few.
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(299)], "src string, dst string")
    labels = {r.node: r.label for r in connected_components(edges).collect()}
    assert len(labels) == 300 and set(labels.values()) == {"n0000"}
