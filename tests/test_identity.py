import pandas as pd

from quaylake.plans import identity


def brute_force(rows):
    """Union-find over every pair of rows: the expected answer for small inputs."""
    ids = sorted({r[0] for r in rows if r[0] is not None})
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    keyed = [r for r in rows if r[0] is not None]
    for i, (a, ea, ta) in enumerate(keyed):
        for b, eb, tb in keyed[i + 1:]:
            same_email = ea is not None and eb is not None and ea.strip().lower() == eb.strip().lower()
            same_tel = ta is not None and tb is not None and len(ta) >= 10 and ta == tb
            if same_email or same_tel:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    comp = {i: find(i) for i in ids}
    size = pd.Series(list(comp.values())).value_counts().to_dict()
    return {i: (c, size[c]) for i, c in comp.items()}


def test_clusters_match_brute_force(spark):
    # Made-up contacts: chains through email and telephone, case and space variants.
    rows = [(1, "a@x.com", "+1 5550000001"), (2, " A@X.com ", None), (3, "b@x.com", "+1 5550000001"),
            (4, "c@x.com", "555"), (5, None, "555"), (6, "d@x.com", "+1 5550000009"),
            (7, "e@x.com", "+1 5550000009"), (8, "e@x.com", None), (9, None, None),
            (None, "a@x.com", None), (10, "f@x.com", None), (10, "g@x.com", None),
            (11, "g@x.com", None), (12, "h@x.com", "+1 5550000012")]
    df = spark.createDataFrame(rows, "customer_id long, email string, telephone string")
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"])
           for r in identity.customer_identity_clusters(df).collect()}
    assert got == brute_force(rows)


def test_clusters_on_delivered_customers(spark, sf001):
    df = spark.read.parquet(f"{sf001}/customer_feed.parquet")
    rows = [tuple(r) for r in df.select("customer_id", "email", "telephone").collect()]
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"])
           for r in identity.customer_identity_clusters_job(spark, sf001).collect()}
    assert got == brute_force(rows)
