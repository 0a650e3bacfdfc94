import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quaylake.operators import changes

DATES = [None] + [dt.date(2024, 1, d) for d in (1, 2, 3)]
NAMES = [None, "", "a", "b", "B"]
row = st.tuples(st.sampled_from([1, 2, 3]), st.sampled_from(DATES),
                st.sampled_from(NAMES), st.sampled_from(NAMES))
SCHEMA = "k long, seq date, x string, y string"


def null_low(v):
    return (v is not None, v)


def brute_latest(rows):
    out = {}
    for k, seq, x, y in rows:
        if seq is None:
            continue
        cand = (seq, null_low(x), null_low(y))
        if k not in out or cand > out[k][0]:
            out[k] = (cand, (k, seq, x, y))
    return sorted(v[1] for v in out.values())


def brute_history(rows):
    versions = {}
    for k, seq, x, y in rows:
        if seq is None:
            continue
        cand = (null_low(x), null_low(y))
        if (k, seq) not in versions or cand > versions[(k, seq)][0]:
            versions[(k, seq)] = (cand, (x, y))
    out = []
    for (k, seq), (_, (x, y)) in versions.items():
        later = sorted(s for (kk, s) in versions if kk == k and s > seq)
        out.append((k, seq, x, y, seq, later[0] if later else None))
    return sorted(out, key=str)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, max_size=12))
def test_latest_and_history_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    latest = changes.latest_per_key(df, ["k"], "seq", ["x", "y"], ["k", "seq", "x", "y"])
    assert sorted(tuple(r) for r in latest.collect()) == brute_latest(rows)
    hist = changes.version_history(df, ["k"], "seq", ["x", "y"], ["k", "seq", "x", "y"])
    assert sorted((tuple(r) for r in hist.collect()), key=str) == brute_history(rows)
    # Open versions equal the latest-value table; each key has one open version.
    open_rows = changes.open_versions(hist, ["k", "seq", "x", "y"])
    assert sorted(tuple(r) for r in open_rows.collect()) == brute_latest(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, max_size=12), st.integers(min_value=0, max_value=12))
def test_any_split_gives_the_same_table(spark, rows, cut):
    first, second = rows[:cut], rows[cut:]
    whole = spark.createDataFrame(rows, SCHEMA)
    parts = spark.createDataFrame(second, SCHEMA).unionByName(spark.createDataFrame(first, SCHEMA))
    a = changes.latest_per_key(whole, ["k"], "seq", ["x", "y"]).collect()
    b = changes.latest_per_key(parts, ["k"], "seq", ["x", "y"]).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
