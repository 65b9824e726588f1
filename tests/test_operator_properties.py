"""Property tests: distributed operators equal plain computations whatever the partitioning."""

import time

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketloom.operators.components import connected_components, star_edges
from marketloom.operators.sampling import exact_sample, sample_size
from marketloom.operators.prefix import exact_quantiles, ordered_prefix, rank_in_groups

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(scores=st.lists(st.integers(min_value=0, max_value=5), min_size=1, max_size=60),
       parts=st.integers(min_value=1, max_value=7), per_bucket=st.integers(min_value=1, max_value=20))
def test_prefix_equals_sorted_running_sums(spark, scores, parts, per_bucket):
    rows = [(float(s), i, float((i * 7) % 5)) for i, s in enumerate(scores)]
    df = spark.createDataFrame(rows, "score double, key int, v double").repartition(parts)
    got = ordered_prefix(df, [("score", False), ("key", True)], {"cum": F.col("v")},
                         buckets=per_bucket).collect()
    ordered = sorted(rows, key=lambda r: (-r[0], r[1]))
    want, total = {}, 0.0
    for rank, (_, key, v) in enumerate(ordered, start=1):
        total += v
        want[key] = (rank, total)
    assert {r["key"]: (r["rank"], r["cum"]) for r in got} == want


@SETTINGS
@given(values=st.lists(st.tuples(st.sampled_from("ab"), st.one_of(st.none(), st.integers(-3, 3), st.floats(-9, 9))), min_size=1, max_size=60),
       quantile=st.floats(0, 1))
def test_quantiles_and_ranks_equal_single_task_versions(spark, values, quantile):
    df = spark.createDataFrame([(g, None if v is None else float(v)) for g, v in values], "g string, v double").repartition(3)
    got = {r["g"]: r["v"] for r in exact_quantiles(df, ["v"], [quantile, 0.5], ["g"]).collect()}
    want = df.groupBy("g").agg(F.percentile("v", F.array(F.lit(quantile), F.lit(0.5))).alias("q")).where("q is not null").collect()
    assert got == {r["g"]: r["q"] for r in want}
    ranked = rank_in_groups(df.dropna(), ["g"], [("v", False)])
    by_window = F.rank().over(Window.partitionBy("g").orderBy(F.desc("v")))
    assert ranked.count() == df.dropna().count() and ranked.withColumn("w", by_window).where("w != rank").count() == 0


def _brute_components(holders):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ident = {}
    for node, ident in holders:
        find(node)
        by_ident.setdefault(ident, []).append(node)
    for nodes in by_ident.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {n: min(g) for g in groups.values() for n in g}


@SETTINGS
@given(links=st.lists(st.tuples(st.integers(min_value=0, max_value=30), st.integers(min_value=0, max_value=12)),
                      min_size=1, max_size=50),
       hub=st.integers(min_value=0, max_value=25))
def test_components_equal_union_find(spark, links, hub):
    # Node ids as zero-padded strings so string order equals numeric order.
    holders = [(f"c{n:03d}", f"i{i}") for n, i in links]
    holders += [(f"c{n:03d}", "hub") for n in range(hub)]
    membership = spark.createDataFrame(holders, "node string, ident string").repartition(3)
    got = {r["node"]: r["component"] for r in connected_components(star_edges(membership)).collect()}
    brute = _brute_components(holders)
    sizes = {}
    for c in brute.values():
        sizes[c] = sizes.get(c, 0) + 1
    # Only nodes linked to at least one other node appear in the edge table.
    assert got == {n: c for n, c in brute.items() if sizes[c] > 1}


@SETTINGS
@given(n=st.integers(min_value=1, max_value=80), share=st.sampled_from([0.0, 0.1, 0.2, 0.5, 1.0]),
       parts=st.integers(min_value=1, max_value=5))
def test_exact_sample_size_and_stability(spark, n, share, parts):
    df = spark.createDataFrame([(f"k{i}",) for i in range(n)], "key string")
    first = {r["key"] for r in exact_sample(df, "key", share, "s").where("sampled").collect()}
    again = {r["key"] for r in exact_sample(df.repartition(parts), "key", share, "s").where("sampled").collect()}
    assert len(first) == sample_size(n, share) and first == again
