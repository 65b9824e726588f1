import datetime as dt

import pytest

from marketloom.operators.components import connected_components, star_edges


def test_long_chain_resolves(spark):
    # a chain 0-1-2-...-199 linked alternately by two identifier kinds
    rows = [(f"n{i:03d}", f"k{i // 2}") for i in range(200)] + [(f"n{i:03d}", f"m{(i + 1) // 2}") for i in range(200)]
    members = spark.createDataFrame(rows, "node string, ident string")
    comp = connected_components(star_edges(members))
    assert comp.select("component").distinct().count() == 1
    assert comp.count() == 200
