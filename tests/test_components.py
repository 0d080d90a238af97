"""Connected components of small graphs."""

from __future__ import annotations

from spokewise.operators.components import connected_components


def test_components_of_a_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(10, 30)] + [(99, k) for k in range(50, 60)] + [(7, 7)]
    roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {k: 10 for k in range(10, 31)} | {k: 50 for k in [*range(50, 60), 99]}
