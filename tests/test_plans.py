"""Plan checks: what Catalyst is given must stay distributed and JVM-side.

The optimized logical plan of each report is walked as a tree. A join on the
customer key, or a window, must reach the sales shards only through an
aggregate that reduces lines (one that does not group by the order number):
then no line-level rows are shuffled by customer, and no window orders
line-level rows, so a customer with a third of all lines stays cheap.
"""

from __future__ import annotations

import re

import pytest
from support import data_dir

from spokewise import jobs

WRITING_JOBS = {"sales_consolidation", "shard_append", "dashboard_feed", "feed_refresh", "active_customers"}
REPORTS = sorted(
    name
    for name in dir(jobs)
    if not name.startswith("_")
    and callable(getattr(jobs, name))
    and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
    and name not in WRITING_JOBS
)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


class Node:
    def __init__(self, text: str) -> None:
        self.text = text
        self.name = text.split(" ", 1)[0]
        self.children: list[Node] = []


def parse(tree: str) -> Node:
    """Spark's indented ``treeString`` as nodes."""
    root: Node | None = None
    stack: list[tuple[int, Node]] = []
    for line in tree.splitlines():
        if not line.strip():
            continue
        prefix = re.match(r"^[ :+\-]*", line).group(0)
        depth = len(prefix) // 3
        node = Node(line[len(prefix) :])
        while stack and stack[-1][0] >= depth:
            stack.pop()
        if stack:
            stack[-1][1].children.append(node)
        else:
            root = node
        stack.append((depth, node))
    assert root is not None
    return root


def walk(node: Node):
    yield node
    for child in node.children:
        yield from walk(child)


def is_shard(node: Node) -> bool:
    return node.name == "Relation" and "order_number#" in node.text and "order_line_item#" in node.text


def reduces_lines(node: Node) -> bool:
    if node.name != "Aggregate":
        return False
    grouping = node.text[len("Aggregate [") :].split("], [", 1)[0]
    return "order_number#" not in grouping


def reaches_lines_unreduced(node: Node) -> bool:
    """Whether some path from ``node`` down to a shard passes no line-reducing aggregate."""
    if reduces_lines(node):
        return False
    if is_shard(node):
        return True
    return any(reaches_lines_unreduced(child) for child in node.children)


def optimized(df) -> Node:
    return parse(df._jdf.queryExecution().optimizedPlan().treeString())


@pytest.fixture(scope="module")
def plans(spark):
    folder = data_dir("sf0.001")
    return {name: getattr(jobs, name)(spark, folder) for name in REPORTS}


def test_every_report_is_covered(plans):
    assert len(plans) >= 70


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_evaluation(plans, name):
    physical = plans[name]._jdf.queryExecution().executedPlan().toString()
    assert not any(node in physical for node in PYTHON_NODES)


@pytest.mark.parametrize("name", REPORTS)
def test_customer_joins_and_windows_see_reduced_lines(plans, name):
    for node in walk(optimized(plans[name])):
        on_customer = node.name == "Join" and "customer_key#" in node.text.split(",", 1)[-1]
        if on_customer or node.name == "Window":
            for child in node.children:
                assert not reaches_lines_unreduced(child), f"{name}: {node.text[:120]}"


def _scans(df) -> list[str]:
    return [n.text for n in walk(optimized(df)) if n.name == "Relation"]


def test_line_reports_read_only_the_line_columns(plans):
    for name in ("revenue_by_year_by_line", "revenue_by_category", "top_products_by_units"):
        physical = plans[name]._jdf.queryExecution().executedPlan().toString()
        schemas = re.findall(r"ReadSchema: struct<([^>]*)>", physical)
        shard_schemas = [s for s in schemas if "order_number" in s]
        assert shard_schemas, name
        for schema in shard_schemas:
            assert "stock_date" not in schema and "order_line_item" not in schema, (name, schema)
        product_schemas = [s for s in schemas if "product_price" in s]
        assert all("product_description" not in s for s in product_schemas), name


def test_profit_bands_use_no_window_over_lines(plans):
    names = {n.name for n in walk(optimized(plans["profit_band_lines"]))}
    assert "Window" not in names


def test_top_n_keeps_only_n_rows_per_partition(plans):
    physical = plans["best_subcategory_per_year"]._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in physical
