"""Structural checks and step order of saved pipeline drawings.

A drawing is a JSON document of nodes and edges.  Validation is per document
and small, so it runs as a vectorised pandas UDF over the distinct
(graph, version) rows; Spark spreads the documents across executors.
"""

from __future__ import annotations

import json
from collections import deque

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

CHECKED = T.StructType([
    T.StructField("valid", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("step_order", T.ArrayType(T.StringType())),
])


def validate_graph(text: str | None) -> tuple[bool, str | None, list[str] | None]:
    """(valid, reason of the first failed check, node ids in execution order)."""
    try:
        g = json.loads(text) if text is not None else None
    except (ValueError, TypeError):
        g = None
    if not isinstance(g, dict):
        return False, "bad_json", None
    nodes = g.get("nodes")
    edges = g.get("edges")
    nodes = [] if nodes is None else nodes
    edges = [] if edges is None else edges
    if not isinstance(nodes, list) or any(not isinstance(n, dict) or "id" not in n for n in nodes):
        return False, "malformed_node", None
    ids = [str(n["id"]) for n in nodes]
    if len(set(ids)) != len(ids):
        return False, "duplicate_node", None
    if not isinstance(edges, list) or any(
            not isinstance(e, dict) or "source" not in e or "target" not in e
            or e["source"] is None or e["target"] is None for e in edges):
        return False, "malformed_edge", None
    known = set(ids)
    pairs = [(str(e["source"]), str(e["target"])) for e in edges]
    if any(s not in known for s, _ in pairs):
        return False, "missing_source", None
    if any(t not in known for _, t in pairs):
        return False, "missing_target", None
    if any(s == t for s, t in pairs):
        return False, "self_loop", None
    unique = list(dict.fromkeys(pairs))
    indeg = {i: 0 for i in ids}
    out: dict[str, list[str]] = {i: [] for i in ids}
    for s, t in unique:
        indeg[t] += 1
        out[s].append(t)
    queue = deque(i for i in ids if indeg[i] == 0)
    order = []
    while queue:
        node = queue.popleft()
        order.append(node)
        for t in out[node]:
            indeg[t] -= 1
            if indeg[t] == 0:
                queue.append(t)
    if len(order) != len(ids):
        return False, "cycle", None
    return True, None, order


@pandas_udf(CHECKED)
def check_graph(docs: pd.Series) -> pd.DataFrame:
    res = [validate_graph(d) for d in docs]
    return pd.DataFrame({"valid": [r[0] for r in res], "reason": [r[1] for r in res],
                         "step_order": [r[2] for r in res]})
