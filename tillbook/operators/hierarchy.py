"""Traverse parent-child hierarchies of any depth, handling cycles and missing parents.

All operators take `Node` (unique) and `Parent` columns and use pointer jumping: each iteration
merges a node's state with that of its farthest known ancestor, so the number of iterations is
logarithmic in the depth. Pointers quickly converge on the few nodes near the root, which skews
the join key, so the joins are broadcast or salted.

Each iteration is written to shared storage as Parquet. A checkpoint would also truncate the
lineage, but would retain Spark's size estimate, which each self-join squares.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import fits_broadcast, salted_lookup
from tillbook.operators.rows import union_by_name
from tillbook.sources.scratch import Scratch

# Extra jumps against a broadcast table need no shuffle, so each iteration performs several.
BROADCAST_JUMPS = 5
ROW_BYTES = 64
KEY_BYTES = 8
_INITIAL_STATE_EXPRS = (
    "Node",
    "nullif(Parent, Node) AS Next",
    "if(Parent IS NULL OR Parent = Node, 'OK', NULL) AS Ending",
)


def _join_next_node(
    rows: DataFrame,
    state_df: DataFrame,
    size_in_bytes: int | None,
    merge_state: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run one iteration: join the state of each row's `Next` node as `Next<column>`, then merge."""
    next_exprs = [
        f"{name} AS Next{name}" for name in state_df.columns if name != "Node"
    ]
    lookup_df = state_df.selectExpr("Node AS Next", *next_exprs)
    if not fits_broadcast(lookup_df, size_in_bytes):
        return merge_state(salted_lookup(rows, lookup_df, "Next", spread="Node"))
    for _ in range(BROADCAST_JUMPS):
        rows = merge_state(rows.join(F.broadcast(lookup_df), "Next", "left"))
    return rows


def _extend_chain(rows: DataFrame) -> DataFrame:
    merged_df = rows.selectExpr(
        "Node",
        "NextNext",
        "NextEnding",
        "Ending",
        "size(Chain) + array_size(NextChain) AS Steps",
        "coalesce(array_union(Chain, NextChain), Chain) AS Chain",
    )
    classified_df = merged_df.selectExpr(
        "Node",
        "Chain",
        "NextNext",
        """CASE WHEN Ending IS NOT NULL THEN Ending
                WHEN Steps IS NULL THEN 'ORPHAN'
                WHEN Steps > size(Chain) THEN 'CYCLE'
                ELSE NextEnding END AS Ending""",
    )
    next_expr = "if(Ending IS NULL, NextNext, NULL) AS Next"
    return classified_df.selectExpr("Node", "Chain", next_expr, "Ending")


def build_ancestor_chains(nodes_df: DataFrame) -> DataFrame:
    """Return `Node`, its ancestor `Chain` and the chain's `Ending` status for every node.

    The chain lists the node and then its ancestors, nearest first, without duplicates. `Ending`
    is `OK` if it reaches a root (a node whose parent is null or itself), `ORPHAN` if the next
    parent does not exist, or `CYCLE` if the next parent is already in the chain.
    """
    state_df = nodes_df.selectExpr(*_INITIAL_STATE_EXPRS, "array(Node) AS Chain")
    scratch = Scratch(nodes_df.sparkSession)
    resolved_dfs: list[DataFrame] = []
    pending_df = state_df
    resolved_bytes = 0
    size_in_bytes = None
    while True:
        lookup_df = union_by_name([*resolved_dfs, pending_df])
        state_df = scratch.spill(
            _join_next_node(pending_df, lookup_df, size_in_bytes, _extend_chain)
        )
        row_bytes = f"{ROW_BYTES} + {KEY_BYTES}L * size(Chain)"
        newly_resolved_bytes, pending_bytes = state_df.selectExpr(
            f"coalesce(sum({row_bytes}) FILTER (WHERE Ending IS NOT NULL), 0)",
            f"sum({row_bytes}) FILTER (WHERE Ending IS NULL)",
        ).first()
        if pending_bytes is None:
            return union_by_name([*resolved_dfs, state_df]).drop("Next")
        resolved_dfs.append(state_df.filter("Ending IS NOT NULL"))
        pending_df = state_df.filter("Ending IS NULL")
        resolved_bytes += newly_resolved_bytes
        size_in_bytes = resolved_bytes + pending_bytes


def _propagate_root(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "Node",
        "coalesce(NextTop, Top) AS Top",
        "NextNext AS Next",
        "coalesce(Ending, if(NextTop IS NULL, 'ORPHAN', NextEnding)) AS Ending",
    )


def find_roots(nodes_df: DataFrame) -> DataFrame:
    """Return `Node`, `Ending` and the topmost ancestor `Top`, using one small state row per node.

    While an acyclic chain is unresolved, the node nearest its end resolves in the next iteration.
    So if an iteration resolves nothing, all remaining chains end in a `CYCLE` and get a null `Top`.
    """
    state_df = nodes_df.selectExpr(*_INITIAL_STATE_EXPRS, "Node AS Top")
    scratch = Scratch(nodes_df.sparkSession)
    prev_resolved_count, size_in_bytes = None, None
    while True:
        state_df = scratch.spill(
            _join_next_node(state_df, state_df, size_in_bytes, _propagate_root)
        )
        node_count, resolved_count = state_df.selectExpr(
            "count(*)", "count(Ending)"
        ).first()
        if resolved_count in (prev_resolved_count, node_count):
            return state_df.selectExpr(
                "Node",
                "coalesce(Ending, 'CYCLE') AS Ending",
                "nvl2(Ending, Top, NULL) AS Top",
            )
        prev_resolved_count = resolved_count
        size_in_bytes = node_count * ROW_BYTES


def _propagate_mark(rows: DataFrame) -> DataFrame:
    marked = "Marked OR NextMarked IS TRUE"
    return rows.selectExpr(
        "Node", f"{marked} AS Marked", f"if({marked}, NULL, NextNext) AS Next"
    )


def find_subtree_nodes(nodes_df: DataFrame) -> DataFrame:
    """Return the `Marked` nodes and their descendants, using one small state row per node.

    The search stops when an iteration marks no new nodes: if there are no descendants at the
    depths it covered, there are none deeper. This also guarantees termination on cycles.
    """
    state_df = nodes_df.selectExpr("Node", "Marked IS TRUE AS Marked", "Parent AS Next")
    scratch = Scratch(nodes_df.sparkSession)
    prev_marked_count, size_in_bytes = 0, None
    while True:
        state_df = scratch.spill(
            _join_next_node(state_df, state_df, size_in_bytes, _propagate_mark)
        )
        node_count, marked_count, pending_count = state_df.selectExpr(
            "count(*)", "count_if(Marked)", "count(Next)"
        ).first()
        if marked_count == prev_marked_count or not pending_count:
            return state_df.filter("Marked").select("Node")
        prev_marked_count = marked_count
        size_in_bytes = node_count * ROW_BYTES
