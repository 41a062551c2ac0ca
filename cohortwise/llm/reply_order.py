"""Order the messages of reply trees without collecting an entire tree in one task.

Messages are numbered in posting order and processed in blocks of consecutive ids. Only per-block
summaries are exchanged between blocks, so the table can be heavily skewed towards one conversation.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm.tasks import Batches, Columns, map_batches, rebatch_by_key
from cohortwise.sources.scratch import ScratchSpace

_NO_NODE = -1
_TOUR_SCHEMA = "stop bigint, previous bigint, entered bigint, depth bigint"


def _block_id(block_size: int) -> Column:
    return F.floor(F.col("message") / block_size)


def touches_block_boundary(thread: Column, block_size: int) -> Column:
    """Check whether a message's thread is first or last in its block; only those can span blocks."""
    block_window = Window.partitionBy(_block_id(block_size))
    first, last = (
        agg_fn(thread, "message").over(block_window) for agg_fn in (F.min_by, F.max_by)
    )
    return (thread == first) | (thread == last)


def with_latest_candidate(
    events: DataFrame,
    keys: Sequence[str],
    block_size: int,
    may_span: Column | bool = True,
) -> DataFrame:
    """Add ``latest``: the last preceding ``message`` with the same keys where ``offers`` is true.

    Where ``may_span`` is false, the keys are known to occur in only one block and need no summary.
    """
    candidate = F.when(F.col("offers"), F.col("message"))
    events = events.withColumn("block", _block_id(block_size))
    preceding = (Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy(*keys, "block").orderBy("message").rangeBetween(*preceding)
    )
    cross_block_window = (
        Window.partitionBy(*keys).orderBy("block").rowsBetween(*preceding)
    )
    prior_candidates = (
        events.filter(F.lit(may_span))
        .groupBy(*keys, "block")
        .agg(F.max(candidate).alias("last"))
        .select(*keys, "block", F.max("last").over(cross_block_window).alias("carried"))
        .filter(F.col("carried").isNotNull())
    )
    return (
        events.join(prior_candidates, [*keys, "block"], "left")
        .withColumn(
            "latest", F.coalesce(F.max(candidate).over(block_window), "carried")
        )
        .drop("block", "carried")
    )


def _build_euler_tour(tree: DataFrame, block_size: int) -> DataFrame:
    """Build each tree's Euler tour as a linked list: node 2m enters message m, 2m + 1 exits it."""
    # Give each root a unique group key so that roots are not treated as siblings.
    sibling_key = F.coalesce("parent", -1 - F.col("message"))
    siblings = tree.withColumns({"family": sibling_key, "offers": F.lit(True)})
    last_replies = (
        tree.groupBy("parent").agg(F.max("message")).toDF("message", "last_reply")
    )
    with_prev_sibling = with_latest_candidate(siblings, ["family"], block_size)
    linked = with_prev_sibling.join(last_replies, "message", "left")
    message = F.col("message")
    entry_prev = F.coalesce(
        2 * F.col("latest") + 1, 2 * F.col("parent"), F.lit(_NO_NODE)
    )
    exit_prev = F.coalesce(2 * F.col("last_reply") + 1, 2 * message)
    entry_node = F.struct(2 * message, entry_prev, F.lit(1), F.lit(1))
    exit_node = F.struct(2 * message + 1, exit_prev, F.lit(0), F.lit(-1))
    return linked.select(
        F.inline(F.array(entry_node, exit_node).cast(f"array<struct<{_TOUR_SCHEMA}>>"))
    )


def _jump_pointers_within_blocks(batches: Batches) -> Iterator[Columns]:
    """Advance each node's pointer past its predecessors in the batch, summing their weights."""
    for batch in rebatch_by_key(batches, "block"):
        nodes = batch["stop"].to_numpy()
        previous = batch["previous"].to_numpy().copy()
        sums = np.column_stack([batch["entered"], batch["depth"]])
        while True:
            target = np.minimum(np.searchsorted(nodes, previous), len(nodes) - 1)
            active = np.flatnonzero(nodes[target] == previous)
            if not len(active):
                break
            sums[active] += sums[target[active]]
            previous[active] = previous[target[active]]
        yield {
            "stop": nodes,
            "previous": previous,
            "entered": sums[:, 0],
            "depth": sums[:, 1],
        }


def _jump_pointers(nodes: DataFrame, targets: DataFrame) -> DataFrame:
    """Apply one pointer-jumping step to each node that has a predecessor."""
    targets = targets.toDF("previous", "beyond", "more_entered", "more_depth")
    updated = nodes.filter(F.col("previous") != _NO_NODE).join(targets, "previous")
    updated = updated.select(
        "stop",
        F.col("beyond").alias("previous"),
        (F.col("entered") + F.col("more_entered")).alias("entered"),
        (F.col("depth") + F.col("more_depth")).alias("depth"),
    )
    return nodes.filter(F.col("previous") == _NO_NODE).unionByName(updated)


def compute_reply_order(
    tree: DataFrame, block_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Compute the zero-based ``position`` and ``depth`` of each ``message``, given its ``parent``.

    The order is depth-first preorder: a message, its first reply's subtree, its second reply's
    subtree, and so on. Positions are prefix sums over the tree's Euler tour. They are computed
    within blocks first, then by pointer jumping over the nodes where the tour crosses blocks.
    """
    nodes = _build_euler_tour(tree, block_size).withColumn(
        "block", F.floor(F.col("stop") / (2 * block_size))
    )
    by_block = nodes.repartition("block").sortWithinPartitions("stop")
    nodes = scratch.table(
        map_batches(by_block, _jump_pointers_within_blocks, _TOUR_SCHEMA)
    )
    is_unresolved = F.col("previous") != _NO_NODE
    predecessors = (
        nodes.filter(is_unresolved).select(F.col("previous").alias("stop")).distinct()
    )
    boundary_nodes = scratch.table(nodes.join(predecessors, "stop", "semi"))
    while not boundary_nodes.filter(is_unresolved).isEmpty():
        boundary_nodes = scratch.table(_jump_pointers(boundary_nodes, boundary_nodes))
    return _jump_pointers(nodes.filter(F.col("stop") % 2 == 0), boundary_nodes).select(
        F.shiftright("stop", 1).alias("message"),
        (F.col("entered") - 1).alias("position"),
        (F.col("depth") - 1).alias("depth"),
    )
