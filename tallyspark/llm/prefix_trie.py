"""A trie of the shared beginnings of conversations, with totals over every subtree.

Conversations that begin with the same turns share a node for each such beginning, and a
server that keeps what it computed for a node saves that work for all but one of them.

Totals over subtrees are rolled up by centroid decomposition.  A component of the forest of
parent edges is cut at its centroid, the deepest node with at least half of the component
below it.  The total from the centroid down is added to every node between it and the
component's top, and the pieces, none larger than half, are cut in the same way.  So the work
is balanced whether the trie is wide or one long chain.  Large components are cut by joins
over all tasks; from a bounded size on, a component is finished within one task.

A node is named by the smallest conversation in it and its depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.hot_keys import join_spread
from tallyspark.llm.running_sums import running_sums
from tallyspark.llm.scratch import save

#: Turns, counted for each conversation, up to which a component is finished in one task.
COMPONENT_TURNS = 50_000
_LANES = ("lane_0", "lane_1", "lane_2", "lane_3")
_TOTALS = ("n_leaves", "saved_tokens")


def ordered_turns(turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of every conversation in order: conv_id, position (from 1), turn, n_bytes.

    ``turn`` is a digest of role and text, ``n_bytes`` the UTF-8 length of the text.  A null
    role or text is empty.  A null order comes first; turns at one place are ordered by digest.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in (role, text))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = turns.select(F.col(key).alias("conv_id"), F.col(order).alias("place"), digest.alias("turn"),
                        F.octet_length(text).cast("long").alias("n_bytes"), F.lit(1).cast("long").alias("position"))
    return running_sums(rows, "conv_id", ["place", "turn"], ["position"]).select("conv_id", "position", "turn", "n_bytes")


def _named_nodes(turns: DataFrame) -> DataFrame:
    """Each turn with its node, ``node``: the smallest conversation that begins with the same turns up to it."""
    # The hashes of all turns up to one, each with its position, add up to a hash of the sequence.
    lanes = [F.xxhash64(F.lit(k), "position", "turn").bitwiseAND(F.lit(0xFFFFFFFF)).alias(lane) for k, lane in enumerate(_LANES)]
    rows = turns.select("conv_id", F.col("position").alias("depth"), "n_bytes", *lanes)
    rows = save(running_sums(rows, "conv_id", ["depth"], _LANES), "prefixes")
    nodes = rows.groupBy("depth", *_LANES).agg(F.min("conv_id").alias("node"))
    return join_spread(rows, nodes, ["depth", *_LANES], ["conv_id"]).select("conv_id", "depth", "node", "n_bytes")


def _cut(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cut each component at its centroid.

    ``rows`` has the turns of all conversations: conv_id, depth, node, top_node and top_depth
    of the component, ``last`` (depth of the conversation's last turn in it), and the values
    of the node in its own conversation's row.  Returns the rows of all other nodes in their new
    components, and what the nodes from each centroid up to its top gain.
    """
    top = ["top_node", "top_depth"]
    below = rows.groupBy(*top, "node", "depth").agg(F.sum(F.col("last") - F.col("depth") + 1).alias("below"))
    whole = below.where("node = top_node and depth = top_depth").select(*top, F.col("below").alias("whole"))
    heavy = join_spread(below, whole, top, ["node", "depth"]).where("2 * below >= whole")
    centres = heavy.groupBy(*top).agg(F.max(F.struct("depth", "node")).alias("centre"))
    rows = save(join_spread(rows, centres, top, ["conv_id", "depth"]), "centres")
    # Conversations that pass through the centroid, and the node that follows it there.
    near = rows.where("depth between centre.depth and centre.depth + 1").groupBy(*top, "conv_id").agg(
        F.max(F.when(F.col("depth") == F.col("centre.depth"), F.col("node") == F.col("centre.node"))).alias("through"),
        F.max(F.when(F.col("depth") > F.col("centre.depth"), F.col("node"))).alias("next_node"))
    rows = join_spread(rows, near.where("through"), [*top, "conv_id"], ["depth"], "left")
    rows = save(rows.withColumn("side", F.when(F.col("through"), F.signum(F.col("depth") - F.col("centre.depth"))).cast("int")), "sides")
    totals = rows.where("side >= 0").groupBy(*top).agg(*[F.sum(v).alias(v) for v in _TOTALS])
    path = rows.where("conv_id = centre.node and depth <= centre.depth").select(*top, "node", "depth")
    gains = join_spread(path, totals, top, ["depth"]).select("node", "depth", *_TOTALS)
    side = F.col("side")
    cut = rows.where("side is null or side != 0").select(
        "conv_id", "depth", "node", *_TOTALS,
        F.when(side > 0, F.col("next_node")).otherwise(F.col("top_node")).alias("top_node"),
        F.when(side > 0, F.col("centre.depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"),
        F.when(side < 0, F.col("centre.depth") - 1).otherwise(F.col("last")).alias("last"))
    return cut, gains


def component_totals(rows: pd.DataFrame) -> pd.DataFrame:
    """Totals over the subtree of every node within its component, for whole components."""
    rows = rows.sort_values(["top_node", "top_depth", "conv_id", "depth"], ignore_index=True)
    conv, depth, node = (rows[c].to_numpy() for c in ("conv_id", "depth", "node"))
    new = (rows[["top_node", "top_depth", "conv_id"]] != rows[["top_node", "top_depth", "conv_id"]].shift()).any(axis=1).to_numpy()
    start = np.flatnonzero(new)[np.cumsum(new) - 1]
    # A node is the row of its own conversation at its depth.
    own = np.flatnonzero(conv == node)
    places = pd.MultiIndex.from_arrays([node, depth])
    at = own[pd.MultiIndex.from_arrays([node[own], depth[own]]).get_indexer(places)]
    values = rows[list(_TOTALS)].to_numpy(np.int64)
    sums, size = values.copy(), np.bincount(at, rows["last"].to_numpy() - depth + 1, len(rows)).astype(np.int64)
    top = at[start]
    live = own[np.argsort(depth[own], kind="stable")]
    centre = np.zeros(len(rows), np.int64)
    while len(live):
        heavy = live[2 * size[live] >= size[top[live]]]
        centre[top[heavy]] = heavy  # the deepest comes last
        c = centre[top[live]]
        down = depth[live] - depth[c]
        under = (down > 0) & (at[live - np.maximum(down, 0)] == c)
        path = (down < 0) & (at[c + np.minimum(down, 0)] == live)
        gain = np.zeros_like(sums)
        np.add.at(gain, c[under], values[live[under]])
        sums[live[live == c]] += gain[live[live == c]]
        sums[live[path]] += gain[c[path]] + values[c[path]]
        size[live[path]] -= size[c[path]]
        top[live[under]] = at[live[under] - down[under] + 1]
        live = live[live != c]
    return pd.DataFrame({"node": node[own], "depth": depth[own], **{v: sums[own, k] for k, v in enumerate(_TOTALS)}})


def subtree_totals(rows: DataFrame) -> DataFrame:
    """Totals of the values of all nodes in the subtree of each node: node, depth, n_leaves, saved_tokens.

    ``rows`` has the turns of all conversations: conv_id, depth, node, last, top_node, and the
    values of a node in the row of its own conversation, elsewhere 0.
    """
    schema = "node long, depth long, n_leaves long, saved_tokens long"
    rows = save(rows.withColumn("top_depth", F.lit(1).cast("long")), "components")
    done, gains = [], []
    top = ["top_node", "top_depth"]
    while True:
        large = rows.groupBy(*top).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > COMPONENT_TURNS).select(*top, F.lit(True).alias("large"))
        marked = join_spread(rows, large, top, ["conv_id", "depth"], "left")
        done.append(marked.where("large is null").drop("large"))
        rows = marked.where("large").drop("large")
        if rows.isEmpty():
            break
        rows, gain = _cut(save(rows, "large-components"))
        rows = save(rows, "components")
        gains.append(gain)
    small = reduce(DataFrame.unionByName, done)
    buckets = 1 + small.count() // COMPONENT_TURNS
    small = small.withColumn("bucket", F.pmod(F.xxhash64(*top), F.lit(buckets)))
    found = small.groupBy("bucket").applyInPandas(lambda part: component_totals(part), schema)
    return reduce(DataFrame.unionByName, gains, found).groupBy("node", "depth").agg(*[F.sum(v).alias(v) for v in _TOTALS])


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conversations that end at each node: node, depth, ends_sha256."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A node's conversations follow one another and may go on in the next batch.
        at, state = None, None
        for batch in batches:
            rows = []
            for here, convs in batch.groupby(["node", "depth"], sort=False)["conv_id"]:
                if here != at:
                    if at:
                        rows.append((*at, state.hexdigest()))
                    at, state = here, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(",".join(map(str, convs.tolist())).encode())
            yield pd.DataFrame(rows, columns=["node", "depth", "ends_sha256"])
        if at:
            yield pd.DataFrame([(*at, state.hexdigest())], columns=["node", "depth", "ends_sha256"])

    ordered = ends.select("node", "depth", "conv_id").repartition("node", "depth").sortWithinPartitions("node", "depth", "conv_id")
    return ordered.mapInPandas(digest, "node long, depth long, ends_sha256 string")


def prefix_trie(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """Every shared beginning of conversations, a node of their trie.

    ``conversations`` has each conv_id once, also those without turns; ``turns`` is as
    ``ordered_turns`` has it.  Columns: conv_id (smallest conversation with this beginning),
    depth (its number of turns), parent_conv_id (null for the root, the empty beginning),
    n_convs, n_children, n_leaves (nodes without children in the subtree), saved_tokens (bytes
    of last turns over the subtree, each counted for all conversations but one), ends_sha256
    (digest of the conversations that end here).  Without conversations there is no node.
    """
    rows = save(_named_nodes(turns), "nodes")
    lasts = rows.groupBy("conv_id").agg(F.max("depth").alias("last"), F.min_by("node", "depth").alias("top_node"))
    nodes = rows.groupBy("node", "depth").agg(F.count(F.lit(1)).alias("n_convs"), F.any_value("n_bytes").alias("n_bytes"))
    above = rows.select(F.col("conv_id").alias("node"), (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    nodes = save(nodes.join(above, ["node", "depth"], "left"), "trie")
    children = nodes.where("depth > 1").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = save(nodes.join(children, ["node", "depth"], "left").fillna(0, ["n_children"]), "trie")

    values = nodes.select(F.col("node").alias("conv_id"), "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens"))
    placed = join_spread(rows.drop("n_bytes"), lasts, ["conv_id"], ["depth"]).join(values, ["conv_id", "depth"], "left").fillna(0, list(_TOTALS))
    totals = save(subtree_totals(placed), "totals")

    everything = conversations.agg(F.min("conv_id").alias("node"), F.count(F.lit(1)).alias("n_convs"))
    first = everything.select("node").scalar()
    ends = rows.join(lasts.select("conv_id", F.col("last").alias("depth")), ["conv_id", "depth"], "left_semi").select("conv_id", "node", "depth")
    silent = conversations.join(lasts, "conv_id", "left_anti").select("conv_id", first.alias("node"), F.lit(0).cast("long").alias("depth"))
    tops = totals.where("depth = 1").agg(F.count(F.lit(1)).alias("n_children"), *[F.sum(v).alias(v) for v in _TOTALS])
    root = everything.where("n_convs > 0").select(
        "node", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent"), "n_convs",
        tops.select("n_children").scalar().alias("n_children"), F.coalesce(tops.select("n_leaves").scalar(), F.lit(1)).alias("n_leaves"),
        F.coalesce(tops.select("saved_tokens").scalar(), F.lit(0)).alias("saved_tokens"))
    found = nodes.drop("n_bytes").withColumn("parent", F.coalesce("parent", first)).join(totals, ["node", "depth"]).unionByName(root)
    found = found.join(_digests(ends.unionByName(silent)), ["node", "depth"], "left")
    return found.select(F.col("node").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", *_TOTALS,
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
