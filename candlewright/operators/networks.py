"""Graph algorithms on broker networks, with a directed link from each seller to its buyer.

A trade tape contains millions of networks, but each is small because an exchange has a limited
number of brokers. Spark groups the links, and NumPy processes a whole Arrow batch of networks at
once. Network size is checked at runtime: symbols with too many brokers fall back to iterative
joins, which give the same results.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    struct,
)

from candlewright.functions import clock
from candlewright.operators.joins import process_by_key_size
from candlewright.sources.workspace import checkpoint_dataframe, materialize_to_parquet

# A network processed in a single task has at most MAX_BROKERS_PER_TASK**2 links.
MAX_BROKERS_PER_TASK = 500

DAMPING_FACTOR = 0.85
PAGERANK_ITERATIONS = 20

_LOT_KEY = ["symbol", "trade_date", "quantity"]


def flow_rank(trades: DataFrame, max_brokers: int = MAX_BROKERS_PER_TASK) -> DataFrame:
    """Compute broker PageRank within each symbol, weighting links by shares traded."""
    links = checkpoint_dataframe(
        _filter_broker_transfers(trades)
        .groupBy("symbol", "seller", "buyer")
        .agg(F.sum("quantity").alias("shares"))
    )
    return process_by_key_size(
        links,
        _find_oversized_networks(links, max_brokers),
        _pagerank_in_tasks,
        _pagerank_by_joins,
    )


def circular_groups(
    trades: DataFrame, max_brokers: int = MAX_BROKERS_PER_TASK
) -> DataFrame:
    """Find groups of brokers that trade the same quantity of a symbol in a cycle within a day.

    These are the strongly connected components of two or more brokers. Each broker is labelled
    with its minimum upstream and downstream broker IDs. A link whose endpoints differ in either
    label is not on a cycle and is pruned. Once none can be pruned, the labels identify the groups.
    """
    links = (
        _filter_broker_transfers(trades)
        .filter(col("trade_time").isNotNull())
        .withColumn("trade_date", clock.to_date("trade_time"))
        .select(*_LOT_KEY, "seller", "buyer")
    )
    return process_by_key_size(
        links,
        _find_oversized_networks(links, max_brokers),
        _find_cycle_groups_in_tasks,
        _find_cycle_groups_by_joins,
    )


def _filter_broker_transfers(trades: DataFrame) -> DataFrame:
    is_interbroker = col("buyer") != col("seller")
    return trades.filter(
        col("symbol").isNotNull() & (col("quantity") > 0) & is_interbroker
    )


def _get_broker_nodes(links: DataFrame, network_key: list[str]) -> DataFrame:
    return links.select(
        *network_key, explode(array("seller", "buyer")).alias("broker")
    ).distinct()


def _find_oversized_networks(links: DataFrame, max_brokers: int) -> DataFrame:
    broker_counts = _get_broker_nodes(links, ["symbol"]).groupBy("symbol").count()
    return broker_counts.filter(col("count") > max_brokers).select("symbol")


class _Graph(NamedTuple):
    """A batch of networks combined into one graph, with nodes sorted by network and broker."""

    network: np.ndarray
    broker: np.ndarray
    source: np.ndarray
    target: np.ndarray


def _build_graph(networks: pa.Array) -> _Graph:
    links = networks.flatten()
    link_network_ids = np.repeat(
        np.arange(len(networks)), networks.value_lengths().to_numpy()
    )
    endpoints = np.concatenate(
        [links.field(side).to_numpy() for side in ("seller", "buyer")]
    )
    brokers, broker_indices = np.unique(endpoints, return_inverse=True)
    nodes, node_indices = np.unique(
        np.tile(link_network_ids, 2) * len(brokers) + broker_indices,
        return_inverse=True,
    )
    return _Graph(
        nodes // len(brokers), brokers[nodes % len(brokers)], *np.split(node_indices, 2)
    )


def _collect_by_network(
    num_networks: int, network_ids: np.ndarray, **fields: np.ndarray
) -> pa.Array:
    """Group node values into one list of structs per network."""
    offsets = np.searchsorted(network_ids, np.arange(num_networks + 1)).astype(np.int32)
    nodes = pa.StructArray.from_arrays(fields.values(), list(fields))
    return pa.ListArray.from_arrays(offsets, nodes)


def _pagerank_batch(networks: pa.Array) -> pa.Array:
    graph = _build_graph(networks)
    num_nodes = len(graph.broker)
    shares = networks.flatten().field("shares").to_numpy()
    shares_sold = np.bincount(graph.source, shares, num_nodes)
    link_weight = shares / shares_sold[graph.source]
    network_size = np.bincount(graph.network)[graph.network]
    score = 1 / network_size
    for _ in range(PAGERANK_ITERATIONS):
        contributions = np.bincount(
            graph.target, score[graph.source] * link_weight, num_nodes
        )
        dangling_mass = np.bincount(graph.network, score * (shares_sold == 0))[
            graph.network
        ]
        score = (
            DAMPING_FACTOR * (contributions + dangling_mass / network_size)
            + (1 - DAMPING_FACTOR) / network_size
        )
    return _collect_by_network(
        len(networks), graph.network, broker=graph.broker, score=score
    )


def _pagerank_in_tasks(links: DataFrame) -> DataFrame:
    pagerank_udf = arrow_udf(
        _pagerank_batch, "array<struct<broker: bigint, score: double>>"
    )
    networks = links.groupBy("symbol").agg(
        collect_list(struct("seller", "buyer", "shares")).alias("links")
    )
    return networks.select("symbol", inline(pagerank_udf("links")))


def _pagerank_by_joins(links: DataFrame) -> DataFrame:
    node_key = ["symbol", "broker"]
    sales = links.withColumnRenamed("seller", "broker")
    shares_sold = checkpoint_dataframe(
        sales.groupBy(*node_key).agg(F.sum("shares").alias("sold"))
    )
    link_weight = (col("shares") / col("sold")).alias("part")
    weighted_links = checkpoint_dataframe(
        sales.join(shares_sold, node_key).select(*node_key, "buyer", link_weight)
    )
    brokers = _get_broker_nodes(links, ["symbol"]).join(shares_sold, node_key, "left")
    network_sizes = brokers.groupBy("symbol").agg(count("*").alias("size"))
    scores = checkpoint_dataframe(
        brokers.join(network_sizes, "symbol").withColumn("score", 1 / col("size"))
    )
    for _ in range(PAGERANK_ITERATIONS):
        contributions = (
            weighted_links.join(scores, node_key)
            .groupBy("symbol", col("buyer").alias("broker"))
            .agg(F.sum(col("score") * col("part")).alias("along_links"))
        )
        dangling_mass = (
            scores.filter("sold is null")
            .groupBy("symbol")
            .agg(F.sum("score").alias("unsold"))
        )
        incoming_score = col("along_links") + col("unsold") / col("size")
        scores = materialize_to_parquet(
            scores.join(dangling_mass, "symbol", "left")
            .join(contributions, node_key, "left")
            .fillna(0.0, ["along_links", "unsold"])
            .withColumn(
                "score",
                DAMPING_FACTOR * incoming_score + (1 - DAMPING_FACTOR) / col("size"),
            )
            .drop("along_links", "unsold"),
            "scores",
        )
    return scores.select(*node_key, "score")


def _propagate_min_labels(
    num_nodes: int, source: np.ndarray, target: np.ndarray
) -> np.ndarray:
    labels = np.arange(num_nodes)
    while np.any(labels[source] < labels[target]):
        np.minimum.at(labels, target, labels[source])
        labels = labels[labels]
    return labels


def _find_cycle_groups_batch(networks: pa.Array) -> pa.Array:
    network, broker, source, target = _build_graph(networks)
    while True:
        min_upstream = _propagate_min_labels(len(broker), source, target)
        min_downstream = _propagate_min_labels(len(broker), target, source)
        labels_match = (min_upstream[source] == min_upstream[target]) & (
            min_downstream[source] == min_downstream[target]
        )
        if labels_match.all():
            break
        source = source[labels_match]
        target = target[labels_match]
    group_size = np.bincount(min_upstream)[min_upstream].astype(np.int32)
    in_cycle = group_size > 1
    return _collect_by_network(
        len(networks),
        network[in_cycle],
        broker=broker[in_cycle],
        group_id=broker[min_upstream[in_cycle]],
        group_size=group_size[in_cycle],
    )


def _find_cycle_groups_in_tasks(links: DataFrame) -> DataFrame:
    cycle_groups_udf = arrow_udf(
        _find_cycle_groups_batch,
        "array<struct<broker: bigint, group_id: bigint, group_size: int>>",
    )
    distinct_links = collect_set(struct("seller", "buyer"))
    networks = links.groupBy(*_LOT_KEY).agg(distinct_links.alias("links"))
    # Most networks have no broker that both buys and sells, so drop them in the JVM before the UDF.
    may_have_cycle = arrays_overlap("links.seller", "links.buyer")
    return networks.filter(may_have_cycle).select(
        *_LOT_KEY, inline(cycle_groups_udf("links"))
    )


def _propagate_labels_by_joins(links: DataFrame) -> DataFrame:
    """Label each broker with the minimum broker ID upstream (``up``) and downstream (``down``)."""
    node_key = [*_LOT_KEY, "broker"]
    broker = col("broker")
    labels = checkpoint_dataframe(
        _get_broker_nodes(links, _LOT_KEY).withColumns({"up": broker, "down": broker})
    )

    def propagate_label(label_col: str, source_col: str, target_col: str) -> DataFrame:
        source_labels = links.withColumnRenamed(source_col, "broker").join(
            labels, node_key
        )
        return source_labels.select(
            *_LOT_KEY, col(target_col).alias("broker"), label_col
        )

    while True:
        candidate_labels = propagate_label("up", "seller", "buyer").unionByName(
            propagate_label("down", "buyer", "seller"), allowMissingColumns=True
        )
        current_labels = labels.withColumn("held", struct("up", "down"))
        updated_labels = checkpoint_dataframe(
            current_labels.unionByName(candidate_labels, allowMissingColumns=True)
            .groupBy(*node_key)
            .agg(
                F.min("up").alias("up"),
                F.min("down").alias("down"),
                F.min("held").alias("held"),
            )
        )
        labels = updated_labels.drop("held")
        if updated_labels.filter("up < held.up or down < held.down").isEmpty():
            return labels


def _find_cycle_groups_by_joins(links: DataFrame) -> DataFrame:
    links = checkpoint_dataframe(links.distinct())
    label_pair = struct("up", "down")
    while True:
        labels = _propagate_labels_by_joins(links)
        seller_labels, buyer_labels = (
            labels.select(
                *_LOT_KEY, col("broker").alias(side), label_pair.alias(f"at_{side}")
            )
            for side in ("seller", "buyer")
        )
        flagged_links = materialize_to_parquet(
            links.join(seller_labels, [*_LOT_KEY, "seller"])
            .join(buyer_labels, [*_LOT_KEY, "buyer"])
            .select(
                *links.columns, (col("at_seller") == col("at_buyer")).alias("kept")
            ),
            "links",
        )
        if flagged_links.filter("not kept").isEmpty():
            break
        links = flagged_links.filter("kept").drop("kept")
    members = labels.select(*_LOT_KEY, "broker", col("up").alias("group_id"))
    group_sizes = members.groupBy(*_LOT_KEY, "group_id").agg(
        count("*").cast("int").alias("group_size")
    )
    return members.join(group_sizes, [*_LOT_KEY, "group_id"])
