"""Graph connectivity: k-core extraction, item reachability and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    explode_outer,
    expr,
    lit,
    when,
)

from hearthwalk.operators.affinity import country_affinity, dominant_country
from hearthwalk.operators.audience import audience_members
from hearthwalk.operators.clickstream import clicked_pairs, dimension_values
from hearthwalk.operators.components import bipartite_components
from hearthwalk.operators.graph import CLIENT_SIDE, to_directed_arcs, other_side
from hearthwalk.operators.joins import lookup_bytes, sized_lookup
from hearthwalk.operators.pages import DIMENSIONS
from hearthwalk.sources.scratch import (
    release,
    short_lived_shuffles,
    stage,
    stage_and_measure,
)

# Placeholder values of the account dimension when the client is not signed in.
NO_ACCOUNT = ("", "Not Applicable")


def compute_k_core(pairs: DataFrame, min_degree: int = 3) -> DataFrame:
    """Return the nodes of the largest subgraph in which every degree is at least ``min_degree``.

    ``pairs`` must be distinct (client_id, item_id) rows. Nodes below ``min_degree`` are removed
    until none remain. Each iteration looks up the arcs of the removed nodes and updates the
    remaining degrees. The removed nodes soon become few enough to broadcast, after which neither
    table is shuffled. The arcs are compacted whenever half of them are stale, so an iteration
    never reads more than twice the remaining arcs. Only the latest staged tables are kept.
    """
    node_key = ["src_side", "src"]
    dst_as_src = [
        other_side(col("src_side")).alias("src_side"),
        col("dst").alias("src"),
    ]
    is_low_degree = col("core_degree") < min_degree
    row_bytes = lookup_bytes("src")
    metric_exprs = {
        "arcs": F.sum("core_degree"),
        "bytes": F.sum(row_bytes),
        "weak_bytes": F.sum(when(is_low_degree, row_bytes)),
    }

    def get_outgoing_arcs(
        arcs: DataFrame, nodes: DataFrame, size_bytes: int
    ) -> DataFrame:
        return sized_lookup(
            arcs, nodes.select(node_key), size_bytes, node_key, "left_semi"
        )

    with short_lived_shuffles(pairs.sparkSession):
        arcs = stage(to_directed_arcs(pairs))
        degree_exprs = (count("*").alias(name) for name in ("core_degree", "degree"))
        degrees, metrics = stage_and_measure(
            arcs.groupBy(*node_key).agg(*degree_exprs), **metric_exprs
        )
        staged_arc_count = metrics["arcs"]
        while metrics["weak_bytes"]:
            superseded = [degrees]
            if 2 * metrics["arcs"] <= staged_arc_count:
                superseded.append(arcs)
                # Arcs are symmetric, so filtering before and after reversal checks both endpoints.
                reversed_arcs = get_outgoing_arcs(
                    arcs, degrees, metrics["bytes"]
                ).select(*dst_as_src, expr("src dst"))
                arcs, staged_arc_count = (
                    stage(get_outgoing_arcs(reversed_arcs, degrees, metrics["bytes"])),
                    metrics["arcs"],
                )
            removed_arcs = get_outgoing_arcs(
                arcs, degrees.filter(is_low_degree), metrics["weak_bytes"]
            )
            decrements, decrement_metrics = stage_and_measure(
                removed_arcs.groupBy(*dst_as_src).count(), bytes=F.sum(row_bytes)
            )
            updated_degrees = sized_lookup(
                degrees.filter(~is_low_degree),
                decrements,
                decrement_metrics["bytes"] or 0,
                node_key,
                "left",
            ).selectExpr(
                *node_key, "core_degree - coalesce(count, 0) AS core_degree", "degree"
            )
            degrees, metrics = stage_and_measure(updated_degrees, **metric_exprs)
            for table in (*superseded, decrements):
                release(table)
    release(arcs)
    return degrees.toDF("node_side", "node_id", "core_degree", "degree")


def identity_groups(sessions: DataFrame) -> DataFrame:
    """Group clients that are transitively linked through the accounts they signed in to.

    Returns one row per client: ``group_id`` is the group's minimum client id, and ``clients`` and
    ``accounts`` count its members. A client without an account forms a singleton group.
    """
    accounts = array_except(
        dimension_values(DIMENSIONS["user_id_user"]), lit(list(NO_ACCOUNT))
    )
    sign_ins = stage(
        sessions.filter("client_id IS NOT NULL")
        .select("client_id", explode_outer(accounts).alias("item_id"))
        .distinct()
    )
    groups = (
        bipartite_components(sign_ins.filter("item_id IS NOT NULL"))
        .filter(col("node_side") == CLIENT_SIDE)
        .withColumnRenamed("node_id", "client_id")
    )
    all_clients = (
        sign_ins.select("client_id").distinct().join(groups, "client_id", "left")
    )
    return all_clients.selectExpr(
        "client_id",
        "coalesce(component, client_id) AS group_id",
        "coalesce(clients, 1) AS clients",
        "coalesce(items, 0) AS accounts",
    )


def list_eligibility(
    audience: DataFrame, sessions: DataFrame, affinity: DataFrame, min_items: int
) -> DataFrame:
    """Report whether each audience member is eligible for a list of ``min_items``, or why not.

    ``affinity`` is the ``item_affinity`` of ``sessions``. ``connected_items`` counts the items
    reachable from the client within its dominant ``country``.
    """
    affinity = stage(affinity)
    client_components = (
        bipartite_components(affinity, ["country"])
        .filter(col("node_side") == CLIENT_SIDE)
        .selectExpr("node_id AS client_id", "country", "items AS connected_items")
    )
    reachability = dominant_country(country_affinity(affinity)).join(
        client_components, ["client_id", "country"]
    )
    visit_flags = sessions.select("client_id", lit(True).alias("visited")).distinct()
    click_flags = (
        clicked_pairs(sessions)
        .select("client_id", lit(True).alias("clicked"))
        .distinct()
    )

    members = audience_members(audience)
    for client_attributes in (visit_flags, click_flags, reachability):
        members = members.join(client_attributes, "client_id", "left")
    status = (
        when(col("visited").isNull(), "no_session")
        .when(col("clicked").isNull(), "no_click")
        .when(col("country").isNull(), "unlisted_items")
        .when(col("connected_items") < min_items, "too_few_items")
        .otherwise("eligible")
    )
    eligibility = members.select(
        "client_id", status.alias("status"), "country", "connected_items"
    )
    return eligibility.fillna({"connected_items": 0})
