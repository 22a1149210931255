"""Graph analytics: shared identities, amount-guessing rings and risk propagation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    regexp_replace,
)

from tillwatch.functions.identity import passport_key, phone_key
from tillwatch.operators.blacklist import get_active_entries
from tillwatch.operators.graph import (
    connected_components,
    nearest_sources,
    propagate_bipartite,
)
from tillwatch.operators.joins import join_null_safe
from tillwatch.storage.scratch import materialize

PROPAGATION_STEPS = 10
DAMPING = 0.85


def _make_node(node_type: str, value: Column | str) -> Column:
    """Build a node id, prefixed to avoid collisions between types. A null value returns null."""
    return concat(lit(f"{node_type}:"), value)


def _build_identity_edges(clients: DataFrame) -> DataFrame:
    """Link clients to passport and phone nodes, so a value shared by n clients needs n edges."""
    identity_nodes = array(
        _make_node("passport", passport_key("passport_num")),
        _make_node("phone", phone_key("phone")),
    )
    return clients.select(
        _make_node("client", "client_id").alias("src"),
        explode(identity_nodes).alias("dst"),
    )


def _filter_shared_edges(edges: DataFrame) -> DataFrame:
    """Keep distinct edges to values shared by two or more clients; only these connect clients."""
    edges = edges.dropna()
    shared_flags = edges.groupBy("dst").agg(
        (F.min("src") != F.max("src")).alias("is_shared")
    )
    shared_values = materialize(shared_flags.filter("is_shared"), "shared-values")
    return materialize(edges.join(shared_values, "dst", "semi").distinct(), "edges")


def _build_client_nodes(clients: DataFrame) -> DataFrame:
    client_ids = clients.select("client_id").dropna().distinct()
    return client_ids.withColumn("node", _make_node("client", "client_id"))


def find_identity_groups(clients: DataFrame) -> DataFrame:
    """Group clients connected by shared passports or phones.

    Returns each client with its group id (the group's smallest client id) and group size.
    """
    components = connected_components(
        _filter_shared_edges(_build_identity_edges(clients))
    )
    members = _build_client_nodes(clients).join(components, "node", "left")
    groups = (
        members.filter(col("component").isNotNull())
        .groupBy("component")
        .agg(F.min("client_id").alias("group_id"), count("*").alias("group_size"))
    )
    # Give each isolated client its own component to avoid skew on a null join key.
    return (
        members.withColumn("component", coalesce("component", "node"))
        .join(materialize(groups, "groups"), "component", "left")
        .select(
            "client_id",
            coalesce("group_id", "client_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def compute_blacklist_distance(
    clients: DataFrame, accounts: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Compute the number of hops from each client to the nearest actively blacklisted client.

    Clients are linked by shared passports, phones or accounts. Unreachable clients are omitted.
    """
    client_nodes = materialize(_build_client_nodes(clients), "client-ids")
    account_edges = (
        accounts.select(col("client").alias("client_id"), "account")
        .distinct()
        .join(client_nodes, "client_id")
        .select(col("node").alias("src"), _make_node("account", "account").alias("dst"))
    )
    blacklisted = clients.select(
        "client_id", passport_key("passport_num").alias("passport_num")
    ).join(
        materialize(get_active_entries(blacklist).select("passport_num"), "listed"),
        "passport_num",
        "semi",
    )
    edges = _filter_shared_edges(_build_identity_edges(clients).union(account_edges))
    distances = nearest_sources(edges, _build_client_nodes(blacklisted).select("node"))
    # One hop spans two edges: client -> shared value -> client.
    return client_nodes.join(distances, "node").select(
        "client_id",
        (col("distance") / 2).cast("int").alias("hops"),
        regexp_replace("source", r"\Aclient:", "").alias("nearest_source"),
    )


def join_operations_to_hits(operations: DataFrame, hits: DataFrame) -> DataFrame:
    """Inner join operations to hits on card, time and id, adding the hits' other columns.

    ``hits`` must be unique on the join key.
    """
    flagged = materialize(hits.withColumnRenamed("event_dt", "trans_date"), "hits")
    valid_operations = operations.dropna(subset=["card_num", "trans_date"])
    return join_null_safe(
        valid_operations, flagged, ["card_num", "trans_date", "trans_id"], "inner"
    )


def guessing_rings(operations: DataFrame, guessing_hits: DataFrame) -> DataFrame:
    """Return one row per connected component of cards and terminals linked by amount guessing."""
    edges = (
        join_operations_to_hits(
            operations,
            guessing_hits.select("card_num", "event_dt", "trans_id").distinct(),
        )
        .filter(col("terminal").isNotNull())
        .groupBy("card_num", "terminal")
        .agg(
            F.min("trans_date").alias("first_event"),
            F.max("trans_date").alias("last_event"),
        )
    )
    edges = materialize(edges, "links").withColumns(
        {
            "src": _make_node("card", "card_num"),
            "dst": _make_node("terminal", "terminal"),
        }
    )
    return (
        edges.join(
            connected_components(edges.select("src", "dst")), col("src") == col("node")
        )
        .groupBy("component")
        .agg(
            F.min("card_num").alias("ring_id"),
            count_distinct("card_num").alias("cards"),
            count_distinct("terminal").alias("terminals"),
            count("*").alias("links"),
            F.min("first_event").alias("first_event"),
            F.max("last_event").alias("last_event"),
        )
        .drop("component")
    )


def propagate_risk(
    operations: DataFrame,
    suspects: DataFrame,
    steps: int = PROPAGATION_STEPS,
    damping: float = DAMPING,
) -> DataFrame:
    """Score all cards and terminals by propagating risk from each ``card_num`` in ``suspects``."""
    card_terminal_pairs = operations.select(
        col("card_num").alias("src"), col("terminal").alias("dst")
    )
    edges = materialize(
        card_terminal_pairs.dropna()
        .groupBy("src", "dst")
        .agg(count("*").alias("weight")),
        "edges",
    )
    suspect_cards = suspects.select(col("card_num").alias("src")).distinct()
    sources = materialize(
        edges.select("src").distinct().join(suspect_cards, "src"), "sources"
    )
    score_per_source = lit(1 / max(sources.count(), 1))
    initial_scores = sources.select(
        col("src").alias("node"), score_per_source.alias("score")
    )
    card_scores, terminal_scores = (
        scores.select(
            lit(node_type).alias("node_type"), col("node").alias("node_id"), "score"
        )
        for node_type, scores in zip(
            ("card", "terminal"),
            propagate_bipartite(edges, initial_scores, steps, damping),
            strict=True,
        )
    )
    return card_scores.union(terminal_scores)
