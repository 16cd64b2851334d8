"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.operators.joins import join_lookup, choose_lookup_join
from foliomill.sources.scratch import discard, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return materialized ``(node, component)`` labels for the graph of ``(a, b)`` edges.

    Only nodes linked to another node are included, and each component is labelled with one of its
    nodes. Each iteration merges every node into the neighbour with the smallest hash, until no
    edges remain. This shrinks the graph by a constant factor regardless of its diameter.
    """
    edges = materialize(_deduplicate_edges(edges))
    mappings = []
    while edges.count():
        mappings.append(materialize(_find_merge_targets(edges, seed=len(mappings))))
        contracted = materialize(
            _deduplicate_edges(_relabel_edges(edges, mappings[-1]))
        )
        discard(edges)
        edges = contracted

    labels = (
        mappings.pop() if mappings else materialize(edges.toDF("node", "component"))
    )
    discard(edges)
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        composed = materialize(
            join_lookup(mapping, final_labels, ["component"], "left").select(
                "node", F.coalesce("final", "component").alias("component")
            )
        )
        discard(mapping, labels)
        labels = composed
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate undirected edges."""
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, component)``, picking the node or its neighbour with the smallest hash."""
    hash_a, hash_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a <= hash_b, F.col("a")).otherwise(F.col("b")).alias("target"),
        F.least(hash_a, hash_b).alias("hash"),
    )
    return candidates.groupBy("node").agg(F.min_by("target", "hash").alias("component"))


def _relabel_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    join = choose_lookup_join(targets)
    relabelled = join(edges, targets.toDF("a", "new_a"), ["a"], keys_from=edges)
    relabelled = join(relabelled, targets.toDF("b", "new_b"), ["b"], keys_from=edges)
    return relabelled.selectExpr("new_a AS a", "new_b AS b")
