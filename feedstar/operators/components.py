"""Connected components and edit-distance-one linking of names.

:func:`one_edit_links` builds a graph in which two names are connected
exactly when their edit distance is at most one, without comparing all
pairs: names meet through shared keys derived from themselves.
:func:`connected_components` then labels every vertex with the smallest
vertex of its component, checkpointing each pass so the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import checkpoint_root

_HUB = "\u0001"  # prefix of key vertices; never part of a name


def one_edit_links(names: DataFrame, col: str = "name") -> tuple[DataFrame, DataFrame]:
    """Vertices and edges linking names within edit distance one.

    Two names of equal length that differ in one position ``i`` both equal
    "the name without character ``i``" at that same position: each name is
    joined to a key vertex ``(i, name without i)`` per position, so every
    such group is a star through one key, not a clique of pairs.  A name
    one character shorter than another equals that name with one character
    deleted: those pairs are found by an equi-join of deletion variants with
    the names themselves, at most one match per variant.

    Returns ``(vertices, edges)`` with columns ``(id, is_name)`` and
    ``(src, dst)``.  Lengths and positions count Unicode characters.
    """
    base = names.select(F.col(col).alias("name")).where(F.col("name").isNotNull() & (F.col("name") != "")).distinct()
    variants = base.select(
        "name",
        F.posexplode(F.sequence(F.lit(1), F.length("name"))).alias("i0", "i"),
    ).select("name", "i", F.concat(F.expr("substring(name, 1, i - 1)"), F.expr("substring(name, i + 1)")).alias("v"))
    hub_id = F.concat(F.lit(_HUB), F.col("i").cast("string"), F.lit(":"), F.col("v"))
    hub_edges = variants.select(F.col("name").alias("src"), hub_id.alias("dst"))
    deletion_edges = (variants.alias("a").join(base.alias("b"), F.col("a.v") == F.col("b.name"))
                      .select(F.col("a.name").alias("src"), F.col("b.name").alias("dst")))
    edges = hub_edges.unionByName(deletion_edges)
    vertices = base.select(F.col("name").alias("id"), F.lit(True).alias("is_name")).unionByName(
        hub_edges.select(F.col("dst").alias("id"), F.lit(False).alias("is_name")).distinct())
    return vertices, edges


def component_roots(edges: DataFrame) -> DataFrame:
    """Every vertex that an edge touches, with the smallest vertex of its component.

    ``edges`` has ``src`` and ``dst``, used in both directions.  Each pass
    replaces the edges by shorter ones: first every vertex links its larger
    neighbours to its smallest neighbour, then its smaller ones.  Paths
    shrink geometrically, so a chain of a million links needs a few dozen
    passes.  The passes end when one changes nothing, which is when every
    vertex hangs on its component's smallest one.  Returns ``(id, root)``.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct().checkpoint())
    state = _fingerprint(links)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("low"))
        links = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = links.groupBy("u").agg(F.min("v").alias("low"))
        links = (links.join(lowest, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .unionByName(lowest.withColumnRenamed("low", "v")).distinct().checkpoint())
        before, state = state, _fingerprint(links)
        if state == before:
            roots = links.select("v").distinct()
            return links.select(F.col("u").alias("id"), F.col("v").alias("root")).unionByName(
                roots.select(F.col("v").alias("id"), F.col("v").alias("root")))


def _fingerprint(links: DataFrame) -> tuple[int, int | None]:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest labelled vertex of its component.

    ``vertices`` has ``id`` and ``is_name``; only vertices with ``is_name``
    may give their id as a label (key vertices connect names but never name
    a component).  ``edges`` has ``src`` and ``dst`` and is used in both
    directions.  Returns ``(id, component)`` for the labelled vertices.
    """
    named = (vertices.where("is_name").select("id").join(component_roots(edges), "id", "left")
             .select("id", F.coalesce("root", "id").alias("root")))
    labels = named.groupBy("root").agg(F.min("id").alias("component"))
    return named.join(labels, "root").select("id", "component")
