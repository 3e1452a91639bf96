"""Distributed connected components over identifier links.

Identifiers are vertices and each record connects all its identifiers. The
record is first turned into a star: every identifier is joined to the
record's first identifier, k - 1 edges for k identifiers rather than k^2. An identifier
that only one link holds joins nothing: it stays out of the loop, and takes the component
of its record at the end.

The loop contracts the graph, as in Boegeholz, Brand and Todor, "In-database
connected component analysis" (ICDE 2020), on long vertex codes (identifiers are
numbered once and the numbering is checkpointed; a component is named after its
least identifier at the end). In each round every vertex picks the first of itself
and its neighbours, in an order that changes from round to round. All vertices with
the same pick become one, and edges inside it vanish. A component that is done thus
leaves the loop, and the rounds shrink geometrically: together they cost little more
than the first. The graph is done when no edge is left. The picks of all rounds,
followed from the last to the first, give each vertex its component.

Each round is checkpointed to the session's checkpoint folder, so lineage stays short
and a lost executor recomputes one round, not the whole loop. A caller may set
``max_rounds``; past it the job fails instead of returning partial labels. Without it,
the last ``SMALL`` edges or fewer are joined up in one task, which spares small graphs
most rounds.

:func:`star_round` is one step of the large-star / small-star algorithm of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014). It keeps all vertices
in the graph, so an unfinished clustering can be read off after any round.

What a vertex picks is computed with ``groupBy().agg(min)`` (partially aggregated on
the map side) and joined back, never with ``collect_set`` or a window, which would put
all neighbours of a hub identifier into one task. Spark splits a hub's rows in a join
only if both sides are shuffled for that join, and a side aggregated by the join key
isn't; :func:`splittable_join` makes sure.
"""

from __future__ import annotations

import logging
import random
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from idweave.operators.dictionary import number_values

log = logging.getLogger(__name__)

#: So many edges or fewer are joined up in one task.
SMALL = 1 << 18


class RoundLimitExceeded(RuntimeError):
    """Raised when the components loop does not reach a fixed point in time."""


def splittable_join(rows: DataFrame, grouped: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join rows with a hot ``key`` to a table that was aggregated by it.

    The second key is a function of the first and changes no result. The
    aggregate isn't partitioned by both, so it is shuffled again, and adaptive
    execution can then split the partitions of hot keys. It is a single bit, which
    adds next to nothing to the shuffled rows.
    """
    other = f"{key}_again"
    again = F.xxhash64(key).bitwiseAND(F.lit(1)).alias(other)
    return rows.select("*", again).join(grouped.select("*", again), [key, other], how).drop(other)


def star_edges(coded_links: DataFrame, group_col: str = "record_id") -> DataFrame:
    """Edges (src, dst) from each member code to its group's least code, src > dst.

    A group's links are sorted on disk if need be. Repeated links give repeated edges.
    """
    least = F.first("code").over(
        Window.partitionBy(group_col).orderBy("code").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        coded_links.where(F.col(group_col).isNotNull())
        .select(F.col("code").alias("src"), least.alias("dst"))
        .where("src != dst")
    )


def record_stars(coded_links: DataFrame, group_col: str = "record_id") -> DataFrame:
    """Each group's links as a star: <group_col>, src, dst, repeated, checkpointed.

    ``coded_links`` are (group_col, code, repeated). ``dst`` is the group's first code,
    a repeated one if it has any. The group itself stands on one row, where src = dst;
    it is null on the others.
    """
    # Record ids often begin alike, so they are sorted by a hash first, made after the shuffle.
    order = Window.partitionBy("_hash", group_col).orderBy(F.desc("repeated"), "code")
    first = F.first("code").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        coded_links.where(F.col(group_col).isNotNull())
        .repartition(group_col)
        .withColumn("_hash", F.xxhash64(group_col))
        .select(
            F.when(F.row_number().over(order) == 1, F.col(group_col)).alias(group_col),
            F.col("code").alias("src"), first.alias("dst"), "repeated",
        )
        .where(F.col(group_col).isNotNull() | (F.col("src") != F.col("dst")))
        .checkpoint()
    )


def star_round(edges: DataFrame) -> tuple[DataFrame, Observation, Observation]:
    """One large-star then small-star step on oriented edges (src > dst).

    The least neighbour of a vertex is always one of its smaller neighbours,
    so m(w) = least(w, min dst of w's own edges): no union of both edge
    directions is needed. Two observations ride along the same job and tell
    whether the *input* was already a star forest: no vertex with two
    smaller neighbours, and no edge whose smaller end has a smaller
    neighbour itself.
    """
    out_degree = Observation()
    chained = Observation()
    mins = (
        edges.groupBy("src")
        .agg(F.min("dst").alias("m"), F.count(F.lit(1)).alias("n"))
        .observe(
            out_degree,
            F.coalesce(F.max("n"), F.lit(0)).alias("max_smaller"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("edges"),
            F.count(F.lit(1)).alias("sources"),
        )
    )
    # Large star: each edge (s, d) re-points s to m(d).
    large = (
        splittable_join(edges, mins.select(F.col("src").alias("dst"), "m"), "dst", "left")
        .observe(chained, F.count_if(F.col("m").isNotNull()).alias("chained"))
        .select("src", F.coalesce("m", "dst").alias("dst"))
    )
    # Small star: each vertex links itself and its smaller neighbours to the
    # least of them. Every source has at least one row in the join, so both
    # kinds of edge come out of the same rows; self-loops are dropped.
    small_min = large.groupBy("src").agg(F.min("dst").alias("m"))
    pairs = splittable_join(large, small_min, "src").select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("a"), F.col("m").alias("b")),
                F.struct(F.col("dst").alias("a"), F.col("m").alias("b")),
            )
        )
    )
    nxt = (
        pairs.where(F.col("a") != F.col("b"))
        .select(F.col("a").alias("src"), F.col("b").alias("dst"))
        .distinct()
    )
    return nxt, out_degree, chained


def contraction(edges: DataFrame, turn: int) -> tuple[DataFrame, DataFrame]:
    """What each vertex picks, as (src, dst), and the edges between the picks.

    The order of round ``turn`` compares codes after flipping a fixed random choice of bits.
    """
    flips = F.lit(random.Random(turn).getrandbits(63))
    ends = edges.select(
        F.inline(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    )
    picks = (
        ends.groupBy("src")
        .agg(F.min(F.col("dst").bitwiseXOR(flips)).alias("near"))
        .select("src", F.least("near", F.col("src").bitwiseXOR(flips)).bitwiseXOR(flips).alias("dst"))
        .checkpoint()
    )
    one = splittable_join(edges, picks.withColumnRenamed("dst", "one"), "src").select("one", "dst")
    both = splittable_join(one, picks.select(F.col("src").alias("dst"), F.col("dst").alias("other")), "dst")
    return picks, both.where("one != other").select(
        F.greatest("one", "other").alias("src"), F.least("one", "other").alias("dst")
    ).distinct().checkpoint()


def joined_up(edges: DataFrame) -> DataFrame:
    """The least vertex of the component of each vertex of a small graph, as (src, dst), from one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = parent[up]
                x = up
            return x

        for batch in batches:
            for one, other in zip(batch.column("src").to_pylist(), batch.column("dst").to_pylist()):
                one, other = root(one), root(other)
                parent[max(one, other)] = min(one, other)
        ends = [pa.array(list(parent), pa.int64()), pa.array([root(x) for x in list(parent)], pa.int64())]
        yield pa.RecordBatch.from_arrays(ends, ["src", "dst"])

    return edges.coalesce(1).mapInArrow(run, "src long, dst long")


def star_components(edges: DataFrame, max_rounds: int | None = None) -> tuple[DataFrame, int]:
    """Run the loop on edges ``(src, dst)`` of long codes, src != dst.

    Returns ``(parents, rounds)`` where ``parents`` maps each vertex that occurs in
    an edge to the one that stands for its component, as ``(src, dst)``. Vertices
    absent from ``parents`` stand for their own component.
    """
    edges = edges.checkpoint()
    picked: list[DataFrame] = []
    while left := edges.count():
        if max_rounds is None and left <= SMALL:
            picked.append(joined_up(edges).checkpoint())
            break
        if max_rounds is not None and len(picked) == max_rounds:
            raise RoundLimitExceeded(
                f"connected components did not converge within {max_rounds} rounds"
            )
        picks, edges = contraction(edges, len(picked))
        picked.append(picks)
    rounds = len(picked)
    log.info("connected components converged after %d rounds", rounds)
    if not picked:
        return edges, rounds
    parents = picked.pop()
    if not picked:
        return parents.where("src != dst"), rounds
    while picked:
        later = parents.select(F.col("src").alias("dst"), F.col("dst").alias("last"))
        parents = splittable_join(picked.pop(), later, "dst", "left").select("src", F.coalesce("last", "dst").alias("dst"))
    return parents.where("src != dst").checkpoint(), rounds


def joined_components(parents: DataFrame, edges: DataFrame) -> DataFrame:
    """``parents`` as :func:`star_components` gives them, after more ``edges`` (src, dst) have come.

    Each earlier component takes part as a single vertex.
    """
    ends = edges
    for end in ("src", "dst"):
        up = parents.select(F.col("src").alias(end), F.col("dst").alias("up"))
        ends = splittable_join(ends, up, end, "left").withColumn(end, F.coalesce("up", end)).drop("up")
    later, _ = star_components(ends.where("src != dst"))
    moved = later.select(F.col("src").alias("dst"), F.col("dst").alias("last"))
    return splittable_join(parents, moved, "dst", "left").select(
        "src", F.coalesce("last", "dst").alias("dst")
    ).unionByName(later).checkpoint()


def vertex_roots(vertices: DataFrame, parents: DataFrame) -> DataFrame:
    """identifier, code, root of ``vertices`` (identifier, code)."""
    return vertices.join(
        parents.select(F.col("src").alias("code"), F.col("dst").alias("root")), "code", "left"
    ).select("identifier", "code", F.coalesce("root", "code").alias("root"))


@dataclass
class Components:
    """Result of clustering links: codes, what stands for each vertex, and the round count."""

    vertices: DataFrame  # identifier, code
    groups: DataFrame  # <group_col>, code: any one of each group's
    parents: DataFrame  # src, dst: as star_components gives them
    rounds: int
    group_col: str = "record_id"

    def identifier_roots(self) -> DataFrame:
        """identifier, code, root for every vertex."""
        return vertex_roots(self.vertices, self.parents)

    def component_sizes(self) -> DataFrame:
        """root, size (distinct identifiers)."""
        return self.identifier_roots().groupBy("root").agg(F.count(F.lit(1)).alias("size"))

    def joined_sizes(self) -> DataFrame:
        """root, size of the components of two or more identifiers."""
        return self.parents.groupBy(F.col("dst").alias("root")).agg((F.count(F.lit(1)) + 1).alias("size"))

    def group_roots(self) -> DataFrame:
        """<group_col>, root: every group (record) lies in exactly one component."""
        up = self.parents.select(F.col("src").alias("code"), F.col("dst").alias("up"))
        return splittable_join(self.groups, up, "code", "left").select(self.group_col, F.coalesce("up", "code").alias("root"))

    def component_records(self) -> DataFrame:
        """root, records (distinct groups in the component)."""
        return self.group_roots().groupBy("root").agg(F.count(F.lit(1)).alias("records"))

    def root_names(self) -> DataFrame:
        """root, component_id: the least identifier names the component.

        Codes need not follow identifier order, so the name is a partial
        aggregate per component rather than a lookup of the root's code.
        """
        return self.identifier_roots().groupBy("root").agg(F.min("identifier").alias("component_id"))


def link_components(
    links: DataFrame,
    group_col: str = "record_id",
    max_rounds: int | None = None,
    dictionary: DataFrame | None = None,
) -> Components:
    """Cluster the identifiers of ``links`` (group_col, identifier; repeats allowed), no size cap.

    The stars of the records, the dictionary and every round are checkpointed: later
    joins read them again, a lost executor costs little, and no table stays
    cached in the session. Links without a group join nothing.
    """
    # The links are read twice (dictionary, encoding): keep them for the second pass.
    links = links.persist()
    if dictionary is None:
        numbered = number_values(links)
        vertices = numbered.select("identifier", "code")
    else:
        # A shared dictionary may hold identifiers these links never use.
        numbered = dictionary.withColumn("repeated", F.lit(True))
        vertices = dictionary.join(links.select("identifier"), "identifier", "left_semi").checkpoint()
    stars = record_stars(links.join(numbered, "identifier").select(group_col, "code", "repeated"), group_col)
    links.unpersist()
    edges = stars.where("src != dst")
    inner, rounds = star_components(edges.where("repeated").select("src", "dst"), max_rounds)
    above = inner.select(F.col("src").alias("dst"), F.col("dst").alias("up"))
    single = splittable_join(edges.where("NOT repeated").select("src", "dst"), above, "dst", "left")
    parents = inner.unionByName(single.select("src", F.coalesce("up", "dst").alias("dst"))).checkpoint()
    groups = stars.where(F.col(group_col).isNotNull()).select(group_col, F.col("dst").alias("code"))
    return Components(vertices, groups, parents, rounds, group_col)


def identifier_components(comp: Components) -> DataFrame:
    """One row per identifier: component_id, size and records of its component."""
    per_root = comp.component_sizes().join(comp.component_records(), "root").join(
        comp.root_names(), "root"
    )
    return splittable_join(comp.identifier_roots(), per_root, "root").select(
        "identifier", "component_id", "size", "records"
    )
