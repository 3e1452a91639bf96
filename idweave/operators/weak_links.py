"""Single identifiers that alone hold an entity together.

An entity is a graph of its identifiers and its records. An identifier is a weak link if
the others fall apart without it: an articulation point. Records with the same
identifiers hold the same together, so an entity comes to its task as its distinct
identifier sets, however many records it has; the cap on entities bounds those.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.operators.records import record_sets


def cut_points(sets: list[list[str]]) -> list[tuple[str, int, int]]:
    """Of connected sets: each identifier that holds groups apart, their number, and the members outside the largest."""
    nodes: dict[str, int] = {}
    edges: list[list[int]] = []
    for members in sets:
        for member in members:
            if member not in nodes:
                nodes[member] = len(edges)
                edges.append([])
    names, total = list(nodes), len(nodes)
    for members in sets:
        if len(members) > 1:
            hub = len(edges)
            edges.append([nodes[x] for x in members])
            for member in edges[hub]:
                edges[member].append(hub)
    # Depth first from the first identifier; ``low`` is the earliest place a subtree leads back to.
    place, low, held = {0: 0}, {0: 0}, [int(i < total) for i in range(len(edges))]
    groups: dict[int, list[int]] = {}
    path = [(0, -1, iter(edges[0]))]
    while path:
        node, parent, following = path[-1]
        for other in following:
            if other not in place:
                place[other] = low[other] = len(place)
                path.append((other, node, iter(edges[other])))
                break
            if other != parent:
                low[node] = min(low[node], place[other])
        else:
            path.pop()
            if parent >= 0:
                low[parent] = min(low[parent], low[node])
                held[parent] += held[node]
                if parent < total and low[node] >= place[parent] and held[node]:
                    groups.setdefault(parent, []).append(held[node])
    found = []
    for node, sizes in groups.items():
        above = total - 1 - sum(sizes)
        sizes = sizes + [above] * (above > 0)
        if len(sizes) > 1:
            found.append((names[node], len(sizes), total - 1 - max(sizes)))
    return found


def weak_links(links: DataFrame, record_entity: DataFrame) -> DataFrame:
    """identifier, entity_id, records, parts and split_off of every weak link.

    ``links`` (record_id, identifier) are distinct, and ``record_entity`` (record_id,
    entity_id) has the records of kept entities only. ``records`` hold the identifier;
    without it the others form ``parts`` groups, ``split_off`` of them outside the largest.
    """
    sets = record_sets(links).join(record_entity, "record_id").select("entity_id", "identifiers").distinct()
    # An entity of one set, or of sets of one member, has no weak link.
    entities = sets.groupBy("entity_id").agg(F.collect_list("identifiers").alias("sets")).where(F.size("sets") > 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(name, entity, parts, off) for entity, sets in zip(batch["entity_id"], batch["sets"]) for name, parts, off in cut_points(sets)]
            yield pd.DataFrame(found, columns=["identifier", "entity_id", "parts", "split_off"])

    weak = entities.mapInPandas(run, "identifier string, entity_id string, parts long, split_off long").checkpoint()
    records = links.join(weak.select("identifier"), "identifier", "left_semi").groupBy("identifier").agg(F.count("*").alias("records"))
    return weak.join(records, "identifier").select("identifier", "entity_id", "records", "parts", "split_off")
