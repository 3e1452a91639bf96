"""Near-duplicate documents with HyperMinHash sketches.

Each text becomes the set of its word shingles. A sketch keeps, for each of its
buckets, the least hash that fell into it, compressed to its number of leading
zeros and some bits after them. Small sets are hashed again until no bucket is
empty, so two sketches agree in a bucket as often as the sets' Jaccard
similarity says, whatever their sizes. Four registers make one band; sets that
share a band are candidates, an estimate from all registers (corrected for
chance agreement) sorts out most, and the rest are compared on their full sets.

Equal sets are one class from the start, so copies cost one row each. Within a
band, every class is first compared with one of them only, the one that shares
most bands with others. The components found so far then show which classes are
still open: those that share a band with another component. Similar sets also
share one of their rarest shingles, so open classes are only compared if they do.
No pairs are made inside a group that already hangs together.

Classes are named by 64-bit hashes of their sets. Among ten billion different
sets, about three pairs would share a name by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.llm.tables import saved
from idweave.llm.word_hashes import mixed, shingles, slices, words_of
from idweave.operators.components import star_components

BANDS, ROWS = 25, 4
REGISTERS = BANDS * ROWS
MANTISSA = 10
#: Two unrelated minima have equally many leading zeros about one time in three.
CHANCE = 1 / 3 / 2**MANTISSA
#: The estimate may be so many standard deviations below the limit.
MARGIN = 6
_U = np.uint64


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The registers of a set of 64-bit hashes, four to a number."""
    least = np.full(REGISTERS, ~_U(0))
    step = max(1, -(-8 * REGISTERS // len(hashes)))
    first = 0
    while (least == ~_U(0)).any():
        rounds = np.arange(first, first + step, dtype=np.uint64)
        again = mixed(hashes[None, :] + rounds[:, None] * _U(0xD6E8FEB86659FD93)).ravel()
        bucket = (again % _U(REGISTERS)).astype(np.int64)
        # An earlier round comes first; within a round, the least hash.
        value = (np.repeat(np.minimum(rounds, _U(4095)), len(hashes)) << _U(52)) | (mixed(again) >> _U(12))
        np.minimum.at(least, bucket, value)
        first += step
    rest = (least & _U((1 << 52) - 1)) | _U(1)
    fraction, exponent = np.frexp(rest.astype(np.float64))
    zeros = (52 - exponent).astype(np.uint64)
    bits = ((fraction - 0.5) * 2 ** (MANTISSA + 1)).astype(np.uint64)
    register = ((zeros << _U(MANTISSA)) | bits) + (least >> _U(52)) * _U(40503)
    return np.ascontiguousarray(register.astype(np.uint16)).view(np.int64)


def _sets(part: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    words, borders = words_of(part.column("text"))
    for start, end in zip(borders[:-1], borders[1:]):
        yield np.unique(shingles(words[start:end], size))


def _name(found: np.ndarray) -> int:
    return int(mixed(found + _U(len(found))).sum(dtype=_U).astype(np.int64)) if len(found) else 0


def sketch_documents(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and bands of every text."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                n, keys, bands = [], [], []
                for found in _sets(part, size):
                    n.append(len(found))
                    keys.append(_name(found))
                    bands.append(sketch(found) if len(found) else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(keys, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_key", "bands"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_shingles long, set_key long, bands array<long>"
    )


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """set_key and the full set of shingle hashes of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = list(_sets(part, size))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_name(x) for x in sets], pa.int64()), pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))],
                    ["set_key", "shingles"],
                )

    return docs.select("text").mapInArrow(run, "set_key long, shingles array<long>")


def agreement(a: Column, b: Column) -> Column:
    """Jaccard similarity estimated from two sketches, less what agrees by chance."""
    lane = lambda x, i: F.call_function("shiftright", x, F.lit(16 * i)).bitwiseAND(0xFFFF) == 0
    same = F.aggregate(
        F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)),
        F.lit(0),
        lambda n, x: n + sum((lane(x, i).cast("int") for i in range(ROWS)), F.lit(0)),
    )
    return (same / REGISTERS - CHANCE) / (1 - CHANCE)


def _sets_of(classes: DataFrame, one: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The full shingle sets of the given classes (set_key), each from one document."""
    wanted = saved(one.join(classes, "set_key", "left_semi").select("doc_id"), "near-wanted")
    return saved(shingle_sets(docs.join(wanted, "doc_id", "left_semi"), size).dropDuplicates(["set_key"]), "near-sets")


def _likely(pairs: DataFrame, one: DataFrame, limit: int) -> DataFrame:
    """The pairs (src, dst) of classes whose sketches may belong to similar sets."""
    side = lambda name: one.select(F.col("set_key").alias(name), F.col("bands").alias(f"{name}_bands"))
    share = limit / 100
    least = share - MARGIN * (share * (1 - share) / REGISTERS) ** 0.5
    return saved(
        pairs.join(side("src"), "src").join(side("dst"), "dst")
        .where(agreement(F.col("src_bands"), F.col("dst_bands")) >= least)
        .select("src", "dst"),
        "near-likely",
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, limit: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    side = lambda name: sets.select(F.col("set_key").alias(name), F.col("shingles").alias(f"{name}_set"))
    common = F.size(F.array_intersect("src_set", "dst_set"))
    total = F.size("src_set") + F.size("dst_set") - common
    return saved(
        pairs.join(side("src"), "src").join(side("dst"), "dst").where(100 * common >= limit * total).select("src", "dst"),
        "near-links",
    )


def _open_pairs(sets: DataFrame, roots: DataFrame, limit: int) -> DataFrame:
    """Pairs (src, dst) of different components that may be similar, of the classes in ``roots``.

    Put the shingles of each set in order, rarest first. Sets of n and m shingles
    that are similar have at least c in common, so the first common one is among
    the first n - c + 1 of the one and m - c + 1 of the other.
    """
    needed = lambda n, m: F.ceil((n + m) * limit / (100 + limit) - 1e-9)
    each = sets.select("set_key", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = saved(
        each.groupBy("shingle").agg(F.count("*").alias("sets"), F.min("n").alias("least")).where("sets > 1"), "near-common"
    )
    ordered = each.join(common, "shingle").groupBy("set_key", "n").agg(
        F.sort_array(F.collect_list(F.struct("sets", "shingle", "least"))).alias("shared")
    )
    # Those that no other set has come first of all.
    place = (F.col("n") - F.size("shared") + F.col("pos")).alias("place")
    partner = F.greatest(F.col("col.least"), F.ceil(F.col("n") * limit / 100 - 1e-9))
    first = (
        ordered.select("set_key", "n", "shared", F.posexplode("shared"))
        .select("set_key", "n", "col.shingle", place, partner.alias("partner"))
        .where(F.col("place") <= F.col("n") - needed(F.col("n"), F.col("partner")))
        .drop("partner")
    )
    first = saved(first.join(roots, "set_key"), "near-first")
    homes = saved(
        first.groupBy("shingle", "root").agg(F.count("*").alias("n"))
        .groupBy("shingle").agg(F.max(F.struct("n", "root"))["root"].alias("home"), F.count("*").alias("roots"))
        .where("roots > 1").drop("roots"),
        "near-homes",
    )
    side = lambda df, name: df.select("shingle", *(F.col(c).alias(f"{name}_{c}") for c in ("set_key", "root", "n", "place")))
    strays = first.join(homes, "shingle").where("root != home")
    enough = needed(F.col("a_n"), F.col("b_n"))
    return (
        side(strays, "a").join(side(first, "b"), "shingle")
        .where((F.col("a_root") != F.col("b_root")) & (F.col("a_place") <= F.col("a_n") - enough) & (F.col("b_place") <= F.col("b_n") - enough))
        .select(F.greatest("a_set_key", "b_set_key").alias("src"), F.least("a_set_key", "b_set_key").alias("dst"))
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, size: int = 5, limit: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Documents are linked if the sets of their ``size``-word shingles have a
    Jaccard similarity of ``limit`` percent or more; ``component_id`` is the
    least id that links lead to, and the document with that id is kept. Letters
    A-Z count as a-z. A text with fewer words is one shingle; a null or empty
    one has none and is linked with nothing. A null id is never the least one;
    a document that only links to null ids keeps its own. Rows that repeat an id
    are each returned. An empty table gives none.
    """
    docs = docs.select("doc_id", "text")
    found = saved(sketch_documents(docs, size), "near-sketches")
    some = found.where("n_shingles > 0")
    bands = some.select("set_key", F.posexplode("bands")).select(F.xxhash64("pos", "col").alias("band"), "set_key")
    # Only bands that different sets share are of use.
    met = saved(
        bands.groupBy("band").agg(F.min("set_key").alias("a"), F.max("set_key").alias("b"), F.count("*").alias("met"))
        .where("a < b").select("band", "met"),
        "near-bands",
    )
    members = saved(bands.join(met, "band").distinct(), "near-members")
    degrees = saved(members.groupBy("set_key").agg(F.sum("met").alias("degree")), "near-degrees")
    centres = saved(
        members.join(degrees, "set_key").groupBy("band").agg(F.max(F.struct("degree", "set_key"))["set_key"].alias("centre")),
        "near-centres",
    )
    members = members.join(centres, "band").select("band", "centre", "set_key")
    one = saved(
        some.where("doc_id IS NOT NULL").join(degrees, "set_key", "left_semi").dropDuplicates(["set_key"]), "near-classes"
    )
    ends = lambda pairs: pairs.select(F.explode(F.array("src", "dst")).alias("set_key")).distinct()
    likely = _likely(members.where("set_key != centre").select(
        F.greatest("set_key", "centre").alias("src"), F.least("set_key", "centre").alias("dst")
    ).distinct(), one, limit)
    links = _confirmed(likely, _sets_of(ends(likely), one, docs, size), limit)
    # What is still open: classes that share a band with another component.
    placed = saved(
        members.join(_roots(links), "set_key", "left").select("band", "set_key", F.coalesce("root", "set_key").alias("root")),
        "near-placed",
    )
    split = placed.groupBy("band").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a < b").select("band")
    roots = saved(placed.join(saved(split, "near-split"), "band", "left_semi").select("set_key", "root").distinct(), "near-open")
    sets = _sets_of(roots.select("set_key"), one, docs, size)
    more = _confirmed(_likely(_open_pairs(sets, roots, limit), one, limit), sets, limit)
    root = saved(_roots(links.unionByName(more)), "near-roots")
    ids = found.join(root, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("root", "set_key").alias("root"))
    least = saved(
        ids.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "near-least",
    )
    linked = F.when(F.col("n_shingles") > 0, F.col("least"))
    return ids.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce(linked, "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _roots(links: DataFrame) -> DataFrame:
    """set_key and root of every class that isn't its own root."""
    parents, _ = star_components(links)
    return parents.select(F.col("src").alias("set_key"), F.col("dst").alias("root"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, limit: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Rows that repeat the id that stays are one document and stay together.
    Documents with a null id or without words all stay.
    """
    groups = near_duplicate_groups(docs, size, limit)
    gone = saved(groups.where("NOT kept").select("doc_id").distinct(), "near-gone")
    return docs.join(gone, "doc_id", "left_anti")
