"""Near-duplicate vectors through an inverted multi-index.

The two halves of a vector have a codebook each, and every pair of codewords is a cell. A
vector lives in the cell of its nearest codewords and also visits the next nearest cells,
in the order of the summed distances, up to a bound at which nearly all similar vectors
are met. Each cell compares its residents with its visitors exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.llm.components import components
from reviewflow.llm.tables import joined_groups, read, stored

SIMILARITY = 0.9
# Codebooks and the bound on visits are fitted to at most so many vectors.
SAMPLE_ROWS = 16_384
CELL_ROWS = 1_024
MOST_CODEWORDS = 512
# Share of pairs, their similarity spread evenly from SIMILARITY to 1, that visits must meet.
TARGET_RECALL = 0.95
# Rows of a cell are dealt into parts of about this size, and each pair of parts is compared by itself.
PART_ROWS = 4_096
CHUNK_ROWS = 512
LINKS = "vec_id long, links long, linked long"


class Grid(NamedTuple):
    codebooks: list[np.ndarray]
    slack: float
    # Parts of the cells that need more than one.
    parts: dict[int, int]


def unit_vectors(column: pa.Array) -> np.ndarray:
    """The vectors of a list column, all of one length, in double precision and scaled to length 1."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def codebook(points: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """``size`` centres of ``points`` by k-means."""
    centres = points[np.random.default_rng(0).choice(len(points), size, replace=False)]
    for _ in range(rounds):
        nearest = ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(1)
        members = np.bincount(nearest, minlength=size)
        order = np.argsort(nearest, kind="stable")
        used = np.flatnonzero(members)
        sums = np.add.reduceat(points[order], (np.cumsum(members) - members)[used])
        centres[used] = sums / members[used, None]
    return centres


def detours(vectors: np.ndarray, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """For each half, how much further (squared) every codeword is than the nearest one."""
    found = []
    for half, centres in zip(np.array_split(vectors, 2, axis=1), codebooks):
        distance = (centres ** 2).sum(1) - 2 * half @ centres.T
        found.append(distance - distance.min(1, keepdims=True))
    return found


def homes(found: list[np.ndarray]) -> np.ndarray:
    return found[0].argmin(1) * found[1].shape[1] + found[1].argmin(1)


def visited(found: list[np.ndarray], slack: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, cell) for the cells whose detours sum up to ``slack`` at most, ordered by row.

    Both sequences of codewords are walked from the nearest on, until no row reaches further.
    """
    first, second = found
    order = first.argsort(1, kind="stable")
    rows, cells = [], []
    for step in range(first.shape[1]):
        word = order[:, step]
        row, other = np.nonzero(second <= slack - np.take_along_axis(first, word[:, None], 1))
        if not len(row):
            break
        rows.append(row)
        cells.append(word[row] * second.shape[1] + other)
    row, cell = np.concatenate(rows), np.concatenate(cells)
    by_row = np.argsort(row, kind="stable")
    return row[by_row], cell[by_row]


def fitted_grid(sample: np.ndarray, n_rows: int) -> Grid:
    """Codebooks for ``n_rows`` vectors like those of ``sample``, and how far to visit.

    Each sampled vector is turned by a random angle. The detour that one of the two needs
    to the other's home is the bound under which the pair is found.
    """
    size = min(MOST_CODEWORDS, len(sample), math.ceil(math.sqrt(n_rows / CELL_ROWS)))
    codebooks = [codebook(half.copy(), size) for half in np.array_split(sample, 2, axis=1)]
    random = np.random.default_rng(1)
    cosine = random.uniform(SIMILARITY, 1, (len(sample), 1))
    turned = random.normal(size=sample.shape)
    turned -= (turned * sample).sum(1, keepdims=True) * sample
    turned /= np.maximum(np.linalg.norm(turned, axis=1, keepdims=True), 1e-12)
    ends = [detours(ends, codebooks) for ends in (sample, cosine * sample + np.sqrt(1 - cosine ** 2) * turned)]
    row = np.arange(len(sample))
    needed = [one[0][row, home // size] + one[1][row, home % size] for one, home in zip(ends, map(homes, reversed(ends)))]
    cells, met = np.unique(homes(ends[0]), return_counts=True)
    parts = np.ceil(met * (n_rows / len(sample)) / PART_ROWS).astype(int)
    return Grid(codebooks, float(np.quantile(np.minimum(*needed), TARGET_RECALL)),
                {int(cell): int(n) for cell, n in zip(cells, parts) if n > 1})


def visits(vectors: DataFrame, grid: Grid) -> DataFrame:
    """One row for each part of a cell that a vector is compared in.

    Part (x, y) of a cell compares the vectors of group x, at home or visiting, with the
    residents of group y. ``seen`` lists the cells that a vector visits.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(grid.codebooks[1])
        parts_of = np.ones(len(grid.codebooks[0]) * size, np.int64)
        parts_of[list(grid.parts)] = list(grid.parts.values())
        for whole in batches:
            for start in range(0, whole.num_rows, 1_024):
                batch = whole.slice(start, 1_024)
                found = detours(unit_vectors(batch["embedding"]), grid.codebooks)
                home = homes(found)
                row, cell = visited(found, grid.slack)
                ends = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=batch.num_rows)))).astype(np.int32)
                seen = pa.ListArray.from_arrays(pa.array(ends), pa.array(cell))
                parts = parts_of[cell]
                again = np.where(home[row] == cell, 2 * parts - 1, parts)
                nth = np.arange(again.sum()) - np.repeat(np.cumsum(again) - again, again)
                row, cell, parts = np.repeat(row, again), np.repeat(cell, again), np.repeat(parts, again)
                group = batch["vec_id"].to_numpy()[row] % parts
                guest = nth < parts
                other = nth - parts
                x = np.where(guest, group, other + (other >= group))
                y = np.where(guest, nth, group)
                taken = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell), pa.array(x), pa.array(y), pa.array(group), pa.array(home[row]), seen.take(pa.array(row)),
                     taken["vec_id"], taken["copies"], taken["embedding"]],
                    ["cell", "x", "y", "part", "home", "seen", "vec_id", "copies", "embedding"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.select("vec_id", "copies", "embedding").mapInArrow(
        place, f"cell long, x long, y long, part long, home long, seen array<long>, vec_id long, copies long, embedding {kind}")


def links(table: pa.Table) -> pa.Table:
    """(vec_id, links, linked) for the vectors that one part of a cell links.

    links counts linked vectors with their copies; a pair that both cells of its vectors
    find is counted once. Vectors connected here have the same ``linked``, their smallest id.
    """
    table = table.combine_chunks()
    column = {name: table[name].to_numpy() for name in ("part", "home", "vec_id", "copies")}
    cell, x, y = (table[name][0].as_py() for name in ("cell", "x", "y"))
    vectors = unit_vectors(table["embedding"].chunk(0))
    hosts = np.flatnonzero((column["home"] == cell) & (column["part"] == y))
    guests = np.flatnonzero(column["part"] == x)
    lists = table["seen"].chunk(0).take(pa.array(hosts))
    seen_by = np.repeat(np.arange(len(hosts)), lists.value_lengths().to_numpy())
    seen_cells = lists.flatten().to_numpy()
    span = max(int(seen_cells.max(initial=0)), int(column["home"].max())) + 1
    known = seen_by * span + seen_cells
    found = []
    for start in range(0, len(guests), CHUNK_ROWS):
        some = guests[start:start + CHUNK_ROWS]
        near = vectors[some] @ vectors[hosts].T >= SIMILARITY
        near &= some[:, None] != hosts
        rows, cols = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        if not len(rows):
            continue
        near, some, met = near[np.ix_(rows, cols)], some[rows], hosts[cols]
        count = near @ column["copies"][met].astype(np.float64)
        # A host counts a visitor here only if it does not itself visit the visitor's home.
        i, j = np.nonzero(near & (column["home"][some] != cell)[:, None])
        one_way = ~np.isin(cols[j] * span + column["home"][some][i], known)
        back = np.bincount(j[one_way], weights=column["copies"][some][i[one_way]], minlength=len(met))
        guest_label, host_label, before = column["vec_id"][some], column["vec_id"][met], None
        while before is None or (before != host_label).any():
            before, most = host_label, np.iinfo(np.int64).max
            guest_label = np.minimum(guest_label, np.where(near, host_label, most).min(1))
            host_label = np.minimum(host_label, np.where(near, guest_label[:, None], most).min(0))
        found += [(column["vec_id"][some], count, guest_label), (column["vec_id"][met], back, host_label)]
    merged = [np.concatenate(parts).astype(np.int64) for parts in zip(*found)] if found else [np.empty(0, np.int64)] * 3
    return pa.table(merged, ["vec_id", "links", "linked"])


def linked_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings`` (vec_id, embedding).

    n_links counts the other vectors found with a cosine of ``SIMILARITY`` or more, copies
    included; component_id is the smallest vec_id reachable over links, and kept marks the
    vector with that id. Equal vectors are grouped first and compared once. Every vector
    is indexed; a few links near the threshold may be missed (see ``TARGET_RECALL``).

    A vector links with nothing if it or its id is null, if it is zero, if it holds a null
    or a number that isn't finite, or if its length is not the most common one. Rows that
    repeat a vec_id are vectors of their own.
    """
    usable = F.expr("""vec_id IS NOT NULL AND embedding IS NOT NULL AND exists(embedding, x -> x != 0)
                       AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))""")
    key = F.struct(F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b"))
    rows = embeddings.select("vec_id", "embedding", F.when(usable, key).alias("key"))
    sizes = rows.where("key IS NOT NULL").groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.col("vec_id").isNotNull().alias("kept"))
    rows = rows.withColumn("key", F.when(F.size("embedding") == sizes["size"], F.col("key")))
    vectors = stored(rows.where("key IS NOT NULL").groupBy("key").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.min_by("embedding", "vec_id").alias("embedding")), "vectors")
    n_rows = vectors.count()
    share = min(1.0, 1.2 * SAMPLE_ROWS / n_rows)
    sample = (vectors.where(F.pmod(F.col("key.a"), F.lit(1 << 30)) <= int(share * (1 << 30)))
              .orderBy("key").limit(SAMPLE_ROWS).select("embedding").toArrow())
    grid = fitted_grid(unit_vectors(sample["embedding"].combine_chunks()), n_rows)
    found = stored(visits(vectors, grid).groupBy("cell", "x", "y").applyInArrow(links, LINKS), "links")
    groups = components(found.where("vec_id > linked").select(F.col("vec_id").alias("a"), F.col("linked").alias("b")))
    results = (vectors.select("key", "vec_id", "copies")
               .join(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
               .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
               .select("key", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "vec_id").alias("component_id")))
    ids = rows.select("vec_id", "key")
    compared = joined_groups(ids.where("key IS NOT NULL"), stored(results, "linked"), "key", "copies")
    alone = ids.where("key IS NULL").select("vec_id", F.lit(0).alias("n_links"), F.col("vec_id").alias("component_id"))
    return (compared.select("vec_id", "n_links", "component_id").unionByName(alone)
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def document_embedding_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Links and components of all stored embeddings."""
    return linked_vectors(read(spark, base, "embeddings"))
