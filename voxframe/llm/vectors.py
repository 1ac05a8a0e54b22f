"""Near-duplicate vectors by spherical k-means cells and blocked cosine products."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.links import connected_groups
from ..runtime import materialize

#: Vectors that the cell centres are fitted on at most, over all labels.
MAX_SAMPLE = 50_000
#: Vectors of a cell on average, and rows of one matrix product at most.
CELL_SIZE, BLOCK_SIZE = 2_000, 2_000
#: Numbers in all vectors of one region at most, about: 65,536 vectors of 64 numbers.
REGION_NUMBERS = 1 << 22


def spherical_kmeans(unit: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """``k`` unit-length centres for unit-length vectors."""
    centres = unit[np.random.default_rng(7).permutation(len(unit))[:k]]
    for _ in range(rounds):
        home = np.argmax(unit @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, unit)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-300), centres)
    return centres


def _unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.array(vectors.tolist(), dtype=np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # before squaring, so that no length overflows
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def fit_cells(classes: DataFrame) -> dict[tuple, np.ndarray]:
    """Cell centres by (label, dimension), fitted on a bounded sample with a cell for about every 2,000 vectors."""
    sizes = classes.groupBy("label", F.size("vector").alias("dim")).count()
    total = max(classes.count(), 1)
    sample = classes.where(F.pmod(F.xxhash64("id", F.lit(3)), F.lit(total)) < MAX_SAMPLE).select("label", "vector", F.size("vector").alias("dim")).join(sizes, ["label", "dim"])
    sample = sample.where(F.col("count") > CELL_SIZE)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        k = min(len(group), -(-int(group["count"].iloc[0]) // CELL_SIZE))
        centres = spherical_kmeans(_unit(group["vector"]), k)
        return pd.DataFrame({"label": group["label"].iloc[0], "dim": group["dim"].iloc[0], "centres": [centres.tolist()]})

    rows = sample.groupBy("label", "dim").applyInPandas(fit, "label long, dim int, centres array<array<double>>").collect()
    return {(row.label, row.dim): np.array(row.centres) for row in rows}


def _at_home(cells: dict[tuple, np.ndarray]):
    """Give each vector the number of its cell, and its cosine with the centre of that cell."""

    def place(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for (label, dim), group in frame.assign(dim=frame["vector"].map(len)).groupby(["label", "dim"]):
                centres = cells.get((label, dim))
                if centres is None:
                    yield group.assign(home=0, near=1.0)
                else:
                    near = _unit(group["vector"]) @ centres.T
                    yield group.assign(home=np.argmax(near, axis=1), near=near.max(axis=1))

    return place


def _regions(centres: np.ndarray, counts: np.ndarray, nearest: np.ndarray, room: int, min_cosine: float) -> tuple[list, list]:
    """Share the cells of a label out to regions of about ``room`` vectors.

    ``nearest`` is each cell's least cosine of a vector with its centre.  Returns
    ``(first region, number of regions)`` of each cell, and every ``(region, partner)``
    that can hold the two ends of a link: those with cells whose centres are no
    further apart than both cells reach plus the length of a link.
    """
    groups = spherical_kmeans(centres, min(len(centres), -(-int(counts.sum()) // room)))
    places, region, filled = [(0, 1)] * len(centres), 0, 0
    for cell in np.argsort(np.argmax(centres @ groups.T, axis=1), kind="stable"):  # cells near each other share a region
        n_parts = max(-(-int(counts[cell]) // room), 1)
        if filled and filled + counts[cell] > room:
            region, filled = region + 1, 0
        places[cell] = (region, n_parts)
        region, filled = (region + n_parts, 0) if n_parts > 1 else (region, filled + counts[cell])
    cell_of = np.repeat(np.arange(len(places)), [n for _, n in places])
    region_of = np.concatenate([np.arange(first, first + n) for first, n in places])
    reach = np.sqrt(np.maximum(2 - 2 * nearest, 0))
    link = np.sqrt(max(2 - 2 * min_cosine, 0)) + 1e-6
    partners = []
    for own in np.unique(region_of):
        mine = cell_of[region_of == own]
        apart = np.sqrt(np.maximum(2 - 2 * centres[mine] @ centres.T, 0))
        close = (apart <= reach[mine][:, None] + reach + link).any(axis=0)
        partners += [(int(own), int(other)) for other in np.unique(region_of[close[cell_of]])]
    return places, partners


def _dealt(placed: DataFrame, cells: dict[tuple, np.ndarray], min_cosine: float) -> DataFrame:
    """Vectors with their ``region``, once for each ``partner`` region that they are compared with."""
    spark = placed.sparkSession
    sizes = placed.groupBy("label", "dim", "home").agg(F.count("*").alias("n"), F.min("near").alias("near"))
    large = sizes.where(F.col("n") * F.col("dim") > REGION_NUMBERS)
    several = spark.createDataFrame([(int(label), int(dim)) for (label, dim), centres in cells.items() if len(centres) > 1], "label long, dim int")
    wanted = sizes.join(F.broadcast(several), ["label", "dim"], "left_semi").union(large).distinct().toPandas()
    places, partners = [], []
    for (label, dim), group in wanted.groupby(["label", "dim"]):
        centres = cells.get((label, dim), np.eye(1, dim))
        counts, nearest = np.zeros(len(centres)), np.ones(len(centres))
        counts[group["home"]], nearest[group["home"]] = group["n"], group["near"]
        firsts, pairs = _regions(centres, counts, nearest, max(REGION_NUMBERS // int(dim), 1), min_cosine)
        places += [(int(label), int(dim), home, *place) for home, place in enumerate(firsts)]
        partners += [(int(label), int(dim), *pair) for pair in pairs]
    places = spark.createDataFrame(places, "label long, dim int, home int, first int, n_parts int")
    partners = spark.createDataFrame(partners, "label long, dim int, region int, partner int")
    part = F.pmod(F.xxhash64("id"), F.coalesce("n_parts", F.lit(1)))
    dealt = placed.join(F.broadcast(places), ["label", "dim", "home"], "left").withColumn("region", (F.coalesce("first", F.lit(0)) + part).cast("int"))
    dealt = dealt.join(F.broadcast(partners), ["label", "dim", "region"], "left").withColumn("partner", F.coalesce("partner", "region"))
    return dealt.select("label", "dim", F.least("region", "partner").alias("low"), F.greatest("region", "partner").alias("high"), "region", "home", "id", "copies", "vector")


def _merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join groups, each named by its smallest member, along the links from ``a`` to ``b``."""
    while (group[a] != group[b]).any():
        ends = group[a], group[b]
        for end in ends:
            np.minimum.at(group, end, np.minimum(*ends))
        while (group[group] != group).any():
            group = group[group]
    return group


def _placed(cells: dict[tuple, np.ndarray], min_cosine: float):
    """Give each vector its own cell and every cell that it reaches.

    Vectors at this cosine are at most ``sqrt(2 - 2 * min_cosine)`` apart.  So, for
    two of them at home in different cells, what each is more similar to its own
    centre than to the other's adds up to at most that times the distance of the
    centres.  One of them has no more than half of it, and reaches the other's cell.
    """
    half = np.sqrt(max(2 - 2 * min_cosine, 0)) / 2

    def place(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for (label, dim), group in frame.assign(dim=frame["vector"].map(len)).groupby(["label", "dim"]):
                centres = cells[label, dim]
                near = _unit(group["vector"]) @ centres.T
                home = np.argmax(near, axis=1)
                apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
                reached = [np.flatnonzero(row >= row[own] - half * apart[own] - 1e-6) for row, own in zip(near, home, strict=True)]
                yield group.assign(home=home, reached=reached)

    return place


def _candidates(members: pd.DataFrame, sides: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lists of rows that hold every link between two regions (or within one), each pair of rows once."""
    home = members["home"].to_numpy()
    reaches = np.zeros((len(members), home.max() + 1), dtype=bool)
    for row, reached in enumerate(members["reached"]):
        reaches[row, reached[reached <= home.max()]] = True
    rows = [{cell: side[home[side] == cell] for cell in np.unique(home[side])} for side in sides]
    for cell, left in rows[0].items():
        for other, right in rows[-1].items():
            if cell == other:
                yield left, left if len(sides) == 1 else right
            elif len(sides) > 1 or cell < other:
                goes = reaches[left, other]
                yield left[goes], right
                yield left[~goes], right[reaches[right, cell]]


def _compare(cells: dict[tuple, np.ndarray], min_cosine: float):
    """Links between two regions, or within one: per vector how many copies it links to, and one link to its group."""

    def compare(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
        label, dim, low, high = key
        members = members.sort_values("id", ignore_index=True)
        present = np.unique(members["home"])
        centres = cells[label, dim][present] if (label, dim) in cells else np.eye(1, dim)
        members = pd.concat(_placed({(label, dim): centres}, min_cosine)([members]))
        unit, copies, region = _unit(members["vector"]), members["copies"].to_numpy(), members["region"].to_numpy()
        counts, group = np.zeros(len(members), dtype=np.int64), np.arange(len(members))
        sides = [np.flatnonzero(region == side) for side in sorted({low, high})]
        for left, right in _candidates(members, sides):
            within = left is right
            for i in range(0, len(left), BLOCK_SIZE):
                for j in range(i if within else 0, len(right), BLOCK_SIZE):
                    a, b = left[i : i + BLOCK_SIZE], right[j : j + BLOCK_SIZE]
                    linked = unit[a] @ unit[b].T >= min_cosine
                    if within and i == j:
                        linked = np.triu(linked, 1)
                    if linked.any():
                        counts[a] += linked @ copies[b]
                        counts[b] += copies[a] @ linked
                        x, y = np.nonzero(linked)
                        group = _merge(group, a[x], b[y])
        ids = members["id"].to_numpy()
        return pd.DataFrame({"id": ids, "n_links": counts, "other": ids[group]})[counts > 0]

    return compare


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine is high enough, and keep one of each linked group.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Returns one row per
    vector: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable) and ``kept``.  Vectors without a
    label, null or zero vectors and those with null or non-finite components link
    with nothing, nor do vectors of different lengths with each other.

    Equal vectors are one from the start.  The rest are assigned to spherical
    k-means cells; a vector near the border of its cell is also compared with the
    cells beyond it, far enough that no link is lost.  Neighbouring cells form large
    regions, so that a vector moves once for each region that may hold a link of it,
    not for each cell.  Two regions are compared by products of blocks in double
    precision; they give counts and one link per vector, never their pairs.
    """
    spark = vectors.sparkSession
    number = "float" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "double"
    exact = F.transform("embedding", lambda x: x.cast(number) + F.lit(0.0).cast(number))  # -0.0 becomes 0.0
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), exact.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("usable", F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & finite, F.lit(False)))
    usable = rows.where("usable")
    classes = materialize(usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), spark, "vectors")

    cells = fit_cells(classes)
    kinds = f"id long, copies long, vector array<{number}>, label long, dim int, home int, near double"
    placed = classes.select("id", "copies", "vector", "label").mapInPandas(_at_home(cells), kinds)
    pairs = _dealt(placed, cells, min_cosine).groupBy("label", "dim", "low", "high")
    found = materialize(pairs.applyInPandas(_compare(cells, min_cosine), "id long, n_links long, other long"), spark, "vectors")

    groups = connected_groups(found.select("id", "other"))
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    digest = F.unhex(F.sha2(F.array_join(F.col("vector").cast("array<string>"), " "), 256)).alias("digest")  # moves instead of the vector
    classes = classes.select("label", digest, "id", "copies").join(counts, "id", "left").join(groups, "id", "left")
    classes = classes.select("label", "digest", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    linked = usable.select("id", "label", digest).join(classes, ["label", "digest"]).select(F.col("id").alias("vec_id"), "n_links", "component_id")
    alone = rows.where("not usable").select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
