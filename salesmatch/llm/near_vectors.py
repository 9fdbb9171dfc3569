"""Near-duplicate vectors by counting collisions in sorted one-dimensional projections.

Each of many lists orders the vectors by one random projection, within cells given by
the signs of further projections. A window around a vector in such a list holds the
vectors that may be near it. A pair that enough windows share is verified by its exact
cosine; how many lists there are, and how many must agree, follows from the recall asked
for at the lowest cosine that counts (:func:`calibrated`).

Copies of one vector with a little noise would all meet each other, so they are first
gathered into balls. Any two members of a ball are near by the triangle inequality, as
are all members of two balls that lie close enough; these links are counted, never
written out. Only where two balls touch the limit are their members compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmatch.llm.components import connected_components
from salesmatch.llm.tables import staged, table

#: Vectors that a cell holds on average, that a task gathers at a time, and that one side of a comparison holds.
CELL, GATHER, BLOCK, SIDE = 16, 512, 4096, 2048
#: Half a window, in standard deviations of a projection's difference for the least similar linked pair.
WINDOW = 2.5
#: Lists in which such a pair is expected to meet.
MEETINGS = 10


def calibrated(largest: int, cosine: float, recall: float) -> tuple[int, int, int]:
    """(signs per cell, lists, collisions needed) for groups of up to ``largest`` vectors."""
    signs = max(0, math.ceil(math.log2(max(1, largest) / CELL)))
    meet = (1 - math.acos(cosine) / math.pi) ** signs * math.erf(WINDOW / math.sqrt(2))
    lists = math.ceil(MEETINGS / meet)
    needed, missed = 0, 0.0
    while needed < lists and missed <= 1 - recall:
        missed += math.comb(lists, needed) * meet**needed * (1 - meet) ** (lists - needed)
        needed += 1
    return signs, lists, max(1, needed - 1)


@cache
def directions(size: int, lists: int, signs: int) -> np.ndarray:
    """Random directions, one to sort by and ``signs`` to divide by for each list."""
    return np.random.default_rng(7).standard_normal((size, lists * (signs + 1)))


def projections(units: np.ndarray, lists: int, signs: int) -> tuple[np.ndarray, np.ndarray]:
    """Cell number and position of each vector in each list."""
    at = (units @ directions(units.shape[1], lists, signs)).reshape(len(units), lists, signs + 1)
    return (at[:, :, 1:] > 0) @ (1 << np.arange(signs, dtype=np.int64)), at[:, :, 0]


def stacked(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of a matrix."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def by_length(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    """The rows of ``batch`` with vectors of one length, and a matrix per vector column; null counts as empty, a null value as NaN."""
    lengths = batch.column(names[0]).value_lengths().fill_null(0).to_numpy()
    for size in np.unique(lengths):
        rows = batch.filter(pa.array(lengths == size))
        yield rows, *[rows.column(n).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), size) for n in names]


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vectors`` (``row``, ``vec_id``, ``label``, ``vector``) scaled to length 1; null where a cosine is undefined."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, values in by_length(batch, "vector"):
                top = np.abs(values).max(axis=1, initial=0)
                usable = (top > 0) & (top < math.inf)
                values = values / np.where(usable, top, 1)[:, None]
                units = values / np.where(usable, np.linalg.norm(values, axis=1), 1)[:, None]
                units = pa.array([u if ok else None for u, ok in zip(units, usable)], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*rows.columns[:3], units], ["row", "vec_id", "label", "unit"])

    return vectors.mapInArrow(run, "row long, vec_id long, label string, unit array<double>")


def cover(centres: np.ndarray, radii: np.ndarray, limit: float) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Divide balls into larger ones of radius ``limit`` or less: (members, centre, radius)."""
    left = np.ones(len(centres), bool)
    for i in range(len(centres)):
        if not left[i]:
            continue
        near = np.flatnonzero(left & (centres @ centres[i] >= math.cos(2 * limit)))
        members, centre, radius = np.array([i]), centres[i], radii[i]
        if len(near) > 1:
            middle = centres[near].mean(axis=0)
            middle /= np.linalg.norm(middle)
            reach = np.arccos(np.clip(centres[near] @ middle, -1, 1)) + radii[near]
            inside = near[reach <= limit]
            if i in inside and len(inside) > 1:
                members, centre, radius = inside, middle, reach[reach <= limit].max()
        left[members] = False
        yield members, centre, float(radius)


def _gathered(balls: DataFrame, signs: int, limit: float) -> tuple[DataFrame, bool]:
    """Larger balls made of ``balls`` (``ball``, ``space``, ``centre``, ``radius``, ``n``), and whether more may be gathered.

    That is so when a cell had to be split and the balls became fewer all the same.

    Each row says which ball (``into``) took a ball up; the row of the new ball itself has its figures.
    """

    def home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, centres in by_length(batch, "centre"):
                yield rows.append_column("cell", pa.array(projections(centres, 1, signs)[0][:, 0]))

    schema = "ball long, space long, centre array<double>, radius double, n long"
    placed = staged(balls.mapInArrow(home, f"{schema}, cell long"), "ball_cells")
    sizes = placed.groupBy("space", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = placed.join(sizes, ["space", "cell"]).withColumn("block", F.pmod(F.xxhash64("ball"), "blocks"))

    def gather(cell: pa.Table) -> pa.Table:
        ids, n, centres = cell["ball"].to_numpy(), cell["n"].to_numpy(), stacked(cell["centre"])
        rows = []
        for members, centre, radius in cover(centres, cell["radius"].to_numpy(), limit):
            first = ids[members].min()
            rows += [(i, first, *((centre, radius, n[members].sum()) if i == first else (None, None, None))) for i in ids[members]]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.list_(pa.float64()), pa.float64(), pa.int64()))]
        names = ["ball", "into", "centre", "radius", "n"]
        return pa.table(dict(zip(names, columns)) | {"space": cell["space"]}).select(["ball", "into", "space", *names[2:]])

    made = dealt.groupBy("space", "cell", "block").applyInArrow(gather, schema.replace("ball long", "ball long, into long"))
    made = staged(made, "balls")
    return made, not sizes.where("blocks > 1").isEmpty() and not made.where("ball != into").isEmpty()


def _entries(members: DataFrame, lists: int, signs: int) -> DataFrame:
    """(spot, ball, low, high): where the members of each ball stand in the cells of all lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, units in by_length(batch, "unit"):
                cells, at = projections(units, lists, signs)
                repeat = lambda c: np.repeat(rows.column(c).to_numpy(), lists)
                found = pa.table({"space": repeat("space"), "list": np.tile(np.arange(lists), len(rows)), "cell": cells.ravel(), "ball": repeat("ball"), "at": at.ravel()})
                found = found.group_by(["space", "list", "cell", "ball"], use_threads=False).aggregate([("at", "min"), ("at", "max")])
                yield from found.select(["space", "list", "cell", "ball", "at_min", "at_max"]).to_batches()

    rows = members.select("space", "ball", "unit").mapInArrow(run, "space long, list long, cell long, ball long, low double, high double")
    spot = F.xxhash64("space", "list", "cell").alias("spot")
    return rows.groupBy(spot, "ball").agg(F.min("low").alias("low"), F.max("high").alias("high"))


def _ball_links(pairs: DataFrame, balls: DataFrame, cosine: float) -> DataFrame:
    """Pairs of balls with a link: ``whole`` when every member of one is near every member of the other."""
    side = lambda x: balls.select(F.col("ball").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in ("space", "centre", "radius", "n")])
    both = pairs.join(side("a"), "a").join(side("b"), "b").where("space_a = space_b")
    far = math.acos(cosine)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, one, two in (found for batch in batches for found in by_length(batch, "centre_a", "centre_b")):
            values = np.einsum("ij,ij->i", one, two)
            reach = rows.column("radius_a").to_numpy() + rows.column("radius_b").to_numpy()
            angle = np.arccos(np.clip(values, -1, 1))
            whole = np.where(reach == 0, values >= cosine, angle + reach < far - 1e-9)
            may = np.where(reach == 0, whole, angle - reach < far + 1e-9)
            yield rows.select(["a", "b", "n_a", "n_b"]).append_column("whole", pa.array(whole)).filter(pa.array(may))

    columns = both.select("a", "b", "n_a", "n_b", "centre_a", "centre_b", "radius_a", "radius_b")
    return columns.mapInArrow(judge, "a long, b long, n_a long, n_b long, whole boolean")


def _member_links(touching: DataFrame, members: DataFrame, cosine: float) -> DataFrame:
    """(a, b, row, links): for balls at the limit, how many members of the other ball each member is near to."""
    part = lambda n: F.ceil(F.col(n) / SIDE)
    shares = touching.select("a", "b", F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("a").alias("ball"), part("n_a").alias("own"), part("n_b").alias("other")),
                                                         F.struct(F.lit(1).alias("side"), F.col("b").alias("ball"), part("n_b").alias("own"), part("n_a").alias("other")))).alias("s"))
    sides = shares.select("a", "b", "s.*").join(members.select("ball", "row", "unit"), "ball")
    mine = F.pmod(F.xxhash64("row"), F.col("own"))
    met = sides.select("a", "b", "side", "row", "unit", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("other") - 1)).alias("theirs"))
    first = F.col("side") == 0
    cells = met.select("a", "b", F.when(first, F.col("mine")).otherwise(F.col("theirs")).alias("i"), F.when(first, F.col("theirs")).otherwise(F.col("mine")).alias("j"), "side", "row", "unit")

    def compare(cell: pa.Table) -> pa.Table:
        side, rows = cell["side"].to_numpy(), cell["row"].to_numpy()
        units = stacked(cell["unit"])
        near = units[side == 0] @ units[side == 1].T >= cosine
        links = np.concatenate([near.sum(axis=1), near.sum(axis=0)])
        found = pa.table({"a": cell["a"], "b": cell["b"], "row": np.concatenate([rows[side == 0], rows[side == 1]]), "links": links.astype(np.int64)})
        return found.filter(pa.array(links > 0))

    return cells.groupBy("a", "b", "i", "j").applyInArrow(compare, "a long, b long, row long, links long")


def near_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
    cosine: float = 0.93,
    recall: float = 0.999,
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors``.

    Two vectors are linked when their labels are equal and their cosine is ``cosine`` or
    more; a pair at that limit is found with probability ``recall``, closer ones more
    surely, and no pair below it is linked. ``n_links`` counts the rows linked directly,
    ``component_id`` is the smallest ``vec_id`` reachable over links, and ``kept`` marks
    that row. A null label (unless ``label`` is None) and a vector that is null, empty,
    all zero or holds a null or non-finite value link with nothing; vectors of different
    lengths neither. Repeated ids are rows of their own, and a row with a null id that
    reaches no other id is kept. ``vec_id`` must be a whole number or null.
    """
    of = F.col(label).cast("string") if label else F.lit("")
    source = vectors.select(F.monotonically_increasing_id().alias("row"), F.col(vec_id).cast("long").alias("vec_id"), of.alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    rows = staged(_unit_vectors(source), "unit_vectors")
    space = F.xxhash64("label", F.size("unit")).alias("space")
    valid = rows.where("unit is not null and label is not null").select("row", "vec_id", space, "unit")
    largest = valid.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    signs, lists, needed = calibrated(largest, cosine, recall)

    home_signs = max(0, math.ceil(math.log2(max(1, largest) / GATHER)))
    balls = valid.select(F.col("row").alias("ball"), "space", F.col("unit").alias("centre"), F.lit(0.0).alias("radius"), F.lit(1).cast("long").alias("n"))
    members, more = valid.withColumn("ball", F.col("row")), True
    while more:
        made, more = _gathered(balls, home_signs, math.acos(cosine) / 2 * (1 - 1e-9))
        members = staged(members.join(made.select("ball", "into"), "ball").drop("ball").withColumnRenamed("into", "ball"), "ball_members")
        balls = made.where("ball = into").drop("into")

    entries = staged(_entries(members, lists, signs), "collision_lists")
    width = WINDOW * math.sqrt(2 - 2 * cosine)
    other = entries.select("spot", F.col("ball").alias("b"), F.col("low").alias("low_b"), F.col("high").alias("high_b"))
    met = entries.withColumnRenamed("ball", "a").join(other, "spot").where(f"a < b and low_b <= high + {width} and low <= high_b + {width}")
    pairs = met.groupBy("a", "b").count().where(F.col("count") >= needed).select("a", "b")
    links = staged(_ball_links(pairs, balls, cosine), "ball_links")
    single = staged(_member_links(links.where("not whole"), members, cosine), "member_links")

    whole = links.where("whole")
    per_ball = whole.select(F.col("a").alias("ball"), F.col("n_b").alias("n")).unionAll(whole.select("b", "n_a")).unionAll(balls.select("ball", F.col("n") - 1))
    per_ball = per_ball.groupBy("ball").agg(F.sum("n").alias("by_ball"))
    per_row = single.groupBy("row").agg(F.sum("links").alias("by_row"))
    components = connected_components(whole.select("a", "b").unionAll(single.select("a", "b")))
    placed = members.join(components, F.col("ball") == F.col("node"), "left").withColumn("component", F.coalesce("component", "ball"))
    names = placed.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    linked = (
        placed.join(names, "component")
        .join(per_ball, "ball")
        .join(per_row, "row", "left")
        .select("row", "component_id", (F.col("by_ball") + F.coalesce("by_row", F.lit(0))).alias("n_links"))
    )
    found = rows.select("row", "vec_id").join(linked, "row", "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, component.isNull()).alias("kept"),
    )


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings of one label, and the one of each that stays."""
    return near_vectors(table(spark, folder, "embeddings"))
