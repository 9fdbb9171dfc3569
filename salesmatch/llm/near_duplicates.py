"""Near-duplicate documents: bottom-k sketches propose, full shingle sets decide.

One hash function orders the word shingles of a text; its ``SKETCH`` smallest hashes
are the sketch. Inverted lists of the sketched hashes bring texts together, the union
of two sketches estimates their Jaccard similarity, and the full sets confirm a link.

Equal sets form one class from the start, so exact copies cost one row. Long lists
(a passage that many texts share) are not paired: two texts that only meet there have
nothing but common hashes in what their sketches share, so only texts made mostly of
common hashes are compared, in blocks inside tasks, and only the links that join two
groups leave a task.

A family too large for one block is compared in two rounds. First every block is
compared within itself and with a few texts of the whole family, which joins near
copies from all blocks into one group. Then only texts that may have a link to another
group meet across blocks, and blocks of one group never meet each other.

All tables here grow with the corpus, so their joins ask for a merge: a table that is
small when packed in files would be broadcast, and unpacked on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmatch.llm.components import connected_components
from salesmatch.llm.tables import staged, table
from salesmatch.llm.tokens import mix, pieces, word_hashes

SKETCH = 24
#: Two sketches of sets with a similarity of 0.8 or more share fewer hashes than this one time in ten million.
SHARED = 8
#: Lists longer than this are common: their texts meet in blocks instead of pairs.
COMMON = 64
#: Texts, and bytes of text, of a group that one block holds.
BLOCK_TEXTS, BLOCK_BYTES = 700, 4 << 20
#: The texts of a family that meet all its blocks in the first round are this part of one block.
CENTRES = 10


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct 63-bit hashes of its shingles; a shorter text is one shingle."""
    for _, text, offsets in pieces(column):
        hashes, first = word_hashes(text, offsets)
        full = max(0, len(hashes) - words + 1)
        rolled = np.zeros(full, np.uint64)
        for i in range(words):
            rolled = mix(rolled + hashes[i : i + full] + np.uint64(i + 1))
        for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
            if end - start >= words:
                own = rolled[start : end - words + 1]
            elif end > start:
                own = np.zeros(1, np.uint64)
                for h in hashes[start:end]:
                    own = mix(own * np.uint64(3) + h)
            else:
                own = rolled[:0]
            yield np.unique((own >> np.uint64(1)).astype(np.int64))


def _sketch(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_bytes, n_shingles, low, high, sketch): text and set size, a 128-bit digest of the set, its smallest hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, low, high, sketches = [], [], [], []
            for s in shingle_sets(batch.column(1), words):
                u = s.view(np.uint64)
                n.append(len(s))
                low.append(int(mix(u).sum(dtype=np.uint64).view(np.int64)))
                high.append(int(mix(u ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)))
                sketches.append(s[:SKETCH])
            sizes = pc.binary_length(batch.column(1)).cast(pa.int64())
            columns = [batch.column(0), sizes, *(pa.array(c, pa.int64()) for c in (n, low, high)), pa.array(sketches, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_shingles", "low", "high", "sketch"])

    return docs.mapInArrow(run, "doc_id long, n_bytes long, n_shingles long, low long, high long, sketch array<long>")


def _near(small: str, large: str, percent: int) -> str:
    return f"100 * least({small}, {large}) >= {percent} * greatest({small}, {large})"


def _candidate_links(classes: DataFrame, lists: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of classes that share a rare hash and whose union sketch looks near."""
    rare = lists.where(f"uses between 2 and {COMMON}").select("hash", "doc_id", "n_shingles")
    other = rare.select("hash", F.col("doc_id").alias("b"), F.col("n_shingles").alias("n_b"))
    pairs = (
        rare.withColumnsRenamed({"doc_id": "a", "n_shingles": "n_a"})
        .join(other.hint("merge"), "hash")
        .where("a < b")
        .where(_near("n_a", "n_b", percent))
        .select("a", "b")
        .distinct()
    )
    one = classes.select(F.col("doc_id").alias("a"), F.col("sketch").alias("s_a"))
    two = classes.select(F.col("doc_id").alias("b"), F.col("sketch").alias("s_b"))
    union = F.slice(F.sort_array(F.array_union("s_a", "s_b")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect("s_a", "s_b"), union))
    return pairs.join(one.hint("merge"), "a").join(two.hint("merge"), "b").where(shared * SKETCH >= SHARED * F.size(union)).select("a", "b")


def _common_links(lists: DataFrame) -> DataFrame:
    """Stars that gather, per common hash, the texts whose sketch is made mostly of common hashes."""
    common = F.collect_list(F.when(F.col("uses") > COMMON, F.col("hash"))).alias("common")  # at most one sketch
    share = lists.groupBy("doc_id").agg(common, F.count("*").alias("all"))
    mostly = share.where(f"size(common) * {SKETCH} >= {SHARED} * all")
    held = mostly.select(F.explode("common").alias("hash"), "doc_id")
    centre = held.groupBy("hash").agg(F.min("doc_id").alias("a"))
    return held.join(centre.hint("merge"), "hash").select("a", F.col("doc_id").alias("b"))


def _block_count() -> Column:
    return F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_bytes") / BLOCK_BYTES))


def _own_blocks(texts: DataFrame) -> DataFrame:
    """(doc_id, group, cell, side, text): each text in one block of its family, and the family's centres in all of them."""
    centre = F.pmod(F.xxhash64("doc_id", F.lit("centre")), CENTRES * F.col("blocks")) == 0
    own = F.array(F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    at = F.explode(F.when(centre, F.expr("sequence(0, blocks - 1)")).otherwise(own)).alias("i")
    placed = texts.select("doc_id", "component", "text", at)
    cell = F.struct("component", "i", F.col("i").alias("j")).alias("cell")
    return placed.select("doc_id", F.col("doc_id").alias("group"), cell, F.lit(0).alias("side"), "text")


def _open_texts(texts: DataFrame, classes: DataFrame, groups: DataFrame) -> DataFrame:
    """(component, doc_id, group, n_bytes): texts of families with several blocks that may have a link to another group.

    Whatever such a text shares with the other one is held by two groups at least, so
    a text with too few hashes of that kind is done.
    """
    group = F.coalesce("group", "doc_id").alias("group")
    names = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    large = texts.where("blocks > 1").join(names.hint("merge"), "doc_id", "left").select("component", "doc_id", group, "n_bytes")
    large = staged(large.join(classes.select("doc_id", "n_shingles", "sketch").hint("merge"), "doc_id"), "large_families")
    held = large.withColumn("hash", F.explode("sketch")).drop("sketch")
    mixed = held.groupBy("component", "hash").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
    found = held.join(mixed.select("component", "hash").hint("merge"), ["component", "hash"]).groupBy("component", "doc_id", "group", "n_bytes")
    enough = F.count("*") * SKETCH >= SHARED * F.least(F.lit(SKETCH), F.min("n_shingles"))
    return found.agg(enough.alias("enough")).where("enough").drop("enough")


def _block_pairs(texts: DataFrame) -> DataFrame:
    """(doc_id, group, cell, side): every two texts of a family from different groups meet in exactly one cell.

    A group larger than a block has blocks of its own, which do not meet each other;
    the smaller groups share theirs. A cell is a pair of blocks, or a shared block alone.
    """
    groups = texts.groupBy("component", "group").agg(_block_count().alias("n"))
    texts = texts.join(groups.hint("merge"), ["component", "group"]).withColumn("part", F.expr("if(n > 1, struct(true as own, group as id), struct(false as own, 0L as id))"))
    family = Window.partitionBy("component")
    before = family.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = texts.groupBy("component", "part").agg(_block_count().alias("blocks"))
    parts = parts.select("*", F.coalesce(F.sum("blocks").over(before), F.lit(0)).alias("first"), F.sum("blocks").over(family).alias("total"))
    mine = F.col("first") + F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    others = F.expr("filter(sequence(0, total - 1), k -> not part.own or k < first or k >= first + blocks)")
    met = texts.join(parts, ["component", "part"]).select("component", "doc_id", "group", mine.alias("mine"), F.explode(others).alias("k"))
    cell = F.struct("component", F.least("k", "mine").alias("i"), F.greatest("k", "mine").alias("j"))
    return met.select("doc_id", "group", cell.alias("cell"), F.expr("int(mine <= k)").alias("side"))


def link_texts(
    ids: np.ndarray, groups: np.ndarray, sides: np.ndarray, sets: list[np.ndarray], percent: int, one_block: bool
) -> list[tuple[int, int]]:
    """Links that join the ``groups`` of a cell's texts; pairs that are already in one group are not compared."""
    group = np.unique(groups, return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    sketches = [s[:SKETCH] for s in sets]
    values = np.concatenate(sketches) if sketches else np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(ids)), [len(s) for s in sketches])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    links = []
    for i, own in enumerate(sketches):
        lows, highs = np.searchsorted(values, own), np.searchsorted(values, own, side="right")
        shared = np.bincount(np.concatenate([owner[a:b] for a, b in zip(lows, highs)]), minlength=len(ids))
        likely = (shared * SKETCH >= SHARED * np.minimum(SKETCH, np.maximum(sizes, sizes[i]))) & (group != group[i])
        likely &= 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
        likely[: i + 1] = False
        if not one_block:
            likely &= sides != sides[i]
        found = np.flatnonzero(likely)
        for j in found[np.argsort(-shared[found], kind="stable")].tolist():
            if group[j] == group[i]:
                continue
            at = np.searchsorted(sets[i], sets[j])
            both = int((sets[i][np.minimum(at, sizes[i] - 1)] == sets[j]).sum())
            if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    Two texts are linked when their sets of distinct ``words``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more (80 at least). ``component_id``
    is the smallest ``doc_id`` reachable over links, and ``kept`` marks that
    document. A text with fewer words is one shingle; a null or empty text has none
    and is linked with nothing. Repeated rows with one id fall into one component; a
    row with a null id is not compared and is kept as it is.
    """
    if percent < 80:
        raise ValueError("sketches are sized for a similarity of 80 percent or more")
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    sketched = staged(_sketch(source, words), "sketches")
    same = ["n_shingles", "low", "high"]
    classes = staged(
        sketched.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*same)
        .agg(F.min_by(F.struct("doc_id", "n_bytes", "sketch"), "doc_id").alias("first"))
        .select(*same, "first.*"),
        "shingle_classes",
    )
    hashes = classes.select("doc_id", "n_shingles", F.explode("sketch").alias("hash"))
    uses = hashes.groupBy("hash").agg(F.count("*").alias("uses"))
    lists = staged(hashes.join(uses.hint("merge"), "hash"), "sketch_lists")
    families = connected_components(_candidate_links(classes, lists, percent).unionAll(_common_links(lists)))

    sizes = classes.groupBy(F.col("doc_id").alias("node")).agg(F.sum("n_bytes").alias("n_bytes"))
    texts = families.join(sizes.hint("merge"), "node").withColumnRenamed("node", "doc_id")
    blocks = texts.groupBy("component").agg(_block_count().alias("blocks"))
    # The whole corpus is shuffled here alone; both rounds read the texts of the families.
    texts = staged(texts.join(blocks.hint("merge"), "component").join(source.hint("merge"), "doc_id"), "families")

    def compare(cell: pa.Table) -> pa.Table:
        at = cell["cell"][0].as_py()
        sets = list(shingle_sets(cell["text"].combine_chunks(), words))
        ids, groups, sides = (cell[c].to_numpy() for c in ("doc_id", "group", "side"))
        links = link_texts(ids, groups, sides, sets, percent, at["i"] == at["j"])
        return pa.table({k: pa.array([x[i] for x in links], pa.int64()) for i, k in enumerate("ab")})

    def links(cells: DataFrame) -> DataFrame:
        return cells.groupBy("cell").applyInArrow(compare, "a long, b long")

    components = connected_components(links(_own_blocks(texts)))
    left = staged(_open_texts(texts, classes, components), "open_texts")
    if not left.isEmpty():
        joined = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
        pairs = _block_pairs(left).hint("merge").join(texts.select("doc_id", "text"), "doc_id")
        components = connected_components(joined.unionAll(links(pairs)))

    first = classes.select(*same, F.col("doc_id").alias("node")).join(components.hint("merge"), "node", "left")
    found = sketched.join(first.hint("merge"), same, "left")
    component = F.coalesce("component", "node", "doc_id")
    return found.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each that stays."""
    return near_duplicates(table(spark, folder, "documents"))
