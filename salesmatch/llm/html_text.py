"""Main text of web pages, by differencing neighbouring pages and by page structure.

Every page is paired with the nearest page of its host in URL order, the lines of both
are aligned by their longest common subsequence, and the lines that both share, the
site's furniture, are deleted. The markup corrects this where it knows better: scripts,
menus, adverts and the like go even if no other page has them, and shared lines inside
an ``article`` or ``main`` element stay, as copied articles share them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from salesmatch.llm.tables import staged, table
from salesmatch.llm.url_filter import url_host, url_path

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = set(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1"
    " h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_REMOVED = set("aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split())
_MAIN = {"article", "main"}
_REMOVED_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
#: Class names and ids that mark an element as not part of the text.
_REMOVED_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs consent cookie cookies footer"
    " masthead menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social"
    " sponsor sponsored subscribe widget"
    " ad-banner ad-container ad-slot cookie-banner cookie-consent cookie-notice main-nav"
    " main-navigation nav-menu newsletter-signup related-posts share-buttons site-footer site-header social-share"
    " widget-area".split()
)
#: Class names and ids of readers' comments. Each comment may be an article of its own, so these always go.
_COMMENT_NAMES = set("comment comments comment-list commentlist comments-area comment-thread disqus disqus_thread replies".split())

#: What tells pages apart: rows equal in these are one page.
_PAGE = ["_host", "_path", "_content"]
#: Pages in URL order that one window holds.
_STRETCH = 256


class _Page(HTMLParser):
    """Collects the visible blocks inside and outside the main element.

    Whether an element with a name from the list goes is known at the end of the page:
    it stays when an article or main element turns up inside. Inside an article it
    goes in any case, as articles in there are teasers. Comments go wherever they stand.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, tuple[int, ...]]] = []  # tag, removed, main, named elements around
        self.n_named = 0
        self.stays: set[int] = set()
        self.parts: list[tuple[str, tuple[int, ...]]] = []
        self.found: list[tuple[bool, list[tuple[str, tuple[int, ...]]]]] = []

    def end_block(self) -> None:
        if self.parts:
            self.found.append((bool(self.open) and self.open[-1][2], self.parts))
            self.parts = []

    def lines(self) -> list[tuple[str, bool]]:
        texts = (("".join(t for t, named in parts if self.stays.issuperset(named)), main) for main, parts in self.found)
        return [(text, main) for t, main in texts if (text := " ".join(t.split()))]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self.end_block()
            for depth in range(len(self.open) - 1, -1, -1):
                if self.open[depth][0] == "p":
                    del self.open[depth:]
                if depth >= len(self.open) or self.open[depth][0] in _BLOCKS:
                    break
        elif tag == "br":
            self.parts.append((" ", ()))
        if tag in _VOID:
            return
        _, removed, main, named = self.open[-1] if self.open else ("", False, False, ())
        given = {k: v or "" for k, v in attrs}
        names = f"{given.get('class', '')} {given.get('id', '')}".lower().split()
        outer_header = tag == "header" and not main
        removed = removed or outer_header or tag in _REMOVED or given.get("role", "").lower() in _REMOVED_ROLES
        if tag not in ("html", "body"):
            removed = removed or "hidden" in given
            if tag in _MAIN and not removed:
                self.stays.update(named)
            elif not _COMMENT_NAMES.isdisjoint(names):
                removed = True
            elif not _REMOVED_NAMES.isdisjoint(names):
                removed = removed or any(x[0] == "article" for x in self.open)
                named = (*named, self.n_named)
                self.n_named += 1
        self.open.append((tag, removed, main or tag in _MAIN and not removed, named))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_block()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.parts.append((data, self.open[-1][3] if self.open else ()))


def page_lines(html: str | None) -> list[tuple[str, bool]]:
    """The text blocks in page order, each with whether it stands in the main element."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    return page.lines()


def page_blocks(html: str | None) -> tuple[list[str], list[str]]:
    """The text blocks of the main element, and those outside it, in page order."""
    lines = page_lines(html)
    return [text for text, main in lines if main], [text for text, main in lines if not main]


def common_lines(own: Sequence[Hashable], other: Sequence[Hashable]) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``other``.

    A row of the length table is one integer: bit ``j`` is 0 where line ``j`` of
    ``other`` makes the subsequence longer. Only every 256th row is kept, and the rows
    between are made again on the way back, so long tables of equal cells stay cheap.
    """
    known = set(own)
    places = defaultdict(list)
    for at, line in enumerate(x for x in other if x in known):
        places[line].append(at)
    if not places:
        return set()
    mine = [i for i, line in enumerate(own) if line in places]
    end = sum(map(len, places.values()))
    full = (1 << end) - 1

    @lru_cache(1024)
    def mask(line: Hashable) -> int:
        return sum(1 << at for at in places[line])

    def rows(row: int, block: int) -> list[int]:
        found = [row]
        for i in mine[block : block + 256]:
            hit = found[-1] & mask(own[i])
            found.append((found[-1] + hit | found[-1] - hit) & full)
        return found

    blocks = range(0, len(mine), 256)
    starts = [full]
    for block in blocks:
        starts.append(rows(starts[-1], block)[-1])
    shared = set()
    for n in reversed(range(len(blocks))):
        found = rows(starts[n], blocks[n])
        for k in range(len(found) - 1, 0, -1):
            end = (~found[k] & ((1 << end) - 1)).bit_length()
            if not end:
                return shared
            if found[k - 1] >> (end - 1) & 1:
                shared.add(mine[blocks[n] + k - 1])
                end -= 1
    return shared


@F.pandas_udf(ArrayType(BooleanType()))
def _in_common(own: pd.Series, other: pd.Series) -> pd.Series:
    def marks(mine: np.ndarray, theirs: np.ndarray | None) -> list[bool] | None:
        if theirs is None:
            return None
        shared = common_lines(mine.tolist(), theirs.tolist())
        return [i in shared for i in range(len(mine))]

    return pd.Series([marks(a, b) for a, b in zip(own, other)], dtype=object)


def _ranked(pages: DataFrame) -> DataFrame:
    """The different pages with ``rank``, the place in the order of host and path, counted over all partitions."""
    ordered = pages.repartitionByRange(*_PAGE).dropDuplicates(_PAGE).sortWithinPartitions(*_PAGE)
    ordered = staged(
        ordered.withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id() % (1 << 33)),
        "pages_in_order",
    )
    sizes = ordered.groupBy("_part").agg(F.count("*").alias("n"))
    before = sizes.select("_part", (F.sum("n").over(Window.orderBy("_part")) - F.col("n")).alias("before"))
    return ordered.join(F.broadcast(before), "_part").withColumn("rank", F.col("before") + F.col("_at")).drop("_part", "_at", "before")


def _shared_lines(pages: DataFrame) -> DataFrame:
    """For each different page, which of its lines the neighbouring page has too; null without a neighbour.

    Pages meet their neighbours in stretches of the order. A page at the edge of a
    stretch is in the next one too, so every page sees both of its neighbours.
    """
    stretch = lambda step: F.floor((F.col("rank") + step) / _STRETCH)
    near = _ranked(pages).withColumn("_stretch", F.explode(F.array_distinct(F.array(stretch(-1), stretch(0), stretch(1)))))
    order = Window.partitionBy("_stretch").orderBy("rank")
    page = F.struct("_host", "_hashes")
    near = near.withColumns({"before": F.lag(page).over(order), "after": F.lead(page).over(order)}).where(F.col("_stretch") == stretch(0))
    other = F.expr("case when before._host = _host then before._hashes when after._host = _host then after._hashes end")
    return near.select(*_PAGE, _in_common("_hashes", other).alias("_shared"))


def extract_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Replace the column ``html`` by ``text``, ``n_chars`` and ``n_shared``: the main text of each page.

    Character references are decoded, white space inside a block becomes one space,
    and blocks are joined by a line feed. A null or empty page gives an empty text.
    ``n_shared`` counts the lines that the neighbouring page has too, those that stay
    in the text included.

    A line stays if it stands in the main element or if the neighbour lacks it. On a
    page that is alone on its host nothing else tells text from furniture, so only the
    main element stays. A page without a main element keeps all lines if it is alone
    or if its neighbour has them all. Every row gets a result; repeated rows get the same.

    Pages are parsed twice: hashes of lines find what is shared, and the texts are
    shuffled once, to meet the outcome.
    """
    kept = [c for c in pages.columns if c not in (html, "text", "n_chars", "n_shared")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_lines(x.as_py()) for x in batch.column("_html")]
            text = pa.array(["\n".join([line for line, _ in page]) for page in found], pa.string())
            inside = [[main for _, main in page] for page in found]
            main = pa.array([None if all(page) else page for page in inside], pa.list_(pa.bool_()))
            at = batch.schema.get_field_index("_html")
            names = [n for n in batch.schema.names if n != "_html"]
            columns = [c for i, c in enumerate(batch.columns) if i != at]
            yield pa.RecordBatch.from_arrays([*columns, text, main], [*names, "_text", "_main"])

    source = pages.select(*kept, F.col(html).alias("_html"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "_html")
    # _main is null where all lines stand in the main element.
    parsed = source.mapInArrow(parse, f"{fields}, _text string, _main array<boolean>").withColumns(
        {"_host": url_host(F.col(url)), "_path": url_path(F.col(url)), "_content": F.xxhash64("_text")}
    )
    lines = F.array_remove(F.split("_text", "\n"), "")
    hashes = staged(parsed.select(*_PAGE, F.transform(lines, lambda line: F.xxhash64(line)).alias("_hashes")), "page_lines")
    settled = parsed.join(_shared_lines(hashes), _PAGE, "left").withColumns(
        {"_lines": F.when(F.isnotnull("_main"), lines), "_no_main": ~F.array_contains("_main", True)}
    )
    own = F.expr("filter(_lines, (line, i) -> get(_main, i) or coalesce(not get(_shared, i), _no_main))")
    return (
        settled.withColumn("_own", F.array_join(own, "\n"))
        .select(
            *kept,
            F.when(F.col("_own") != "", F.col("_own")).otherwise(F.col("_text")).alias("text"),
            F.coalesce(F.size(F.filter("_shared", lambda shared: shared)), F.lit(0)).cast("long").alias("n_shared"),
        )
        .select(*kept, "text", F.length("text").cast("long").alias("n_chars"), "n_shared")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_text(table(spark, folder, "pages").select("page_id", "url", "html"))
