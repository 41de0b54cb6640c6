"""Main text of web pages by wrapper induction.

Pages of one host share a template. The DOM trees of different shape are aligned
by simple tree matching into one wrapper per host, whose nodes are slots. Every
page is matched to its host's wrapper, and a text that stands in the same slot of
(nearly) every page is template; any other is content. A page's text is its
content, inside the article where the page marks one, without the parts that HTML
itself names as surroundings (menus, forms, adverts, ...). Exact copies of a page
count once, so that they do not make it a template.

Each page is parsed once, into its shape and its texts. Python sees only the
different shapes of a host after that; Spark counts the texts of all slots.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from txrisk.llm.staging import staged
from txrisk.llm.urls import url_host
from txrisk.sources.tables import read_table

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data dfn del em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# An opening tag of the first kind ends an open element of the second kind.
_ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"}, "body": {"head"},
}
_BESIDE = frozenset(
    "head nav aside footer form script style noscript template iframe button select textarea dialog menu svg object".split()
)
_BESIDE_NAMES = re.compile(
    r"(^|[\s_-])(ad|ads|advert\w*|sponsor\w*|promo\w*|banner|menu|nav|navbar|navigation|breadcrumbs?|sidebar|footer|"
    r"cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|related|comments?|respond|replies|reply)"
    r"($|[\s_-])",
    re.IGNORECASE,
)
_COMMENT_NAMES = re.compile(r"(^|[\s_-])(comments?|respond|replies|reply)($|[\s_-])", re.IGNORECASE)
_BESIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert".split())

MIN_SHARE = 0.9  # of a host's different pages that have a template text in its slot
_SETTLED_PAGES = 20  # from here on, a wrapper keeps no node that most pages lack
_PIECES = "array<struct<node: int, mark: bigint, text: string>>"


class Element:
    __slots__ = ("tag", "label", "beside", "parts")

    def __init__(self, tag: str, attrs: dict[str, str | None], in_article: bool):
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".strip()
        self.tag = tag
        self.label = " ".join([tag, *re.sub(r"[0-9]+", "0", names).split()])
        self.beside = (
            tag in _BESIDE
            or (tag == "header" and not in_article)
            or "hidden" in attrs
            or (attrs.get("role") or "").lower() in _BESIDE_ROLES
            or (tag not in ("html", "body", "article", "main") and bool(names) and bool(_BESIDE_NAMES.search(names)))
            or (tag == "article" and bool((_BESIDE_NAMES if in_article else _COMMENT_NAMES).search(names)))
        )
        self.parts: list[Element | str] = []  # text and child elements in page order


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {}, False)
        self.open = [self.root]
        self.articles = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _INLINE or tag == "html":
            return
        if tag in _VOID:
            self.open[-1].parts.append(" ")
            return
        ends = _ENDS.get(tag)
        if ends or self.open[-1].tag == "p":
            while len(self.open) > 1 and (self.open[-1].tag == "p" or (ends and self.open[-1].tag in ends)):
                self._close()
        element = Element(tag, dict(attrs), self.articles > 0)
        self.open[-1].parts.append(element)
        self.open.append(element)
        self.articles += tag in ("article", "main")

    def _close(self) -> None:
        self.articles -= self.open.pop().tag in ("article", "main")

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE or tag in _VOID or all(e.tag != tag for e in self.open[1:]):
            return
        while self.open[-1].tag != tag:
            self._close()
        self._close()

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def parse_page(html: str) -> Element:
    """Element tree of a page; inline markup is dropped and its text kept."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def own_text(element: Element) -> str:
    return " ".join("".join(p if isinstance(p, str) else " " for p in element.parts).split())


def text_mark(text: str) -> int:
    """Number that stands for a text."""
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _content_roots(element: Element) -> list[Element]:
    """Outermost articles of a page, else its `main`, else the page itself."""
    for tag in ("article", "main"):
        roots, nodes = [], [element]
        while nodes:
            node = nodes.pop()
            if node.tag == tag:
                roots.append(node)
            else:
                nodes += [p for p in reversed(node.parts) if isinstance(p, Element) and not p.beside]
        if roots:
            return roots
    return [element]


class _Shape:
    """Outline of a page. Neighbours with the same label, such as the paragraphs
    of an article, share one node, and so do their children."""

    def __init__(self):
        self.labels = ["html"]
        self.children: list[list[int]] = [[]]

    def place(self, node: int, after: int, label: str) -> int:
        """Position among the children of `node` for an element that follows
        the one at position `after`."""
        siblings = self.children[node]
        for at in range(max(after, 0), len(siblings)):
            if self.labels[siblings[at]] == label:
                return at
        siblings.insert(after + 1, len(self.labels))
        self.labels.append(label)
        self.children.append([])
        return after + 1

    def outline(self) -> tuple[str, list[int]]:
        """Lines of depth and label, parents first, and the line of every node."""
        lines, line_of, todo = [], [0] * len(self.labels), [(0, 0)]
        while todo:
            node, depth = todo.pop()
            line_of[node] = len(lines)
            lines.append(f"{depth} {self.labels[node]}")
            todo += [(child, depth + 1) for child in reversed(self.children[node])]
        return "\n".join(lines), line_of


def read_page(html: str) -> tuple[str, list[tuple[int, int, str]]]:
    """Outline of a page and the texts of its content in page order, each with
    its line in the outline and the mark of all text of its element. White space
    is one blank."""
    root = parse_page(html)
    kept = set(map(id, _content_roots(root)))
    shape, texts = _Shape(), []
    # Entries are texts as returned, or (element, node, inside content or not).
    todo: list[tuple] = [(root, 0, False)]
    while todo:
        element, node, inside = todo.pop()
        if isinstance(element, int):
            texts.append((element, node, inside))
            continue
        inside = inside or id(element) in kept
        mark = text_mark(own_text(element)) if inside else 0
        steps: list[tuple] = []
        text: list[str] = []
        at = -1
        for part in [*element.parts, None]:
            if isinstance(part, str):
                text.append(part)
            elif part is None or not part.beside:
                words = " ".join("".join(text).split()) if inside else ""
                steps += [(node, mark, words)] if words else []
                text = []
                if part:
                    at = shape.place(node, at, part.label)
                    steps.append((part, shape.children[node][at], inside))
        todo += reversed(steps)
    outline, line_of = shape.outline()
    return outline, [(line_of[node], mark, words) for node, mark, words in texts]


# ------------------------------------------------------------------- wrappers


class Tree:
    """An outline with the number of pages that have each node."""

    def __init__(self, outline: str, pages: list[int]):
        self.labels: list[str] = []
        self.parents: list[int] = []
        self.children: list[list[int]] = []
        self.pages = pages
        above: list[int] = []
        for node, line in enumerate(outline.split("\n")):
            depth, label = line.split(" ", 1)
            del above[int(depth) :]
            self.parents.append(above[-1] if above else -1)
            if above:
                self.children[above[-1]].append(node)
            self.labels.append(label)
            self.children.append([])
            above.append(node)


def _best_sums(a: list[int], b: list[int], size: dict[tuple[int, int], int]) -> list[list[int]]:
    """For all ends of two lists of nodes, the size of their best matching in order."""
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        row, below = best[i], best[i + 1]
        for j in range(len(b) - 1, -1, -1):
            row[j] = max(below[j], row[j + 1], below[j + 1] + size.get((a[i], b[j]), 0))
    return best


def align(a: Tree, b: Tree) -> dict[int, int]:
    """Simple tree matching: the node of `b` for nodes of `a`, in the largest
    matching from the roots down that keeps labels, parents and order."""

    def same(x: int, y: int) -> bool:
        return [a.labels[i] for i in a.children[x]] == [b.labels[j] for j in b.children[y]]

    pairs = [(0, 0)]
    for x, y in pairs:  # grows on the way
        if same(x, y):
            pairs += zip(a.children[x], b.children[y])
        else:
            pairs += [(i, j) for i in a.children[x] for j in b.children[y] if a.labels[i] == b.labels[j]]
    size: dict[tuple[int, int], int] = {}
    for x, y in reversed(pairs):
        if same(x, y):
            size[x, y] = 1 + sum(size[p] for p in zip(a.children[x], b.children[y]))
        else:
            size[x, y] = 1 + _best_sums(a.children[x], b.children[y], size)[0][0]
    found, todo = {}, [(0, 0)]
    while todo:
        x, y = todo.pop()
        found[x] = y
        left, right = a.children[x], b.children[y]
        if same(x, y):
            todo += zip(left, right)
            continue
        best, i, j = _best_sums(left, right, size), 0, 0
        while i < len(left) and j < len(right):
            if best[i][j] == best[i + 1][j]:
                i += 1
            elif best[i][j] == best[i][j + 1]:
                j += 1
            else:
                todo.append((left[i], right[j]))
                i, j = i + 1, j + 1
    return found


def merge(a: Tree, b: Tree) -> tuple[str, list[int]]:
    """Outline and page counts of the wrapper of the pages of both."""
    partner = align(a, b)
    total = a.pages[0] + b.pages[0]
    lines, pages = [], []
    todo: list[tuple[int | None, int | None, int]] = [(0, 0, 0)]
    while todo:
        x, y, depth = todo.pop()
        count = (0 if x is None else a.pages[x]) + (0 if y is None else b.pages[y])
        if total >= _SETTLED_PAGES and 2 * count < total:
            continue
        lines.append(f"{depth} {a.labels[x] if x is not None else b.labels[y]}")
        pages.append(count)
        right = [] if y is None else b.children[y]
        steps: list[tuple[int | None, int | None, int]] = []
        j = 0
        for i in [] if x is None else a.children[x]:
            if i in partner:
                while right[j] != partner[i]:
                    steps.append((None, right[j], depth + 1))
                    j += 1
                j += 1
            steps.append((i, partner.get(i), depth + 1))
        steps += [(None, k, depth + 1) for k in right[j:]]
        todo += reversed(steps)
    return "\n".join(lines), pages


def _merge_group(rows: pd.DataFrame) -> pd.DataFrame:
    # The most frequent shapes come first, in a fixed order.
    parts = sorted(zip(rows["shape"], map(list, rows["pages"])), key=lambda r: (-r[1][0], r[0]))
    merged = parts[0]
    for part in parts[1:]:
        merged = merge(Tree(*merged), Tree(*part))
    return pd.DataFrame({"host": [rows["host"].iloc[0]], "shape": [merged[0]], "pages": [merged[1]]})


def host_wrappers(shapes: DataFrame) -> DataFrame:
    """(host, wrapper) from `shapes` (host, shape, n), the number of pages of every
    shape. A host of m shapes is merged in about sqrt(m) groups of sqrt(m) first."""
    schema = "host string, shape string, pages array<bigint>"
    groups = shapes.groupBy("host").agg(F.ceil(F.sqrt(F.count("*"))).alias("groups"))
    nodes = F.size(F.split("shape", "\n"))
    single = shapes.join(groups, "host").select(
        "host", "shape", F.array_repeat("n", nodes).alias("pages"), F.pmod(F.xxhash64("shape"), "groups").alias("part")
    )
    some = single.groupBy("host", "part").applyInPandas(lambda _, rows: _merge_group(rows), schema)
    return some.groupBy("host").applyInPandas(_merge_group, schema).select("host", F.col("shape").alias("wrapper"))


def page_slots(shape: str, wrapper: Tree) -> list[int]:
    """The wrapper's node for every line of a page's outline; a line without one
    belongs to the slot of the element around it."""
    page = Tree(shape, [])
    found = align(page, wrapper)
    slots: list[int] = []
    for node, parent in enumerate(page.parents):
        slots.append(found[node] if node in found else slots[parent])
    return slots


@F.pandas_udf(ArrayType(IntegerType()))
def _slots(shapes: pd.Series, wrappers: pd.Series) -> pd.Series:
    trees = {w: Tree(w, []) for w in wrappers.unique()}
    return pd.Series([page_slots(s, trees[w]) for s, w in zip(shapes, wrappers)], dtype=object)


# ----------------------------------------------------------------- extraction


def _read_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [read_page(html or "") for html in batch.pop("html")]
        yield batch.assign(
            shape=[shape for shape, _ in found],
            pieces=[[{"node": n, "mark": m, "text": t} for n, m, t in texts] for _, texts in found],
        )


def extract_page_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text.

    `pages` needs page_id, url and html; other columns are ignored and repeated
    rows all come back. NULL or empty HTML has empty text. A page without a host,
    or whose host has no other page that differs, is read without a template. An
    empty table gives no rows."""
    rows = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), F.xxhash64("html").alias("digest"), "html")
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema if f.name != "html"}
    schema = ", ".join(f"{name} {kind}" for name, kind in kinds.items())
    parsed = staged(spark, rows.mapInPandas(_read_pages, f"{schema}, shape string, pieces {_PIECES}"), "parsed-pages")
    parsed = parsed.withColumn("shape_id", F.xxhash64("shape"))

    hosted = parsed.where("host <> '' AND shape <> '0 html'")
    different = hosted.groupBy("host", "shape_id", "digest").agg(F.min("shape").alias("shape"))
    shapes = staged(
        spark, different.groupBy("host", "shape_id").agg(F.min("shape").alias("shape"), F.count("*").alias("n")), "page-shapes"
    )
    totals = shapes.groupBy("host").agg(F.sum("n").alias("total")).where("total > 1")
    wrappers = host_wrappers(shapes.join(totals, "host", "left_semi"))
    slots = staged(
        spark, shapes.join(wrappers, "host").select("host", "shape_id", _slots("shape", "wrapper").alias("slots")), "page-slots"
    )

    placed = parsed.join(slots, ["host", "shape_id"], "left")
    keys = F.transform("pieces", lambda p: F.xxhash64(F.get("slots", p["node"]), p["mark"]))
    template = staged(
        spark,
        placed.where("slots IS NOT NULL")
        .select("host", "digest", F.explode(F.array_distinct(keys)).alias("key"))
        .distinct()
        .groupBy("host", "key")
        .count()
        .join(totals, "host")
        .where(F.col("count") >= MIN_SHARE * F.col("total"))
        # No longer than the texts of the host's average page over MIN_SHARE.
        .groupBy("host")
        .agg(F.collect_list("key").alias("template")),
        "host-templates",
    )

    def content(piece):
        known = F.array_contains("template", F.xxhash64(F.get("slots", piece["node"]), piece["mark"]))
        return ~F.coalesce(known, F.lit(False))

    kept = F.transform(F.filter("pieces", content), lambda p: p["text"])
    return placed.join(template, "host", "left").select("page_id", "url", F.array_join(kept, " ").alias("text"))


def page_text_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    found = extract_page_text(spark, read_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
