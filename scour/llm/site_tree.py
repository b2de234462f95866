"""Main text of web pages by site style trees.

Pages of a host share templates. Their DOM trees are merged into one tree per host, whose
nodes are the paths of element names and classes. A node's importance is the entropy of what
it shows over the host's pages: how it is laid out (the elements below it) and what it says.
Outside articles only text that is no link counts, so that menus have none even if their
words change from page to page. Branches of low importance are template, and are removed.

Element names, roles and class names that announce navigation, adverts and the like remove
branches as well, so that pages of small hosts lose them too. A branch that merely mentions
one in the class of a whole layout stays. Where articles hold most of what is left of a page,
they are the main text.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scour.llm.storage import BROADCAST_ROWS, stored

VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("head script style noscript template title svg math iframe object canvas select textarea button "
             "audio video datalist".split())
TEMPLATE = set("nav header footer aside form menu dialog".split())
BLOCKS = set("address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td "
             "tfoot th thead tr ul".split())
# Elements that a start tag ends when they are still open, up to the containers named after them.
ENDED_BY = {**dict.fromkeys(BLOCKS - {"br", "li", "dd", "dt", "tr", "td", "th", "tbody", "thead", "tfoot", "option", "body", "html"},
                            ({"p"}, {"button", "td", "th", "div", "section", "article", "li"})),
            "li": ({"li", "p"}, {"ul", "ol", "menu"}), "dd": ({"dd", "dt", "p"}, {"dl"}), "dt": ({"dd", "dt", "p"}, {"dl"}),
            "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
            "body": ({"head"}, set())}
# Class names and ids of what surrounds an article: adverts and comments in any element, parts of
# a page only in elements that group others, not in single paragraphs of an article.
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|replies|respond|disqus)(?:$|[\s_-])", re.I)
ADVERTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|cookies?|consent|gdpr|newsletter|subscribe|signup|login|share|"
    r"sharing|social|related|recommended)(?:$|[\s_-])", re.I)
PARTS = re.compile(
    r"(?:^|[\s_-])(?:banner|nav\w*|menu\w*|breadcrumbs?|sidebar\w*|side|footer|header|masthead|notices?|alert|popup|modal|overlay|"
    r"widget\w*|toolbar|pagination|pager|skip|legal|copyright)(?:$|[\s_-])", re.I)
# Class names that say what a layout has or lacks, not what it is.
LAYOUT = re.compile(r"(?:^|(?<=\s))(?:has|no|with|without|hide|show)-\S+", re.I)
TEXT_ELEMENTS = set("p h1 h2 h3 h4 h5 h6 blockquote pre li dd dt td th tr figcaption span b i em strong a".split())
MARKED_ROLES = set("navigation banner contentinfo complementary search form dialog alert menu menubar toolbar".split())
ARTICLE = {"article", "main"}
# A branch is removed if its importance over at least so many different pages is below the least one.
LEAST_PAGES = 5
LEAST_IMPORTANCE = 0.2


class Block(NamedTuple):
    """Text of one block: its path in the tree, if it lies in an article, its text, if names mark
    it as no main text, and how many of its characters are links."""

    path: str
    in_article: bool
    text: str
    marked: bool
    linked: int


TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""(?:^|[\s"'/])(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?=[\s/]|$)""", re.I)
RAW = set("script style title textarea iframe xmp noembed noframes".split())


class Node(NamedTuple):
    """An open element: its name and path, if its text is hidden, if it lies in a branch that is
    marked for certain, if its own class marks it, if it lies in an article, in a link."""

    name: str = ""
    path: str = ""
    hidden: bool = False
    marked: bool = False
    doubtful: bool = False
    in_article: bool = False
    in_link: bool = False


@lru_cache(maxsize=50_000)
def _node(parent: Node, name: str, attributes: str) -> Node:
    given = {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(attributes)} if attributes else {}
    label = " ".join(given.get("class", "").split())
    names = [LAYOUT.sub(" ", label), given.get("id", "")]
    whole = name in ("html", "body")
    told = lambda pattern: any(map(pattern.search, names))
    marked = (parent.marked or name in TEMPLATE and not (name == "header" and parent.in_article)
              or given.get("role", "").lower() in MARKED_ROLES or not whole and told(COMMENTS))
    doubtful = not whole and name not in ARTICLE and (
        told(ADVERTS) or told(PARTS) and not (parent.in_article and name in TEXT_ELEMENTS))
    hidden = parent.hidden or name in HIDDEN or "hidden" in given or given.get("aria-hidden") == "true"
    return Node(name, f"{parent.path}/{name}" + (f".{label}" if label else ""), hidden, marked, doubtful,
                parent.in_article or name in ARTICLE, parent.in_link or name == "a")


def read_page(html: str) -> tuple[list[Block], dict[str, list[str]]]:
    """Blocks of a page in page order, and the names of the elements below each path.

    A branch that only its class or id marks is not marked if it holds an article and most of
    the page's text: then it is the layout around them."""
    nodes, blocks, below, parts, at, place = [Node()], [], {}, [], 0, Node()
    # branches marked by class: which ones are open at each node, and which hold an article
    opened: list[tuple[int, ...]] = [()]
    count, holds_article, within, linked = 0, set(), (), 0
    inside: list[tuple[int, ...]] = []

    def end_block() -> None:
        nonlocal linked
        if text := " ".join(unescape("".join(parts)).split()):
            blocks.append(Block(place.path, place.in_article, text, place.marked, min(linked, len(text))))
            inside.append(within)
        parts.clear()
        linked = 0

    while at < len(html):
        tag = TAG.search(html, at)
        end = tag.start() if tag else len(html)
        if end > at and not nodes[-1].hidden:
            # a block changes where a branch marked by class begins or ends within it
            if parts and opened[-1] != within:
                end_block()
            if not parts:
                place, within = nodes[-1], opened[-1]
            parts.append(html[at:end])
            linked += (end - at) * nodes[-1].in_link
        at = tag.end() if tag else end
        name = tag[2].lower() if tag and tag[2] else ""
        if name in BLOCKS:
            end_block()
        if not name:
            continue
        if tag[1]:
            for i in range(len(nodes) - 1, 0, -1):
                if nodes[i].name == name:
                    del nodes[i:], opened[i:]
                    break
            continue
        if name == "br":
            continue
        ends, stops = ENDED_BY.get(name, ((), ()))
        for i in range(len(nodes) - 1, 0, -1):
            if nodes[i].name in ends:
                del nodes[i:], opened[i:]
            elif nodes[i].name in stops:
                break
        if name in VOID:
            continue
        if name in RAW:
            close = re.compile(f"</{name}", re.I).search(html, at)
            at = close.start() if close else len(html)
        below.setdefault(nodes[-1].path, []).append(name)
        held = tag[3] if tag[3] and ATTRIBUTE.search(tag[3]) else ""
        node = _node(nodes[-1], name, held)
        if name in ARTICLE and not node.marked:
            holds_article.update(opened[-1])
        opened.append((*opened[-1], count) if node.doubtful else opened[-1])
        count += node.doubtful
        nodes.append(node)
    end_block()
    if count:
        size = dict.fromkeys(holds_article, 0)
        for block, marks in zip(blocks, inside, strict=True):
            for mark in size.keys() & set(marks):
                size[mark] += len(block.text) * (not block.marked)
        most = sum(len(b.text) for b in blocks if not b.marked) / 2
        layouts = {mark for mark, n in size.items() if n > most}
        blocks = [b._replace(marked=b.marked or not layouts.issuperset(m)) for b, m in zip(blocks, inside, strict=True)]
    return blocks, below


def main_blocks(blocks: list[Block], template: frozenset = frozenset()) -> list[Block]:
    """Blocks that are not marked and lie in no template branch; only those in articles if they
    hold at least half of that text. If all of them are template, they stay."""
    named = [b for b in blocks if not b.marked]
    kept = [b for b in named if template.isdisjoint(path_hashes(b.path))] if template else named
    kept = kept or named
    articles = [b for b in kept if b.in_article]
    return articles if 2 * sum(len(b.text) for b in articles) >= sum(len(b.text) for b in kept) else kept


@lru_cache(maxsize=50_000)
def branches(path: str) -> tuple[str, ...]:
    """All paths from the root of the tree down to ``path``."""
    names = path.split("/")
    return tuple("/".join(names[:i]) for i in range(2, len(names) + 1))


def host_of(url) -> F.Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"\A[^:]*://([^/?#]*)", 1))


def template_branches(pages: DataFrame) -> DataFrame:
    """Branches of each host's style tree with low importance: host, path (as a hash).

    Equal pages count once. Importance is the larger of two entropies over the host's pages,
    of the elements below a node and of the text in it, each as a share of the highest
    possible one, times the share of the text that is no link outside articles."""

    def describe(batches):
        for batch in batches:
            rows = []
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                blocks, below = read_page(html)
                said: dict[str, list[Block]] = {}
                for b in blocks:
                    for path in branches(b.path):
                        said.setdefault(path, []).append(b)
                page = hash_text(" ".join(b.text for b in blocks))
                rows += [(host, page, hash_text(path), hash_text(" ".join(below.get(path, ()))),
                          hash_text(" ".join(b.text for b in held)), sum(len(b.text) for b in held),
                          sum(b.linked for b in held if not b.in_article)) for path, held in said.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(_NODE.names, r, strict=True)) for r in rows], schema=_NODE)

    nodes = pages.where("html is not null").select(host_of(F.col("url")).alias("host"), "html").mapInArrow(
        describe, "host string, page long, path long, look long, content long, chars long, linked long").dropDuplicates(
        ["host", "page", "path"])
    return stored(importance(nodes).where((F.col("pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE))
                  .select("host", "path"), "template_branches")


_NODE = pa.schema([("host", pa.string()), *[(name, pa.int64()) for name in "page path look content chars linked".split()]])


def importance(nodes: DataFrame) -> DataFrame:
    """host, path, pages and importance from one row per page and path (host, page, path,
    look, content, chars, linked)."""
    found = None
    for kind in ("look", "content"):
        counts = nodes.groupBy("host", "path", kind).agg(
            F.count("*").alias("n"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked"))
        entropy = counts.groupBy("host", "path").agg(
            F.sum("n").alias("pages"), F.sum(F.col("n") * F.log2("n")).alias("s"),
            (1 - F.sum("linked") / F.sum("chars")).alias("unlinked"))
        share = (F.log2("pages") - F.col("s") / F.col("pages")) / F.greatest(F.log2("pages"), F.lit(1.0))
        kind_rows = entropy.select("host", "path", "pages", (share * F.col("unlinked")).alias("importance"))
        found = kind_rows if found is None else found.union(kind_rows)
    return found.groupBy("host", "path").agg(F.max("pages").alias("pages"), F.max("importance").alias("importance"))


def hash_text(text: str) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


@lru_cache(maxsize=50_000)
def path_hashes(path: str) -> tuple[int, ...]:
    """Hashes of all branches that ``path`` lies in."""
    return tuple(map(hash_text, branches(path)))


@lru_cache(maxsize=4096)
def _removed(paths: tuple) -> frozenset:
    return frozenset(paths)


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    The text of a block has single spaces for white space; blocks are joined in page order by
    one space. Null or empty html gives an empty text. A page all of whose branches are
    template keeps them."""
    branch_rows = template_branches(pages)
    # one number per branch, so that the number of branches bounds the size
    small = branch_rows.count() <= BROADCAST_ROWS
    templates = branch_rows.groupBy("host").agg(F.collect_set("path").alias("template"))

    def extract(batches):
        for batch in batches:
            out = []
            for html, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist(), strict=True):
                out.append(" ".join(b.text for b in main_blocks(read_page(html or "")[0], _removed(tuple(template or ())))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(out, pa.string()),
                 pa.array([len(t) for t in out], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    known = pages.select(F.col("page_id").cast("long"), "url", "html", host_of(F.col("url")).alias("host"))
    joined = known.join(F.broadcast(templates) if small else templates, "host", "left")
    return joined.select("page_id", "url", "html", "template").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
