"""The main text of web pages, by belief propagation over the page tree.

Each block of a page (its elements that start a new line, and the texts in
them) is a node that either belongs to the article or not. What speaks for one
or the other is the node's own look (tag, words of its class and id, length and
links of a text) and its parent: text in an article's element mostly belongs to
it. Sum-product message passing, from the leaves up and back down, turns both
into the probability of each text, and the likely ones make the main text.

The model's counts come from pages that mark their article themselves
(``<article>`` or ``<main>``); what such pages do not show, for instance how
reader comments are named, is given by a few prior counts (``CUES``). The
predictions use the same features on every page, marked or not.

Character references are decoded, white space within a block becomes one blank,
and blocks are joined by an empty line.

Defined results for odd rows: null or empty html has an empty text; unclosed or
crossed tags close with their parent; without any page that marks its article,
the prior counts decide alone. Repeated rows are answered each time.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moradia.llm.tables import ship_to_tasks

# A quote only opens a value behind an equals sign; elsewhere it is a slip of the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?>(?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)(?=>)|[^>]*)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
UNFINISHED = re.compile(r"<[a-z/!?]", re.I)
# Elements without any text of the page; of these, the first hold no tags, and only the last may hold their own kind.
PLAIN, NESTED = ("script", "style", "textarea", "iframe", "title"), ("svg", "template")
DROPPED = {x: re.compile(rf"<(/?){x}(?![\w:-])([^<>]*)>", re.I) for x in (*PLAIN, "noscript", "head", "select", "button", *NESTED)}
VALUE = r"""\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))"""
NAMES = re.compile(r"\b(?:class|id|role)" + VALUE, re.I)
# The id of a heading repeats its words, to link to it.
HEADING_NAMES = re.compile(r"\b(?:class|role)" + VALUE, re.I)
WORD = re.compile(r"[a-z]+")
# HTML elements that start a new line.
BLOCKS = frozenset(
    """address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2
    h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID = frozenset(["hr"])
# Other elements whose end tag is always or often left out.
OPEN_ENDED = frozenset("area base br col embed img input link meta optgroup option param source track wbr".split())
# A start tag of these closes an open element of the same group.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
FURNITURE = frozenset(["nav", "aside", "footer", "form", "dialog", "menu"])
# Words in tags, classes and ids that usually mark what is not the article.
CUES = frozenset(
    """ad ads advert advertisement aside banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer
    form menu nav navbar navigation newsletter notice notices popup promo related reply replies share sidebar social
    sponsor sponsored subscribe widget""".split()
)
CUE_COUNT = 100_000
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
# Menus and articles both have lists and tables, so these tell nothing by themselves and follow what is around them.
NEUTRAL = frozenset("caption dd dl dt li ol table tbody td tfoot th thead tr ul".split())
# Other sites look different: so much of what a feature says is taken back.
DOUBT = 0.1
# The elements in which an article may begin; elsewhere a block mostly follows its parent.
FRAME = frozenset(["root", "tag html", "tag body"])
RAREST_CHANGE = 0.001
# Below a block with one of the CUES, an article hardly ever begins.
BELOW_CUE = ((1 - 1e-6, 1e-6), (0.5, 0.5))
Node = tuple[int, tuple[str, ...], str]  # parent's place, features, text ("" for elements)


class DroppedElements:
    """Where the elements without text end, found in one pass over the page for each kind."""

    def __init__(self, page: str):
        self.page = page
        self.ends: dict[str, dict[int, int]] = {}
        self.closings: dict[str, list[int]] = {}

    def end_of(self, name: str, start: int) -> int:
        """The end of the element whose tag begins at ``start``; -1 without an end tag of its own."""
        if name not in self.ends:
            self._find(name)
        if name in ("script", "style"):
            later = self.closings[name]
            k = bisect_right(later, start)
            return later[k] if k < len(later) else -1
        return self.ends[name].get(start, -1)

    def _find(self, name: str) -> None:
        ends, closings, open_ = {}, [], []
        for tag in DROPPED[name].finditer(self.page):
            if tag[1]:
                closings.append(tag.end())
                if open_:
                    ends[open_.pop()] = tag.end()
            elif not tag[2].endswith("/"):
                if name not in NESTED:
                    open_.clear()
                open_.append(tag.start())
        self.ends[name], self.closings[name] = ends, closings


def page_tree(page: str) -> list[Node]:
    """The page's blocks and texts, parents before children."""
    nodes: list[Node] = [(-1, ("root",), "")]
    open_: list[tuple[int, str]] = [(0, "")]
    n_open: Counter[str] = Counter()
    texts: list[str] = []
    linked = in_link = 0

    def end_text() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(texts)).split())
        texts.clear()
        if text:
            size = min(len(text).bit_length(), 9)
            share = min(3, 4 * linked // len(text))
            around = () if open_[-1][1] in NEUTRAL else (f"text of {open_[-1][1]}",)
            nodes.append((open_[-1][0], (*around, f"length {size}", f"links {share}"), text))
        linked = 0

    def close(tags: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        if not any(n_open[tag] for tag in tags):
            return
        for k in range(len(open_) - 1, 0, -1):
            if open_[k][1] in tags:
                n_open.subtract(name for _, name in open_[k:])
                del open_[k:]
                return
            if open_[k][1] in within:
                return

    at = 0
    # Open elements within a dropped one that has no end tag; it ends with its parent or at the next block.
    within: int | None = None
    dropped, last = DroppedElements(page), page.rfind(">") + 1
    while tag := MARKUP.search(page, at, last):
        if tag.start() > at and within is None:
            texts.append(page[at : tag.start()])
            linked += in_link * (tag.start() - at)
        at = tag.end()
        if tag[0].startswith("<!--") and not tag[0].endswith("-->"):
            at = len(page)  # the comment never ends
        name = (tag[2] or "").lower()
        if name in BLOCKS or name == "body":
            within = None
        elif within is not None and name not in OPEN_ENDED and not (tag[3] or "").endswith("/"):
            within += -1 if tag[1] else 1
            if within < 0:
                within = None
        if name in DROPPED:
            texts.append(" ")
            if not tag[1] and not (tag[3] or "").endswith("/"):
                end = dropped.end_of(name, tag.start())
                if within is not None:
                    within -= 1
                elif end < 0 and name != "head":  # what a head may hold is dropped by itself
                    within = 0
                if end >= 0:
                    at = end
            continue
        if name in BLOCKS:
            end_text()
            if tag[1]:
                close((name,))
                continue
            if open_[-1][1] == "p":
                open_.pop()
                n_open["p"] -= 1
            close(CLOSES.get(name, ()), ("ul", "ol", "dl", "table"))
            if name not in VOID:
                names = HEADING_NAMES if name in HEADINGS else NAMES
                named = " ".join("".join(x) for x in names.findall(tag[3])).lower() if tag[3] else ""
                nodes.append((open_[-1][0], (f"tag {name}", *(f"name {w}" for w in sorted(set(WORD.findall(named))))), ""))
                open_.append((len(nodes) - 1, name))
                n_open[name] += 1
        elif name == "a":
            in_link = not tag[1]
        elif name == "br":
            texts.append(" ")
    if within is None:
        texts.append(UNFINISHED.split(page[at:], maxsplit=1)[0])
    end_text()
    return nodes


def edge_name(label: bool, parent: Node) -> str:
    return f"parent {label} {'frame' if parent[1][0] in FRAME else 'inner'}"


def own_words(features: tuple[str, ...]) -> Iterator[str]:
    return (f.partition(" ")[2] for f in features if f.startswith(("tag ", "name ")))


def marked_labels(nodes: list[Node]) -> list[bool] | None:
    """Whether each node is in the article, for pages that mark it; else None."""
    labels, furniture = [False] * len(nodes), [False] * len(nodes)
    for k, (parent, features, _) in enumerate(nodes[1:], 1):
        tag = features[0].removeprefix("tag ")
        furniture[k] = furniture[parent] or tag in FURNITURE or any(w in CUES for w in own_words(features))
        labels[k] = not furniture[k] and (labels[parent] or tag in ("article", "main"))
    return labels if any(labels) else None


def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: pages to (feature, article, n), edges between labels included."""
    counts: Counter[tuple[str, bool]] = Counter()
    for batch in batches:
        for page in batch.column(0):
            nodes = page_tree(page.as_py())
            labels = marked_labels(nodes)
            for (parent, features, _), label in zip(nodes[1:], labels[1:]) if labels else ():
                counts[edge_name(labels[parent], nodes[parent]), label] += 1
                for feature in features:
                    if feature.removeprefix("tag ") not in NEUTRAL:
                        counts[feature, label] += 1
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([f for f, _ in counts], pa.string()),
            pa.array([x for _, x in counts], pa.bool_()),
            pa.array(list(counts.values()), pa.int64()),
        ],
        names=["feature", "article", "n"],
    )


def trained_potentials(pages: DataFrame, sample: int = 10_000, features: int = 50_000) -> dict[str, float]:
    """Logarithms of odds for the article, by feature, and of the edges between labels.

    Learned from about ``sample`` pages, spread evenly by a hash of their html,
    and limited to the ``features`` most frequent features.
    """
    ship_to_tasks(__name__)
    known = pages.where("html is not null").select("html")
    share = min(1.0, sample / max(known.count(), 1))
    counted = (
        known.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < int(share * 1_000_000))
        .mapInArrow(count_features, "feature string, article boolean, n bigint")
        .groupBy("feature")
        .agg(F.sum(F.when(F.col("article"), F.col("n")).otherwise(0)).alias("yes"), F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "feature")
        .limit(features)
        .collect()
    )
    counts = {r["feature"]: (r["yes"], r["n"] - r["yes"]) for r in counted}
    edges = [f"parent {label} {kind}" for label in (True, False) for kind in ("frame", "inner")]
    sums = [sum(counts.get(x, (0, 0))[k] for x in edges) + 1 for k in (0, 1)]
    for feature, (yes, no) in counts.items():
        if not feature.startswith("parent "):
            doubt = DOUBT * (yes / sums[0] + no / sums[1])
            counts[feature] = (yes + doubt * sums[0], no + doubt * sums[1])
    for cue in CUES:
        for kind in ("tag", "name"):
            yes, no = counts.get(f"{kind} {cue}", (0, 0))
            counts[f"{kind} {cue}"] = (yes, no + CUE_COUNT)
    odds = {
        f: math.log((yes + 0.5) / (sums[0] + 1)) - math.log((no + 0.5) / (sums[1] + 1))
        for f, (yes, no) in counts.items()
        if not f.startswith("parent ")
    }
    for edge in edges:
        # Without labelled pages, a block in the frame is open and any other follows its parent.
        yes, no = counts.get(edge, (0, 0))
        prior = 0.5 if "frame" in edge else float("True" in edge)
        odds[edge] = min(max((yes + prior) / (yes + no + 1), RAREST_CHANGE), 1 - RAREST_CHANGE)
    return odds


def article_texts(nodes: list[Node], potentials: dict[str, float]) -> list[str]:
    """The texts that belong to the article with a probability of at least one half."""
    edges = {}
    for kind in (nodes[0], (0, ("",), "")):
        yes = [potentials[edge_name(label, kind)] for label in (False, True)]
        edges[kind[1][0] in FRAME] = ((1 - yes[0], yes[0]), (1 - yes[1], yes[1]))
    cued, edge_of = [False] * len(nodes), [edges[True]] * len(nodes)
    for k, (parent, features, _) in enumerate(nodes[1:], 1):
        cued[k] = cued[parent] or any(w in CUES for w in own_words(features))
        edge_of[k] = BELOW_CUE if cued[parent] else edges[nodes[parent][1][0] in FRAME]
    own = []
    for _, features, _ in nodes:
        odds = math.exp(max(-30.0, min(30.0, sum(potentials.get(f, 0.0) for f in features))))
        own.append([1 / (1 + odds), odds / (1 + odds)])
    own[0] = [1.0, 1e-9]  # the page as a whole is not an article
    up = [(1.0, 1.0)] * len(nodes)
    for k in range(len(nodes) - 1, 0, -1):
        (no, yes), edge = own[k], edge_of[k]
        message = (edge[0][0] * no + edge[0][1] * yes, edge[1][0] * no + edge[1][1] * yes)
        total = message[0] + message[1]
        up[k] = (message[0] / total, message[1] / total)
        above = own[nodes[k][0]]
        above[0] *= up[k][0]
        above[1] *= up[k][1]
        total = above[0] + above[1]
        above[0] /= total
        above[1] /= total
    # own[k] now holds the evidence of node k and everything below it.
    belief = [tuple(own[0])] * len(nodes)
    for k in range(1, len(nodes)):
        parent, edge = nodes[k][0], edge_of[k]
        rest = (belief[parent][0] / max(up[k][0], 1e-300), belief[parent][1] / max(up[k][1], 1e-300))
        no = own[k][0] * (rest[0] * edge[0][0] + rest[1] * edge[1][0])
        yes = own[k][1] * (rest[0] * edge[0][1] + rest[1] * edge[1][1])
        belief[k] = (no / (no + yes), yes / (no + yes))
    return [text for (_, _, text), b in zip(nodes, belief) if text and b[1] >= 0.5]


def extract_pages(potentials: dict[str, float]):
    """Task function: replaces the last column, the html, by the main text and its length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = batch.column(batch.num_columns - 1)
            texts = ["\n\n".join(article_texts(page_tree(p.as_py() or ""), potentials)) for p in pages]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=[*batch.schema.names[:-1], "text", "n_chars"],
            )

    return run


def main_texts(pages: DataFrame, potentials: dict[str, float]) -> DataFrame:
    """The columns of ``pages`` but html, with text and n_chars (which replace columns of these names)."""
    ship_to_tasks(__name__)
    kept = [f for f in pages.schema if f.name.lower() not in ("html", "text", "n_chars")]
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return pages.select(*(F.col(f"`{f.name}`") for f in kept), "html").mapInArrow(
        extract_pages(potentials), schema + "text string, n_chars bigint"
    )


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return main_texts(pages, trained_potentials(pages))
