"""Main text of web pages, found by tag-path ratios."""

from __future__ import annotations

import html
import math
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A quote opens a value only right after an equals sign; elsewhere it is a stray and the next ``>`` ends the tag.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|title|textarea|svg|iframe|object)\b(?:[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*')|=)*+>"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*')|=)*+)>"
    r"|<[!?/][^>]*>|(?P<text>[^<]+|<)", re.S | re.I)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORD = re.compile(r"[a-z]+")
PUNCTUATION = re.compile(r"[.,;:!?…。，、؟]")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var".split())
#: An opening tag ends an open element of these kinds, up to the given ancestors.
CLOSES = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
          "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
#: Elements that never hold an article, and class, id or role names of what surrounds one.
AROUND_TAGS = frozenset("nav footer aside button select dialog menu head".split())
AROUND_NAMES = frozenset(
    "ad ads adbox advert advertisement advertising banner breadcrumb breadcrumbs captcha comment comments consent "
    "cookie cookies copyright disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices "
    "pager pagination popup promo promotion recommended related replies search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split())
SITE_HEADER = frozenset("header masthead topbar".split())
READERS = frozenset("comment comments replies reply disqus".split())
#: Inside an article these words may as well tell what a passage is about, as in "market share".
TOPICS = frozenset("login menu navigation search share social".split())
HEADINGS = frozenset("h1 h2".split())
ARTICLE_TAGS = frozenset("article main".split())
#: Beside an article, a suspect element is content only with so many times its text, and that of a short one.
OUTWEIGHS, SHORT = 20, 20
#: Dense text, in characters, that makes a passage of an article out of an element named by a topic.
PASSAGE = 40
#: A suspect in so many others shares the verdict on the innermost of them.
DEEP = 30


@dataclass
class PathStats:
    """What the text nodes at one root-to-leaf tag path add up to."""

    length: int = 0
    punctuation: int = 0
    nodes: int = 0


@dataclass
class Page:
    """Text nodes of a page in order, as (path, block, text, marks).

    Paths are numbered; ``tags`` and ``parents`` tell the last tag of each and the path before it, so that
    deep nesting costs no more than flat pages. Path 0 is the page itself.
    The marks are the numbers of the elements around a node that are suspects or articles.
    ``suspects`` maps those that by their name surround an article, and ``articles`` the
    article and main elements, to their own marks. Suspects in ``topical`` are named by a word that may be a topic.
    """

    nodes: list[tuple[int, int, str, tuple[int, ...]]] = field(default_factory=list)
    tags: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [0])
    suspects: dict[int, tuple[int, ...]] = field(default_factory=dict)
    articles: dict[int, tuple[int, ...]] = field(default_factory=dict)
    topical: set[int] = field(default_factory=set)


def suspicion(tag: str, attrs: str, inside: bool) -> set[str]:
    """Names of an element that say that it holds notices, adverts, a form or reader comments.

    ``inside`` an article a header belongs to the text, and an id is often made from a heading; elsewhere a header
    is the site's. Headings are never suspects.
    """
    if tag == "form" or tag == "header" and not inside:
        return {tag}
    if re.fullmatch("h[1-6]", tag):
        return set()
    names = {w for m in NAMES.finditer(attrs) if not (inside and m[1].lower() == "id")
             for w in WORD.findall((m[2] or m[3] or m[4] or "").lower())}
    if tag in ("html", "body", "main", "article"):
        return names & READERS if tag == "article" else set()
    return names & AROUND_NAMES or (set() if inside else names & SITE_HEADER)


def parse(source: str) -> Page:
    """Read a page leniently; text in elements that never hold an article is left out."""
    page, block, shut = Page(), 0, 0  # shut counts the open elements that shut text out
    stack = [("", 0, ())]  # tag, path and marks of the open elements
    places: dict[str, list[int]] = {}  # where in the stack each tag is open
    known: dict[tuple[int, str], int] = {}

    def last(tags: str) -> int:
        return max((places[t][-1] for t in tags.split() if places.get(t)), default=0)

    def close(to: int) -> None:
        nonlocal shut
        for tag, _, _ in stack[to:]:
            places[tag].pop()
            shut -= tag in AROUND_TAGS
        del stack[to:]

    for token in TOKEN.finditer(source):
        tag = (token["tag"] or "").lower()
        _, path, marks = stack[-1]
        if token["text"] or tag == "br":
            if shut == 0:
                page.nodes.append((path, block, html.unescape(token["text"] or " "), marks))
            continue
        if not tag:
            continue
        block += tag not in INLINE
        if token["end"]:
            if at := last(tag):
                close(at)
        elif tag not in VOID:
            if tag not in INLINE:
                ends, within = CLOSES.get(tag, ("p", "article section div td th li blockquote"))
                if (at := last(ends)) > last(within) or at and tag in ends.split() and at == last(within):
                    close(at)
                _, path, marks = stack[-1]
                if (path, tag) not in known:
                    known[path, tag] = len(page.tags)
                    page.tags.append(tag)
                    page.parents.append(path)
                path = known[path, tag]
            number = len(page.suspects) + len(page.articles)
            if names := suspicion(tag, token["attrs"], any(map(places.get, ARTICLE_TAGS))):
                if len(marks) < DEEP:
                    page.suspects[number] = marks
                    page.topical |= {number} if names <= TOPICS else set()
                    marks = (*marks, number)
            elif tag in ARTICLE_TAGS and shut == 0 and len(marks) < DEEP:
                page.articles[number] = marks
                marks = (*marks, number)
            places.setdefault(tag, []).append(len(stack))
            stack.append((tag, path, marks))
            shut += tag in AROUND_TAGS
    return page


def size(text: str) -> int:
    return len("".join(text.split()))


def path_stats(nodes: list) -> dict[int, PathStats]:
    """The totals of every path, in page order."""
    paths: dict[int, PathStats] = {}
    for path, _, text, _ in nodes:
        stats = paths.setdefault(path, PathStats())
        stats.length += size(text)
        stats.punctuation += len(PUNCTUATION.findall(text))
        stats.nodes += bool(text.strip())
    return paths


def content_nodes(page: Page) -> list:
    """The text nodes outside of what surrounds the article.

    A name alone does not shut text out: a suspect element stays if it holds more dense
    text than all that is left without it, as a form or a ``has-sidebar`` block around the whole
    page does. An article element beside it must be outweighed many times, so that a
    short article does not let an advert or the comments in.
    """
    if not page.suspects:
        return page.nodes
    dense = set(content_paths(path_stats(page.nodes)))
    groups: dict[tuple[int, ...], int] = {}  # dense text by its marks
    held = dict.fromkeys([*page.suspects, *page.articles], 0)  # of articles all text, of suspects the dense
    for path, _, text, marks in page.nodes:
        length = size(text)
        if path in dense:
            groups[marks] = groups.get(marks, 0) + length
        for mark in marks:
            held[mark] += length if path in dense or mark in page.articles else 0
    out = {n for n in page.suspects if n not in page.topical or held[n] < PASSAGE or not page.suspects[n]}

    def left(around: tuple[int, ...]) -> float:
        """Dense text not shut out; that of suspects let in elsewhere than ``around`` counts little."""
        return sum(n if page.suspects.keys() & set(marks) <= set(around) else n / OUTWEIGHS
                   for marks, n in groups.items() if out.isdisjoint(marks))

    least = left(())
    for number in sorted(page.suspects, key=lambda n: (-held[n], n)):
        if held[number] <= least:
            break
        if held[number] <= left(page.suspects[number]):
            continue
        beside = [held[a] for a, marks in page.articles.items()
                  if number not in marks and a not in page.suspects[number] and out.isdisjoint(marks)]
        if not beside or held[number] > OUTWEIGHS * max(SHORT, *beside):
            out.discard(number)
            least = left(())
    return [node for node in page.nodes if out.isdisjoint(node[3])]


def content_paths(paths: dict[int, PathStats]) -> list[int]:
    """Paths whose text is dense: the mean text length and punctuation of a path's nodes,
    each smoothed over its neighbours in page order, fused as a product.

    The product must reach the mean over the paths or, where most paths are dense, three
    quarters of the mean over the text.
    """
    order = [p for p, s in paths.items() if s.nodes]

    def smoothed(total) -> list[float]:
        ratio = [math.log1p(total(paths[p]) / paths[p].nodes) for p in order]
        beside = [ratio[max(0, i - 1):i] + ratio[i + 1:i + 2] for i in range(len(ratio))]
        return [(2 * r + sum(b)) / (2 + len(b)) for r, b in zip(ratio, beside)]

    scores = [(length + 1e-9) * (1 + marks) for length, marks in zip(
        smoothed(lambda s: s.length), smoothed(lambda s: s.punctuation))]
    typical = sum(score * paths[p].length for p, score in zip(order, scores)) / max(1, sum(paths[p].length for p in order))
    least = min(sum(scores) / max(1, len(scores)), 0.75 * typical) * (1 - 1e-9)
    return [p for p, score in zip(order, scores) if score >= least]


def container(page: Page, dense: dict[int, int]) -> int:
    """Path of the element around the ``dense`` paths, given with their lengths: the article or
    main part around most of their text, else the deepest element with nine tenths of it."""
    within, depth = [dense.get(p, 0) for p in range(len(page.tags))], [0] * len(page.tags)
    for path in range(len(within) - 1, 0, -1):  # a path's number is higher than its parent's
        within[page.parents[path]] += within[path]
    for path in range(1, len(depth)):
        depth[path] = depth[page.parents[path]] + 1
    named = [p for p, tag in enumerate(page.tags) if tag in ARTICLE_TAGS and within[p] and 2 * within[p] >= within[0]]
    if named:
        return max(named, key=lambda p: (page.tags[p] == "article", -depth[p]))
    held = [p for p, tag in enumerate(page.tags) if 10 * within[p] >= 9 * within[0] and tag not in ("p", "li", "td", *HEADINGS)]
    return max(held, key=lambda p: depth[p]) if within[0] else 0


def main_text(source: str | None) -> str:
    """The article of a page: its blocks in page order, one a line, white space made single.

    Text at dense tag paths is taken wherever it lies. So that headings, lists and captions
    between it are not lost, the element around most of it is kept whole, and so are first-
    and second-level headings before it.
    """
    page = parse(source or "")
    nodes = content_nodes(page)
    paths = path_stats(nodes)
    dense = {p: paths[p].length for p in content_paths(paths)}
    top = container(page, dense)
    kept, in_article = [top == 0], [False]
    for path in range(1, len(page.tags)):
        kept.append(path == top or kept[page.parents[path]])
        in_article.append(page.tags[path] == "article" or in_article[page.parents[path]])
    blocks: dict[int, list[str]] = {}
    for path, block, text, _ in nodes:
        if path in dense or kept[path] or page.tags[path] in HEADINGS and not in_article[top]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without its HTML column and with ``text``, the main text, and its length ``n_chars``.

    A null or empty page and one without an article have an empty text. Columns that are
    already called ``text`` or ``n_chars``, in any case, are replaced. Rows are read one by one, so repeated
    rows stay repeated; a page is held by one task as a whole, in time that grows with its length alone.
    """
    @F.pandas_udf("string")
    def extracted(sources: pd.Series) -> pd.Series:
        return sources.map(main_text)
    kept = [c for c in pages.columns if c.lower() not in (html_col.lower(), "text", "n_chars")]
    return pages.select(*kept, extracted(F.col(html_col)).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
