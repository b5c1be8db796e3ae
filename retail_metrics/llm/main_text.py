"""Main text of web pages by composite text density.

Every element gets its characters per tag, discounted for link text. The
element whose children's densities add up to the most is the core of the page;
from it we climb towards the body while the enclosing element is still at least
as dense as the body itself, so an article split over several parts stays whole.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from retail_metrics.llm.tables import read_table, small_batches

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
SKIPPED = frozenset(
    "head title nav footer aside form script style noscript template iframe object svg canvas math button select textarea dialog menu audio video".split()
)
# Elements whose text stands apart from the text around them.
BLOCKS = frozenset(
    "html body address article blockquote center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr li main ol p pre section "
    "summary table tbody td tfoot th thead tr ul caption".split()
)
# Words in class, id and role attributes that name parts around the article ...
AROUND = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie cookies footer gdpr masthead menu "
    "modal nav navbar navigation newsletter notice notices pagination popup promo promoted related share sharing sidebar social sponsor sponsored subscribe "
    "complementary contentinfo".split()
)
# ... reader comments, which can be longer than the article ...
COMMENTS = frozenset("comment comments disqus replies respond responses".split())
# ... and words that may stand beside those in one name; with any other word, as in share-price or no-sidebar, it names something else.
BESIDE = frozenset(
    "area article articles bar block bottom box button buttons container content footer form global group holder inner item items left link links list main "
    "message module outer page panel post posts primary region right row secondary section site slot stories text thread title top unit widget wrap wrapper".split()
)
# Opening one of these ends an open element of the listed kinds, up to the nearest container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = frozenset("ul ol dl table tbody thead tfoot article section div body html main td th blockquote".split())
# Only these matter when looking for the element that a tag ends.
STEPS = HOLDERS | {"p", "tr"} | set(ENDS)


def named_part(names: str) -> str:
    """``comments`` or ``around`` if one of the names says so, else nothing."""
    for name in re.sub("([a-z])([A-Z])", r"\1-\2", names).lower().split():
        words = set(re.findall("[a-z]+", name))
        if words <= AROUND | COMMENTS | BESIDE and not words.isdisjoint(AROUND | COMMENTS):
            return "around" if words.isdisjoint(COMMENTS) else "comments"
    return ""


class Element:
    __slots__ = ("tag", "parent", "items", "around", "named", "holds_main", "step", "chars", "linked", "tags", "links", "density", "children_density")

    def __init__(self, tag: str, parent: Element | None, around: bool, named: str = "") -> None:
        self.tag, self.parent, self.items, self.around = tag, parent, [], around
        self.named, self.holds_main = named, False
        self.step = self if parent is None or tag in STEPS else parent.step
        self.chars = self.linked = self.tags = self.links = 0
        self.density = self.children_density = 0.0


class PageParser(HTMLParser):
    """Builds a tree of elements and text from markup as it is found, however broken."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None, False)
        self.elements = [self.root]
        self.open: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and self.at.parent is None:
            return
        if tag in BLOCKS:
            self.close({"p"}, HOLDERS | {"li"})
        if tag == "main":
            self.enclose()
        if tag in ENDS:
            self.close(ENDS[tag], HOLDERS - ENDS[tag] if tag not in ("td", "th") else frozenset({"tr", "table"}))
        named = "" if tag in ("html", "body", "article", "main") else named_part(" ".join(v for k, v in attrs if v and k in ("class", "id", "role")))
        hidden = any(k == "hidden" for k, _ in attrs)
        in_article = self.open["article"] or self.open["main"]
        element = Element(tag, self.at, tag in SKIPPED or hidden or tag == "header" and not in_article, named)
        self.at.items.append(element)
        self.elements.append(element)
        if tag not in VOID:
            self.at = element
            self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self.close({tag}, frozenset())

    def handle_data(self, data: str) -> None:
        self.at.items.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def enclose(self) -> None:
        """What holds the page's main element isn't beside the article, whatever its name."""
        at = self.at
        while at is not None and not at.holds_main:
            at.holds_main = True
            at.around = at.around and at.tag in SKIPPED
            at = at.parent

    def close(self, tags: set[str], borders: frozenset[str]) -> None:
        """Leave the nearest open element among ``tags``, unless a border lies in between."""
        if not any(self.open[tag] for tag in tags):
            return
        at = self.at
        while at.parent is not None and at.tag not in tags:
            if at.tag in borders:
                return
            # Without borders all elements up to the one in question get closed, so no step is taken twice.
            at = at.parent.step if borders and at.step is at else at.step if borders else at.parent
        if at.parent is not None:
            while self.at is not at.parent:
                self.open[self.at.tag] -= 1
                self.at = self.at.parent


def leave_out_named(elements: list[Element]) -> None:
    """Names are evidence only: what they say of a part is weighed against the plain text in it.

    Comments go unless nothing else holds text. Where an article or main element has
    text, parts named like a menu or notice go if they lie beside it, or in it and are
    mostly links. Elsewhere they go unless they hold most of the page's text.
    """
    chars, linked, articles = ({} for _ in range(3))
    in_article, in_comments = set(), set()
    for e in elements:
        if e.named == "comments" or e.parent in in_comments:
            in_comments.add(e)
        elif e.tag in ("article", "main") or e.parent in in_article:
            in_article.add(e)
    for e in reversed(elements):
        own = 0 if e.around else chars.get(e, 0) + sum(len(x.strip()) for x in e.items if isinstance(x, str))
        chars[e], linked[e] = own, own if e.tag == "a" else 0 if e.around else linked.get(e, 0)
        articles[e] = own if e in in_article else articles.get(e, 0)
        if e.parent is not None:
            for sums in (chars, linked, articles):
                sums[e.parent] = sums.get(e.parent, 0) + sums[e]
    page = elements[0]
    text = chars[page] - linked[page]
    for e in elements:
        plain = chars[e] - linked[e]
        if e.named == "comments":
            goes = plain < text
        elif e in in_article:
            goes = 2 * linked[e] >= chars[e]
        else:
            goes = not articles[e] if articles[page] else 2 * plain <= text
        e.around = e.around or bool(e.named) and goes and not e.holds_main


def measure(elements: list[Element]) -> None:
    """Fill in sizes and densities; parents come before their children in ``elements``."""
    for e in reversed(elements):
        if e.around:
            e.chars = e.linked = e.tags = e.links = 0
        e.chars += 0 if e.around else sum(len(x.strip()) for x in e.items if isinstance(x, str))
        if e.tag == "a":
            e.linked, e.links = e.chars, 1
        if e.parent is not None and not e.around:
            e.parent.chars += e.chars
            e.parent.linked += e.linked
            e.parent.links += e.links
            e.parent.tags += e.tags + 1
    body = elements[0]
    page_share = body.linked / max(1, body.chars)
    for e in reversed(elements):
        if e.chars and not e.around:
            plain = max(1, e.chars - e.linked)
            base = math.log(e.chars / plain * e.linked + page_share * e.chars + math.e)
            rate = e.chars / max(1, e.linked) * max(1, e.tags) / max(1, e.links)
            e.density = e.chars / max(1, e.tags) * (math.log(max(rate, 1.0)) / math.log(max(base, 1.01)) if e.links else 1.0)
            if e.parent is not None:
                e.parent.children_density += e.density


def core(elements: list[Element]) -> Element:
    """The element that holds the page's main text.

    It lies in an element marked as standing around the article only if no text but links is outside those.
    """
    body, barred = elements[0], set()
    for e in elements:
        if e.around or body.chars > body.linked and e.parent in barred:
            barred.add(e)
    best = max(elements, key=lambda e: e.children_density if e not in barred else -1.0)
    while best.parent is not None and best.tag not in ("article", "main") and best.parent.density >= body.density:
        best = best.parent
    return best


def blocks_of(top: Element) -> list[str]:
    """Texts of the blocks below ``top`` in page order, white space folded."""
    blocks, run, stack = [], [], [iter(top.items)]
    tags = [top.tag]

    def finish() -> None:
        if text := " ".join("".join(run).split()):
            blocks.append(text)
        run.clear()

    while stack:
        item = next(stack[-1], None)
        if item is None:
            stack.pop()
            if tags.pop() in BLOCKS:
                finish()
        elif isinstance(item, str):
            run.append(item)
        elif item.tag == "br":
            run.append(" ")
        elif not item.around:
            if item.tag in BLOCKS:
                finish()
            stack.append(iter(item.items))
            tags.append(item.tag)
    finish()
    return blocks


def main_text(html: str | None) -> str:
    """Blocks of the main text joined by line breaks; empty for null or a page without text."""
    if not html:
        return ""
    parser = PageParser()
    parser.feed(html)
    HTMLParser.close(parser)  # also reads an unfinished last tag
    leave_out_named(parser.elements)
    measure(parser.elements)
    return "\n".join(blocks_of(core(parser.elements)))


@F.arrow_udf(StringType())
def main_text_column(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    small_batches(spark)
    pages = read_table(spark, root, "pages").select("page_id", "url", main_text_column(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
