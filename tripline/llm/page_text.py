"""Main text of web pages by two passes of rules over text blocks.

The first pass decides the clear blocks by the part of the page they stand in, their
share of link text, their length and their density of stop words.  The second lets
each undecided block, such as a heading or a short sentence, take the label of the
nearest decided block.

Class names, ids and forms mark surroundings too, but not if the page's main article lies inside:
a wrapper may be named for the sidebar that it also holds.
"""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.sources.tables import read_table

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i if in is it its not of on or she that the their
they this to was we were which will with you
aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im ist mit
nach nicht noch oder sich sie sind so über um und vom von war wie wird zu zum zur
au aux avec ce ces cette dans de du elle en est et eux il ils je la le les leur mais ne nous on ou où par pas plus
pour qu que qui sa se ses son sur un une vous
al como con del el ella entre era esta este fue ha hay las lo los más muy no para pero por sin sobre su sus también
una y ya
""".split())

# Elements whose text is never shown or never prose.
SILENT = frozenset("script style noscript template textarea select option button svg canvas iframe object head title".split())
# Elements and roles that surround an article.
AROUND = frozenset("nav footer aside dialog menu".split())
AROUND_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu form".split())
# Words in class names and ids that mark what is not the article.
AROUND_NAMES = frozenset("""
ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent gdpr notice alert popup
modal overlay nav navbar navigation menu breadcrumb breadcrumbs sidebar widget footer masthead topbar toolbar
comment comments respond disqus reply replies share sharing social related recommended newsletter subscribe signup
login pagination pager
""".split())
ARTICLE = frozenset("article main".split())
INLINE = frozenset("""
a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike
strong sub sup time tt u var wbr
""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a following element of the same kind closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

LONG_WORDS = 12
STOP_DENSITY = 0.15
LINK_DENSITY = 0.5

_word = re.compile(r"[^\W\d_]+")
_name_parts = re.compile(r"[a-z]+")


@dataclass(eq=False)
class Element:
    tag: str
    silent: bool = False
    around: bool = False
    in_link: bool = False
    # The outermost article around the element, or itself.
    article: "Element | None" = None
    # The elements around it, or itself, whose names mark surroundings.
    named: tuple["Element", ...] = ()
    article_chars: int = 0


@dataclass
class Block:
    in_article: bool
    around: bool
    named: tuple[Element, ...] = ()
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class BlockParser(HTMLParser):
    """Cuts a page into blocks of text; inline elements do not end a block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("")]
        self.articles: list[Element] = []
        self.blocks: list[Block] = []
        self.new_block = True

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.new_block = True
        if tag in EMPTY:
            return
        if tag in SELF_CLOSING and self.open[-1].tag == tag:
            self.open.pop()
        above, attrs = self.open[-1], dict(attrs)
        names = _name_parts.findall(f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower())
        hidden = "hidden" in attrs or "display:none" in (attrs.get("style") or "").replace(" ", "").lower()
        around = tag in AROUND or tag == "header" and not above.article or attrs.get("role") in AROUND_ROLES
        now = Element(tag, above.silent or tag in SILENT or hidden, above.around or around, above.in_link or tag == "a",
                      above.article, above.named)
        if tag in ARTICLE and not above.article:
            now.article = now
            self.articles.append(now)
        if tag == "form" or tag not in ("html", "body", *ARTICLE) and not AROUND_NAMES.isdisjoint(names):
            now.named += (now,)
        self.open.append(now)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.new_block = True
        at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag), None)
        # An inline end tag never closes a block that began after its start tag.
        if at and (tag not in INLINE or all(e.tag in INLINE for e in self.open[at:])):
            del self.open[at:]

    def handle_data(self, data):
        now = self.open[-1]
        if now.silent:
            return
        if self.new_block or not self.blocks:
            self.blocks.append(Block(now.article is not None, now.around, now.named))
            self.new_block = False
        self.blocks[-1].parts.append(data)
        if now.in_link:
            self.blocks[-1].link_chars += len(data.strip())
        elif now.article and not now.around:
            now.article.article_chars += len(data.strip())

    def wrappers(self) -> tuple[Element, ...]:
        """Elements with names of surroundings that hold the main article: a `main`, or else the longest."""
        articles = [a for a in self.articles if not a.around]
        return max(articles, key=lambda a: (a.tag == "main", a.article_chars)).named if articles else ()


def first_label(block: Block, text: str) -> bool | None:
    """True for article text, False for what surrounds it, None if undecided."""
    if block.around:
        return False
    if block.link_chars > LINK_DENSITY * len(text):
        return None if block.in_article else False
    words = _word.findall(text.lower())
    stops = sum(w in STOP_WORDS for w in words)
    if len(words) >= LONG_WORDS and stops >= STOP_DENSITY * len(words):
        return True
    return None


def inherit_labels(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """Give each undecided block the label of the nearest decided one of its own part of the page.

    Parts are the inside and the outside of an article; menus, footers and the like pass no
    label on.  Of two neighbours equally near, the
    one that is article text counts.  With no decided neighbour, text in an article is kept, and
    outside one it is kept if the page has no article text at all.
    """
    distance, nearest = [len(blocks) + 1] * len(blocks), [None] * len(blocks)
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last = {}
        for i in order:
            part = blocks[i].in_article
            if blocks[i].around:
                continue
            if labels[i] is not None:
                last[part] = i
            elif part in last:
                away, label = abs(i - last[part]), labels[last[part]]
                if away < distance[i] or away == distance[i] and label:
                    distance[i], nearest[i] = away, label
    any_article = any(b.in_article for b in blocks) or True in labels
    labels = [near if label is None else label for label, near in zip(labels, nearest)]
    return [(b.in_article or not any_article) if label is None else label for b, label in zip(blocks, labels)]


def extract(html: str | None) -> str:
    """The article's blocks in page order, joined by one space; empty if there is none."""
    if not html:
        return ""
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    found = [(b, t) for b in parser.blocks if (t := b.text())]
    blocks, texts = [b for b, _ in found], [t for _, t in found]
    wrappers, around = parser.wrappers(), [b.around for b in blocks]
    # If the names leave nothing of a page without articles, they marked its text too and do not count.
    for by_name in (True, False):
        for block, before in zip(blocks, around):
            block.around = before or by_name and any(e not in wrappers for e in block.named)
        keep = inherit_labels(blocks, [first_label(b, t) for b, t in found])
        if any(keep) or parser.articles:
            break
    return " ".join(t for t, kept in zip(texts, keep) if kept)


def main_text(html: Column) -> Column:
    """Main text of an HTML column; null and empty pages give an empty text."""

    @F.pandas_udf("string")
    def articles(pages: pd.Series) -> pd.Series:
        return pd.Series([extract(p) for p in pages], dtype=object)

    return articles(html)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
