"""Main text of web pages, as the stretch of a page with the highest score.

Words score positive and tags negative, so the best stretch runs from the first to the last paragraph of the article and
not on into the tags of menus and footers.  How much a word or tag counts is learnt from pages whose authors marked the
article; each such page is learnt from twice, with its mark and without, so that pages without one are found as well.
One scan over a page finds the best stretch.
"""

from __future__ import annotations

import html
import posixpath
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.llm.corpus import slices

#: Marked pages to learn the weights from, and what a tag costs, in words, if no marked article has it.
SAMPLE_PAGES, TAG_COST = 2_000, 3.0
#: Words or tags of a kind that the first guess about it is worth.
PRIOR_COUNT = 5.0

#: Elements that hold no text of the page, or text that is not its own.
RAW = {"script", "style", "noscript", "template", "iframe", "textarea", "title", "svg", "math", "object", "noembed", "noframes", "xmp"}
OUTSIDE = {"nav", "footer", "aside", "form", "button", "select", "option", "dialog", "menu", "head", "datalist", "audio", "video", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br td th".split())
#: Elements that most articles are made of.
TEXT_TAGS = set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption table thead tbody tr".split())
#: Words in an element's class, id or role that tell menus, adverts, notices and comments.
OUTSIDE_WORDS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead menu modal nav navbar navigation"
    " newsletter notice notification pagination pager popup promo promotion related replies search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Words that say an element only makes room for one of those, and those that name the article itself.
ROOM_WORDS, ARTICLE_WORDS = set("has with no without".split()), set("layout wrapper container page content main body article post entry".split())

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _tells_outside(name: str, attributes: str, article: bool) -> bool:
    """Whether an element's class, id or role tells that its text is no part of an article."""
    if name in ("body", "html", "main", "article") or "=" not in attributes:
        return False
    for found in NAMED.findall(attributes):
        for label in "".join(found).split():
            words = [w.lower() for w in PARTS.findall(label)] or [""]
            if words[0] in ROOM_WORDS:
                continue
            if words[-1] in OUTSIDE_WORDS or (words[0] in OUTSIDE_WORDS and words[-1] not in ARTICLE_WORDS):
                return True
            if words[-1] == "header" and words[0] not in ARTICLE_WORDS and not article:
                return True
    return False


def _tokens(page: str):
    """Tags as (closing, name, attributes) and texts in between; comments and the contents of raw elements are skipped."""
    at, size, lower = 0, len(page), None
    while at < size:
        start = page.find("<", at)
        if start != at:
            yield page[at : start if start >= 0 else size]
        if start < 0:
            return
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else size
        elif page.startswith(("<!", "<?"), start):
            end = page.find(">", start)
            at = end + 1 if end >= 0 else size
        elif tag := TAG.match(page, start):
            name, at = tag[2].lower(), tag.end()
            yield tag[1], name, tag[3]
            if name in RAW and not tag[1] and not tag[3].endswith("/"):
                lower = lower or page.translate(LOWER)
                end = lower.find(f"</{name}", at)
                at = end if end >= 0 else size
        else:  # a sign in the text, or a tag that never ends
            yield "<"
            at = start + 1


LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def blocks_of(page: str) -> list[tuple[list[tuple[str, bool]], str, bool, bool]]:
    """The page's blocks in order: tags since the block before, text, whether it is in an article and whether outside the page's own text.

    Tags say whether they stand in an article, too.
    """
    out, tags, text, linked = [], [], [], False
    open_: list[tuple[str, bool, bool]] = []  # name, outside, article
    count: Counter[str] = Counter()
    outside = article = False

    def close(name: str) -> None:
        nonlocal outside, article
        if not count[name]:
            return
        while open_:
            last, outside, article = open_.pop()
            count[last] -= 1
            if last == name:
                return

    def end_block() -> None:
        nonlocal tags
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            out.append((tags, words, article, outside))
            tags = []

    for token in _tokens(page):
        if isinstance(token, str):
            text.append(token)
            continue
        closing, name, attributes = token
        if name in RAW or name in VOID or name in INLINE:
            if name in ("br", "hr", "td", "th"):
                text.append(" ")
            # Inline elements matter only where their text is none of the article's, up to their end.
            if name in INLINE and name not in VOID and (count[name] or _tells_outside(name, attributes, article)):
                end_block()
                if closing:
                    close(name)
                else:
                    open_.append((name, outside, article))
                    count[name] += 1
                    outside = outside or _tells_outside(name, attributes, article)
            continue
        end_block()
        if closing:
            close(name)
        if not outside:  # tags within menus and the like say nothing about articles
            tags.append((name, article))
        if closing:
            continue
        if open_ and open_[-1][0] in ("p", "li", "dt", "dd") and (open_[-1][0] == "p" or open_[-1][0] == name):
            close(open_[-1][0])  # its end tag was left out
        open_.append((name, outside, article))
        count[name] += 1
        article = article or name in ("article", "main")
        outside = outside or name in OUTSIDE or (name == "header" and not article) or _tells_outside(name, attributes, article)
    end_block()
    return out


class Weights:
    """What words and tags are worth, from counts of (kind, in an article or not)."""

    def __init__(self, counts: dict[tuple[str, bool], int]):
        self.counts = counts

    def share(self, kind: str, guess: float) -> float:
        """Share of a kind that lies in marked articles, beginning at a guess."""
        inside, beside = self.counts.get((kind, True), 0), self.counts.get((kind, False), 0)
        return (inside + guess * PRIOR_COUNT) / (inside + beside + PRIOR_COUNT)

    def word(self, place: str) -> float:
        return self.share(f" {place}", {"inside": 1.0, "beside": 0.02, "unmarked": 0.9}[place])

    def tag(self, name: str) -> float:
        return TAG_COST * (1 - self.share(name, 0.95 if name in TEXT_TAGS else 0.8))


def places_of(blocks, marked: bool) -> list[str]:
    return [("inside" if inside else "beside") if marked else "unmarked" for _, _, inside, _ in blocks]


def kinds_of(page: str) -> Counter[tuple[str, bool]]:
    """Words and tags of a page with a marked article, by kind and by whether they lie in it."""
    blocks, counts = blocks_of(page), Counter()
    for marked in (True, False) if any(b[2] and not b[3] for b in blocks) else ():
        for (tags, text, article, outside), place in zip(blocks, places_of(blocks, marked)):
            counts.update(tags)
            if not outside:
                counts[f" {place}", article] += text.count(" ") + 1
    return counts


def main_text(page: str | None, weights: Weights) -> str:
    """Blocks of the best-scoring stretch, joined by two line ends."""
    blocks = blocks_of(page or "")
    places = places_of(blocks, any(b[2] and not b[3] for b in blocks))
    words = {place: weights.word(place) for place in set(places)}
    costs = {tag: weights.tag(tag) for tag in {t for b in blocks for t, _ in b[0]}}
    best, found, total, begin = 0.0, (0, 0), 0.0, 0
    for n, ((tags, text, _, outside), place) in enumerate(zip(blocks, places)):
        total -= sum([costs[t] for t, _ in tags])
        if total <= 0:
            total, begin = 0.0, n
        if not outside:
            total += words[place] * (text.count(" ") + 1)
            if total > best:
                best, found = total, (begin, n + 1)
    return "\n\n".join([text for _, text, _, outside in blocks[slice(*found)] if not outside])


def learn_weights(pages: DataFrame, html_col: str = "html", sample_pages: int = SAMPLE_PAGES) -> Weights:
    """Weights from ``sample_pages`` pages with an ``<article>`` or ``<main>`` element, chosen by a hash of their text.

    Without any such page the weights are first guesses.
    """
    page = F.col(html_col).cast("string")
    marked = pages.where(page.rlike("(?i)<(article|main)[\\s>]")).select(F.xxhash64(page).alias("key"), page.alias("text"))
    last = marked.select("key").distinct().orderBy("key").limit(sample_pages).agg(F.max("key")).first()[0]

    def run(batches):
        for part in slices(batches, 1 << 20):
            counts = sum((kinds_of(p) for p in part.column("text").to_pylist()), Counter())
            rows = [(kind, inside, n) for (kind, inside), n in counts.items() if len(kind) < 40]
            yield pa.RecordBatch.from_pylist([dict(zip(("kind", "inside", "n"), r)) for r in rows], pa.schema([("kind", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]))

    if last is None:
        return Weights({})
    sample = marked.where(F.col("key") <= last).dropDuplicates(["key"]).select("text")
    counts = sample.mapInArrow(run, "kind string, inside boolean, n long").groupBy("kind", "inside").agg(F.sum("n").alias("n"))
    return Weights({(r.kind, r.inside): r.n for r in counts.orderBy(F.desc("n"), "kind").limit(10_000).collect()})


def extract_text(pages: DataFrame, weights: Weights, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every whole page: the article without menus, adverts, notices, forms, comments and the like.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).  White space within a block is one space,
    blocks are joined by two line ends, character references are decoded.  Null and empty pages, and those without words
    of their own, have an empty text.  Repeated rows stay; other columns are ignored; an empty table gives none.
    """
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    def run(batches):
        for part in slices(batches, 4 << 20, "html"):
            texts = [main_text(p, shared.value) for p in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page in the crawl."""
    pages = spark.read.parquet(posixpath.join(root, "pages.parquet"))
    return extract_text(pages, learn_weights(pages))
