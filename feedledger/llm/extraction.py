"""Main text of web pages, by a style tree for each site.

The pages of a host are merged into one tree: elements of the same tags and
classes under the same parents are one node. A node outside article and main
elements whose content and presentation hardly vary between pages has low
entropy and is page furniture; so is what an element's name or class declares as
such. Those branches are removed from each page, and the text blocks that remain
are its article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.llm.storage import saved

#: Nodes less important than this, from 0 (always the same) to 1 (as varied as ten
#: equally frequent texts), are removed: those with fewer than about two texts.
LEAST_IMPORTANCE = 0.3
#: Distinct pages a node must occur on before its entropy says anything.
LEAST_PAGES = 5

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe noframes xmp".split())
#: Elements that hold no article text of their own.
FURNITURE = frozenset("nav footer menu dialog head search".split())
#: Parts of forms, with their captions.
CONTROLS = frozenset("button select label datalist output progress meter".split())
#: Elements without content, which no end tag follows.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset(("article", "main"))
#: Words in a class, id or role that declare page furniture.
DECLARED = re.compile(
    r"(?:^|[\s_-])(?:banner|breadcrumbs?|contentinfo|cookies?|consent|footer|masthead|menu|nav|navbar|navigation|"
    r"newsletter|notices?|pager|pagination|popup|share|sharing|site-header|social|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
#: Words that declare comments, adverts and sidebars, whose articles are not the page's.
APART = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|comment(?:s|list|form|area|section|thread)?|complementary|disqus|promo\w*|related|replies|sponsor\w*)(?:$|[\s_-])|(?:^|\s)sidebar(?:$|[\s_-])", re.I
)
#: Words in a class or id that declare the page's own text, whose header belongs to it.
CONTENT = re.compile(r"(?:^|[\s_-])(?:article|entry|hentry|post|story)(?:$|[\s_-])", re.I)
#: Names such as left-sidebar, given to sidebars and to layouts that have one.
LAYOUT = re.compile(r"[_-]sidebar(?:$|[\s_-])", re.I)
#: Names such as has-sidebar or no-comments, which say what is inside or missing.
QUALIFIED = re.compile(r"(?<![^\s_-])(?:has|no|with|without)[_-]\S*", re.I)
TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
NOT_SHOWN = re.compile(r"(?:^|[;\s])display\s*:\s*none", re.I)
#: Characters of scripts that put no spaces between words (Java syntax).
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
WORD = rf"[{UNSPACED}]|[^\s{UNSPACED}]+"
#: What becomes of an element's text. In REMOVED ones a nested article or main
#: element is kept, in GONE ones nothing is. Positive numbers stand for wrappers,
#: which are kept if they hold most of a page and not mainly links.
KEPT, REMOVED, GONE = 0, -1, -2


def _names(attributes: dict[str, str]) -> list[str]:
    return [QUALIFIED.sub("", attributes[k]) for k in ("class", "id", "role") if k in attributes]


def _hidden(attributes: dict[str, str]) -> bool:
    return attributes.get("hidden", "until-found").lower() != "until-found" or bool(NOT_SHOWN.search(attributes.get("style", "")))


def _fate(tag: str, attributes: dict[str, str], outer: int, content: bool, wrapper: int) -> int:
    """What becomes of an element's text; ``outer`` is that of its parent, ``wrapper`` a new number."""
    if tag in ("html", "body"):  # a page can't be furniture as a whole
        return outer
    if outer == GONE or _hidden(attributes):
        return GONE
    if tag in MAIN:
        return KEPT
    names = _names(attributes)
    if tag == "aside" or any(APART.search(n) for n in names):
        return GONE
    if outer == REMOVED or tag in FURNITURE or tag == "header" and not content:
        return REMOVED
    if tag == "form" or attributes.get("aria-hidden", "").lower() == "true" or any(LAYOUT.search(n) or DECLARED.search(n) for n in names):
        return wrapper
    return outer


def _dropped_inline(tag: str, attributes: dict[str, str]) -> bool:
    """Whether an element within a block is a control, hidden, an advert or a share link."""
    return tag in CONTROLS or bool(attributes) and (_hidden(attributes) or any(APART.search(n) or DECLARED.search(n) for n in _names(attributes)))


def _attributes(text: str) -> dict[str, str]:
    return {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(text)} if text else {}


class _Wrappers:
    """How much text, and how much of it in links, each wrapper of a page holds."""

    def __init__(self) -> None:
        self.outer: dict[int, int] = {}
        self.size: Counter[int] = Counter()
        self.linked: Counter[int] = Counter()
        self.total = 0

    def add(self, fate: int, size: int, linked: int) -> None:
        self.total += size
        while fate:
            self.size[fate] += size
            self.linked[fate] += linked
            fate = self.outer[fate]

    def keeps(self, fate: int) -> bool:
        while fate:
            if 2 * self.size[fate] <= self.total or 3 * self.linked[fate] > self.size[fate]:
                return False
            fate = self.outer[fate]
        return True


def text_blocks(html: str) -> list[tuple[str, str, str, bool]]:
    """Text blocks outside declared furniture: path, inline tags, text, whether in an article."""
    found: list[tuple[str, str, str, bool]] = []
    fates: list[int] = []
    wrappers = _Wrappers()
    # tag, path, fate, whether in an article, whether in declared content
    stack: list[tuple[str, str, int, bool, bool]] = [("", "", KEPT, False, False)]
    words: list[str] = []
    inline: set[str] = set()
    link, linked = False, 0
    muted, depth, above = "", 0, 0  # an inline element that is dropped, how often it is open, and blocks around it

    def close_block() -> None:
        nonlocal linked
        _, path, fate, article, _ = stack[-1]
        if words and fate >= KEPT and (text := " ".join(unescape("".join(words)).split())):
            found.append((path, " ".join(sorted(inline)), text, article))
            fates.append(fate)
            wrappers.add(fate, len(text), min(linked, len(text)))
        words.clear()
        inline.clear()
        linked = 0

    def read(text: str) -> None:
        nonlocal linked
        if not muted:
            words.append(text)
            linked += len(text) if link else 0

    at, size = 0, len(html)
    while at < size:
        token = TOKEN.search(html, at)
        if token is None:
            read(html[at:])
            break
        read(html[at : token.start()])
        at = token.end()
        tag = (token[2] or token[5] or "").lower()
        closing, attributes = token[1] or token[4], token[3] or token[6] or ""
        if tag in RAW and not closing:
            end = re.compile(rf"</{tag}[\s/>]", re.I).search(html, at)
            at = html.find(">", end.start()) + 1 or size if end else size
        elif tag == "br":
            words.append(" ")
        elif tag in BLOCKS:
            close_block()
            if closing:
                opened = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
                if opened:
                    del stack[opened:]
                if len(stack) < above:  # it was never closed
                    muted = ""
            elif tag != "hr":
                if stack[-1][0] == "p" or stack[-1][0] == tag and tag in ("li", "dt", "dd", "tr", "td", "th"):
                    stack.pop()
                _, path, outer, article, content = stack[-1]
                named = _attributes(attributes)
                article = article or tag in MAIN
                content = content or article or any(CONTENT.search(n) for n in _names(named))
                fate = _fate(tag, named, outer, content, len(wrappers.outer) + 1)
                if fate > KEPT and fate not in wrappers.outer:
                    wrappers.outer[fate] = outer
                look = f"{tag}.{'.'.join(named['class'].split())}" if named.get("class") else tag
                stack.append((tag, f"{path}/{look}", fate, article, content))
        elif tag == muted:
            depth += -1 if closing else 1
            muted = muted if depth else ""
        elif tag and not muted:
            link = not closing if tag == "a" else link
            if not closing and tag not in VOID and _dropped_inline(tag, _attributes(attributes)):
                muted, depth, above = tag, 1, len(stack)
            elif not closing:
                inline.add(tag)
    close_block()
    return [block for block, fate in zip(found, fates, strict=True) if wrappers.keeps(fate)]


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = pa.struct([("path", pa.string()), ("inline", pa.string()), ("text", pa.string()), ("article", pa.bool_())])
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            pages = [[dict(zip(("path", "inline", "text", "article"), b, strict=True)) for b in text_blocks(h.as_py() or "")] for h in part.column("html")]
            columns = [*(part.column(c) for c in ("page_id", "url", "host")), pa.array(pages, pa.list_(block))]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "host", "blocks"])


def _variety(counts: DataFrame, name: str) -> DataFrame:
    """Entropy of the counts n within each node, to base 10 and at most 1.

    It depends on the shares of the counts only, not on how many pages there are.
    """
    total = F.sum("n")
    entropy = F.log10(total) - F.sum(F.col("n") * F.log10("n")) / total
    return counts.groupBy("host", "path").agg(F.least(entropy, F.lit(1.0)).alias(name))


def site_importance(parsed: DataFrame) -> DataFrame:
    """Importance of each node (host, path) of the sites' style trees.

    Pages of a host with equal text (body) count once; ``seen`` is the number of
    different pages that have the node. A node is as important as its content or
    its presentation varies: 1 - (1 - content) * (1 - presentation).
    """
    pages = parsed.groupBy("host", "body").agg(F.min("nodes").alias("nodes"))
    nodes = pages.select("host", F.explode("nodes").alias("node")).select("host", "node.*")
    content = _variety(nodes.groupBy("host", "path", "text").agg(F.count("*").alias("n")), "varied")
    looks = _variety(nodes.groupBy("host", "path", "inline").agg(F.count("*").alias("n")), "styled")
    seen = pages.select("host", F.explode(F.array_distinct("nodes.path")).alias("path")).groupBy("host", "path").agg(F.count("*").alias("seen"))
    importance = (1 - (1 - F.col("varied")) * (1 - F.col("styled"))).alias("importance")
    return content.join(looks, ["host", "path"]).join(seen, ["host", "path"]).select("host", "path", "seen", importance)


def _words(blocks: Column) -> Column:
    """Words of all blocks; characters of unspaced scripts count as one each."""
    return F.aggregate(blocks, F.lit(0).cast("long"), lambda n, b: n + F.regexp_count(b["text"], F.lit(WORD)))


def extract_articles(pages: DataFrame) -> DataFrame:
    """Extract the main text of ``pages`` (page_id, url, html).

    Returns one row per input row: page_id, url, text (blocks in page order,
    joined by an empty line; empty if there is none) and n_chars. Null html is an
    empty page. Where article and main elements hold most of the words left on a
    page, only they count.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    id_type = pages.schema["page_id"].dataType.simpleString()
    block = "struct<path: string, inline: string, text: string, article: boolean>"
    read = pages.select("page_id", "url", "html", host.alias("host"))
    parsed = saved(read.mapInArrow(_parsed, f"page_id {id_type}, url string, host string, blocks array<{block}>"), "blocks")
    outside = F.filter("blocks", lambda b: ~b["article"])
    digest = F.transform(outside, lambda b: F.struct(b["path"].alias("path"), b["inline"].alias("inline"), F.xxhash64(b["text"]).alias("text")))
    importance = site_importance(parsed.select("host", F.xxhash64("blocks.text").alias("body"), digest.alias("nodes")))
    low = importance.where((F.col("seen") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE))
    # written, so that both sides of the join are plain reads: small trees are
    # broadcast by their measured size, and the pages of a hot host are split
    low = saved(low.groupBy("host").agg(F.collect_set("path").alias("low")), "low-nodes")
    kept = F.filter("blocks", lambda b: b["article"] | ~F.coalesce(F.array_contains("low", b["path"]), F.lit(False)))
    article = F.filter("kept", lambda b: b["article"])
    pruned = parsed.join(low, "host", "left").withColumn("kept", kept)
    others = F.filter("kept", lambda b: ~b["article"])
    chosen = F.when(_words(article) > _words(others), article).otherwise(F.col("kept"))
    text = F.array_join(F.transform(chosen, lambda b: b["text"]), "\n\n")
    return pruned.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
