"""Main text of web pages, with a style tree per site.

Pages of one host come from the same templates. Their element trees are merged
into a style tree: a node is a path of tags with classes, ids and places among
equal siblings, and keeps how many pages show each of its variants (the tags and
the text inside). A node's importance is the entropy of its variants, from 0 (the
same on all pages) to 1 (different on each, or seen once). A variant covers all
that is inside, so a branch is at least as important as each of its parts, and
cutting an unimportant one loses no important part. What only one page says is
never cut. Equal pages count once, however many there are.

Branches whose tag, class, id or role says what they are (menus, adverts, comments
and so on) have no importance anywhere. If a page marks its article, only text
inside the article counts, even if a branch around it has such a name. The style
tree decides on every page what of the remaining text is the page's own and what
its site's template repeats. Inside an article that takes more pages that agree, since a few
may be versions of one article. Where the tree would leave less than a tenth of a page,
the page is a version of others and no template, and stays whole.

Each page is read once, which also tells where in its text each branch stands. Time
grows with the length of a page, however broken its markup: a tag without an end is
text, and quotes count as plain characters from the first tag that they never end.

A null page counts as empty and gives an empty text, as does a page without
content. A null or unreadable url belongs to the host "". Repeated rows repeat.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtrail.llm.tables import map_batches, stored

#: Importance, from 0 to 1, below which a node of the style tree belongs to the template.
MIN_IMPORTANCE = 0.3
#: How many pages with variants of their own the mark of an article is worth to each node inside.
MARK_WORTH = 8
#: Share of a page's text that the tree must leave; the rest of a version of another page is no template.
MIN_LEFT = 0.1

#: Tasks that the pages with one unimportant variant are spread over.
VARIANT_PARTS = 64

#: Elements whose content is never shown as text.
UNSEEN = frozenset("head script style noscript template svg math iframe object canvas audio video".split())
#: Elements that hold no article text.
ASIDE = frozenset("nav footer aside form button select textarea dialog menu".split())
#: Names in a class, id or role that mark a branch as no part of the article.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation "
    "menu breadcrumb breadcrumbs footer contentinfo sidebar complementary cookie cookies consent notice notices alert "
    "newsletter subscribe subscription signup login social share sharing related recommended comment comments "
    "disqus replies popup modal overlay search pagination".split()
)
#: Marks of page headers, which are kept inside an article: there they hold its title.
HEADER_NAMES = frozenset(("header", "masthead"))
#: Words that say where such a branch stands and not what else it holds, as in "site-footer".
PLACE_WORDS = frozenset("site page main top bottom left right box block bar widget list item links area section".split())
#: Branches whose articles are never the page's own.
REPLY_NAMES = frozenset("comment comments reply replies disqus related recommended".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements that an opening tag of the same kind closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

_MARKUP = (
    r"<!--(?:-?>|.*?(?:-->|(?P<endless>\Z)))"
    r"|<(?P<raw>script|style|textarea|title)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|(?P<endless_raw>\Z))"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>%s)(?:>|(?P<open>))"
    r"|<[!?][^>]*+>"
)
_TOKEN = re.compile(_MARKUP % r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+""", re.IGNORECASE | re.DOTALL)
#: The same with quotes as plain characters.
_PLAIN_TOKEN = re.compile(_MARKUP % "[^>]*+", re.IGNORECASE | re.DOTALL)
_NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME = re.compile(r"[a-z]+")
_NUMBER = re.compile(r"\d+")


@lru_cache(maxsize=1 << 14)
def _names(value: str) -> frozenset[str]:
    """What the names in a class, id or role say of the branch.

    A name of several words counts only if all of them agree: "cookie-notice"
    is a notice, but "with-sidebar" is no sidebar.
    """
    said: set[str] = set()
    for name in value.split():
        words = set(_NAME.findall(name))
        if words <= ASIDE_NAMES | HEADER_NAMES | REPLY_NAMES | PLACE_WORDS:
            said |= words
        elif "main" in words:
            said.add("main")
    return frozenset(said)


def _tokens(html: str) -> Iterator[re.Match[str]]:
    """The tags, comments and raw elements of a page. None starts after the last ">"."""
    end = html.rfind(">") + 1
    at = 0
    for pattern in (_TOKEN, _PLAIN_TOKEN):
        for token in pattern.finditer(html, at, end):
            if token["open"] is not None:
                at = token.start()
                break
            yield token
        else:
            return


class Element:
    __slots__ = ("tag", "path", "dropped", "article", "start", "inside", "filled", "within", "block", "places")

    def __init__(self, tag: str, path: int, dropped: int, article: bool, start: int, within: int = 0, block: int = 0):
        self.tag, self.path, self.dropped, self.article, self.start = tag, path, dropped, article, start
        self.inside = 0  # running digest of the tags and the text inside
        self.filled = False  # whether there is text inside
        self.within = within  # number of the article around it, if that stands in a dropped branch
        self.block = block  # depth of the nearest element that is not inline, itself included
        self.places: dict[str, int] = {}  # how many elements of each label it holds so far


def read_page(html: str, nodes: list[tuple[int, int, int]] | None = None) -> str:
    """The main text of a page, before the style tree has cut what its site repeats.

    With ``nodes``, also adds to it each branch that this text comes from: the path in the
    upper 32 bits with a digest for its variant below, and where the branch begins and
    ends in the text, counted in characters that are not white space.
    """
    # Each part with whether it stands in an article, and with 0 or the number of its article in a dropped branch.
    parts: list[tuple[bool, int, str]] = []
    branches: list[tuple[int, int, int]] = []
    n_within = 0
    stack = [Element("", 0, 0, False, 0)]
    is_open: Counter[str] = Counter()

    def close(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            is_open[element.tag] -= 1
            if element.dropped or not element.filled:
                continue
            parent = stack[-1]
            parent.inside = crc32(element.inside.to_bytes(4, "little"), parent.inside)
            parent.filled = True
            if element.tag not in ("html", "body", "article", "main"):
                branches.append((element.path << 32 | element.inside, element.start, len(parts)))

    def add(text: str) -> None:
        top = stack[-1]
        if top.dropped or not text:
            return
        words = text.split()
        if words:
            top.inside = crc32(" ".join(words).encode("utf-8", "replace"), top.inside)
            top.filled = True
        parts.append((top.article, top.within, text))

    at = 0
    for token in _tokens(html):
        add(unescape(html[at : token.start()]))
        # A comment or script without an end hides all that follows.
        at = token.end() if token["endless"] is None and token["endless_raw"] is None else len(html)
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            add(" ")
        if token["close"]:
            if is_open[tag] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
            continue
        if tag in VOID:
            continue
        if tag in SELF_CLOSING and stack[stack[-1].block].tag == tag:
            # An open one of the same kind ends here, with what was left open in it.
            close(stack[-1].block)
        parent = stack[-1]
        parent.inside = crc32(tag.encode(), parent.inside)
        label, names = tag, set()
        if token["rest"]:
            for _, *values in _NAMED.findall(token["rest"]):
                value = "".join(values).lower()
                # Numbers tell posts apart ("post-123"), not templates.
                label += "." + _NUMBER.sub("0", value)
                names |= _names(value)
        place = parent.places[label] = parent.places.get(label, 0) + 1
        path = crc32(f"{label} {place}".encode("utf-8", "replace"), parent.path) & 0x7FFFFFFE
        article = parent.article or tag in ("article", "main") or "main" in names
        path |= article  # the lowest bit tells nodes inside articles
        whole = tag in ("html", "body", "article", "main")
        comment = tag == "article" and not names.isdisjoint(("comment", "comments", "reply"))
        within = parent.within
        # What hides this element: nothing, a name or tag that may err (1), replies, which have articles of their own (2),
        # or that it is never shown (3).
        dropped = parent.dropped
        if (dropped == 1 and tag == "article" and not comment) or (dropped in (1, 2) and tag == "main"):
            dropped = 0
            if tag == "article":
                n_within += 1
                within = n_within
        if tag in UNSEEN:
            dropped = 3
        elif comment or (not whole and not names.isdisjoint(REPLY_NAMES)):
            dropped = max(dropped, 2)
        elif (
            tag in ASIDE
            or (not whole and not names.isdisjoint(ASIDE_NAMES))
            or (not parent.article and not whole and (tag == "header" or not names.isdisjoint(HEADER_NAMES)))
        ):
            dropped = dropped or 1
        if not (tag in ("svg", "path") and token["rest"].endswith("/")):
            block = parent.block if tag in INLINE else len(stack)
            stack.append(Element(tag, path, dropped, article, len(parts), within, block))
            is_open[tag] += 1
    add(unescape(html[at:]))
    close(1)
    # An article in a dropped branch is the page's own if it says more than all that stands outside.
    has_article = any(article and not number for article, number, _ in parts)
    lengths = [0] * (n_within + 1)
    for article, number, text in parts:
        if number or article or not has_article:
            lengths[number] += len(text.strip())
    own = {number for number, length in enumerate(lengths) if number and length > lengths[0]}
    marked = has_article or bool(own)
    shown = [text if (number in own if number else article or not marked) else "" for article, number, text in parts]
    if nodes is not None:
        at = np.cumsum([0, *(sum(map(len, text.split())) for text in shown)]).tolist()
        nodes += [(variant, at[start], at[end]) for variant, start, end in branches if at[start] < at[end]]
    return " ".join("".join(shown).split())


def without(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the ``spans``, which count characters that are not white space."""
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    black = letters != 32
    kept = np.ones(int(black.sum()), bool)
    for start, end in spans:
        kept[start:end] = False
    left = np.ones(len(letters), bool)
    left[black] = kept
    return " ".join(letters[left].tobytes().decode("utf-32-le").split())


def _read_once(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """Every page's text without the help of the style tree, and its nodes with their places in the text."""
    host = F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    hosted = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).alias("url"),
        F.lower(host).alias("host"),
        F.xxhash64(html_col).alias("copy"),
        F.col(html_col).alias("html"),
    )

    def per_batch(batch: pa.RecordBatch) -> dict:
        texts, found = [], []
        for value in batch.column("html"):
            nodes: list[tuple[int, int, int]] = []
            texts.append(read_page(value.as_py() or "", nodes))
            found.append(nodes)
        columns = {name: batch.column(name) for name in ("page_id", "url", "host", "copy")} | {"text": pa.array(texts, pa.string())}
        for i, (name, kind) in enumerate((("nodes", pa.int64()), ("starts", pa.int32()), ("ends", pa.int32()))):
            columns[name] = pa.array([[node[i] for node in nodes] for nodes in found], pa.list_(kind))
        return columns

    schema = "page_id long, url string, host string, copy long, text string, nodes array<long>, starts array<int>, ends array<int>"
    return map_batches(hosted, per_batch, schema).withColumn("row", F.monotonically_increasing_id())


def unimportant_variants(pages: DataFrame) -> DataFrame:
    """``host`` and ``node`` of the variants that several pages share at unimportant nodes of their style tree.

    ``pages`` has the ``host``, the ``nodes`` and a digest (``copy``) of each page.
    """
    shown = pages.select("host", "copy", "nodes").dropDuplicates(["host", "copy"]).select("host", F.explode(F.array_distinct("nodes")).alias("node"))
    counts = shown.groupBy("host", "node").agg(F.count("*").alias("n")).withColumn("path", F.shiftright("node", 32))
    total = F.sum("n") + F.max(F.col("path").bitwiseAND(1)) * MARK_WORTH
    # The entropy of the variants, divided by the highest that so many pages can have.
    importance = F.when(total > 1, 1 - F.sum(F.col("n") * F.log("n")) / (total * F.log(total))).otherwise(1.0)
    template = counts.groupBy("host", "path").agg(importance.alias("importance")).filter(F.col("importance") < MIN_IMPORTANCE)
    return counts.filter("n > 1").join(template, ["host", "path"]).select("host", "node")


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page."""
    once = stored(_read_once(pages, id_col, url_col, html_col), "pages_read")
    # A variant on very many pages meets them in many tasks.
    parts = F.explode(F.sequence(F.lit(0), F.lit(VARIANT_PARTS - 1)))
    template = unimportant_variants(once).withColumn("part", parts)
    spans = F.explode(F.arrays_zip("nodes", "starts", "ends")).alias("span")
    cut = (
        once.select("row", "host", spans)
        .select("row", "host", F.col("span.nodes").alias("node"), F.struct("span.starts", "span.ends").alias("span"))
        .withColumn("part", (F.xxhash64("row") % VARIANT_PARTS + VARIANT_PARTS) % VARIANT_PARTS)
        .join(template, ["host", "node", "part"])
        .groupBy("row")
        .agg(F.collect_list("span").alias("spans"))
    )
    # Written first: where few pages are cut, the texts then need no shuffle to meet their cuts.
    cut = stored(cut, "page_cuts")

    def per_batch(batch: pa.RecordBatch) -> dict:
        texts = []
        for whole, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            text = without(whole, [(span["starts"], span["ends"]) for span in spans]) if spans else whole
            texts.append(text if len(text) >= MIN_LEFT * len(whole) else whole)
        return {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())}

    matched = once.join(cut, "row", "left").select("page_id", "url", "text", "spans")
    texts = map_batches(matched, per_batch, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
