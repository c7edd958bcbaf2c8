"""Extract the main text of web pages by deducing each site's template.

Tokens of a template (an opening tag with its class and id, say) occur equally
often on each page of a site as the other tokens of the template do. So tokens
with the same occurrence vector over a site's pages form an equivalence class.
A vector is kept as the exclusive or of hashes of (page, count): one number,
summed up anywhere in any order, however many pages a site has. The classes that
span most pages of a site are its template. Its elements nest and divide a page
into slots; the slots whose text differs between pages are the article, unless
they are marked as something else.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.ordering import read_table

PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|object|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
SPACE = re.compile(r"\s+")
# Elements that hold others and are closed; their nesting is followed.
CONTAINERS = frozenset("html head body div section article main aside nav header footer form ul ol table dl figure details dialog menu button fieldset".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements, and words in classes, ids and roles, that mark what isn't the article.
ASIDE = frozenset("head nav header footer aside form menu button dialog fieldset".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus discussion footer header menu modal nav navbar navigation newsletter notice notices popup promo promoted promotion related replies respond share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget".split()
)
# Words that, beside one of those, still name a part of a page; "has-sidebar" names a state.
PART_WORDS = frozenset("area bar block bottom box container content entry global inner left links list main outer page post primary right secondary section site slot the top unit wrap wrapper".split())
MAIN = ("article", "main")


def pieces(page: str) -> Iterator[tuple[str, str, str]]:
    """(kind, name, text): kind is ``open``, ``close`` or ``text``; name adds class, id and role without digits."""
    for found in PIECE.finditer(page):
        closing, tag, rest, text = found.group(2), found.group(3), found.group(4), found.group(5)
        if text is not None:
            yield "text", "", text
        elif tag:
            tag = tag.lower()
            marks = sorted({re.sub(r"\d+", "", w) for m in NAMES.findall(rest) for w in "".join(m).lower().split()}) if rest else []
            yield "close" if closing else "open", ".".join([tag, *marks]), ""


def site_of(url: str):
    """The host of a URL column; pages without one form a site."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def blocks_of(page: str) -> tuple[list[tuple[str, int]], list[tuple[int, str]]]:
    """The page's containers as (name, parent), the page itself first, and its text blocks as (container, text)."""
    containers, blocks = [("", -1)], []
    stack, open_text = [("", 0)], []

    def close_block() -> None:
        if open_text:
            text = SPACE.sub(" ", html.unescape("".join(open_text))).strip()
            open_text.clear()
            if text:
                blocks.append((stack[-1][1], text))

    for kind, name, text in pieces(page):
        if kind == "text":
            open_text.append(text)
            continue
        tag = name.partition(".")[0]
        if tag in INLINE:
            if tag == "br":
                open_text.append(" ")
            continue
        close_block()
        if tag not in CONTAINERS:
            continue
        if kind == "close":
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if at:
                del stack[at:]
            continue
        containers.append((name, stack[-1][1]))
        stack.append((tag, len(containers) - 1))
    close_block()
    return containers, blocks


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for site, page, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            containers, blocks = blocks_of(text)
            counts = Counter(name for name, _ in containers[1:])
            own, whole = dict.fromkeys(counts, 0), [0] * len(containers)
            for at, block in blocks:
                data = block.encode("utf-8", "surrogatepass")
                if at:
                    own[containers[at][0]] = zlib.crc32(data, own[containers[at][0]])
                whole[at] = zlib.crc32(data, whole[at])
            for at in range(len(containers) - 1, 0, -1):
                above = containers[at][1]
                whole[above] = zlib.crc32(whole[at].to_bytes(4, "little"), whole[above])
            last = {name: whole[at] for at, (name, _) in enumerate(containers)}
            rows += [(site, page, name, count, own[name], last[name]) for name, count in counts.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["site", "page", "token", "count", "own", "whole"])


def site_templates(pages: DataFrame, share: float = 0.5) -> DataFrame:
    """(site, template): the containers of each site's largest valid equivalence classes.

    A class is valid if its tokens occur once on a page, as elements that nest
    do, and on more than ``share`` of the site's pages. Each container comes with
    whether its own text, and all text in it, differs between pages.
    """
    tokens = pages.select("site", "page", "html").mapInArrow(_count_tokens, "site string, page long, token string, count long, own long, whole long")
    vectors = tokens.groupBy("site", "token").agg(
        F.bit_xor(F.xxhash64("page", "count")).alias("vector"), F.count(F.lit(1)).alias("on"), F.max("count").alias("most"),
        (F.min("own") < F.max("own")).alias("own"), (F.min("whole") < F.max("whole")).alias("whole"),
    )
    classes = vectors.groupBy("site", "vector").agg(F.collect_list(F.struct("token", "own", "whole")).alias("tokens"), F.max("on").alias("on"), F.max("most").alias("most"))
    sizes = pages.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    valid = classes.join(sizes, "site").filter((F.col("most") == 1) & (F.col("on") > share * F.col("pages")))
    return valid.groupBy("site").agg(F.flatten(F.collect_list("tokens")).alias("template"))


def _is_marked(name: str, inside: bool) -> bool:
    """Whether a container's tag, classes, id or role say that it isn't the article; ``inside`` an article, headers and discussions belong to it."""
    tag, *marks = name.split(".")
    if tag in ("html", "body", *MAIN):
        return False
    if tag in ASIDE:
        return not (inside and tag == "header")
    for mark in marks:
        words = {w for w in re.split(r"[^a-z]+", mark) if w}
        if words & ASIDE_WORDS and words <= ASIDE_WORDS | PART_WORDS and not (inside and tag == "section" and mark == "discussion"):
            return True
    return False


def main_text(page: str, template: dict[str, tuple[bool, bool]]) -> str:
    """The text blocks of the article's slots, two line ends between them.

    A slot belongs to the innermost element of the template around it. Those
    whose text differs between the site's pages are the article's; where none
    does, as on a site's only page, all are. Elements marked as something else
    are left out, but not a wrapper that has the whole article in it.
    """
    containers, blocks = blocks_of(page)
    slot, inside, marked = [0], [False], set()
    for at, (name, above) in enumerate(containers[1:], 1):
        slot.append(at if name in template else slot[above])
        if _is_marked(name, inside[above]):
            marked.add(at)
        inside.append(inside[above] or name.partition(".")[0] in MAIN)

    def outermost_mark(at: int) -> int:
        found = 0
        while at > 0:
            found = at if at in marked else found
            at = containers[at][1]
        return found

    nested = {slot[at] for at, _ in blocks if at != slot[at]}
    varies = lambda at: template[containers[at][0]][0] or at in nested and template[containers[at][0]][1] if at else True
    while True:
        shown = [(at, text) for at, text in blocks if not outermost_mark(at)]
        if any(inside[at] for at, _ in shown) or shown and not any(inside[at] for at, _ in blocks):
            break
        # The article can only be in a wrapper: a marked element around unmarked elements of the template.
        hidden = [at for at, _ in blocks if slot[at] not in marked and (inside[at] or not any(inside))]
        wrappers = {m for m in map(outermost_mark, hidden) if m and containers[m][0].partition(".")[0] not in ASIDE - {"form"}}
        if not wrappers:
            break
        marked -= wrappers
    chosen = [text for at, text in shown if varies(slot[at])]
    return "\n\n".join(chosen or [text for _, text in shown])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        templates: dict[tuple, dict[str, tuple[bool, bool]]] = {}
        texts = []
        for page, tokens in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
            key = tuple((t["token"], t["own"], t["whole"]) for t in tokens or ())
            if key not in templates:
                templates[key] = {token: (own, whole) for token, own, whole in key}
            texts.append(main_text(page, templates[key]))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page", "url", "text"])


def extract_main_text(df: DataFrame, key: str, url: str, page: str) -> DataFrame:
    """(key, url, text) for every row: the page's main text, empty if it has none.

    ``key`` is an integer. Null pages are empty; null urls form one site.
    Repeated rows come back as often. Markup that isn't closed ends with its
    page. Other columns are left out.
    """
    pages = df.select(F.col(key).cast("long").alias("page"), F.col(url).alias("url"), F.coalesce(F.col(page), F.lit("")).alias("html")).withColumn("site", site_of("url"))
    joined = pages.join(site_templates(pages), "site", "left").select("page", "url", "html", "template")
    return joined.mapInArrow(_extract, "page long, url string, text string").withColumnsRenamed({"page": key, "url": url})


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    found = extract_main_text(read_table(spark, data_dir, "pages"), "page_id", "url", "html")
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
