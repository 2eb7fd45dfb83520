"""The main text of web pages, without the parts that a site repeats around it."""

from __future__ import annotations

import html as entities
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.llm import arrays, tables
from sitepulse.sources.raw import read_table

#: Nothing that was matched is tried again in other ways, so broken markup takes no longer than any other.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^'">]++)*+)>""", re.S)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACE = re.compile(r"[\s\xa0]+")
#: Elements whose content isn't markup.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img br".split())
#: Elements that never hold the main text.
_ASIDE = {"nav", "aside", "button", "select", "dialog", "menu", "head", "svg", "canvas", "object", "audio", "video"} | _RAW
#: Whole names in class, id and role of parts that aren't the main text even inside an article: adverts, and comments and forms.
_ADVERT = re.compile(r"ads?|adverts?|advertisements?|adsbygoogle|ad[-_](?:slot|unit|banner|container|wrapper)", re.I)
_REPLY = re.compile(r"comments|comment-?list|comments-area|comment-section|disqus_thread|(?:comment|login|search|newsletter|contact)-?form", re.I)
#: Names of parts around an article; inside one they may name anything.
_AROUND = re.compile(
    r"(?:(?:site|global|main|top)[-_])?(?:header|footer|nav|navbar|navigation|menu|sidebar|breadcrumbs?|masthead|toolbar)|(?:cookie|gdpr|privacy|consent)[-_](?:notice|banner|bar|consent|popup|message)|"
    r"advertising|banner|sponsor(?:s|ed)?|promo|cookies?|consent|notice|gdpr|popup|modal|overlay|newsletter|subscribe|widget|comment|respond|replies|disqus|share|sharing|social|related|recommended|"
    r"pagination|pager|login|search|contentinfo|complementary", re.I)
#: Elements whose names say nothing of the kind.
_NAMED_FREELY = set("html body main article h1 h2 h3 h4 h5 h6 thead tbody tfoot tr th caption pre figure figcaption".split())
#: An open element of the first kind ends where one of the second begins.
_ENDS = {"p": "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split(), "li": ["li"], "dt": ["dt", "dd"],
         "dd": ["dt", "dd"], "tr": ["tr"], "td": ["td", "th", "tr"], "th": ["td", "th", "tr"], "option": ["option"]}
#: The importance below which a part of a site's pages goes, and how much what lies in an element counts beside its layout if that is always the same.
LEAST_IMPORTANCE, INNER_SHARE = 0.3, 0.9
STYLES = "host string, page long, node long, content long"


def _elements(page: str) -> Iterator[tuple[str, object]]:
    """("open", (tag, label)), ("close", tag) and ("text", characters) in page order, each open element closed."""
    at, stack, last_tag = 0, [], page.rfind(">")
    comment = page.find("<!--", last_tag + 1)
    page = page[:comment] if comment >= 0 else page
    while True:
        m = _TOKEN.search(page, at) if at <= last_tag else None
        text = page[at:m.start() if m else len(page)]
        if text:
            yield "text", text
        if not m:
            break
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if tag in _EMPTY:
            if tag == "br":
                yield "text", " "
            elif tag == "hr":
                yield "break", None
        elif m[1]:
            if tag in stack:
                while stack:
                    last = stack.pop()
                    yield "close", last
                    if last == tag:
                        break
        else:
            while stack and (tag in _ENDS.get(stack[-1], ()) or (stack[-1] in _INLINE and tag not in _INLINE and any(tag in _ENDS.get(x, ()) for x in stack if x not in _INLINE))):
                yield "close", stack.pop()
            names = " ".join(next(filter(None, x), "") for x in _NAMES.findall(m[3])) if m[3] else ""
            yield "open", (tag, names)
            stack.append(tag)
            if tag in _RAW:
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
                yield "close", stack.pop()
    while stack:
        yield "close", stack.pop()


@lru_cache(1 << 14)
def _aside(tag: str, names: str, article: bool) -> int:
    """2 for an element without main text, 1 for one that has some only if an article lies in it, else 0."""
    own = [] if tag in _NAMED_FREELY else names.split()
    if tag in _ASIDE or (article and tag == "form") or any(_ADVERT.fullmatch(x) for x in own):
        return 2
    if tag in _INLINE:  # part of a sentence
        return 0
    if any(_REPLY.fullmatch(x) for x in own):
        return 2
    return int(not article and (tag in ("header", "footer", "form") or any(_AROUND.fullmatch(x) for x in own)))


def _read(page: str) -> tuple[list[tuple[str, bool, bool, int]], list[tuple[int, int, int, int]]]:
    """Blocks of text, and the page's elements as nodes of the site's style tree.

    With each block goes whether it lies in an article, whether in a part that belongs around one, and its
    node's number. A node has its parent's number, its place in the tree (the same on every page that has such
    an element there), its layout (the elements right in it, in order; 0 without any) and its own text (0 without
    any). An article is one node with its whole text; the page itself has no place, as it's no part of itself.
    """
    blocks, words, nodes = [], [], [[-1, 0, 0, 0]]
    stack: list[tuple[int, int, bool, bool]] = []  # node, left out, in an article, inline
    node, out, article = 0, 0, False
    alike: Counter[tuple[int, int]] = Counter()

    def end_block() -> None:
        if words:
            text = _SPACE.sub(" ", entities.unescape("".join(words))).strip()
            if text:
                blocks.append((text, article, out == 1, node))
                if out != 1:
                    nodes[node][3] = zlib.crc32(text.encode(), nodes[node][3]) or 1
            words.clear()

    for kind, value in _elements(page):
        if kind == "text":
            if out < 2:
                words.append(value)
        elif kind == "open":
            tag, names = value
            inline = tag in _INLINE
            if not inline:
                end_block()
            stack.append((node, out, article, inline))
            out = max(out, _aside(tag, names, article))
            if not (inline or article or out == 2 or tag in ("html", "body")):
                label = zlib.crc32(f"{tag} {names}".encode())
                alike[node, label] += 1
                nodes[node][2] = zlib.crc32(tag.encode(), nodes[node][2]) or 1
                nodes.append([node, hash((nodes[node][1], label, alike[node, label])) >> 2, 0, 0])  # numbers hash alike in all processes
                node = len(nodes) - 1
            article = article or tag in ("article", "main")
        else:
            if kind == "break" or not stack[-1][3]:
                end_block()
            if kind == "close":
                node, out, article, _ = stack.pop()
    end_block()
    return blocks, [tuple(x) for x in nodes]


def _repeated(nodes: list[tuple[int, int, int, int]], low: dict[int, tuple[float, float]]) -> list[bool]:
    """Whether each node's own text is a part that the site repeats.

    An element's importance is that of its layout and the mean of what lies in it, from the innermost out. The
    largest elements in which every text says little go or stay as a whole by it: a list of few words that each
    page arranges in its own way stays. Beside other text, a text that says little goes.
    """
    inside: list[list[float]] = [[] for _ in nodes]
    little, importance = [True] * len(nodes), [1.0] * len(nodes)
    for i in range(len(nodes) - 1, -1, -1):
        parent, place, layout, text = nodes[i]
        if text:
            own = low.get(2 * place)
            little[i] &= own is not None
            inside[i].append(own[0] if own else 1.0)
        if inside[i]:
            own, rest = low.get(2 * place + 1, (1.0, 0.0)) if layout else (0.0, 1.0)
            importance[i] = own + rest * sum(inside[i]) / len(inside[i])
            if parent >= 0:
                inside[parent].append(importance[i])
                little[parent] &= little[i]
    gone: list[bool | None] = [None]
    for i, (parent, place, _, _) in enumerate(nodes[1:], 1):
        gone.append(gone[parent] if gone[parent] is not None else importance[i] < LEAST_IMPORTANCE if little[i] else None)
    return [2 * x[1] in low if known is None else known for x, known in zip(nodes, gone, strict=True)]


def main_text(page: str | None, low: dict[int, tuple[float, float]] | None = None) -> str:
    """Blocks of the article, one a line; if none is marked, those of the whole page.

    ``low`` are the site's places of little importance (see ``site_styles``). Parts that they show to be
    repeated go, an article too if there is other text.
    """
    blocks, nodes = _read(page or "")
    gone = _repeated(nodes, low) if low else [False] * len(nodes)
    articles = [(text, around, gone[node]) for text, article, around, node in blocks if article]
    return "\n".join([text for text, around, repeated in articles if not (around or repeated)] or [text for text, _, repeated in articles if not repeated]
                     or [text for text, article, around, node in blocks if not (article or around or gone[node])] or [text for text, _, _ in articles])


def host_of(url: str):
    return F.lower(F.regexp_extract(url, r"^\s*[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def site_styles(pages: DataFrame) -> DataFrame:
    """Places of each host's pages that say little: host and ``low``, a list of place, importance and share.

    All pages of a host form one style tree. A text's importance is the entropy of
    its contents over the pages that have it: 1 if every page says something else
    there, 0 if all say the same. A layout's is the entropy of the ways in which pages
    arrange that element; the more ways there are, the less (``share``) what lies in
    the element counts beside it. Texts have even places, layouts odd ones. Pages with
    the same text count as one, so copies of a page don't make its text a repeated part.
    """
    kinds = (pa.string(), *[pa.int64()] * 3)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch, "html"):
                found = []
                for host, page in zip(part.column("host").to_pylist(), part.column("html").to_pylist(), strict=True):
                    blocks, nodes = _read(page or "")
                    whole = zlib.crc32("\n".join([text for text, article, around, _ in blocks if not around]).encode())
                    found += [(host, whole, 2 * place + odd, content) for _, place, *contents in nodes for odd, content in ((1, contents[0]), (0, contents[1])) if place and content]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found, strict=True) if found else [()] * 4, kinds, strict=True)], ["host", "page", "node", "content"])

    same = pages.where("host != ''").select("host", "html").mapInArrow(read, STYLES).distinct().groupBy("host", "node", "content").count()
    places = same.groupBy("host", "node").agg(F.sum("count").alias("n"), F.sum(F.col("count") * F.log("count")).alias("repeated"), F.count("*").alias("ways")).where("n > 1")
    entropy, share = 1 - F.col("repeated") / (F.col("n") * F.log("n")), F.pow(F.lit(INNER_SHARE), F.col("ways"))
    layout = F.col("node") % 2 != 0
    low = places.select("host", "node", F.when(layout, (1 - share) * entropy).otherwise(entropy).alias("importance"), F.when(layout, share).otherwise(0.0).alias("share"))
    return low.where(F.col("importance") < LEAST_IMPORTANCE).groupBy("host").agg(F.collect_list(F.struct("node", "importance", "share")).alias("low"))


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` to pages: the article's blocks, one a line.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and reader comments, known by their elements or by their
    names, and parts that a site repeats from page to page, as its style tree shows
    them. An article is such a part only as a whole and beside other text; its own header,
    footer, figures and sections stay, whatever their names.
    Character references are decoded, white space inside a block becomes one space.

    Null and empty pages have an empty text; pages without a host are read on
    their own. Unclosed and stray tags are allowed. An empty table gives an empty
    result. All columns are kept; pages must not already have ``text``.
    """
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"), F.coalesce(host_of("url"), F.lit("")).alias("host"), "html")
    low = tables.stored(site_styles(rows))  # mostly small: Spark then sends it to the pages, else the pages to it

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table([batch.column("row"), batch.column("row").field("html"), batch.column("low")], ["row", "html", "low"])
            for part in arrays.slices(table, "html"):
                text = [main_text(page, {x["node"]: (x["importance"], x["share"]) for x in own or ()}) for page, own in zip(part.column("html").to_pylist(), part.column("low").to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("row").combine_chunks(), pa.array(text, pa.string())], ["row", "text"])

    schema = T.StructType([T.StructField("row", T.StructType(pages.schema.fields)), T.StructField("text", T.StringType())])
    return rows.select("row", "host").join(low, "host", "left").select("row", "low").mapInArrow(read, schema).select("row.*", "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
