"""Main text of web pages, found where the pages of a host agree it stands.

First every page names its likely container: the outermost element beside which
only short texts in elements of their own stand, written as a path of tags and
classes with numbers left out.  An element that is called an article, or that
holds text directly, is never taken apart, nor is a list or a table.  Spark adds
up the votes per host, weighted by the text they stand for.  Then every page is
read again and gives the text of the elements on its host's winning path; a page
without that path uses its own container.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments do not count as text.  Tags say so for certain, but for the
header and footer of an article, which belong to it.  Classes and ids are only a
hint, as ``category-social`` can mark an article about networks: they are not
followed where the main part of the page would go with them.

A null or empty html gives an empty text.  Pages whose address has no host
vote together.  Repeated rows are pages of their own; other columns are
ignored.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm.tables import map_texts, written
from dockwise.session import table_path

MOST = 0.6  # share of the text that an element needs if short texts beside it are left out
CONTENT_WORDS = 5  # a block of so many words is content, and so is a title
TITLES = {"h1", "h2"}
WHOLE = set("ul ol dl table figure details".split())  # parts of an article, never its container

TOKEN = re.compile(r"""<!--.*?(?:--!?>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")

RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "noembed", "noframes", "xmp"}
SKIPPED = RAW | set("head nav aside form button select template svg canvas audio video object dialog menu".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end a block of text; those of the second group also hold blocks.
BREAKS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption address summary hr tr td th legend".split())
HOLDERS = set("html body main article section header footer div ul ol dl table thead tbody tfoot figure details fieldset center hgroup".split())

BLOCKS = HOLDERS | BREAKS | SKIPPED
LISTS = set("ul ol menu".split())
CELLS = set("td th caption table".split())
TABLE_PARTS = set("html body table thead tbody tfoot tr td th caption".split())
TABLE_STOPS = {"table"}
IN_HEAD = RAW | set("html head base link meta template".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())

MAIN = {"main", "article"}

# Words in a class, id or role that mark what is not part of an article.  Where an element of the
# first kind holds most of the page's text, the word may be the article's subject or its place.
PLACES = set(
    """banner banners promo promos promotion sidebar sidebars rail menu menus nav navbar navigation breadcrumb breadcrumbs
    pagination pager toolbar header masthead footer colophon notice notices alert alerts signup login search social share
    sharing related recommended recommendations sponsor sponsored sponsors widget widgets contentinfo complementary""".split()
)
COMMENTS = set("comment comments commentlist disqus reply replies respond discussion".split())
NEVER_ARTICLES = COMMENTS | set(
    """ad ads advert adverts advertisement advertisements advertising adsense adslot cookie cookies consent gdpr popup modal
    overlay newsletter subscribe subscription hidden""".split()
)
# Words for an article itself; ``entry-header`` is its title, and nothing inside it is taken apart.
ARTICLES = set("article post entry story hentry blogpost".split())
SAYS_WHAT_FOLLOWS = {"has", "with", "no", "without", "category", "tag", "type", "format"}


def words_of(attributes: str) -> Iterator[list[str]]:
    """The words of each class, id and role."""
    for name, *values in ATTRIBUTE.findall(attributes):
        if name.lower() in ("class", "id", "role"):
            for part in "".join(values).lower().split():
                yield re.split(r"[^a-z]+", part)


def unwanted(tag: str, attributes: str, stack: list[tuple[str, int]]) -> set[str]:
    """Words that put an element in ``stack`` outside the article; its own tag if that alone decides."""
    if tag in SKIPPED:
        return {tag}
    found: set[str] = set()
    if tag in ("html", "body") or tag in MAIN or not attributes and tag not in ("header", "footer"):
        return found
    in_article = any(t in MAIN for t, _ in stack)
    if tag in ("header", "footer") and not in_article:
        return {tag}
    for name, *values in ATTRIBUTE.findall(attributes):
        if name.lower() == "hidden" or name.lower() == "aria-hidden" and "".join(values).lower() == "true":
            return {tag}
    for words in words_of(attributes):
        if words[0] not in SAYS_WHAT_FOLLOWS:
            titles = {"header"} if in_article or not ARTICLES.isdisjoint(words) else set()
            found |= (PLACES | NEVER_ARTICLES).intersection(words) - titles
    return found


def step(tag: str, attributes: str) -> str:
    """One step of a path: the tag and its classes, with numbers left out."""
    classes = next(("".join(v) for n, *v in ATTRIBUTE.findall(attributes) if n.lower() == "class"), "") if attributes else ""
    return ".".join([tag, *(re.sub(r"\d+", "#", c) for c in sorted(classes.split()))])


def implied_ends(tag: str, last: str) -> Iterator[tuple[set[str], set[str]]]:
    """What the start of ``tag`` closes though it has no end tag: (elements, elements at which to stop looking)."""
    if last == "head" and tag not in IN_HEAD:
        yield {"head"}, set()
    if tag == "body":
        yield {"head"}, set()
    if tag in BLOCKS and tag not in RAW:
        yield {"p"}, BLOCKS
    if tag in HEADINGS and last in HEADINGS:
        yield {last}, set()
    if tag == "li":
        yield {"li"}, BLOCKS - {"div", "p", "address"}
    elif tag in ("dt", "dd"):
        yield {"dt", "dd"}, BLOCKS - {"div", "p", "address"}
    elif tag in ("td", "th"):
        yield {"td", "th"}, {"table", "tr"}
    elif tag == "tr":
        yield {"tr"}, TABLE_STOPS
    elif tag in ("thead", "tbody", "tfoot"):
        yield {"thead", "tbody", "tfoot"}, TABLE_STOPS
    elif tag in ("a", "option"):
        yield {tag}, BLOCKS


def blocks(page: str | None) -> tuple[list[tuple[int, str, bool]], list[tuple[int, str]]]:
    """(element, text, whether it is content) of every block in page order, and (parent element, path) of every element."""
    page = page or ""
    elements = [(-1, "")]
    stack: list[tuple[str, int]] = [("", 0)]  # open tags, each with the element its text belongs to
    out: list[tuple[int, str, bool]] = []
    part: list[str] = []
    skip = at = 0  # height of the stack at the unwanted element the reader is in
    doubted: dict[int, set[str]] = {}

    def end_block() -> None:
        text = " ".join(html.unescape("".join(part)).split())
        part.clear()
        if text:
            out.append((stack[-1][1], text, stack[-1][0] in TITLES or text.count(" ") >= CONTENT_WORDS - 1))

    def leave(ends: set[str], stops: set[str]) -> None:
        """Close the open elements down to the last of ``ends`` before one of ``stops``."""
        nonlocal skip
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in ends:
                del stack[i:]
                break
            if stack[i][0] in stops:
                break
        if len(stack) < skip:
            skip = 0

    while True:
        found = TOKEN.search(page, at)
        text = page[at : found.start() if found else len(page)]
        if skip and stack[-1][0] == "head" and text.strip():
            leave({"head"}, set())
        if not skip:
            part.append(text)
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            if not skip and (tag in HOLDERS or tag in BREAKS):
                end_block()
            leave({tag}, TABLE_STOPS if tag in TABLE_PARTS else CELLS | LISTS if tag == "li" else CELLS if tag in BLOCKS else BLOCKS)
            continue
        if not skip and (tag in HOLDERS or tag in BREAKS or tag in SKIPPED):
            end_block()
        for ends, stops in implied_ends(tag, stack[-1][0]):
            leave(ends, stops)
        words = set() if skip or tag in VOID else unwanted(tag, attributes, stack)
        outside = bool(words) and (tag in words or tag not in HOLDERS)
        if tag in RAW:
            close = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif tag in VOID:
            if tag == "br" and not skip:
                part.append(" ")
        elif attributes.endswith("/") and (skip or outside or tag not in HOLDERS):
            continue
        elif outside or skip or tag not in HOLDERS:
            stack.append((tag, stack[-1][1]))
            if outside:
                skip = len(stack)
        else:
            parent = stack[-1][1]
            if words:
                doubted[len(elements)] = words
            elements.append((parent, f"{elements[parent][1]}>{step(tag, attributes)}"))
            stack.append((tag, len(elements) - 1))
    end_block()
    return (without_doubted(out, elements, doubted) if doubted else out), elements


def tag_of(elements: list[tuple[int, str]], number: int) -> str:
    return elements[number][1].rpartition(">")[2].partition(".")[0]


def without_doubted(
    found: list[tuple[int, str, bool]], elements: list[tuple[int, str]], doubted: dict[int, set[str]]
) -> list[tuple[int, str, bool]]:
    """The blocks outside those elements whose classes rightly say that they are no part of the article."""
    content, main, article = [0] * len(elements), [False] * len(elements), [False] * len(elements)
    for element, text, counts in found:
        content[element] += len(text) * counts
    under = [False] * len(elements)
    plain = False  # whether an article stands outside all doubted elements
    for number in range(1, len(elements)):
        tag = tag_of(elements, number)
        main[number], article[number] = tag == "main", tag in MAIN
        under[number] = under[elements[number][0]] or number in doubted
        plain |= article[number] and not under[number]
    for number in range(len(elements) - 1, 0, -1):
        parent = elements[number][0]
        content[parent] += content[number]
        main[parent] |= main[number]
        article[parent] |= article[number]
    gone = [False] * len(elements)
    for number in range(1, len(elements)):
        words = doubted.get(number, set())
        most = 2 * content[number] > content[0] and words.isdisjoint(NEVER_ARTICLES)
        needed = main[number] or not plain and (most or article[number] and words.isdisjoint(COMMENTS))
        gone[number] = gone[elements[number][0]] or bool(words) and not needed
    return [block for block in found if not gone[block[0]]]


def container(found: list[tuple[int, str, bool]], elements: list[tuple[int, str]]) -> tuple[str, int]:
    """(path, characters) of the outermost element beside which no content stands."""
    own, size, content = [0] * len(elements), [0] * len(elements), [0] * len(elements)
    for element, text, counts in found:
        own[element] += len(text)
        content[element] += len(text) * counts
    for number in range(len(elements) - 1, 0, -1):
        size[number] += own[number]
        size[elements[number][0]] += size[number]
        content[elements[number][0]] += content[number]
    size[0] += own[0]
    best, whole = 0, False
    for number in range(1, len(elements)):  # parents come before their children
        parent, path = elements[number]
        if parent != best or whole or tag_of(elements, number) in WHOLE:
            continue
        beside = content[number] == content[best] and size[number] > MOST * size[0] and not own[best]
        if size[number] == size[best] or beside:
            best = number
            last = path.rpartition(">")[2]
            whole = not (MAIN | ARTICLES).isdisjoint(re.split(r"[^a-z]+", last.lower()))
    return elements[best][1], size[best]


def text_under(found: list[tuple[int, str, bool]], elements: list[tuple[int, str]], path: str) -> str:
    """Text of the elements on ``path``, joined in page order."""
    inside = [p == path for _, p in elements]
    for number in range(1, len(elements)):
        inside[number] |= inside[elements[number][0]]
    return " ".join(text for element, text, _ in found if inside[element])


def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, path, weight), added up per batch."""
    for batch in batches:
        total: dict[tuple[str, str], int] = defaultdict(int)
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
            path, size = container(*blocks(page.as_py()))
            if size:
                total[host, path] += size
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([h for h, _ in total], pa.string()),
                pa.array([p for _, p in total], pa.string()),
                pa.array(list(total.values()), pa.int64()),
            ],
            names=["host", "path", "weight"],
        )


def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, path in zip(batch.column(2), batch.column(3).to_pylist()):
            found, elements = blocks(page.as_py())
            text = text_under(found, elements, path) if path is not None else ""
            texts.append(text or text_under(found, elements, container(found, elements)[0]))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) per page."""
    host = "coalesce(lower(regexp_extract(url, '^[^/]*//([^/?#]*)', 1)), '')"
    rows = pages.selectExpr("page_id", "CAST(url AS STRING) AS url", "CAST(html AS STRING) AS html", f"{host} AS host")
    # One row per host, so Spark can pick the join by its size; pages are not dealt out by host.
    winners = written(
        rows.select("host", "html")
        .transform(map_texts, votes, "host string, path string, weight bigint")
        .groupBy("host", "path")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("host")
        .agg(F.expr("max_by(path, struct(weight, path)) AS path")),
        "host-paths",
    )
    return (
        rows.join(winners, "host", "left")
        .select("page_id", "url", "html", "path")
        .transform(map_texts, extract, f"page_id {dict(rows.dtypes)['page_id']}, url string, text string")
    )


def run_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text and its length."""
    found = main_texts(spark.read.parquet(table_path(data_dir, "pages")))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
