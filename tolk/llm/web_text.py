"""Main text of web pages, with the pages of a host agreeing on where it stands.

Every page votes for the container that holds most of its text outside menus, adverts and the
like. A container is named by its tag-class path without digits and without the page's own ids. The
votes are summed per host, and each page is then read again with the container that won its host;
a page that has too little of its text there falls back on its own vote. Text outside the container,
such as a headline or a further section, belongs to the page as well, unless the host's pages
repeat it word for word around different articles.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tolk.llm.common import read_table, stored, text_chunks
from tolk.operators.snapshot import bounded_broadcast

# Elements whose text is never part of an article.
SKIPPED_TAGS = frozenset("script style noscript template head title nav header footer aside button select textarea "
                         "iframe svg object dialog menu".split())
# Words in a class, id or role that mark such elements as well.
SKIPPED_NAMES = frozenset("ad ads advert adverts advertisement sponsored banner promo comment comments disqus sidebar menu nav "
                          "navigation navbar breadcrumb breadcrumbs header footer cookie cookies consent notice popup modal "
                          "newsletter subscribe share sharing social related recommended widget".split())
# These may hold more text than the article, so their size doesn't tell that they wrap it.
LONG_NAMES = frozenset("comment comments disqus related recommended".split())
# After or before these words a name tells of the layout around an element: with-sidebar, comments-open.
LAYOUT_BEFORE, LAYOUT_AFTER = frozenset("with without has no".split()), frozenset("open closed on off enabled disabled".split())
# A header with one of these words before it is the article's own: entry-header.
OWN_HEADERS = frozenset("entry post article content page story section".split())
CONTAINERS = frozenset("html body main article section div td table tbody tr center".split())
# What a page's head may hold; anything else ends a head whose end tag is left out.
HEAD_TAGS = frozenset("head title style script noscript template meta link base".split())
BLOCKS = CONTAINERS | SKIPPED_TAGS | frozenset(
    "form p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption address hr br thead tfoot th caption "
    "details summary fieldset legend".split())
VOID = frozenset("br hr img input meta link area base col embed source track wbr".split())
# A container may leave this share of the page's text outside and still be preferred to a wider one.
OUTSIDE = 0.3
# So many pages of a host must repeat a text around their articles before it counts as the host's frame.
FRAME_PAGES = 3


@functools.lru_cache(1 << 12)
def _mark(names: str, in_article: bool) -> int:
    """2 if a whole word of ``names`` marks an element as no part of an article, 1 if a part of a longer word does, else 0."""
    mark = 0
    for word in names.lower().split():
        parts = re.split("[_-]+", word)
        for before, part, after in zip(["", *parts], parts, [*parts[1:], ""]):
            own_header = part == "header" and (in_article or before in OWN_HEADERS)
            if part in SKIPPED_NAMES and before not in LAYOUT_BEFORE and after not in LAYOUT_AFTER and not own_header:
                mark = max(mark, 2 if len(parts) == 1 or part in LONG_NAMES else 1)
    return mark


@dataclass
class _Part:
    """An element that is marked by its name, a form, or a main or article element."""

    tag: str
    parent: int
    mark: int
    in_article: bool
    size: int = 0
    main: bool = False  # is or holds a main element
    longest: bool = False  # is or holds the longest article


class _Page(HTMLParser):
    """Collects the text under each container path; inline tags neither split words nor nest."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, str, bool, int]] = [("", "", False, 0)]  # tag, container path, skipped, part
        self.parts = [_Part("", 0, 0, False)]
        self.found: list[tuple[str, str, int]] = []  # path, text and part, a space at each block's edge

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_TAGS:
            self._end_head()
        if tag not in BLOCKS:
            return
        _, path, skipped, part = self.stack[-1]
        self.found.append((path, " ", 0))
        if tag in VOID:
            return
        if self.stack[-1][0] == "p" or tag == self.stack[-1][0] in ("li", "dt", "dd", "tr", "td", "th"):
            self.stack.pop()  # these end where the next block begins
            _, path, skipped, part = self.stack[-1]
        names = {name: value or "" for name, value in attrs}
        words = " ".join(names.get(n, "") for n in ("class", "id", "role"))
        in_article = self.parts[part].in_article
        own_header = tag == "header" and (in_article or any(f"{w}-header" in words.lower().split() for w in OWN_HEADERS))
        skipped = skipped or tag in SKIPPED_TAGS and not own_header
        mark = 0 if skipped or tag in ("html", "body", "main") else _mark(words, in_article)
        if in_article and tag not in ("div", "ul", "ol"):
            mark = max(0, 2 * mark - 2)  # part of a name, such as social-history, may tell of the subject there
        mark = max(mark, int(tag == "form" and not skipped))
        if not skipped and (mark or tag in ("main", "article")):
            self.parts.append(_Part(tag, part, mark, in_article or not mark, main=tag == "main"))
            part = len(self.parts) - 1
        if tag in CONTAINERS:
            first = re.sub(r"\d+", "", (names.get("class", "").split() or [""])[0])
            path = f"{path}/{tag}.{first}" if first else f"{path}/{tag}"
        self.stack.append((tag, path, skipped, part))

    def _end_head(self) -> None:
        """Leave an open head."""
        if self.stack[-1][0] == "head":
            self.stack.pop()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash doesn't close an HTML element

    def handle_endtag(self, tag: str) -> None:
        if tag not in BLOCKS:
            return
        self.found.append((self.stack[-1][1], " ", 0))
        for k in range(len(self.stack) - 1, 0, -1):
            if self.stack[k][0] == tag:
                del self.stack[k:]
                return
            if self.stack[k][0] in CONTAINERS and tag not in CONTAINERS | SKIPPED_TAGS:
                return  # an end tag from inside doesn't close the container around it

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        _, path, skipped, part = self.stack[-1]
        if not skipped:
            self.found.append((path, data, part))
            self.parts[part].size += len(data.strip())

    def runs(self) -> list[tuple[str, str]]:
        """Path and text of all runs but those in marked elements.

        A marked element counts as a wrapper, and its text is kept, if it holds a main element. It also does if
        it holds the longest article or most of the page's text; one marked by a whole word needs both.
        """
        parts = self.parts
        for part in reversed(parts[1:]):
            parts[part.parent].size += part.size
        articles = [part for part in parts if part.tag == "article" and not part.mark]
        if articles:
            max(articles, key=lambda part: part.size).longest = True
        for part in reversed(parts[1:]):
            parts[part.parent].main |= part.main
            parts[part.parent].longest |= part.longest
        kept = [True]
        for part in parts[1:]:
            most = 2 * part.size > parts[0].size
            kept.append(kept[part.parent] and (part.main or part.longest + most >= part.mark))
        return [(path, text) for path, text, part in self.found if kept[part]]


def page_runs(html: str) -> list[tuple[str, str]]:
    """Container path and text of each run outside skipped elements, in page order."""
    page = _Page()
    page.feed(html)
    page.close()
    return page.runs()


def _inside(path: str, container: str) -> bool:
    return path == container or path.startswith(f"{container}/")


def _enclosing(path: str) -> str:
    """The outermost main or article element around a container, else the container itself."""
    found = re.match(r".*?/(?:main|article)(?:\.[^/]*)?(?=/|$)", path)
    return found[0] if found else path


def best_container(runs: list[tuple[str, str]]) -> tuple[str | None, int]:
    """The deepest container that holds most of the page's text, or the article around it, and how many characters it holds."""
    own: dict[str, int] = {}
    for path, text in runs:
        own[path] = own.get(path, 0) + len(text.strip())
    held: dict[str, int] = {}
    for path, n in own.items():
        while path:
            held[path] = held.get(path, 0) + n
            path = path.rpartition("/")[0]
    total = sum(own.values())
    enough = [(path.count("/"), n, path) for path, n in held.items() if n and n >= (1 - OUTSIDE) * total]
    if not enough:
        return None, 0
    path = _enclosing(max(enough)[2])
    return path, held[path]


def holds_enough(runs: list[tuple[str, str]], container: str) -> bool:
    """Whether ``container`` leaves no more of the page's text outside than a page's own vote may."""
    sizes = [(len(text.strip()), _inside(path, container)) for path, text in runs]
    held = sum(n for n, inside in sizes if inside)
    return held > 0 and held >= (1 - OUTSIDE) * sum(n for n, _ in sizes)


def container_text(runs: list[tuple[str, str]], container: str | None, frame: Collection[str] | None = None) -> str:
    """The text under ``container`` (None: the whole page) with white space turned into single spaces.

    With a ``frame``, text outside the container is left out only if its path is in the frame.
    """
    return " ".join("".join(text for path, text in runs if container is None or _inside(path, container)
                            or frame is not None and path not in frame).split())


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def page_votes(html: str) -> list[tuple[str, int, int | None, int | None]]:
    """The page's container and its size, then each path with text outside; these with digests of their text and of the article."""
    runs = page_runs(html)
    container, n = best_container(runs)
    if container is None:
        return []
    outside: dict[str, list[str]] = {}
    for path, text in runs:
        if not _inside(path, container):
            outside.setdefault(path, []).append(text)
    texts = {path: " ".join("".join(parts).split()) for path, parts in outside.items()}
    article = _digest(container_text(runs, container)) if any(texts.values()) else None
    return [(container, n, None, None), *((path, 0, _digest(text), article) for path, text in texts.items() if text)]


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in text_chunks(batch, "text"):
            votes = [(host, *vote) for host, html in zip(part.column("host").to_pylist(), texts.to_pylist()) for vote in page_votes(html)]
            columns = list(zip(*votes)) or [()] * 5
            yield pa.record_batch({name: pa.array(column, kind) for name, column, kind in zip(
                ("host", "path", "weight", "said", "article"), columns, (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()))})


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, pages in text_chunks(batch, "text"):
            out = []
            for html, path, frame in zip(pages.to_pylist(), part.column("path").to_pylist(), part.column("frame").to_pylist()):
                runs = page_runs(html)
                if path is None or not holds_enough(runs, path):
                    path = best_container(runs)[0]
                out.append(container_text(runs, path, frozenset(frame or ())))
            yield pa.record_batch({"id": part.column("id"), "url": part.column("url"), "text": pa.array(out, pa.string())})


def extract_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The id and url columns, ``text`` and ``n_chars`` (code points) for every page.

    Null pages and pages without an article have an empty text. Pages whose url names no host vote
    together. Ids and urls may be null or repeat.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), host.alias("host"),
                        F.col(html_column).alias("text"))
    votes = rows.select("host", "text").mapInArrow(_votes, "host string, path string, weight long, said long, article long")
    repeated = ((F.count("said") >= FRAME_PAGES) & (F.min("said") == F.max("said")) & (F.min("article") < F.max("article")))
    paths = (votes.groupBy("host", "path").agg(F.sum("weight").alias("weight"), repeated.alias("repeated"))
             .groupBy("host").agg(F.max_by("path", F.struct("weight", "path")).alias("path"),
                                  F.collect_list(F.when(F.col("repeated"), F.col("path"))).alias("frame")))
    paths = bounded_broadcast(stored(paths))  # or else all pages would be shuffled for one small row per host
    kind = dict(rows.dtypes)["id"]
    texts = rows.join(paths, "host", "left").select("id", "url", "path", "frame", "text").mapInArrow(
        _texts, f"id {kind}, url string, text string")
    return texts.select(F.col("id").alias(id_column), F.col("url").alias(url_column), "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_pages(read_table(spark, location, "pages"))
