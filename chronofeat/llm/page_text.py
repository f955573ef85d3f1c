"""Main text of web pages: the best-scoring stretch of words and tags.

A page is read as a sequence of words and tags. Words score positive, by how
often words inside the same kind of element, and inside elements of the same
class, belong to the main text; tags score negative, the more so the rarer they
are within it. Menus, adverts and the like are set aside by their names. One pass
finds the stretch with the highest sum. The scores are learned from pages that
mark their main text themselves, with an ``article`` or ``main`` element; on these
pages, the marked text is taken.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from math import log
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofeat.llm.frames import without

#: Comments and elements whose content is not text; other tags with their attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|svg|textarea|title|select|button)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?][^>]*+>",
    re.IGNORECASE | re.DOTALL,
)
INLINE = frozenset("a abbr b bdi bdo br cite code data dfn em font i img kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are set aside wherever they stand.
ASIDE_ELEMENTS = frozenset("aside dialog footer form menu nav".split())
COMMENT_WORDS = frozenset("comment comments disqus replies".split())
#: A class, id or role sets its element aside if its last word is one of these, not counting ``PLACE_WORDS`` after it.
ASIDE_WORDS = COMMENT_WORDS | frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertisements advertising banner consent cookie cookies footer masthead menu nav navbar navigation"
    " newsletter notice popup promo promos promoted promotion promotions related share sidebar social sponsor sponsored sponsors".split()
)
PLACE_WORDS = frozenset(
    "area articles bar block bottom box button buttons container content inner item items left link links list main media mobile outer posts primary"
    " right secondary section slot sub thread top unit widget wrap wrapper".split()
)
#: First words of names that tell of something elsewhere on the page, like ``has-sidebar``.
TELLING_WORDS = frozenset("has hide is no show with without".split())
NAMES = re.compile(r"(?<!\S)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
CLASSES = re.compile(r"(?<!\S)class\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
MARKED = ("article", "main")
#: The least a word is worth and the most a tag costs, so that no kind of element ever cuts a text apart.
LEAST_WORTH, HIGHEST_COST = 0.2, 0.5
UNSEEN_TAG = log(0.5) / 2
#: The same for the classes around a word. A class seen only outside of main texts leaves its words next to nothing.
LEAST_CLASS_WORTH = 0.02
#: Elements that are counted by name; all others count together.
ELEMENTS = INLINE | VOID | ASIDE_ELEMENTS | frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure frameset h1 h2 h3 h4 h5 h6 head header hgroup html"
    " legend li main noframes object ol optgroup option p pre rp rt ruby section summary table tbody td tfoot th thead tr ul video audio canvas".split()
)
#: Classes are counted by a hash of their names, so the table of scores has a fixed size on any crawl.
CLASS_BUCKETS = 1 << 16
PAGE_COLUMNS = ("text", "n_chars")


@lru_cache(maxsize=1000)
def aside_words(attributes: str) -> frozenset[str]:
    """Words of the classes, ids and roles that set an element aside; none if it stays."""
    found: set[str] = set()
    for name in " ".join(map("".join, NAMES.findall(attributes))).lower().split():
        words = re.findall(r"[^\W\d_]{2,}", name)
        while words and words[-1] in PLACE_WORDS:
            words.pop()
        if words and words[-1] in ASIDE_WORDS and words[0] not in TELLING_WORDS:
            found.add(words[-1])
    return frozenset(found)


@lru_cache(maxsize=1000)
def class_kind(attributes: str) -> str:
    """What the words in an element of these classes count as; empty if it has none."""
    names = CLASSES.search(attributes)
    if names is None:
        return ""
    # Numbers mostly number things, as in post-17.
    names = re.sub(r"\d+", "0", " ".join(sorted("".join(filter(None, names.groups())).lower().split())))
    return f"class {crc32(names.encode(errors='replace')) % CLASS_BUCKETS}" if names else ""


Part = tuple[str, str, str, str, bool]


def read_page(page: str) -> list[Part]:
    """(tag or "", text before it, innermost open element, kind of the classes around it, whether it is set aside), in page order.

    Some pages wrap all they have in a form, or in an element named like a
    sidebar. So an element stays if it holds all ``article`` and ``main``
    elements of the page or, where there are none, most of the words outside
    of links; readers' comments may well outnumber the text and never stay for
    their words.
    """
    open_: list[str] = []
    kinds: list[str] = [""]  # of the classes around, for the page and each open element
    parts: list[tuple[str, str, str, str]] = []
    named: list[list] = []  # first and last part of each element to set aside, and whether it holds comments
    pending: list[tuple[int, list]] = []  # those still open, with their depth
    marks: list[int] = []
    plain = [0]  # words outside of links before each part
    at, link = 0, False
    for match in MARKUP.finditer(page):
        inner = open_[-1] if open_ else ""
        name = (match["name"] or "").lower()
        text = page[at : match.start()]
        parts.append((match["close"] + name if name else "", text, inner, kinds[-1]))
        plain.append(plain[-1] + (0 if link else len(text.split())))
        at = match.end()
        if not name or name in VOID:
            continue
        if name == "a":
            link = not match["close"]
        if not match["close"]:
            if name in MARKED:
                marks.append(len(parts))
            if not match["rest"].endswith("/"):
                open_.append(name)
                kinds.append((match["rest"] and class_kind(match["rest"])) or kinds[-1])
                words = aside_words(match["rest"]) if match["rest"] and name not in ("html", "body", *MARKED) else ()
                # A header within the main text holds its title; any other one is the site's.
                if words or name in ASIDE_ELEMENTS or (name == "header" and not set(MARKED) & set(open_)):
                    named.append([len(parts), None, bool(COMMENT_WORDS & set(words))])
                    pending.append((len(open_), named[-1]))
        elif name in open_:
            while open_.pop() != name:
                pass
            del kinds[len(open_) + 1 :]
            while pending and pending[-1][0] > len(open_):
                pending.pop()[1][1] = len(parts)
    parts.append(("", page[at:], open_[-1] if open_ else "", kinds[-1]))
    plain.append(plain[-1] + len(page[at:].split()))

    aside = [False] * len(parts)
    done = 0
    for first, end, comments in named:
        end = end or len(parts)
        holds_text = first <= marks[0] and marks[-1] <= end if marks else not comments and 2 * (plain[end] - plain[first]) > plain[-1]
        if not holds_text and end > done:
            aside[first:end] = [True] * (end - first)
            done = end
    return [(*part, hidden) for part, hidden in zip(parts, aside, strict=True)]


def marked_part(parts: list[Part]) -> tuple[int, int] | None:
    """Where the tags stand that open and close a page's marked main text; None unless there is just one."""
    tags = [part[0] for part in parts]
    for name in MARKED:
        if tags.count(name) == 1 == tags.count("/" + name) and tags.index(name) < tags.index("/" + name):
            return tags.index(name), tags.index("/" + name)
    return None


def tag_kind(tag: str) -> str:
    """What a tag counts as: itself, or one of the others."""
    name = tag.lstrip("/")
    return tag if name in ELEMENTS else tag.replace(name, "other")


def count_marked(page: str) -> Counter:
    """How many words and tags of each kind lie inside and outside of a page's marked main text.

    What is set aside does not count: menus full of links say nothing about
    links within a text.
    """
    counts: Counter = Counter()
    parts = read_page(page)
    marked = marked_part(parts)
    if marked:
        first, last = marked
        for at, (tag, text, inner, classes, aside) in enumerate(parts):
            if not aside:
                words = len(text.split())
                counts["in " + tag_kind(inner), first < at <= last] += words
                if classes:
                    counts[classes, first < at <= last] += words
                if tag:
                    counts[tag_kind(tag), first < at < last] += 1
    return counts


def scores(counts: dict[tuple[str, bool], int]) -> dict[str, float]:
    """Score of a word in each element ("in p") and class ("class 7"), and of each tag ("/p")."""
    out = {}
    for kind in {kind for kind, _ in counts}:
        inside, outside = counts.get((kind, True), 0), counts.get((kind, False), 0)
        share = (inside + 1) / (inside + outside + 2)
        if kind.startswith("class "):
            out[kind] = max(share, LEAST_CLASS_WORTH)
        else:
            out[kind] = max(share, LEAST_WORTH) if kind.startswith("in ") else max(min(-0.01, log(share) / 2), -HIGHEST_COST)
    return out


def main_text(page: str, weights: dict[str, float]) -> str:
    """Text of the best-scoring stretch, its blocks joined by line breaks.

    Where a page marks one main text that has any words, that is taken whole.
    """
    read = read_page(page)
    parts = []
    for tag, text, inner, classes, aside in read:
        known = weights.get("in " + tag_kind(inner), 0.5)
        # A class says more than the element, but only if marked pages have it.
        worth = 0.0 if aside or not text.strip() else min(known, weights.get(classes, known))
        parts.append((tag, text, worth))
    marked = marked_part(read)
    if marked and any(worth for _, _, worth in parts[marked[0] + 1 : marked[1] + 1]):
        stretch = marked[0] + 1, marked[1] + 1
    else:
        best, stretch, total, start = 0.0, (0, 0), 0.0, 0
        for at, (tag, text, worth) in enumerate(parts):
            if worth:
                total += worth * len(text.split())
                if total > best:
                    best, stretch = total, (start, at + 1)
            if tag and not read[at][-1]:
                total += weights.get(tag_kind(tag), UNSEEN_TAG)
            if total <= 0:
                total, start = 0.0, at + 1
    blocks = [[]]
    for tag, text, worth in parts[slice(*stretch)]:
        if worth:
            blocks[-1].append(text)
        if tag == "br":
            blocks[-1].append(" ")
        elif tag and tag.lstrip("/") not in INLINE:
            blocks.append([])
    lines = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def learn_scores(pages: DataFrame) -> dict[str, float]:
    """Learn the scores from all pages that mark their main text. Only counts by kind of element and class come to the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for page in batch.column("html").drop_null().to_pylist():
                total.update(count_marked(page))
        rows = [(kind, inside, n) for (kind, inside), n in total.items()]
        yield pa.record_batch([pa.array(list(x)) for x in zip(*rows, strict=True)] if rows else [[], [], []], schema=_COUNTS)

    counts = pages.select("html").mapInArrow(count, "kind string, inside boolean, n long").groupBy("kind", "inside").agg(F.sum("n").alias("n"))
    return scores({(row["kind"], row["inside"]): row["n"] for row in counts.collect()})  # two for each element and bucket at most


_COUNTS = pa.schema([("kind", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())])


def extract_text(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Add the main ``text`` of each page and its length ``n_chars``; ``html`` is dropped.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and readers' comments are left out. Character references are decoded, white
    space within a block becomes one space, and blocks are joined by a line
    break. Null or empty pages, and those without words, have an empty text.
    Columns named like the new ones are replaced.
    """
    weights = learn_scores(pages) if weights is None else weights

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", weights) for page in batch.column("html").to_pylist()]
            kept = batch.drop_columns(["html"])
            yield kept.append_column("text", pa.array(texts, pa.string())).append_column(
                "n_chars", pa.array([len(text) for text in texts], pa.int64())
            )

    plain = without(pages, PAGE_COLUMNS)
    schema = plain.drop("html").select("*", F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema
    return plain.mapInArrow(extract, schema)
