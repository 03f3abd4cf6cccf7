"""Main text of web pages through wrappers inferred for each host.

A wrapper is a regular expression without alternatives over a host's markup:
slots, of which some may be missing and some groups repeat.  It is inferred by
aligning the pages' slots, each the elements around a text (with class, id and
role) and the text itself.  A text that most pages with such elements share is
template and keeps its value in the wrapper; all others become open slots.

Main text is what fills the open slots, with the headings that articles share, without the parts that HTML or their
names mark as menus, notices and the like.  A name is not believed where nearly
all of a host's varying text lies inside that part.

All pages take part in the inference, and copies of an article count once.
Wrappers are merged in rounds, in groups of bounded size, until each host has one.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.tables import keep

TEXT = "#"
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I,
)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that are never main text, and names (class, id or role) that mark such parts.
OTHER_PARTS = {"nav", "footer", "aside", "head", "button", "select", "dialog", "menu"}
OTHER_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|newsletter|subscribe|sidebar|widget|menu|nav\w*"
    r"|breadcrumbs?|footer|comments?|replies|respond|disqus|share|social|related|popup|modal|alert|complementary|search)(?:$|[\s_-])", re.I,
)
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Numbers in names mostly count pages; single digits tell a page's parts apart.
DIGITS = re.compile(r"\d{2,}")
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that set a part of a page apart from the text around it.
BOXES = {"div", "section", "figure", "table", "header"}
#: Where main text is looked for, best first.
ROOTS = ("article", "main", "body")
MAX_GROUP = 8
#: Wrappers merged at a time.
MERGED = 32
#: On fewer pages, an equal text may be chance.
MIN_PAGES = 3
#: A part with this share of a host's varying text is no side part, whatever its name.
NEARLY_ALL = 0.9


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """``(kind, name, value)``: a text, or a start or end tag with its class, id and role; scripts and comments are left out."""
    at = 0
    for m in TOKEN.finditer(page):
        if m.start() > at:
            yield "text", TEXT, page[at:m.start()]
        at = m.end()
        if m[3]:
            names = " ".join(a or b or c for _, a, b, c in NAMES.findall(m[4])) if "=" in m[4] else ""
            yield ("end" if m[2] else "start"), m[3].lower(), names
    if at < len(page):
        yield "text", TEXT, page[at:]


def slots(page: str) -> Iterator[tuple[str, str | None]]:
    """``(path, text)`` in page order; a None text ends a block.

    Paths have a line for each element around a text: its tag and names, longer
    numbers left out.  ``-`` marks a part that holds no main text, ``~`` one whose name
    says so.  Open elements end with the one around them.
    """
    open_tags: list[tuple[str, str]] = []
    for kind, name, value in tokens(page):
        if kind == "text":
            yield "\n".join(p for _, p in open_tags), value
            continue
        if name == "br":
            yield "", " "
        elif name not in INLINE:
            yield "", None
        if kind == "end":
            if any(tag == name for tag, _ in open_tags):
                while open_tags.pop()[0] != name:
                    pass
        elif name not in EMPTY and name not in INLINE:
            if name in ("p", "li") and open_tags and open_tags[-1][0] == name:
                open_tags.pop()
            inside = any(tag in ROOTS[:2] for tag, _ in open_tags)
            names = DIGITS.sub("", value).split()
            named = name == "form" or name not in ROOTS and OTHER_NAMES.search(value)
            mark = "-" if name in OTHER_PARTS or name == "header" and not inside else "~" if named else ""
            open_tags.append((name, " ".join([mark + ("main" if "main" in names else name), *names])))


def blocks(page: str) -> list[tuple[str, str]]:
    """``(path, text)`` of every block with text, white space normalised."""
    found, block, around = [], [], ""
    for path, text in [*slots(page), ("", None)]:
        if text is None:
            if whole := " ".join(html.unescape("".join(block)).split()):
                found.append((around, whole))
            block, around = [], ""
        else:
            block.append(text)
            around = path or around
    return found


def slot_of(path: str, text: str = "") -> str:
    """A slot with a hash of its text; without a text, the open slot."""
    return f"{path}\n{text and hashlib.blake2b(text.encode('utf-8', 'replace'), digest_size=8).hexdigest()}"


def opened(slot: str) -> str:
    return slot[:slot.rindex("\n") + 1]


def folded(stream: list[str]) -> list[str]:
    """Fold neighbouring equal groups of up to ``MAX_GROUP`` tokens; a repeated token ends in ``+``."""
    for size in range(1, MAX_GROUP + 1):
        out: list[str] = []
        for token in stream:
            out.append(token)
            last, before = out[-size:], out[-2 * size:-size]
            if len(before) == size and [t.rstrip("+") for t in last] == [t.rstrip("+") for t in before]:
                out[-2 * size:] = [t.rstrip("+") + "+" for t in before]
        stream = out
    return stream


def aligned(wrapper: list[str], stream: list[str]) -> list[str]:
    """The wrapper that also fits ``stream``; what only one of them has gets a ``?``."""
    plain = lambda items: [t.rstrip("+?") for t in items]
    out: list[str] = []
    for kind, a, b, c, d in SequenceMatcher(None, plain(wrapper), plain(stream), autojunk=False).get_opcodes():
        if kind == "equal":
            for x, y in zip(wrapper[a:b], stream[c:d]):
                out.append(x.rstrip("+?") + "+" * ("+" in x + y) + "?" * ("?" in x + y))
        else:
            out += [t.rstrip("?") + "?" for t in wrapper[a:b] + stream[c:d]]
    return folded(out)


def page_wrapper(found: list[tuple[str, str]]) -> dict:
    """The wrapper of one page: its slots in order, and for each the number of pages and of characters."""
    slots, counts = [], {}
    for path, text in found:
        slots.append(slot_of(path, text))
        counts[slots[-1]] = [1, len(text)]
        counts.setdefault(slot_of(path), [1, 0])
    return {"slots": slots, "counts": counts}


def merged(wrappers: list[dict]) -> dict:
    """One wrapper for all; texts that under half of the pages with such a slot have leave it open."""
    pages, chars = Counter(), Counter()
    for wrapper in wrappers:
        for slot, (n, size) in wrapper["counts"].items():
            pages[slot] += n
            chars[slot] += size
    kept = {slot: slot if 2 * n >= pages[opened(slot)] else opened(slot) for slot, n in pages.items()}
    counts = {slot: [pages[slot], 0] for slot in kept.values()}
    for slot, size in chars.items():
        counts[kept[slot]][1] += size

    def stream(wrapper: dict) -> tuple[str, ...]:
        plain = [(slot.rstrip("+?"), slot) for slot in wrapper["slots"]]
        return tuple(folded([kept[slot] + marked[len(slot):] for slot, marked in plain]))

    first, *others = sorted({stream(wrapper) for wrapper in wrappers})
    slots = list(first)
    for other in others:
        slots = aligned(slots, list(other))
    return {"slots": slots, "counts": counts}


def reading_rules(wrapper: dict) -> tuple[set[str], set[str], set[str]]:
    """Template slots, named parts that hold nearly all varying text, and kinds of elements around varying text."""
    counts = wrapper["counts"]
    slots = {slot.rstrip("+?") for slot in wrapper["slots"]}
    template = {slot for slot in slots if slot != opened(slot) and counts[slot][0] >= MIN_PAGES}
    inside, total = Counter(), 0
    varying = {slot: counts[slot][1] for slot in slots - template}
    for slot, size in varying.items():
        lines = slot.split("\n")[:-1]
        if any(line.startswith("-") for line in lines):
            continue
        total += size
        for k, line in enumerate(lines):
            if line.startswith("~"):
                inside["\n".join(lines[:k + 1])] += size
    whole = {part for part, size in inside.items() if size >= NEARLY_ALL * total}
    articles = {slot: size for slot, size in varying.items() if not is_side(opened(slot)[:-1], whole)}
    used = {kind for slot in articles for kind in kinds(slot)}
    return template - running_text(template, articles), whole, used


def running_text(template: set[str], articles: dict[str, int]) -> set[str]:
    """Template slots that belong to the articles: headings and the like that many of them share.

    They stand in the innermost part with nearly all varying text, and not in a
    box of its own there that never varies, as a notice would.
    """
    held = Counter()
    for slot, size in articles.items():
        lines = slot.split("\n")[:-1]
        for k in range(len(lines)):
            held["\n".join(lines[:k + 1])] += size
    full = [part for part, size in held.items() if size >= NEARLY_ALL * sum(articles.values())]
    article = max(full, key=lambda part: (part.count("\n"), part), default=None)

    def belongs(slot: str) -> bool:
        lines = slot.split("\n")[:-1]
        parts = ["\n".join(lines[:k + 1]) for k in range(len(lines))]
        boxes = [p for p, line in zip(parts, lines) if line.split(" ")[0] in BOXES]
        return article in parts and all(held[p] for p in boxes)

    return {slot for slot in template if belongs(slot)}


def is_side(path: str, whole: set[str]) -> bool:
    lines = path.split("\n")
    return any(x.startswith("-") or x.startswith("~") and "\n".join(lines[:k + 1]) not in whole for k, x in enumerate(lines))


def kinds(path: str) -> set[str]:
    return {line.split(" ")[0].lstrip("~") for line in path.split("\n")}


def main_text(page: str, rules: tuple[set[str], set[str], set[str]]) -> str:
    """What fills the open slots of the host's articles; without any on this page, of all that may be main text."""
    template, whole, used = rules
    found = [(kinds(path), text) for path, text in blocks(page) if not is_side(path, whole) and slot_of(path, text) not in template]
    root = next((r for r in ROOTS[:2] if r in used and any(r in around for around, _ in found)), None)
    return "\n\n".join(text for around, text in found if root is None or root in around)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` (JSON) from every page (``host``, ``html``)."""

    def streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks(x.as_py()) for x in batch.column("html")]
            # Three texts, since the longest may be a notice that all pages have.
            longest = [slot_of("", "\n".join(sorted({text for _, text in x}, key=lambda t: (-len(t), t))[:3])) for x in found]
            wrappers = [json.dumps(page_wrapper(x)) for x in found]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(longest, pa.string()), pa.array(wrappers, pa.string())], ["host", "article", "wrapper"])

    def merge(table: pa.Table) -> pa.Table:
        wrapper = merged([json.loads(x) for x in table["wrapper"].to_pylist()])
        return pa.table({"host": pa.array([table["host"][0].as_py()], pa.string()), "wrapper": pa.array([json.dumps(wrapper)])})

    found = pages.select("host", "html").mapInArrow(streams, "host string, article string, wrapper string")
    wrappers = keep(found.groupBy("host", "article").agg(F.min("wrapper").alias("wrapper")).drop("article"), "page_wrappers")
    while True:
        sizes = keep(wrappers.groupBy("host").agg(F.count(F.lit(1)).alias("n")), "wrapper_counts")
        most = sizes.agg(F.max("n")).first()[0] or 0
        group = F.pmod(F.xxhash64("wrapper"), F.ceil(F.col("n") / MERGED)).alias("group")
        wrappers = keep(wrappers.join(sizes, "host").groupBy("host", group).applyInArrow(merge, "host string, wrapper string"), "wrappers")
        if most <= MERGED:
            return wrappers


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    The blocks of a text are joined by an empty line.  A null or empty page
    gives an empty text; pages without a usable URL share one wrapper; repeated
    rows are treated alike; no pages, no rows.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    rows = pages.join(infer_wrappers(pages), "host", "left").select("page_id", "url", "html", "wrapper")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = lru_cache(1000)(lambda wrapper: reading_rules(json.loads(wrapper)))
        for batch in batches:
            texts = [main_text(h.as_py(), rules(w.as_py())) for h, w in zip(batch.column("html"), batch.column("wrapper"))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return rows.mapInArrow(extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")
