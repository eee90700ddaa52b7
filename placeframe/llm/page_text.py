"""The main text of web pages, by wrappers learned for each host.

A page is read as a stream of structural tags and text slots. The streams of
one host are aligned one after the other: where they differ, the differing
parts become optional, and parts that follow one another several times become
repeated groups. What results is the host's wrapper, a regular expression
without alternatives. Its slots inside the article are the host's content
slots; the text that a page has there is its main text. Where pages hold several
articles, the wrapper tells the main one from comments and boilerplate: it stands
once on every page, and its text changes from page to page. Where pages mark no
article or main part at all, text that most pages of the host share belongs to the
wrapper itself, like its tags: menus, notices and legal lines are no slots.

Names such as "sidebar" in a class are only a hint. They never drop an article or
what surrounds it, nor the only running text of a page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import stored, text_column

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|math|iframe|object|textarea|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']+|\"[^\"]*\"|'[^']*')*+)>|<[!?/a-z][^>]*>|([^<]+|<)", re.I | re.S)
ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
#: Tags that part blocks of text; all others stand within a block.
BLOCKS = frozenset("""html head body title main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody
    tfoot tr td th caption blockquote pre nav header footer aside form fieldset figure figcaption address details summary
    dialog menu hr center""".split())
VOID = frozenset(["hr"])
#: Parts of a page that never belong to its main text.
ASIDE_TAGS = frozenset("head title nav footer aside dialog menu".split())
#: Parts that seldom do, by tag and by class, id or role.
DOUBTFUL_TAGS = frozenset(["form", "fieldset"])
ASIDE_NAMES = frozenset("""ad ads adv advert adverts advertisement advertising promo promotion promoted sponsor sponsored
    banner sidebar cookie cookies consent gdpr notice notices popup modal newsletter subscribe subscription share sharing
    social related recommended comment comments disqus reply replies respond breadcrumb breadcrumbs menu navbar nav
    navigation toolbar pagination pager widget footer masthead complementary contentinfo search dialog""".split())
#: Names that begin so tell what is around an element, not what it is.
AROUND = frozenset("has no not with without".split())
KEPT_TAGS = frozenset(["html", "body", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Tags that the same tag, or for "p" any block, closes if left open.
ITEMS = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",), "th": ("tr",)}
LONGEST_REPEAT = 12
#: Forms that one task aligns one after the other.
FORMS_PER_TASK = 64
#: Different pages that must share a text before it counts as the host's own.
SHARING_PAGES = 3
MARKED = "(?i)<(article|main)[\\s>]"


def _mark(tag: str, attributes: str, inside: list[str]) -> str:
    """"!" for an aside, "~" for what is tagged or named like one, else nothing."""
    if tag in KEPT_TAGS:
        return ""
    if tag in ASIDE_TAGS or tag == "header" and "article" not in inside:
        return "!"
    mark = "~" if tag in DOUBTFUL_TAGS else ""
    for name, value in ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" and value != "until-found":
            return "!"
        if name in ("class", "id", "role"):
            for words in (re.split(r"[^a-z0-9]+", x) for x in value.split()):
                if words[0] not in AROUND and not ASIDE_NAMES.isdisjoint(words):
                    mark = "~"
    return mark


def read_page(html: str) -> Iterator[tuple[str, str]]:
    """Tags as ("<", path) and (">", path) and blocks of text as (text, path).

    The path names the open block tags; one that begins an aside ends in "!",
    one that only looks like an aside in "~".
    Tags that the page leaves open are closed where their kind ends.
    """
    open_tags: list[str] = []
    text: list[str] = []

    def block() -> Iterator[tuple[str, str]]:
        words = " ".join(unescape("".join(text)).split())
        text.clear()
        if words:
            yield words, "/".join(open_tags)

    def close(count: int) -> Iterator[tuple[str, str]]:
        for _ in range(count):
            yield ">", "/".join(open_tags)
            open_tags.pop()

    for m in TOKEN.finditer(html):
        raw, slash, tag, attributes, words = m[1], m[2], (m[3] or "").lower(), m[4], m[5]
        if words is not None:
            text.append(words)
        elif tag == "br":
            text.append(" ")
        elif tag in BLOCKS and not raw:
            yield from block()
            plain = [x.rstrip("!~") for x in open_tags]
            if slash:
                if tag in plain:
                    yield from close(plain[::-1].index(tag) + 1)
                continue
            if plain and plain[-1] == "p":
                yield from close(1)
                plain.pop()
            for ended, holders in ITEMS.items():
                if tag == ended and ended in plain and not any(x in holders for x in plain[len(plain) - plain[::-1].index(ended):]):
                    yield from close(plain[::-1].index(ended) + 1)
                    break
            if tag not in VOID:
                open_tags.append(tag + _mark(tag, attributes, plain))
                yield "<", "/".join(open_tags)
    yield from block()
    yield from close(len(open_tags))


def fold_repeats(parts: list[str]) -> list[str]:
    """Write parts that follow one another as one repeated group, ``(...)+``."""
    out: list[str] = []
    for part in parts:
        out.append(part)
        folded = True
        while folded:
            folded = False
            for size in range(1, min(LONGEST_REPEAT, len(out) - 1) + 1):
                group = None
                if out[-1 - size].endswith(")+") or out[-1 - size] == out[-1] and len(out) >= 2 * size:
                    group = f"({' '.join(out[-size:])})+"
                    again = out[-1 - size] == group
                    if again or len(out) >= 2 * size and out[-2 * size:-size] == out[-size:] and not (size == 1 and part.endswith(")+")):
                        del out[-size - (1 if again else size):]
                        out.append(group)
                        folded = True
                        break
    return out


def page_form(html: str) -> list[str]:
    """The page's structure: paths of text slots and tags, repeats folded."""
    parts = [f"{kind}{path}" if kind in "<>" else f"#{path}" for kind, path in read_page(html)]
    return fold_repeats([x for x in parts if x[0] != ">"])


def align(wrapper: list[str], form: list[str]) -> list[str]:
    """The wrapper widened to match another form too; differing parts become optional."""
    bare = [[x.removesuffix("?") for x in side] for side in (wrapper, form)]
    merged: list[str] = []
    for kind, a, b, c, d in SequenceMatcher(None, *bare, autojunk=False).get_opcodes():
        if kind == "equal":
            merged += [x if x == y else x.removesuffix("?") + "?" for x, y in zip(wrapper[a:b], form[c:d])]
        else:
            merged += [x.removesuffix("?") + "?" for x in wrapper[a:b] + form[c:d]]
    return merged


def _holder(path: str, tag: str = "article") -> str | None:
    """The path of the outermost article (or other tag) around a path."""
    found = re.match(rf"(?:[^/]*/)*?{tag}[!~]?(?=/|$)", path)
    return found and found[0]


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), signed=True)


def article_texts(html: str) -> list[tuple[str, int]]:
    """The path of each article with a hash of its text; of a page without any, "" and a hash for each block."""
    texts: dict[str, list[str]] = {}
    blocks = [(x, path) for x, path in read_page(html) if x not in ("<", ">")]
    for text, path in blocks:
        if holder := _holder(path):
            texts.setdefault(holder, []).append(text)
    if texts:
        return [(holder, _digest("\n".join(x))) for holder, x in texts.items()]
    return [("", x) for x in sorted({_digest(text) for text, path in blocks if "!" not in path})]


def added_articles(wrapper: list[str], constant: frozenset[str]) -> set[str]:
    """Paths of articles that only accompany the main one, such as comments.

    There must be a main article: one that stands once on every page and has
    changing text. Beside it, articles of ``constant`` text are boilerplate, and
    those that follow it, repeat and are named like an aside are additions.
    """
    places: dict[str, list[tuple[int, bool, bool]]] = {}
    for at, part in enumerate(wrapper):
        for path in re.findall(r"<([^\s()+?]*)", part):
            if "!" not in path and _holder(path) == path:
                places.setdefault(path, []).append((at, part.endswith("?"), part.startswith("(")))
    main = min((x[0][0] for path, x in places.items() if len(x) == 1 and not any(x[0][1:]) and path not in constant), default=None)
    if main is None:
        return set()
    return {path for path, x in places.items() if path in constant
            or "~" in path and x[0][0] > main and (len(x) > 1 or x[0][2])}


def content_slots(wrapper: list[str], constant: list[str] | None = None) -> list[str]:
    """Paths of the wrapper's text slots that hold main text.

    These lie outside asides and in an article, or else in the main part, or
    else anywhere in the body. Articles that only accompany another are left out;
    ``constant`` names those with the same text on all pages.
    """
    slots = sorted(set(re.findall(r"#([^\s()+?]*)", " ".join(wrapper))))
    slots = [x for x in slots if "!" not in x]
    added = added_articles(wrapper, frozenset(constant or ()))
    for holder in ("article", "main"):
        if inside := [x for x in slots if _holder(x, holder)]:
            return [x for x in inside if _holder(x) not in added]
    return slots


def _doubtful(path: str) -> bool:
    """Whether a part within the article, or else the main part or page, looks like an aside."""
    return "~" in path[len(_holder(path) or _holder(path, "main") or ""):]


def main_text(html: str | None, slots: frozenset[str], shared: frozenset[int] = frozenset()) -> str:
    """The text in the given slots, a line per block; of a page without any, all but asides.

    Parts that look like asides are left out unless only headings would remain,
    and so are blocks with a hash in ``shared`` on pages that mark no main part.
    """
    blocks = [(x, path) for x, path in read_page(html or "") if x not in ("<", ">")]
    chosen = [x for x in blocks if x[1] in slots] or [x for x in blocks if "!" not in x[1]]
    if shared and not any(_holder(path) or _holder(path, "main") for _, path in blocks):
        chosen = _unless_bare([x for x in chosen if _digest(x[0]) not in shared], chosen)
    return "\n".join(x for x, _ in _unless_bare([x for x in chosen if not _doubtful(x[1])], chosen))


def _unless_bare(some: list[tuple[str, str]], all_: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """``some`` of the blocks, or all if only headings would remain."""
    return all_ if all(HEADINGS.intersection(path.split("/")) for _, path in some) else some


def _infer(batch: pa.Table) -> pa.Table:
    """One wrapper for all forms of a group, the most frequent form first."""
    rows = sorted(batch.to_pylist(), key=lambda r: (-r["pages"], r["form"]))
    wrapper = rows[0]["form"]
    for row in rows[1:]:
        if row["form"] != wrapper:
            wrapper = align(wrapper, row["form"])
    return pa.table({"host": [rows[0]["host"]], "form": pa.array([wrapper], pa.list_(pa.string())),
                     "pages": [sum(r["pages"] for r in rows)]})


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``form`` (the wrapper) and ``pages`` for every host of ``pages`` (host, html).

    Pages of equal form count as one. A host's forms are dealt over as many
    tasks as they need, and the wrappers of these are aligned in the same way
    until one is left; a large host's pages never meet in one task.
    """
    form = text_column(lambda: lambda x: pa.array([page_form(h or "") for h in x.to_pylist()], pa.list_(pa.string())), "array<string>")
    wrappers = stored(pages.select("host", form(F.col("html")).alias("form")).groupBy("host", "form").agg(F.count("*").alias("pages")), "forms")
    while True:
        forms = wrappers.groupBy("host").agg(F.count("*").alias("forms")).filter("forms > 1")
        if forms.isEmpty():
            return wrappers
        share = F.pmod(F.xxhash64("form"), F.ceil(F.coalesce("forms", F.lit(1)) / FORMS_PER_TASK))
        wrappers = stored(wrappers.join(forms, "host", "left").groupBy("host", share.alias("share"))
                          .applyInArrow(lambda key, t: _infer(t), "host string, form array<string>, pages bigint"), "wrappers")


def constant_texts(pages: DataFrame) -> DataFrame:
    """What stays the same over a host's pages: ``host``, ``constant`` and ``shared``.

    ``constant`` has the paths of articles whose text is the same on several
    pages and never another. ``shared`` has hashes of the blocks that stand on
    more than half of the host's pages without an article, equal pages counted
    once; so there are at most twice as many as a page has blocks. Pages with
    one article have nothing to tell apart and are not read.
    """
    schema = "array<struct<path:string,text:bigint>>"
    kind = pa.list_(pa.struct([("path", pa.string()), ("text", pa.int64())]))
    texts = text_column(lambda: lambda x: pa.array([[{"path": p, "text": t} for p, t in article_texts(h or "")] for h in x.to_pylist()], kind), schema)
    open_ = pages.where((F.regexp_count("html", F.lit("(?i)<article")) > 1) | ~F.regexp_like("html", F.lit(MARKED)))
    pieces = stored(open_.select("host", F.xxhash64("html").alias("page"), F.explode(texts(F.col("html"))).alias("a"))
                    .select("host", "page", "a.*"), "pieces")
    constant = (pieces.where("path <> ''").groupBy("host", "path")
                .agg(F.min("text").alias("low"), F.max("text").alias("high"), F.count("*").alias("pages"))
                .where("low = high and pages > 1").groupBy("host").agg(F.collect_list("path").alias("constant")))
    blocks = pieces.where("path = ''").select("host", "page", "text").distinct()
    whole = blocks.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("whole"))
    shared = (blocks.groupBy("host", "text").agg(F.count("*").alias("pages")).where(F.col("pages") >= SHARING_PAGES)
              .join(whole, "host").where("2 * pages > whole").groupBy("host").agg(F.collect_list("text").alias("shared")))
    return constant.join(shared, "host", "full")


def _texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([main_text(r["html"], frozenset(r["slots"] or ()), frozenset(r["shared"] or ())) for r in batch.to_pylist()], pa.string())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``.

    White space within a block becomes one space, blocks are joined by line
    breaks, and character references are decoded. Null and empty pages give an
    empty text; pages without a url share one wrapper. An existing column
    ``text`` is replaced.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    slots = F.udf(content_slots, "array<string>", useArrow=False)
    by_host = pages.select(host.alias("host"), "html")
    wrappers = host_wrappers(by_host).join(constant_texts(by_host), "host", "left")
    wrappers = stored(wrappers.select(F.col("host").alias("_host"), slots("form", "constant").alias("_slots"), F.col("shared").alias("_shared")), "slots")
    own = [c for c in pages.columns if c != "text"]
    return (pages.join(wrappers, host == F.col("_host"), "left")
            .withColumn("text", F.arrow_udf(_texts, "string")(F.struct("html", F.col("_slots").alias("slots"), F.col("_shared").alias("shared")))).select(*own, "text"))
