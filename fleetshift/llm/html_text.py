"""Main text of web pages by template deduction.

Pages of a host are made from one template.  Its tokens, element paths and fixed
texts, occur equally often on the same pages.  Tokens with the same occurrence
vector over a host's pages form an equivalence class; classes that are large and
frequent make up the template, nested by their element paths.  What is left are
slots that differ by page.  Slots of menus and other frame parts are told by their
names and by how much of their text is links; the text of the others is kept.
Where a page marks its story as ``article`` or ``main``, slots outside need fewer links.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructType

from ..workspace import cut_lineage

PARTS = re.compile(r"<!--.*?(?:-->|$)|<(script|style|template|noscript|svg|iframe|textarea|title)\b"
                   r"(?:[^<>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|$)"
                   r"|<(/?)([a-z][a-z0-9-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|([^<]+|<)",
                   re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""\bhidden\b(?!\s*=\s*["']?until)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
# Elements without an end tag, elements inside a line of text, and elements that end an open one of their kind.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike "
             "strong sub sup time tt u var br wbr img".split())
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements, and words in class, id and role names, that mark a page's frame.
FRAME = set("head nav aside form button select dialog menu".split())
FRAME_NAMES = set(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie "
    "cookies consent disqus footer login menu modal navbar navigation nav newsletter notice notices outbrain "
    "pagination popup promo related replies respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe taboola toolbar widget".split())
# First words of names that say what an element has, or which page builder made it, not what it is.
MODIFIERS = {"has", "no", "with", "without", "elementor"}
STORY = {"article", "main"}
# Elements that are text themselves: their ids are often made from what they say.
TEXTS = set("h1 h2 h3 h4 h5 h6 p pre blockquote figcaption caption table tr td th dl dt dd".split())
Block = tuple[tuple[str, ...], str, int]


def blocks(page: str) -> Iterator[Block]:
    """Text blocks in page order: path of open elements, text, and characters inside links.

    An element is written with its names and its number among those like it in its parent.
    """
    path: list[tuple[str, str]] = []
    met: dict[tuple[str, ...], int] = {}
    text: list[str] = []
    links = linked = 0

    def flush():
        nonlocal text, linked
        words = " ".join(html.unescape("".join(text)).split())
        found = (tuple(x[1] for x in path), words, linked)
        text, linked = [], 0
        return [found] if words else []

    for part in PARTS.finditer(page):
        _, end, name, attributes, plain = part.groups()
        if plain:
            text.append(plain)
            linked += len(plain) if links else 0
            continue
        if not name:
            continue
        name = name.lower()
        if name in INLINE:
            if name in ("br", "wbr", "img"):
                text.append(" " if name == "br" else "")
            elif name == "a":
                links = 0 if end else 1
            continue
        yield from flush()
        open_ = [x[0] for x in path]
        if end:
            if name in open_:
                del path[len(open_) - 1 - open_[::-1].index(name):]
        else:
            links = 0
            while path and path[-1][0] in CLOSES.get(name, ()):
                path.pop()
            if name not in VOID:
                names = " ".join("".join(x) for x in NAMES.findall(attributes)).lower()
                hidden = "!hidden" if HIDDEN.search(attributes) else ""
                element = ".".join([name, *names.split()]) + hidden
                place = (*(x[1] for x in path), element)
                met[place] = met.get(place, 0) + 1
                path.append((name, f"{element}:{met[place]}"))
    yield from flush()


@lru_cache(maxsize=1 << 16)
def kind(element: str) -> str:
    """What an element of a path is by its name and names: "frame", "header", "story" or nothing.

    Names don't count on text elements, nor if they have four words or more, as made from a heading.
    """
    element = element.rpartition(":")[0]
    name, *names = element.removesuffix("!hidden").split(".")
    words = [re.split(r"[-_]+", n) for n in names]
    if name in FRAME or name == "footer" or element.endswith("!hidden"):
        return "frame"
    if name in STORY:
        return "story"
    if name not in TEXTS | {"body", "html"} and any(
            len(w) < 4 and w[0] not in MODIFIERS and FRAME_NAMES & {*w} for w in words):
        return "frame"
    return "header" if name == "header" else ""


def story_depth(path: tuple[str, ...]) -> int:
    """Length of the path to the innermost ``article`` or ``main``; 0 outside of them."""
    for n in range(len(path), 0, -1):
        if kind(path[n - 1]) == "story":
            return n
    return 0


def without_frame(found: list[Block]) -> list[Block]:
    """Blocks outside menus, headers, footers, adverts, comments and other frame parts.

    An element that holds most of the story's unlinked text is no frame part, whatever
    its names.  The story is the largest ``article`` or ``main``, else the whole page.
    Inner elements are judged first, and what they take away no longer counts.
    """
    sizes: dict[tuple[str, ...], int] = {}
    frames: dict[int, dict[tuple[str, ...], list[int]]] = {}
    for i, (path, text, links) in enumerate(found):
        depth = story_depth(path)
        if depth:
            sizes[path[:depth]] = sizes.get(path[:depth], 0) + len(text) - links
        inside = False
        for n, element in enumerate(path, 1):
            mark = kind(element)
            inside = inside or mark == "story"
            if mark == "frame" or mark == "header" and not inside:
                frames.setdefault(n, {}).setdefault(path[:n], []).append(i)
    if not frames:
        return found
    story = max(sizes, key=sizes.get, default=())
    weights = [len(text) - links if path[:len(story)] == story and story_depth(path) == len(story) else 0
               for path, text, links in found]
    gone: set[int] = set()
    for depth in sorted(frames, reverse=True):
        total = sum(w for i, w in enumerate(weights) if i not in gone)
        gone.update(*[own for own in frames[depth].values()
                      if 2 * sum(weights[i] for i in own if i not in gone) <= total])
    return [b for i, b in enumerate(found) if i not in gone]


def near_story(found: list[Block]) -> list[Block]:
    """Blocks inside ``article`` or ``main``, and those outside whose element has few links."""
    depths = [story_depth(b[0]) for b in found]
    if all(depths) or not any(depths):
        return found
    above = {b[0][:n] for b, depth in zip(found, depths) for n in range(depth)}
    sums: dict[tuple[str, ...], list[int]] = {}
    places = []
    for (path, text, links), depth in zip(found, depths):
        places.append(() if depth else path if path[:-1] in above else path[:-1])
        own = sums.setdefault(places[-1], [0, 0])
        own[:] = own[0] + len(text), own[1] + links
    return [b for b, place in zip(found, places) if not place or 4 * sums[place][1] <= sums[place][0]]


def token(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - 2 ** 63


TOKENS = ArrayType(StructType().add("token", LongType()).add("fixed", BooleanType()).add("times", IntegerType())
                   .add("chars", LongType()).add("links", LongType()))
ROOT = token("")  # stands once on every page


@F.arrow_udf(StructType().add("content", LongType()).add("tokens", TOKENS))
def page_tokens(pages: pa.Array) -> pa.Array:
    """A hash of each page's text outside its frame, and its tokens.

    Tokens are element paths and texts (``fixed``), with how often they occur
    and their characters in all and in links.
    """
    rows = []
    for page in pages:
        found = list(blocks(page.as_py() or ""))
        sums: dict[tuple[int, bool], list[int]] = {(ROOT, False): [1, 0, 0]}
        for path, text, links in found:
            for key in ((token(">".join(path)), False), (token("=" + text), True)):
                own = sums.setdefault(key, [0, 0, 0])
                own[:] = own[0] + 1, own[1] + len(text), own[2] + links
        rows.append({"content": token("\n".join(b[1] for b in without_frame(found))), "tokens": [
            {"token": t, "fixed": f, "times": n, "chars": c, "links": k} for (t, f), (n, c, k) in sums.items()]})
    tokens = pa.struct([("token", pa.int64()), ("fixed", pa.bool_()), ("times", pa.int32()), ("chars", pa.int64()),
                        ("links", pa.int64())])
    return pa.array(rows, pa.struct([("content", pa.int64()), ("tokens", pa.list_(tokens))]))


@F.arrow_udf(StringType())
def slot_text(pages: pa.Array, frames: pa.Array) -> pa.Array:
    """Text of each page's slots, without what its host's template marks as frame.

    Inside ``article`` and ``main``, a slot of links is left out only where it holds mostly links on the page itself.
    """
    rows = []
    for page, frame in zip(pages, frames):
        found = without_frame(list(blocks(page.as_py() or "")))
        if frame.is_valid:
            fixed = set(frame.as_py())
            found = [b for b in found if token("=" + b[1]) not in fixed
                     and (token(">".join(b[0])) not in fixed or story_depth(b[0]) and 2 * b[2] <= len(b[1]))]
        rows.append("\n\n".join(b[1] for b in near_story(found)))
    return pa.array(rows, pa.string())


def host_frames(pages: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """Per host, the template's fixed texts and the paths of its slots that hold mostly links.

    Pages with the same text outside their frame are copies and count once.
    """
    parsed = pages.select("_host", page_tokens("_html").alias("_parsed")).select("_host", "_parsed.*")
    distinct = parsed.groupBy("_host", "content").agg(F.first("tokens").alias("tokens"))
    counted = cut_lineage(distinct.select("_host", "content", F.inline("tokens")).groupBy("_host", "token", "fixed").agg(
        F.count("*").alias("pages"), F.bit_xor(F.xxhash64("content", "times")).alias("vector"),
        F.sum("chars").alias("chars"), F.sum("links").alias("links")).where(F.col("pages") >= min_pages))
    hosts = counted.where(F.col("token") == ROOT).select("_host", F.col("pages").alias("all"))
    frequent = counted.join(hosts, "_host").where(F.col("pages") >= min_share * F.col("all"))
    classes = frequent.groupBy("_host", "pages", "vector").agg(
        F.collect_list(F.struct("token", "fixed", "chars", "links")).alias("tokens"))
    template = classes.where(F.size("tokens") > 1).select("_host", F.inline("tokens"))
    frame = F.col("fixed") | (2 * F.col("links") > F.col("chars"))
    return template.where(frame).groupBy("_host").agg(F.collect_list("token").alias("_frame"))


def main_text(pages: DataFrame, content: str = "html", url: str = "url",
              min_pages: int = 4, min_share: float = 0.5) -> DataFrame:
    """Every page with its columns and ``text``, its main text with blocks parted by a blank line.

    A template is deduced for hosts with ``min_pages`` different pages or more, from
    tokens on at least ``min_share`` of them; its size is bounded by that of two pages.
    It is taken away from every page of the host.  Pages of smaller hosts are read
    by their elements alone.
    A NULL or empty page has an empty text; pages without a URL form one host.
    Repeated rows get the same text.
    """
    pages = pages.drop("text", "_host", "_frame", "_part")
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    frames = cut_lineage(host_frames(pages.select(host.alias("_host"), F.col(content).alias("_html")), min_pages, min_share))
    return (with_frames(pages.withColumn("_host", host), frames)
            .withColumn("text", slot_text(F.col(content), F.col("_frame"))).select(*pages.columns, "text"))


def with_frames(pages: DataFrame, frames: DataFrame, most_tokens: int = 4_000_000, parts: int = 16) -> DataFrame:
    """Pages with the frame of their host.

    Frames of up to ``most_tokens`` tokens in all (8 bytes each) are broadcast, so that pages stay where
    they are.  Beyond that each host's frame goes to ``parts`` places, among which its pages are dealt.
    """
    tokens = frames.agg(F.sum(F.size("_frame") + 16)).first()[0] or 0
    if tokens <= most_tokens:
        return pages.join(F.broadcast(frames), "_host", "left")
    dealt = frames.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    own = F.floor(F.rand(1) * parts).cast("int")
    return pages.withColumn("_part", own).join(dealt, ["_host", "_part"], "left").drop("_part")
