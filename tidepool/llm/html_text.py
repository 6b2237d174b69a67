"""Extract the main text of web pages.

Markup that names menus, footers, forms, adverts or comments rules them out,
and an ``article`` or ``main`` element bounds the text. What is left of every
page is compared with other pages of its host: their token streams are laid
end to end, a suffix array finds long strings that differing pages repeat, and
only what no such string covers stays.

Articles quote each other and are published more than once. So on a page whose
text markup names, only a string that most pages of the host hold is
boilerplate, and a page that consists mainly of such strings is a copy of an
article and stays whole.

Hosts of many pages are divided. Their parts count the pages that hold each
string, and the sums over the host decide what is cut in every part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.rows import sent_if_small
from tidepool.llm.url_filter import host_of
from tidepool.runtime import read_table

SCOPES = {"article", "main"}
DROPPED = {"head", "title", "script", "style", "noscript", "template", "nav", "footer", "aside", "form", "button", "select",
           "textarea", "dialog", "svg", "canvas", "iframe", "object", "menu"}
BLOCKS = {"address", "article", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
          "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "ol", "p", "pre", "section", "summary",
          "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"} | DROPPED
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ENDS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}
#: Words of a class or id that mark an element as no part of the text.
MARKS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
         "cookies", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related",
         "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert"}
SHARD = 500  # pages of a host whose streams are compared together
SHARD_CHARS = 8_000_000  # and their html, about
COMMON = 10  # pages that must hold a string before it is taken from a text that markup names
HOSTS = 1_000_000  # rows of host sizes that are broadcast at most


class Blocks(HTMLParser):
    """Blocks of text, as ``(inside an article or main element, text)``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = []  # tag, dropped, inside a scope
        self.found: list[tuple[bool, str]] = []
        self.text: list[str] = []
        self.scoped = False

    def flush(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.found.append((bool(self.open) and self.open[-1][2], text))
        self.text = []

    def leave(self, depth: int) -> None:
        """Close the elements from ``depth`` on."""
        if any(tag in BLOCKS for tag, _, _ in self.open[depth:]):
            self.flush()
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            for closes, within in ((("p",), BLOCKS - {"p"}), ((tag,), ENDS.get(tag)), (("dt", "dd"), ENDS.get(tag) and {"dl"})):
                for depth in range(len(self.open) - 1, -1, -1) if within else ():
                    if self.open[depth][0] in closes:
                        self.leave(depth)
                        break
                    if self.open[depth][0] in within:
                        break
        if tag in VOID:
            self.text += [" "] * (tag == "br")
            return
        _, dropped, scope = self.open[-1] if self.open else ("", False, False)
        given = dict(attrs)
        words = set(re.split(r"[^a-z]+", f"{given.get('class') or ''} {given.get('id') or ''}".lower()))
        dropped = (dropped or tag in DROPPED or tag == "header" and not scope or "hidden" in given or given.get("role") in ROLES
                   or tag not in SCOPES | {"html", "body"} and not MARKS.isdisjoint(words))
        scope = scope or tag in SCOPES and not dropped
        self.scoped |= scope
        self.open.append((tag, dropped, scope))

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                return self.leave(depth)
        if tag in BLOCKS:
            self.flush()

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append(data)


def read_blocks(html: str) -> tuple[bool, list[str]]:
    """Whether markup names the page's text, and its blocks: those of the text, else all that markup leaves."""
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.scoped, [text for scope, text in parser.found if scope or not parser.scoped]


def repeated_tokens(tokens: np.ndarray, pages: np.ndarray, length: int, least: np.ndarray) -> np.ndarray:
    """True for each token that a string of ``length`` tokens covers which enough pages hold: ``least``, given per page.

    ``tokens`` and ``pages`` describe the streams end to end. Suffixes are
    ranked by ever longer prefixes until these have ``length`` tokens.
    """
    n = len(tokens)
    rank = np.unique(tokens, return_inverse=True)[1].astype(np.int64)
    size = 1
    while size < length:
        step = min(size, length - size)
        later = np.append(rank[step:], np.full(min(step, n), -1))[:n]
        rank = np.unique(rank * (n + 1) + later + 1, return_inverse=True)[1].astype(np.int64)
        size += step
    start = whole_strings(pages, length)
    order = np.lexsort((pages[start], rank[start]))
    r, p = rank[start][order], pages[start][order]
    first = np.append(True, (r[1:] != r[:-1]) | (p[1:] != p[:-1]))[:len(r)]
    spread = np.bincount(r[first], minlength=n)
    return covered(start[spread[rank[start]] >= least[pages[start]]], length, n)


def whole_strings(pages: np.ndarray, length: int) -> np.ndarray:
    """Where strings of ``length`` tokens start that lie in one page."""
    return np.flatnonzero(pages[:max(0, len(pages) - length + 1)] == pages[length - 1:])


def covered(at: np.ndarray, length: int, n: int) -> np.ndarray:
    """True for each of ``n`` tokens that a string of ``length`` tokens covers which starts in ``at``."""
    hit = np.zeros(n + 1, np.int64)
    hit[at] += 1
    np.add.at(hit, at + length, -1)
    return hit.cumsum()[:n] > 0


class TokenHashes(dict):
    """A hash of each token asked for, the same in every process."""

    def __missing__(self, token: str) -> int:
        self[token] = found = xxhash.xxh64_intdigest(token)
        return found


def hashed_strings(split: list[list[list[str]]], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, page, hash)`` of each string of ``length`` tokens in pages of blocks of words, laid end to end."""
    ids = TokenHashes()
    tokens = np.array([ids[t] for blocks in split for words in blocks for t in words], np.uint64)
    owner = np.repeat(np.arange(len(split)), [sum(map(len, blocks)) for blocks in split])
    start = whole_strings(owner, length)
    out = np.zeros(len(start), np.uint64)
    for k in range(length):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + tokens[start + k]
    return start, owner[start], out.view(np.int64)


def page_key(named: bool, blocks: list[str]) -> int:
    """A hash that pages of equal blocks share."""
    return xxhash.xxh64_intdigest("\n".join([str(named), *blocks])) - 2**63


def count_holders(pages: dict[int, list[str]], own: set[int], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each string in ``pages``, given by key, and how many pages in ``own`` hold it."""
    _, page, strings = hashed_strings([[block.split(" ") for block in blocks] for blocks in pages.values()], length)
    order = np.lexsort((page, strings))
    strings, page = strings[order], page[order]
    new = np.append(True, strings[1:] != strings[:-1])[:len(strings)]
    first = new | np.append(True, page[1:] != page[:-1])[:len(strings)]
    counted = first & np.array([key in own for key in pages], bool)[page]
    return strings[new], np.bincount(new.cumsum() - 1, counted, int(new.sum())).astype(np.int64)


def unique_runs(pages: list[list[str]], length: int, least: int, named: list[bool] | None = None,
                shared: tuple[np.ndarray, np.ndarray] | None = None) -> list[list[str]]:
    """The blocks of one host's pages without the tokens that differing pages repeat.

    Pages of equal blocks count as one. ``named`` marks pages whose text markup names.
    For a part of a host, ``shared`` gives the hashes of the strings to cut from
    such pages and from the others, as found over the whole host.
    """
    at_page: dict[tuple[bool, ...], int] = {}
    places = [at_page.setdefault((name, *blocks), len(at_page)) for name, blocks in zip(named or [False] * len(pages), pages)]
    if len(at_page) < least if shared is None else not any(map(len, shared)):
        return pages
    vouched = np.array([key[0] for key in at_page])
    split = [[block.split(" ") for block in key[1:]] for key in at_page]
    owner = np.repeat(np.arange(len(split)), [sum(map(len, blocks)) for blocks in split])
    if shared is None:
        ids: dict[str, int] = {}
        tokens = np.array([ids.setdefault(t, len(ids)) for blocks in split for words in blocks for t in words], np.int64)
        gone = repeated_tokens(tokens, owner, length, np.where(vouched, max(COMMON, len(split) // 2 + 1), least))
    else:
        start, page, strings = hashed_strings(split, length)
        gone = covered(start[np.where(vouched[page], np.isin(strings, shared[0]), np.isin(strings, shared[1]))], length, len(owner))
    share = np.bincount(owner, gone, len(split)) / np.maximum(np.bincount(owner, minlength=len(split)), 1)
    gone &= ~(vouched & (share > 0.5))[owner]
    touched, at, out = np.bincount(owner, gone, len(split)) > 0, 0, []
    for key, blocks, cut in zip(at_page, split, touched):
        kept, size = list(key[1:]), sum(map(len, blocks))
        if cut:
            left = iter((~gone[at:at + size]).tolist())
            kept = [text for words in blocks if (text := " ".join([w for w in words if next(left)]))]
        out.append(kept)
        at += size
    return [out[i] for i in places]


def compare_parts(pages: DataFrame, length: int, least: int, keys: str) -> DataFrame:
    """The texts of hosts in several parts, without the strings that enough pages of all parts hold.

    Equal pages may lie in several parts; the first of these counts them. Where
    markup names the text of all pages, a string that most pages hold is held by
    most pages of some part, so only such strings are counted over the host. All
    steps read ``pages`` from one shuffle: they take whole rows of it, so that
    Spark can use it again.
    """
    at = ["host", "part"]

    def by_key(group: pa.Table) -> dict[int, tuple[bool, list[str]]]:
        return {page_key(named, blocks): (named, blocks)
                for named, blocks in zip(group["named"].to_pylist(), group["blocks"].to_pylist())}

    def table(group: pa.Table, columns: dict[str, pa.Array]) -> pa.Table:
        """``columns`` after the host and part of ``group``."""
        n = len(next(iter(columns.values())))
        place = {c: pa.array([group[c][0].as_py()] * n, group.schema.field(c).type) for c in at}
        return pa.table({**place, **columns})

    def list_pages(group: pa.Table) -> pa.Table:
        found = by_key(group)
        return table(group, {"page": pa.array(list(found), pa.int64()), "named": pa.array([named for named, _ in found.values()], pa.bool_())})

    def count(group: pa.Table, about: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        own = set(about["own"][0].as_py()) if len(about) else set()
        return count_holders({key: blocks for key, (_, blocks) in by_key(group).items()}, own, length)

    def find_likely(group: pa.Table, about: pa.Table) -> pa.Table:
        strings = np.zeros(0, np.int64)
        if len(about) and about["all_named"][0].as_py():
            strings, n = count(group, about)
            strings = strings[2 * n > len(about["own"][0])]
        return table(group, {"string": pa.array(strings)})

    def count_asked(group: pa.Table, about: pa.Table) -> pa.Table:
        asked = None if not about["all_named"][0].as_py() else about["asked"][0].as_py() or []
        strings, n = (np.zeros(0, np.int64),) * 2 if asked == [] else count(group, about)
        if asked:
            wanted = np.isin(strings, np.array(asked, np.int64))
            strings, n = strings[wanted], n[wanted]
        return table(group, {"string": pa.array(strings), "n": pa.array(n), "differing": pa.array(np.full(len(n), about["differing"][0].as_py(), np.int64))})

    def cut(group: pa.Table, common: pa.Table) -> pa.Table:
        strings, most, enough = (common[c].to_numpy() for c in ("string", "most", "enough"))
        kept = unique_runs(group["blocks"].to_pylist(), length, least, group["named"].to_pylist(), (strings[most], strings[enough]))
        return with_text(group, kept)

    groups = pages.groupBy(*at)
    host, string = Window.partitionBy("host"), Window.partitionBy("host", "string")
    listed = groups.applyInArrow(list_pages, "host string, part long, page long, named boolean")
    counting = listed.groupBy("host", "page").agg(F.min("part").alias("first"), F.min("named").alias("named"), F.collect_set("part").alias("parts"))
    about = (counting.select("host", "page", "first", "named", F.explode("parts").alias("part")).groupBy(*at)
             .agg(F.collect_list(F.when(F.col("part") == F.col("first"), F.col("page"))).alias("own"), F.min("named").alias("named"))
             .select(*at, "own", F.min("named").over(host).alias("all_named"), F.sum(F.size("own")).over(host).alias("differing")))
    likely = (groups.cogroup(about.groupBy(*at)).applyInArrow(find_likely, "host string, part long, string long")
              .groupBy("host").agg(F.collect_set("string").alias("asked")))
    counts = groups.cogroup(about.join(likely, "host", "left").groupBy(*at)).applyInArrow(
        count_asked, "host string, part long, string long, n long, differing long")
    bar = F.greatest(F.lit(COMMON), F.floor(F.col("differing") / 2) + 1)
    common = (counts.withColumn("n", F.sum("n").over(string)).where(F.col("n") >= min(least, COMMON))
              .select(*at, "string", (F.col("n") >= bar).alias("most"), (F.col("n") >= least).alias("enough")))
    return groups.cogroup(common.groupBy(*at)).applyInArrow(cut, f"{keys}, text string")


def with_text(group: pa.Table, kept: list[list[str]]) -> pa.Table:
    """The pages of ``group`` with the blocks that are ``kept`` of each."""
    return group.select(["page_id", "url"]).append_column("text", pa.array(["\n".join(blocks) for blocks in kept], pa.string()))


def main_text(pages: DataFrame, length: int = 8, least: int = 3) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page, the blocks of its main text joined by line breaks.

    Strings of ``length`` tokens that ``least`` differing pages of the host
    hold are removed; where markup names the text, most of its pages must hold
    them. NULL html gives an empty text.
    """
    kinds = dict(pages.dtypes)
    keys = f"page_id {kinds['page_id']}, url {kinds['url']}"
    schema = f"{keys}, host string, part long, named boolean, blocks array<string>"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named, blocks = [], []
            for html in batch.column("html"):
                scoped, found = read_blocks(html.as_py())
                named.append(scoped)
                blocks.append(found)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("page_id", "url", "host", "part")], pa.array(named, pa.bool_()), pa.array(blocks, pa.list_(pa.string()))],
                ["page_id", "url", "host", "part", "named", "blocks"])

    def compare(group: pa.Table) -> pa.Table:
        return with_text(group, unique_runs(group["blocks"].to_pylist(), length, least, group["named"].to_pylist()))

    rows = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    parts = rows.groupBy("host").agg(F.ceil(F.greatest(F.count("*") / SHARD, F.sum(F.length("html")) / SHARD_CHARS)).alias("parts"))
    dealt = rows.join(sent_if_small(parts, HOSTS), "host").withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.col("parts")))
    whole, divided = (dealt.where(which).select("page_id", "url", "host", "part", "html").mapInArrow(parse, schema)
                      for which in ("parts <= 1", "parts > 1"))
    texts = whole.groupBy("host", "part").applyInArrow(compare, f"{keys}, text string")
    return texts if parts.where("parts > 1").isEmpty() else texts.union(compare_parts(divided, length, least, keys))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
