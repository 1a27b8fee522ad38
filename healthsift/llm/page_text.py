"""Main text of web pages by wrapper inference.

Pages of one host come from few templates.  A page is a stream of text tokens, each named by the
block elements around it.  The streams of a host are aligned one after another into a wrapper, a
regular expression without alternatives: where two streams differ, tokens become optional or
repeated groups, and where texts differ under the same token, it becomes a slot.  What stays the same
on all pages belongs to the template; the slots that hold most of the text form the article.

A host can have several templates.  Pages are told apart by their layout, and layouts that lack the
article's container of a larger one get a rule of their own.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthsift.llm.tables import stored

# Elements that end a block of text where they begin and end.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
# Elements without any text of the page.
SILENT = set("script style noscript template iframe svg math canvas object head title textarea select button".split())
# Elements, classes, ids and roles that are never part of the article.
APART = set("""nav footer aside form menu dialog ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright disqus gdpr login masthead modal navbar navigation newsletter
    notice notices notification pager pagination popup promo promotion recommended related replies reply respond search share sharing sidebar
    signup skip social sponsor sponsored subscribe toolbar topbar widget widgets""".split())
# These are, inside the article.
HEADERS = {"header"}
ARTICLE = {"article", "main"}
# Elements that arrange a page; what lies inside any other belongs to its text.
LAYOUT = {"html", "body", "div", "section", "article", "main", "center", "table", "tbody", "tr", "td"}
VOID = {"br", "hr", "img", "input", "link", "meta", "wbr", "area", "base", "col", "embed", "source", "track"}
CLOSED_BY_SAME = {"li", "dt", "dd", "tr", "td", "th", "option"}

# Pages that must agree before a text counts as part of the template.
TEMPLATE_PAGES = 5
# Share of the text that the article's innermost container must hold.
ARTICLE_SHARE = 0.8
# Longest sequence of tokens that is recognised as one repeated group.
GROUP = 6
# Share of the articles' text that may say the same on all pages.  If more does, the pages are copies.
TEMPLATE_SHARE = 0.5


class Blocks(HTMLParser):
    """Splits a page into ``(path, text, link characters)`` blocks."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, str, bool]] = []
        self.found: list[tuple[str, str, int]] = []
        self.text: list[str] = []
        self.silent, self.links, self.linked = "", 0, 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.found.append(("/".join(name for _, name, _ in self.stack), text, self.linked))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.silent == "head" and tag in BLOCKS:
            self.silent = ""  # the head was never closed
        if self.silent:
            return
        if tag in SILENT:
            self.silent = tag
        elif tag == "a":
            self.links = 1
        elif tag in VOID and tag != "hr":
            self.text.append(" ")
        elif tag in BLOCKS:
            self.end_block()
            self.links = 0
            if self.stack and (self.stack[-1][0] == "p" or self.stack[-1][0] == tag and tag in CLOSED_BY_SAME):
                self.stack.pop()
            if tag != "hr":
                values = dict(attrs)
                names = " ".join(str(values.get(k) or "") for k in ("id", "class", "role")).lower()
                words = re.findall("[a-z0-9]+", names)
                hidden = "hidden" in values or "display:none" in str(values.get("style")).replace(" ", "")
                inside = any(t in ARTICLE for t, _, _ in self.stack)
                # An article that "has-comments" is none: only whole names tell what an article is.
                apart = hidden or tag in APART or not APART.isdisjoint(names.split() if tag in ARTICLE else words) or not inside and tag not in ARTICLE and (tag in HEADERS or not HEADERS.isdisjoint(words))
                named = "".join("." + w for w in words if not w.isdigit())
                self.stack.append((tag, ("!" if apart else "") + tag + named, apart))

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            self.silent = "" if tag == self.silent else self.silent
        elif tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            self.end_block()
            at = max((i for i, (t, _, _) in enumerate(self.stack) if t == tag), default=None)
            if at is not None:
                del self.stack[at:]

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)
            self.linked += self.links * len(data)


@dataclass
class Token:
    """One part of a wrapper: a text under a path, or a group of parts.

    text: digest of what it says on every page, or None for a slot.
    """

    path: str = ""
    parts: list[Token] = field(default_factory=list)
    text: str | None = None
    pages: int = 1
    chars: int = 0
    linked: int = 0
    optional: bool = False
    repeated: bool = False

    @property
    def shape(self) -> str:
        return self.path or "(" + " ".join(p.shape for p in self.parts) + ")"

    def packed(self) -> list:
        return [self.path, [p.packed() for p in self.parts], self.text, self.pages, self.chars, self.linked, self.optional, self.repeated]

    @classmethod
    def unpacked(cls, x: list) -> Token:
        return cls(x[0], [cls.unpacked(p) for p in x[1]], *x[2:])


def merged(a: Token, b: Token, same_page: bool = False) -> Token:
    """Two occurrences of one part: texts that differ make a slot."""
    return Token(a.path, [merged(p, q, same_page) for p, q in zip(a.parts, b.parts)], a.text if a.text == b.text else None,
                 a.pages if same_page else a.pages + b.pages, a.chars + b.chars, a.linked + b.linked, a.optional or b.optional,
                 a.repeated or b.repeated or same_page)


def fold_repeats(tokens: list[Token]) -> list[Token]:
    """Neighbouring sequences of the same shape become one repeated group."""
    for size in range(1, GROUP + 1):
        out: list[Token] = []
        for t in tokens:
            out.append(t)
            if len(out) >= 2 * size and [x.shape for x in out[-size:]] == [x.shape for x in out[-2 * size:-size]]:
                pairs = [merged(a, b, True) for a, b in zip(out[-2 * size:-size], out[-size:])]
                out[-2 * size:] = pairs if size == 1 else [Token(parts=pairs, repeated=True)]
            elif size > 1 and len(out) > size and out[-size - 1].parts and [x.shape for x in out[-size:]] == [x.shape for x in out[-size - 1].parts]:
                group = out[-size - 1]
                group.parts = [merged(a, b, True) for a, b in zip(group.parts, out[-size:])]
                del out[-size:]
        tokens = out
    return tokens


def aligned(a: list[Token], b: list[Token]) -> list[Token]:
    """The wrapper of all pages behind two wrappers."""
    out: list[Token] = []
    for kind, a0, a1, b0, b1 in SequenceMatcher(None, [t.shape for t in a], [t.shape for t in b], autojunk=False).get_opcodes():
        if kind == "equal":
            out += [merged(x, y) for x, y in zip(a[a0:a1], b[b0:b1])]
            continue
        differing = a[a0:a1] + b[b0:b1]
        if len({t.shape for t in differing}) < len(differing):
            differing = [any_order(differing)]
        for t in differing:
            t.optional = True
        out += differing
    return fold_repeats(out)


def any_order(tokens: list[Token]) -> Token:
    """One repeated group for parts that come in a different order on each page, with every part once."""
    parts: dict[str, Token] = {}
    for t in tokens:
        for p in t.parts if t.repeated and t.parts else [t]:
            p.optional = True
            parts[p.shape] = merged(parts[p.shape], p, True) if p.shape in parts else p
    return Token(parts=list(parts.values()), repeated=True) if len(parts) > 1 else next(iter(parts.values()))


def digest(text: str) -> str:
    return hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=12).hexdigest()


def page_wrapper(html: str) -> list[Token]:
    return fold_repeats([Token(path, text=digest(text), chars=len(text), linked=links) for path, text, links in Blocks(html).found])


def _slots(wrapper: list[Token]) -> list[Token]:
    slots: list[Token] = []
    todo = list(wrapper)
    while todo:
        t = todo.pop()
        todo += t.parts
        slots += [t] if t.path else []
    return slots


def layout(wrapper: list[Token]) -> str:
    """Names the kind of a page: "article" if it marks its article, otherwise a digest of its containers."""
    paths = {t.path for t in _slots(wrapper) if "!" not in t.path}
    if any(map(_in_article, paths)):
        return "article"
    outer = set()
    for path in paths:
        parts = path.split("/")
        inner = next((i for i, x in enumerate(parts) if x.split(".")[0] not in LAYOUT), len(parts))
        outer.add("/".join(parts[:inner]))
    return digest("\n".join(sorted(outer)))


def _usable(slots: list[Token]) -> dict[str, int]:
    """Characters under each path that can belong to the article."""
    total: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for t in slots:
        total[t.path][0] += t.chars
        total[t.path][1] += t.linked
    usable = {p: n for p, (n, linked) in total.items() if "!" not in p and (2 * linked <= n or _in_article(p))}
    if any(map(_in_article, usable)):
        usable = {p: n for p, n in usable.items() if _in_article(p)}
    return usable


def _container(usable: dict[str, int]) -> str:
    """The innermost container of most of the text."""
    whole, container = sum(usable.values()), ""
    while True:
        inner: dict[str, int] = defaultdict(int)
        for p, n in usable.items():
            if p.startswith(container) and p != container.rstrip("/") and "/" in p[len(container):]:
                inner[container + p[len(container):].split("/")[0] + "/"] += n
        best = max(inner, key=inner.get, default=None)
        if best is None or inner[best] < ARTICLE_SHARE * whole:
            return container
        container = best


def _inside(path: str, container: str) -> bool:
    return path.startswith(container) or path + "/" == container or _in_article(path)


def rules(kinds: dict[str, list[Token]]) -> list[dict]:
    """Rules for the pages of a host, from the wrapper of each layout.  The first that knows a path of a page is the page's own.

    Each has the ``paths`` whose texts belong to the article, and digests of the template ``texts`` among them.
    """
    sizes = {kind: _usable(_slots(w)) for kind, w in kinds.items()}
    groups: list[tuple[str, list[Token]]] = []
    for kind in sorted(kinds, key=lambda k: (k != "article", -sum(sizes[k].values()), k)):
        at = next((i for i, (container, _) in enumerate(groups) if kind != "article" and any(_inside(p, container) for p in sizes[kind])), None)
        if at is None:
            groups.append((_container(sizes[kind]) if kind != "article" else "article", kinds[kind]))
        else:
            groups[at] = groups[at][0], aligned(groups[at][1], kinds[kind])
    out = []
    for container, wrapper in groups:
        slots = _slots(wrapper)
        usable = _usable(slots)
        paths = {p for p in usable if _inside(p, container)}
        same = [t for t in slots if t.path in paths and t.text and t.pages >= TEMPLATE_PAGES and not t.repeated]
        inside = [t for t in same if _in_article(t.path)]
        if sum(t.chars for t in inside) > TEMPLATE_SHARE * sum(usable[p] for p in paths if _in_article(p)):
            same = [t for t in same if not _in_article(t.path)]
        out.append({"paths": sorted(paths), "texts": sorted({t.text for t in same})})
    return out


def _in_article(path: str) -> bool:
    return re.search(r"(^|/)(article|main)\b", path) is not None


def _one_wrapper(pages: Iterator[tuple[tuple[str, str], list[Token]]]) -> dict[tuple[str, str], list[Token]]:
    out: dict[tuple[str, str], list[Token]] = {}
    for kind, wrapper in pages:
        out[kind] = aligned(out[kind], wrapper) if kind in out else wrapper
    return out


def _frame(wrappers: dict[tuple[str, str], list[Token]]) -> pd.DataFrame:
    return pd.DataFrame({"host": [h for h, _ in wrappers], "layout": [k for _, k in wrappers],
                         "wrapper": [json.dumps([t.packed() for t in w]) for w in wrappers.values()]}, dtype=object)


def _unpacked(wrapper: str) -> list[Token]:
    return [Token.unpacked(x) for x in json.loads(wrapper)]


def wrappers(pages: DataFrame) -> DataFrame:
    """``(host, layout, wrapper)``: the wrapper of all pages of each host that have one layout.

    Every task first aligns its own pages, then the tasks' wrappers are aligned in two steps, so a
    host with very many pages is spread out as well.
    """
    schema = "host string, layout string, wrapper string"

    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done: dict[tuple[str, str], list[Token]] = {}
        for batch in batches:
            part = _one_wrapper(((h, layout(w)), w) for h, w in zip(batch["host"], map(page_wrapper, batch["html"])))
            for kind, wrapper in part.items():
                done[kind] = aligned(done[kind], wrapper) if kind in done else wrapper
            if len(done) > 1000:
                yield _frame(done)
                done = {}
        yield _frame(done)

    def join(group: pd.DataFrame) -> pd.DataFrame:
        return _frame(_one_wrapper(((h, k), _unpacked(w)) for h, k, w in zip(group["host"], group["layout"], sorted(group["wrapper"]))))

    found = pages.mapInPandas(infer, schema)
    found = found.groupBy("host", "layout", F.pmod(F.xxhash64("wrapper"), F.lit(64)).alias("part")).applyInPandas(join, schema)
    return found.groupBy("host", "layout").applyInPandas(join, schema)


def main_text(html: str, host_rules: list[dict]) -> str:
    found = Blocks(html).found
    rule = next((r for r in host_rules if any(path in r["paths"] for path, _, _ in found)), None)
    return "\n\n".join(text for path, text, _ in found if path in rule["paths"] and (not rule["texts"] or digest(text) not in rule["texts"])) if rule else ""


def extract(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages (page_id, url, html)``.

    Null pages count as empty and have an empty text.  Pages without a url form a host of their own.
    Each page is judged by the rule for its own layout.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))

    def judge(group: pd.DataFrame) -> pd.DataFrame:
        kinds = {k: _unpacked(w) for k, w in zip(group["layout"], group["wrapper"])}
        return pd.DataFrame({"host": group["host"].iloc[:1], "rule": [json.dumps(rules(kinds))]}, dtype=object)

    found = stored(wrappers(rows.select("host", "html")).groupBy("host").applyInPandas(judge, "host string, rule string"), "page-rules")

    @F.pandas_udf("string")
    def article(html: pd.Series, rule: pd.Series) -> pd.Series:
        known = {r: [{k: set(v) for k, v in x.items()} for x in json.loads(r)] for r in rule.unique()}
        return pd.Series([main_text(x, known[r]) for x, r in zip(html, rule)], dtype=object)

    return rows.join(found.hint("merge"), "host").select("page_id", "url", article("html", "rule").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract(spark.read.parquet(f"{tables_dir}/pages.parquet"))
