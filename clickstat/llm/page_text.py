"""The main text of web pages, without the parts that a site puts on all of its pages.

Every element of a page gets a hash of all that it holds. An element whose hash stands on many
pages of one host belongs to the site's template, such as a menu, and is taken out. Copies of
one article must not look like a template. So pages count as different only if their titles or
their longest pieces of text differ, and an article and what it holds are never taken for one.

A site with few pages shows no repetition. So elements that are no main text by their name or
by their class, id or role go as well: menus, footers, forms, adverts, comments and the like.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Set
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstat.session import stored

# Elements that never hold main text. A page's header does not, but that of an article does.
SIDE_ELEMENTS = frozenset("title nav footer aside menu dialog form button select option textarea script style noscript template iframe object canvas svg math audio video map".split())
MAIN_ELEMENTS = frozenset(("article", "main"))
# Words of a class, id or role that name such parts.
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner menu nav navbar navigation breadcrumb breadcrumbs sidebar complementary footer contentinfo "
    "notice notices cookie cookies consent gdpr popup modal overlay newsletter subscribe share sharing social related recommended comment comments disqus respond search".split()
)
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu "
    "nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
EMPTY_ELEMENTS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end tag may be missing: the next of the same row ends them, unless one of the last line opened in between.
SIBLINGS = {tag: row for row in (("li",), ("dt", "dd"), ("td", "th"), ("tr",), ("option",), ("tbody", "thead", "tfoot")) for tag in row}
LISTS = frozenset("ul ol menu dl table select".split())

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|</?([a-zA-Z][^\s/>]*+)((?:[^'">]++|"[^"]*+"|'[^']*+')*+)>""", re.S)
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I) for tag in ("script", "style", "textarea", "title", "xmp", "iframe", "noframes", "noembed")}
_NAMED = re.compile(r"""(?:^|[\s"'/])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile("[a-z]+")
_SPACE = re.compile(r"\s+")
_MASK = (1 << 63) - 1
BREAK = "\n"
# A class such as "no-sidebar" names what is beside an element, not the element.
NOT_ITSELF = frozenset("no not has have with without is".split())


def _code(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest()) & _MASK


class _Element:
    """An element of a page: its pieces from ``first`` up to ``last``, and a ``code`` for all that it holds.

    ``inside`` is true in an article, ``around`` for what holds an article, ``side`` for what is no main text by its name.
    """

    __slots__ = ("tag", "first", "last", "code", "inside", "around", "side")

    def __init__(self, tag: str, first: int, label: str, inside: bool) -> None:
        self.tag, self.first, self.last, self.around = tag, first, first, False
        self.inside = inside or tag in MAIN_ELEMENTS
        self.code = 0 if self.inside else _code(f"{tag} {label}")
        self.side = tag in SIDE_ELEMENTS or (tag == "header" and not inside)
        if label and not self.side and tag not in ("html", "body"):
            names = (_WORD.findall(name) for name in label.split())
            self.side = any(words and words[0] not in NOT_ITSELF and not SIDE_WORDS.isdisjoint(words) for words in names)

    def goes(self, template: Set[int]) -> bool:
        if self.around:
            return self.side and self.tag in SIDE_ELEMENTS and self.tag != "form"
        return self.side or (not self.inside and self.code in template)


class Page:
    """``pieces`` of text in page order, with ``BREAK`` around blocks, and the ``elements`` that hold them."""

    def __init__(self, html: str) -> None:
        self.pieces: list[str] = []
        self.elements: list[_Element] = []
        self.title = ""
        self._open: list[_Element] = []
        self._counts: Counter[str] = Counter()
        at = 0
        while match := _MARKUP.search(html, at):
            self._text(html[at : match.start()])
            at = match.end()
            if match[1] is None:
                continue
            tag = match[1].lower()
            if html[match.start() + 1] == "/":
                self._end((tag,), () if tag in BLOCK_ELEMENTS else BLOCK_ELEMENTS)
                if tag in BLOCK_ELEMENTS:
                    self.pieces.append(BREAK)
                continue
            self._start(tag, match[2])
            if tag in _RAW_END:
                until = _RAW_END[tag].search(html, at).start()
                self._text(html[at:until])
                self.title = self.title or (html[at:until] if tag == "title" else "")
                at = until
        self._text(html[at:])
        self._close(0)

    def _text(self, raw: str) -> None:
        if raw:
            text = _SPACE.sub(" ", unescape(raw))
            self.pieces.append(text)
            if self._open and not self._open[-1].inside and text != " ":
                self._add(_code(text.strip()))

    def _add(self, code: int) -> None:
        self._open[-1].code = (self._open[-1].code * 0x5851F42D4C957F2D + code) & _MASK

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_ELEMENTS:
            self._end(("p",), BLOCK_ELEMENTS)
            self._end(SIBLINGS.get(tag, ()), LISTS)
            self.pieces.append(BREAK)
        if tag in EMPTY_ELEMENTS:
            self.pieces.append(" " if tag == "br" else "")
            return
        label = " ".join(name.strip("\"'").lower() for name in _NAMED.findall(attributes)) if "=" in attributes else ""
        element = _Element(tag, len(self.pieces), label, bool(self._open) and self._open[-1].inside)
        if tag in MAIN_ELEMENTS and not (self._open and self._open[-1].inside):
            for outer in reversed(self._open):
                if outer.around:
                    break
                outer.around = True
        self.elements.append(element)
        self._open.append(element)
        self._counts[tag] += 1

    def _end(self, tags: tuple[str, ...], within: Collection[str]) -> None:
        """Ends the innermost open element of ``tags`` and all inside it, unless one of ``within`` was opened since."""
        if not any(self._counts[tag] for tag in tags):
            return
        for place in range(len(self._open) - 1, -1, -1):
            if self._open[place].tag in tags:
                self._close(place)
                return
            if self._open[place].tag in within:
                return

    def _close(self, place: int) -> None:
        while len(self._open) > place:
            element = self._open.pop()
            element.last = len(self.pieces)
            self._counts[element.tag] -= 1
            if self._open and not self._open[-1].inside:
                self._add(element.code)

    def codes(self) -> set[int]:
        """The codes of all elements that may belong to a template."""
        return {element.code for element in self.elements if not element.inside and not element.around}

    def text(self, template: Set[int]) -> str:
        """One line for each block that is left without side parts and the elements of ``template``."""
        kept, at = [], 0
        for element in self.elements:
            if element.first >= at and element.goes(template):
                kept += self.pieces[at : element.first]
                at = element.last
        blocks = "".join([*kept, *self.pieces[at:]]).split(BREAK)
        return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def host_of(url: Column) -> Column:
    """The host that a web address names, in small letters; '' for anything else."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))


def site_templates(pages: DataFrame, url: str, html: str, min_pages: int = 5, min_share: float = 0.01) -> DataFrame:
    """The elements of each host's template: ``host`` and ``codes``.

    An element belongs to it if it stands on ``min_pages`` different pages and on the share
    ``min_share`` of the host's different pages. The share bounds the length of ``codes``.
    """

    @F.arrow_udf("struct<title: long, longest: long, codes: array<long>>")
    def parts_of(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            page = Page(text.as_py() or "")
            rows.append({"title": _code(page.title), "longest": _code(max(page.pieces, key=len, default="")), "codes": page.codes()})
        return pa.array(rows, pa.struct([("title", pa.int64()), ("longest", pa.int64()), ("codes", pa.list_(pa.int64()))]))

    parts = pages.select(host_of(F.col(url)).alias("host"), parts_of(F.col(html)).alias("parts")).select("host", "parts.*")
    # The code 0 stands for the page itself, so that its host's pages are counted along.
    codes = F.explode(F.concat(F.array(F.lit(0).cast("long")), "codes")).alias("code")
    seen = parts.select("host", codes, "title", "longest").distinct()
    counts = seen.groupBy("host", "code").agg(F.greatest(F.count_distinct("title"), F.count_distinct("longest")).alias("pages"))
    total = F.max(F.when(F.col("code") == 0, F.col("pages"))).over(Window.partitionBy("host"))
    often = counts.where((F.col("pages") >= min_pages)).withColumn("total", total).where(F.col("pages") >= min_share * F.col("total"))
    return often.where("code <> 0").groupBy("host").agg(F.collect_list("code").alias("codes"))


def with_main_text(pages: DataFrame, url: str, html: str, name: str = "main_text") -> DataFrame:
    """``pages`` with the column ``name``: the main text of each page, one line for each block.

    Character references are decoded, and white space within a block becomes one blank. A null
    or empty page, and one without main text, gives ''. Pages without a host form one site. A
    column called ``name`` is replaced.
    """
    templates = stored(site_templates(pages, url, html), "site-templates")

    @F.arrow_udf("string")
    def main_text(texts: pa.Array, hosts: pa.Array, codes: pa.Array) -> pa.Array:
        known: dict[str | None, Set[int]] = {None: frozenset()}
        found = []
        for text, host, own in zip(texts, hosts.to_pylist(), codes, strict=True):
            if host not in known:
                known[host] = frozenset(own.as_py())
            found.append(Page(text.as_py() or "").text(known[host]))
        return pa.array(found, pa.string())

    joined = pages.join(templates, host_of(pages[url]) == templates["host"], "left")
    return joined.select(*(pages[column] for column in pages.columns if column != name), main_text(pages[html], templates["host"], templates["codes"]).alias(name))
