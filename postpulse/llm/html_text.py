"""Extracts the main text of web pages.

A page is cut into blocks. The first pass decides each by link density, length,
stop-word density and the page's own markup: menus and footers are no main text, and
what stands in an article is, unless it belongs to a group of links. Where a page has
an article, other text is none. Short blocks stay open; the
second pass gives them the label of the nearest decided neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from postpulse.llm.stop_words import STOP_WORDS

#: Comments, elements whose content is no text, and tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|object)\b.*?(?:</\1\s*>|\Z)"
    # A value in quotes may hold any character, but one with a "<" must end where a value can.
    r"|<(/?)([a-z][\w:-]*)((?:[^<>\"']|\"[^\"<]*\"|'[^'<]*'|\"[^\"]*\"(?=[\s/>])|'[^']*'(?=[\s/>]))*+)>"
    r"|</?[a-z][^<>]*(?:>|\Z)|<[!?][^<>]*>",
    re.IGNORECASE | re.DOTALL,
)

#: Elements within a line of text; all others end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())

#: Elements that hold blocks, and so can make all of them main text or not.
HOLDERS = frozenset("html head body header footer nav aside main article section div form menu dialog ul ol dl table figure select button fieldset".split())
MAIN = frozenset("article main".split())
OTHER = frozenset("head header footer nav aside form menu dialog select button fieldset".split())

#: What heads a page is no main text; what heads an article is its title.
HEADERS = frozenset("header site-header page-header masthead".split())

#: Parts of class names and IDs, such as "sidebar-left", that do the same as a whole name, at either end.
OTHER_PARTS = frozenset("advert advertisement comment comments consent cookie cookies gdpr newsletter sidebar sponsored".split())

#: Parts that say something of a page's state, as in "no-sidebar" or "comments-open".
STATES = frozenset("no not has have with without hide hidden is open closed enabled disabled count".split())

#: Parts of a page that hold no main text, whatever stands in them. A form may hold the whole page.
APART = OTHER - {"form"}

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Classes, IDs and roles, as whole names, that mark other parts than the main text.
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments comment-list cookie cookies cookie-notice cookie-banner disqus "
    "footer site-footer page-footer header site-header page-header login masthead menu main-menu modal nav navbar navigation main-nav site-nav newsletter "
    "notice pagination popup promo related related-posts replies share share-buttons sharing sidebar signup social social-share sponsored subscribe widget "
    "complementary contentinfo search".split()
)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

LINK_DENSITY, MAIN_LINK_DENSITY, SHORT, LONG, FEW_STOPS, MANY_STOPS = 0.2, 0.5, 70, 200, 0.30, 0.32

#: Links in a row that are a menu, also within an article and outside a list.
LINK_GROUP = 3

#: Where fewer words than this are stop words of any one language, the language is not known.
KNOWN_STOPS = 0.25


def _is_other(name: str) -> bool:
    if name in OTHER_NAMES:
        return True
    parts = re.split("[-_]+", name)
    return (parts[0] in OTHER_PARTS or parts[-1] in OTHER_PARTS) and STATES.isdisjoint(parts)


def _named_other(attributes: str, in_main: bool) -> bool:
    names = {name for a, b, c in NAMES.findall(attributes) for name in (a or b or c).lower().split()}
    return any(_is_other(name) for name in (names - HEADERS if in_main else names))


def blocks(html: str) -> list[tuple[str, float, bool | None, bool]]:
    """Text, link density (0 for headings), what the markup says (True: main text,
    False: not, None: nothing) and whether it is a page's title, of each block that is not blank."""
    found: list[tuple[str, float, int, bool]] = []
    parts: list[str] = []
    linked = 0
    in_link = heading = title = False
    # Of each holder: its own label and the number of the one around it. The first is the page.
    own: list[bool | None] = [None]
    around = [0]
    open_holders = [("", 0)]
    n_open: Counter[str] = Counter()
    lists: set[int] = set()

    def end_block() -> None:
        text = "".join(parts)
        text = " ".join((unescape(text) if "&" in text else text).split())
        if text:
            found.append((text, 0.0 if heading else linked / len(text), open_holders[-1][1], title))

    at = 0
    n_mains = 0
    for tag in MARKUP.finditer(html):
        piece = html[at : tag.start()]
        at = tag.end()
        if piece:
            parts.append(piece)
            linked += len(piece) * in_link
        name = (tag[3] or "").lower()
        if name == "a":
            in_link = not tag[2]
        if not name or name in INLINE:
            continue
        end_block()
        parts, linked, heading = [], 0, name in HEADINGS and not tag[2]
        title = heading and name == "h1"
        if name not in HOLDERS:
            continue
        if tag[2]:
            # Ends what was opened since, too. A stray end tag is passed over.
            while n_open[name]:
                last, _ = open_holders.pop()
                n_open[last] -= 1
                if last == name:
                    break
            continue
        in_main = any(n_open[main] for main in MAIN)
        if name in MAIN:
            says = True
            # What holds the main text is no other part, whatever its name. Later articles may be comments.
            if (name == "main" and n_mains < 2 or not n_mains) and not any(n_open[holder] for holder in APART):
                n_mains += 1
                for _, i in open_holders:
                    own[i] = own[i] or None
        elif name == "header" and in_main:
            says = None
        else:
            says = False if name in OTHER or (tag[4] and name not in ("html", "body") and _named_other(tag[4], in_main)) else None
        around.append(open_holders[-1][1])
        own.append(says)
        open_holders.append((name, len(own) - 1))
        n_open[name] += 1
        if name in ("ul", "ol"):
            lists.add(len(own) - 1)
    parts.append(html[at:])
    end_block()
    for i in range(1, len(own)):
        outer = own[around[i]]
        own[i] = outer if own[i] is None or outer is False else own[i]
    # A list of nothing but links is a menu.
    lists -= {i for _, links, i, _ in found if links <= MAIN_LINK_DENSITY}
    return [(text, links, False if i in lists else own[i], title) for text, links, i, title in found]


def _stop_words(texts: list[str]) -> frozenset[str]:
    """The stop words of the language of ``texts``; none if it is not known."""
    words = _words(" ".join(texts))
    share, language = max((sum(w in stops for w in words) / max(len(words), 1), language) for language, stops in STOP_WORDS.items())
    return STOP_WORDS[language] if share >= KNOWN_STOPS else frozenset()


def _words(text: str) -> list[str]:
    return [w.strip(".,;:!?\"'()") for w in text.lower().split()]


def main_text(html: str | None) -> str:
    """The blocks of the main text, joined by single spaces; null has none."""
    found = blocks(html or "")
    texts, labels = [text for text, _, _, _ in found], []
    long = [text for text, links, says, _ in found if says is None and links <= LINK_DENSITY and len(text) >= SHORT]
    stop_words = _stop_words(long) if long else frozenset()
    has_article = sum(len(text) for text, _, says, _ in found if says) >= LONG
    # How many blocks in a row are mostly links: few of them may be part of a text.
    groups = [(links, len(list(group))) for links, group in groupby(found, lambda b: b[1] > MAIN_LINK_DENSITY)]
    in_group = [linked and n >= LINK_GROUP for linked, n in groups for _ in range(n)]
    for (text, links, says, title), grouped in zip(found, in_group, strict=True):
        if grouped if says else links > LINK_DENSITY or (says is None and has_article and not title):
            says = False
        elif says is None and len(text) >= SHORT:
            if not stop_words:
                says = True
            else:
                words = _words(text)
                stops = sum(w in stop_words for w in words) / len(words)
                if stops < FEW_STOPS:
                    says = False
                elif len(text) >= LONG and stops >= MANY_STOPS:
                    says = True
        labels.append(says)
    # Nearest decided label on each side; between different ones the nearer wins, at a tie the text stays.
    before, after = _nearest(labels), _nearest(labels[::-1])[::-1]
    kept = []
    for text, label, (far_b, b), (far_a, a) in zip(texts, labels, before, after, strict=True):
        if label is None:
            label = b if far_b < far_a else a if far_a < far_b else a or b
        if label:
            kept.append(text)
    return " ".join(kept)


def _nearest(labels: list[bool | None]) -> list[tuple[int, bool]]:
    """Distance and label of the last decided entry; at the page's edge, not main text."""
    out, far, last = [], 1 << 60, False
    for label in labels:
        far, last = (0, label) if label is not None else (far + 1, last)
        out.append((far, last))
    return out


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column(2)]
        columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` (the main text, empty if there is none) and
    ``n_chars`` for each row of ``pages`` (page_id, url, html; other columns are
    ignored). Null and empty pages give empty texts; broken markup is read as far
    as it goes; repeated rows stay."""
    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(_text_batches, f"page_id {id_type}, url string, text string, n_chars long")


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
