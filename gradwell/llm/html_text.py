"""Main text of web pages by scoring the page's element tree.

Every paragraph passes points for its length and its commas to the elements
around it, fewer the further up.  An element's points are discounted by the share
of its text that lies in links.  The best element, or the <article> or <main>
around it, is the article's container.  On pages without these two the article may
be divided among elements of any size and depth, so everything beside the container
stays as well unless it is mostly links.

Navigation, comments, forms and the like are left out by their tag or by their names;
headings and paragraphs are never judged by name.  Such a name can also stand on a wrapper
around the article, so text is collected everywhere first: what surrounds the largest <article> or <main> stays,
and so does an element with most of its text, or of the page's when there is neither.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gradwell.llm.rows import text_or_empty

#: Markup of a page: comments, declarations and tags.  A tag's attributes may hold ">" in quotes.
_MARKUP = re.compile(
    r"""<!--(?:.*?-->|.*\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?>[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>""", re.DOTALL
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
#: Elements whose content is not markup, up to their end tag.
_RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "template", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that begin and end a block of text.
_BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td "
    "tfoot th thead tr ul".split()
)
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPHS = _HEADINGS | {"p", "pre", "li", "dt", "dd", "blockquote", "figcaption", "caption"}
#: Elements that a new one of the given kind closes when they are still open.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements whose names say what they are about, not what they are.
_UNNAMED = _HEADINGS | {"p"}
#: Elements that do not belong to an article, and names in class, id and role that say the same.
_ASIDE_TAGS = {"aside", "button", "dialog", "footer", "form", "head", "header", "menu", "nav", "object", "select", "svg"}
_ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer form header masthead menu modal nav navbar navigation "
    "newsletter notice notices notification pagination popup promo promoted related replies search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Those of them that name discussions, notices and advertising, which can be longer than a short article.
_EXTRA_WORDS = set(
    "ad ads advert adverts advertisement advertising alert comment comments consent cookie cookies disqus newsletter notice "
    "notices notification popup promo promoted related replies signup sponsor sponsored subscribe".split()
)
#: Words that may stand beside them in a name, as in "sidebar-left"; any other word gives the name another meaning.
_PLACE_WORDS = set(
    "area article bar blog block body bottom box container content global group holder inner item items left list lower main "
    "message outer page panel post primary right secondary section site slot text thread top unit upper user wrap wrapper".split()
)
#: Elements around a block of text that get points for it.
_LEVELS = 6
_WHOLE = {"html", "body", "article", "main"}


class _Tree:
    """Elements in page order; each list has one entry per element."""

    def __init__(self) -> None:
        self.tag, self.parent, self.mark = ["#page"], [-1], [""]
        self.points, self.chars, self.linked = [0.0], [0], [0]
        self.blocks: list[tuple[int, str, int]] = []

    def add(self, tag: str, parent: int, mark: str) -> int:
        self.tag.append(tag)
        self.parent.append(parent)
        self.mark.append(mark)
        self.points.append(0.0)
        self.chars.append(0)
        self.linked.append(0)
        return len(self.tag) - 1

    def add_block(self, at: int, text: str, linked: int) -> None:
        self.blocks.append((at, text, linked))
        self.chars[at] += len(text)
        self.linked[at] += min(linked, len(text))
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        up = self.parent[at] if self.tag[at] in _PARAGRAPHS else at
        for share in range(1, _LEVELS + 1):
            if up < 0:
                break
            self.points[up] += points / share
            up = self.parent[up]

    def add_up(self) -> None:
        """Give every element the text inside it, once all blocks are in."""
        for i in range(len(self.tag) - 1, 0, -1):
            self.chars[self.parent[i]] += self.chars[i]
            self.linked[self.parent[i]] += self.linked[i]

    def score(self, at: int) -> float:
        return self.points[at] * (1 - self.linked[at] / max(1, self.chars[at]))


def _mark(tag: str, attributes: str) -> str:
    """Why an element seems not to belong to an article: "tag", "extra", "name", or "" when it does."""
    if tag in _ASIDE_TAGS:
        return "name" if tag == "form" else "tag"
    if tag in _WHOLE or tag in _UNNAMED or "=" not in attributes:
        return ""
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
    mark = ""
    for name in re.sub(r"([a-z])([A-Z])", r"\1-\2", names).lower().split():
        words = set(re.findall(r"[a-z]+", name))
        if words & _ASIDE_WORDS and words <= _ASIDE_WORDS | _PLACE_WORDS:
            mark = "extra" if words & _EXTRA_WORDS else mark or "name"
    return mark


def _left_out(tree: _Tree, found: list[tuple[int, list[tuple[int, str, bool]]]]) -> list[bool]:
    """For each element whether it is left out, by its own mark or that of one around it."""
    n = len(tree.tag)
    own = [0] * n
    for _, pieces in found:
        for at, text, linked in pieces:
            own[at] += 0 if linked else len(text.strip())
    # unlinked text of each element: all of it, and without navigation and extras
    whole, plain, hidden = own[:], own[:], [False] * n
    for i in range(1, n):
        hidden[i] = hidden[tree.parent[i]] or tree.mark[i] in ("tag", "extra")
        plain[i] = 0 if hidden[i] else own[i]
    for i in range(n - 1, 0, -1):
        whole[tree.parent[i]] += whole[i]
        plain[tree.parent[i]] += plain[i]

    articles = [i for i in range(n) if tree.tag[i] in ("article", "main")]
    core = max(articles, key=plain.__getitem__, default=0)
    core = core if plain[core] else 0
    around, needed = set(), set()
    at = core
    while at > 0:
        around.add(at)
        at = tree.parent[at]
    for at in articles:
        while at > 0 and 2 * whole[at] > whole[0] and at not in needed:
            needed.add(at)
            at = tree.parent[at]

    out, within = [False] * n, [core == 0] * n
    for i in range(1, n):
        within[i] = i == core or within[tree.parent[i]]
        mark = tree.mark[i]
        if mark == "name":
            stays = i in around or within[i] and 2 * plain[i] > plain[core]
        else:
            stays = not mark or mark == "extra" and not core and 2 * whole[i] > whole[0]
        out[i] = out[tree.parent[i]] or not (stays or i in needed)
    return out


class _Open:
    """The elements still open, and where each kind of them lies; every step takes constant time."""

    def __init__(self) -> None:
        self.stack = [(0, "#page")]
        self.blocks = [0]  # depths of elements that hold blocks of text
        self.depths: dict[str, list[int]] = {}

    def push(self, at: int, tag: str) -> None:
        depth = len(self.stack)
        self.stack.append((at, tag))
        self.depths.setdefault(tag, []).append(depth)
        if tag in _BLOCKS:
            self.blocks.append(depth)

    def last(self, tag: str) -> int:
        """The depth of the innermost open element of this kind; 0 when there is none."""
        return (self.depths.get(tag) or [0])[-1]

    def close(self, depth: int) -> None:
        while len(self.stack) > depth:
            _, tag = self.stack.pop()
            self.depths[tag].pop()
            if tag in _BLOCKS:
                self.blocks.pop()


def _parse(page: str) -> _Tree:
    tree, opened, pending, blocks = _Tree(), _Open(), [], []
    position, end = 0, len(page)
    last = page.rfind(">") + 1  # no tag ends after this

    def flush() -> None:
        if pending:
            blocks.append((opened.stack[opened.blocks[-1]][0], pending[:]))
            pending.clear()

    def take(text: str) -> None:
        if text:
            pending.append((opened.stack[-1][0], text, opened.last("a") > 0))

    while position < end:
        found = _MARKUP.search(page, position, last) if position < last else None
        if not found:
            # a comment or tag cut off at the end of the page is no text
            take(re.sub(r"<[a-zA-Z/!][^<>]*\Z", "", page[position:].partition("<!--")[0]))
            break
        take(page[position : found.start()])
        position = found.end()
        if not found[2]:
            if found[0].startswith("<!--") and not found[0].endswith("-->"):
                break
            continue
        tag = found[2].lower()
        block = tag in _BLOCKS
        if block:
            flush()
        if tag == "br":
            take(" ")
        if found[1]:
            depth = opened.last(tag)
            if depth and (block or opened.blocks[-1] <= depth):
                opened.close(depth)
            continue
        if tag in _RAW:
            closing = re.compile(f"</{tag}[^>]*>?", re.IGNORECASE).search(page, position)
            position = closing.end() if closing else end
            continue
        if tag in _VOID or found[3].endswith("/") and not block:
            continue
        if block:
            depth = max(opened.blocks[-1], opened.last("head"))
            if opened.stack[depth][1] in _CLOSES.get(tag, set()) | {"p", "head"}:
                opened.close(depth)
        opened.push(tree.add(tag, opened.stack[-1][0], _mark(tag, found[3])), tag)
    flush()
    out = _left_out(tree, blocks)
    for at, pieces in blocks:
        pieces = [p for p in pieces if not out[p[0]]]
        text = " ".join(html.unescape("".join(t for _, t, _ in pieces)).split())
        if text:
            tree.add_block(at, text, sum(len(t) for _, t, linked in pieces if linked))
    tree.add_up()
    return tree


def main_text(page: str) -> str:
    """The article's blocks of text in page order, divided by empty lines; "" when there is none."""
    tree = _parse(page)
    if not tree.blocks:
        return ""
    best = max(range(len(tree.tag)), key=lambda i: (tree.score(i), -i))
    around = best
    while around > 0 and tree.tag[around] not in ("article", "main"):
        around = tree.parent[around]
    above = set()
    if around > 0:
        best = around
        enough = max(3.0, 0.2 * tree.score(best))
    else:
        at = tree.parent[best]
        while at >= 0:
            above.add(at)
            at = tree.parent[at]

    def belongs(i: int) -> bool:
        if not tree.chars[i]:
            return False
        share = tree.linked[i] / tree.chars[i]
        if around <= 0:
            return tree.parent[i] in above and i not in above and share < 0.5
        if tree.parent[i] != tree.parent[best]:
            return False
        reads = tree.tag[i] in _HEADINGS or tree.tag[i] == "article" or tree.tag[i] == "p" and tree.chars[i] > 80
        return tree.score(i) >= enough or share < 0.25 and reads

    kept = [best == 0]
    for i in range(1, len(tree.tag)):
        kept.append(kept[tree.parent[i]] or i == best or belongs(i))
    return "\n\n".join(text for at, text, linked in tree.blocks if kept[at] or at in above and linked < 0.5 * len(text))


@F.arrow_udf(StringType())
def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(p) for p in pages.to_pylist()], pa.string())


def page_text(page: Column) -> Column:
    """The main text of each page."""
    return _main_texts(page)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per input row: ``page_id``, ``url``, ``text`` and ``n_chars``, its code points.

    Null, empty and text-free pages give an empty text.  Rows without an id or url
    and repeated rows are read like any other; other columns are ignored.
    """
    read = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), page_text(text_or_empty(html_col)).alias("text")
    )
    return read.withColumn("n_chars", F.char_length("text").cast("long"))
