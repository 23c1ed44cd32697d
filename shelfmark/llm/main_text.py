"""Main text of web pages by a tree-structured graphical model.

Every block element and every run of text is a node that either belongs to the
main text or does not.  Its tag, its class and id words and the shape of its
text are evidence; a potential links it to its parent, since what lies in a
menu is menu.  Messages passed from the leaves up and from the root down give
each run of text its probability.  The potentials are counted on the labelled
pages below.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm.sequences import over_slices

# Layouts made up for training.  Elements marked "main" hold main text, but for
# those marked "around" within; all other text is around it.
MENU = "<ul>" + 8 * "<li><a>Entry</a></li>" + "</ul>"
PROSE = 6 * "<p>A sentence of the text, and one more.</p>" + "<ul><li>First point</li><li>Second</li><li>Third</li></ul>"
LABELLED_PAGES = (
    """<header class="site-header top masthead">Site name</header><nav class="menu navbar">MENU</nav>
    <main><article main><h1>A title</h1><p>A first sentence, and a second one. More of it follows here.</p><p>Short.</p>PROSE
    <ul><li>One point of a list</li></ul><table><tr><td>Cell</td></tr></table></article></main>
    <aside class="sidebar widget related">Other stories you may like today, chosen by us.</aside><footer>© The site 2020</footer>""",
    """<div id="header">Name</div><div id="nav" role="navigation">MENU</div><div id="content" class="post entry body text"><div main><h2>Title</h2>
    PROSE<blockquote>Quoted words.</blockquote><pre>code</pre></div>
    <div class="share social buttons"><a>Share this</a></div></div>
    <div id="comments" class="comment-list discussion replies"><p>I liked this text a lot, thank you for it.</p></div><div id="footer" role="contentinfo">Imprint</div>""",
    """<div class="cookie notice consent banner">We use cookies to make this page better, as all do.</div>
    <div class="ad">Buy this thing now, it is cheap. It will not last.</div>
    <article main><h1>Title</h1>PROSE
    <figure><figcaption>What the picture shows</figcaption></figure><p>An end.</p></article>
    <footer>&copy; name &middot; Address of the firm, and a phone number.</footer>""",
    """<nav>MENU</nav><div class="ads advert advertisement sponsored promo">Cheap and good, come and see us today.</div>
    <article main><h1>T</h1><p>Be.</p>PROSE<div class="ad sponsor" around>Get yours here, now or never.</div>
    <aside class="related more" around>Read also this.</aside></article>
    <section class="comments" id="comments"><h3>Comments</h3><article class="comment"><p>First! What a text, I must say.</p></article></section><footer>f</footer>""",
    """<div class="container wrapper page main"><div class="breadcrumb breadcrumbs"><a>Home</a></div><section class="article story content main" main><h1>T</h1>PROSE</section>
    <form class="search login newsletter subscribe signup"><label>Mail</label>Get our letter each week, it is free.</form>
    <div class="popup modal alert warning disclaimer legal">Note that all of this is without warranty, as ever.</div></div><div class="footer copyright">All rights</div>""",
    """<div><nav class="pagination toc tags">1 2 3</nav><main main><h1>T</h1><section><h2>Part</h2>PROSE</section><dl><dt>Word</dt><dd>Its sense.</dd></dl></main><menu>MENU</menu></div>
    <div role="complementary" class="side sidebar recommended trending popular">Much read in these days, by many.</div><dialog>Sign in to go on reading here.</dialog>""",
    """<header><h1>Site</h1></header><nav>MENU</nav><article main>PROSE</article><article main><h2>U</h2><p>More.</p></article><footer><p>Contact us by mail or phone, at any time.</p></footer>""",
)

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td
tfoot th thead tr ul""".split())
DROPPED = frozenset("""script style head title noscript template textarea select button svg math iframe object
canvas audio video datalist option""".split())
ENDS_PARAGRAPH = BLOCKS - {"html", "body", "td", "th", "tr", "tbody", "thead", "tfoot"}
ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = frozenset("ul ol dl table menu".split())
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>""", re.S)
NAMES = re.compile(r"""(?:\s|^)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


@dataclass
class Node:
    parent: int
    tag: str
    signs: list[str]
    text: str | None = None
    main: bool = False
    parts: list[str] = field(default_factory=list)
    linked: int = 0


def _shape(text: str, linked: int) -> list[str]:
    """Signs of a run of text: its length, links and punctuation."""
    return [f"length {min(len(text.split()), 40).bit_length()}", f"links {2 * linked > len(text)}",
            f"ends {text[-1:] in '.!?:'}"]


def _marked(attributes: str, outer: bool) -> bool:
    mark = re.search(r"\s(main|around)$", attributes)
    return mark[1] == "main" if mark else outer


def parse(page: str) -> list[Node]:
    """Block elements and runs of text in page order, parents first.  Tags left
    open or closed twice are tolerated as browsers do."""
    nodes = [Node(-1, "html", ["tag html"])]
    at, link, i = 0, False, 0

    def flush() -> None:
        here = nodes[at]
        text = " ".join(html.unescape("".join(here.parts)).split())
        if text:
            nodes.append(Node(at, "", _shape(text, here.linked), text, here.main))
        here.parts, here.linked = [], 0

    while True:
        m = TOKEN.search(page, i)
        piece = page[i:m.start()] if m else page[i:]
        if piece:
            nodes[at].parts.append(piece)
            nodes[at].linked += len(piece) * link
        if not m:
            flush()
            return nodes
        i = m.end()
        if not m[2]:
            continue
        tag, closing = m[2].lower(), bool(m[1])
        if tag in DROPPED and not closing:
            if not m[3].endswith("/"):
                closed = rf"</{re.escape(tag)}\s*>"
                if tag == "option":  # its end tag may be left out
                    closed += rf"|(?=<(?:option|optgroup)\b|</(?:{'|'.join(BLOCKS)})\s*>)"
                end = re.compile(closed, re.I).search(page, i)
                i = end.end() if end else i if tag == "head" else len(page)
        elif tag == "a":
            link = not closing
        elif tag == "br":
            nodes[at].parts.append(" ")
        elif tag in BLOCKS:
            flush()
            link = False
            if closing:
                up = at
                while up > 0 and nodes[up].tag != tag:
                    up = nodes[up].parent
                at = nodes[up].parent if up > 0 else at
                continue
            if tag in ENDS_PARAGRAPH and nodes[at].tag == "p":
                at = nodes[at].parent
            up = at
            while up > 0 and tag in ITEMS and nodes[up].tag not in SCOPES:
                if nodes[up].tag in ITEMS[tag]:
                    at = nodes[up].parent
                    if tag != "tr" or nodes[up].tag == "tr":
                        break
                up = nodes[up].parent
            if tag in ("hr", "html", "body"):
                continue
            names = {w for v in NAMES.findall(m[3]) for w in re.findall(r"[a-z]+", v.lower())}
            nodes.append(Node(at, tag, [f"tag {tag}", *(f"name {n}" for n in sorted(names))],
                              main=_marked(m[3], nodes[at].main)))
            at = len(nodes) - 1


OUTER = frozenset(["html", "div", "center"])


def _link(parent: Node, child: Node) -> str:
    """Kind of a parent-child edge: a run of text in its block, a block in a
    layout element, or a block in a text element."""
    return "text" if child.text is not None else "outer" if parent.tag in OUTER else "inner"


@dataclass(frozen=True)
class Potentials:
    """What lies in an element outside the main text is outside too.  Of the
    children of main elements, ``stay`` is the chance by kind of edge that they
    are main and ``main`` the log odds that a sign adds; ``around`` is how much
    likelier (log) a sign is in surrounding elements than on their edge."""

    main: dict[str, float]
    around: dict[str, float]
    stay: dict[str, float]

    def main_odds(self, nodes: list[Node]) -> list[float]:
        """Log odds of each node to hold main text: messages go up from the
        leaves, then down from the root, which holds the page's main text."""
        exp, log = math.exp, math.log
        factors = [(0.0, 0.0, 0.0)]
        for node in nodes[1:]:  # outside under outside, outside under main, main under main
            stay = self.stay[_link(nodes[node.parent], node)]
            factors.append((exp(sum(self.around.get(s, 0.0) for s in node.signs)), 1 - stay,
                            stay * exp(sum(self.main.get(s, 0.0) for s in node.signs))))
        below, up = [0.0] * len(nodes), [0.0] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            oo, om, mm = factors[i]
            up[i] = log((om + mm * exp(min(below[i], 500.0))) / oo)
            below[nodes[i].parent] += up[i]
        odds = [500.0] * len(nodes)
        for i in range(1, len(nodes)):
            oo, om, mm = factors[i]
            above = min(odds[nodes[i].parent] - up[i], 500.0)  # the parent without this node's message
            odds[i] = above + log(mm) + below[i] - log(oo + om * exp(above))
        return odds


@cache
def trained(pages: tuple[str, ...] = LABELLED_PAGES) -> Potentials:
    """Count signs and edges on labelled pages; an element is main when any text
    in it is."""
    signs, stays = {k: Counter() for k in ("main", "edge", "around")}, Counter()
    for page in pages:
        nodes = parse(page.replace("MENU", MENU).replace("PROSE", PROSE))
        main = [n.text is not None and n.main for n in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            main[nodes[i].parent] |= main[i]
        for i, node in enumerate(nodes[1:], 1):
            kind = _link(nodes[node.parent], node)
            if main[node.parent]:
                stays[kind, main[i]] += 1
            if kind != "text":
                signs["main" if main[i] else "edge" if main[node.parent] else "around"].update(["", *node.signs])

    def odds(over: str, under: str) -> dict[str, float]:
        share = lambda k, s: math.log((signs[k][s] + 0.2) / (signs[k][""] + 0.4))
        return {s: share(over, s) - share(under, s) for s in {*signs[over], *signs[under]} - {""}}

    return Potentials(odds("main", "edge"), odds("around", "edge"),
                      {k: (stays[k, True] + 0.02) / (stays[k, False] + stays[k, True] + 0.04)
                       for k in ("text", "outer", "inner")})


def main_text(page: str, model: Potentials | None = None) -> str:
    """Blocks of main text in page order, one per line; inside a block every
    stretch of white space is one blank."""
    nodes = parse(page)
    odds = (model or trained()).main_odds(nodes)
    return "\n".join(n.text for n, o in zip(nodes, odds) if n.text is not None and o > 0)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page; a null or
    empty page, or one without main text, gives an empty text."""
    def work(rows: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
        found = [main_text(t.decode("utf-8", "replace")) for t in texts]
        return pa.RecordBatch.from_arrays(
            [rows.column("page_id"), rows.column("url"), pa.array(found, pa.string()),
             pa.array([len(t) for t in found], pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select("page_id", "url", "html")
    return rows.mapInArrow(over_slices(work, "html"),
                           f"page_id {dict(rows.dtypes)['page_id']}, url string, text string, n_chars bigint")


def run_main_text(spark: SparkSession, root: str) -> DataFrame:
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))
