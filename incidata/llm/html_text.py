"""Main text of web pages by minimum cut.

A page becomes a row of text blocks.  A linear classifier prices each block as
content or boilerplate; neighbouring blocks, and blocks that share a parent,
are tied by edges.  The cheapest cut between the two sides labels all blocks
at once, so that a short paragraph follows the article around it.
"""

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section select summary table "
    "tbody td tfoot th thead title tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
SILENT_TAGS = "script|style|noscript|template|textarea|svg|iframe|object|title|head"
#: Elements that a new block of the same kind, or a block inside a paragraph, ends.
SELF_ENDING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"}}

BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav search select".split())
PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
CONTENT_TAGS = frozenset("article main".split())
#: Words in class, id and role attributes that mark page furniture.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs captcha comment comments commentlist complementary "
    "consent contentinfo cookie cookies copyright disclaimer discussion disqus footer gdpr header legal login masthead menu modal nav "
    "navbar navigation newsletter notice notification pager pagination popup promo promoted recommended related replies reply "
    "respond rail search share sharing sidebar signup skip social sponsor sponsored subscribe tags toolbar trending widget".split())
CONTENT_NAMES = frozenset("article body content entry main post story text".split())
#: Furniture that wrappers of a whole page are named after ("sidebar-left").
LAYOUT_NAMES = frozenset(
    "ads banner breadcrumb breadcrumbs cookie cookies footer header login masthead menu nav navbar navigation notice rail search "
    "sidebar toolbar".split())
#: Furniture words that are also what texts are about: they count alone or beside a word for a part of the page ("social-links", not "social-policy").
TOPIC_NAMES = frozenset("alert banner consent cookie cookies copyright disclaimer discussion legal login menu notice notification promo search share sharing social sponsor subscribe tags trending".split())
PART_NAMES = frozenset("area bar block bottom box button buttons col column container feed form icon icons inner item items left links list panel posts right row section text top wrap wrapper".split())
#: First words of names under which readers' comments stand, in article elements too.
COMMENT_NAMES = frozenset("comment comments commentlist replies reply".split())
#: First words of names that tell what stands beside or inside an element, not what it is ("has-sidebar").
FEATURE_WORDS = frozenset("has no not with without".split())
#: Last words of names that tell a state ("comments-open").
STATE_WORDS = frozenset("closed disabled enabled open".split())

TAG = re.compile(
    rf"(?is)<!--.*?(?:-->|\Z)|<({SILENT_TAGS})\b[^>]*+>.*?(?:</\1\s*+>|(?=<body\b)|\Z)"
    r"""|<(/?)([a-z][a-z0-9]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*+>|<(/?)([a-z][a-z0-9]*+)([^>]*+)>""")
NAMED = re.compile(r"""(?is)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
HIDDEN = re.compile(r"""(?i)(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Capacity of the edge between neighbouring blocks, and between those of one parent.
NEXT_TO, SAME_PARENT = 0.4, 1.2


def _named(tag: str, attributes: str) -> tuple[float, float]:
    """How much the names of an element speak for content in all it holds, and in an article or main element inside.

    Blogs name article elements after their categories and tags, so there only the names of comments count as furniture.
    """
    names, alone = set(), set()
    for found in NAMED.findall(attributes):
        for name in "".join(found).split():
            parts = [part.lower() for part in NAME_PART.findall(name)]
            if not parts or parts[0] in FEATURE_WORDS or parts[-1] in STATE_WORDS:
                continue
            furniture = BOILERPLATE_NAMES.intersection(parts)
            about = len(furniture) == 1 and furniture <= TOPIC_NAMES and not PART_NAMES.issuperset(set(parts) - furniture)
            if about or (tag in CONTENT_TAGS and parts[0] not in COMMENT_NAMES):
                names.update(CONTENT_NAMES.intersection(parts))
            else:
                names.update(parts)
                if len(parts) == 1:
                    alone.update(parts)
    furniture, content = names & BOILERPLATE_NAMES, 2.0 if names & CONTENT_NAMES else 0.0
    if not furniture:
        return content, content
    # The head of an article ("post-header") holds its title.
    lean = -1.0 if content and furniture <= {"header"} else -8.0
    return lean, content if furniture <= LAYOUT_NAMES - alone else lean


def _leaning(tag: str, attributes: str, inside_article: bool) -> tuple[float, float]:
    """How much an element speaks for content (above 0) or boilerplate (below 0) in all it holds, and in an article or main element inside."""
    if tag in ("html", "body"):
        return 0.0, 0.0
    if HIDDEN.search(attributes) or tag in BOILERPLATE_TAGS:
        return -8.0, -8.0
    lean = 3.0 if tag in CONTENT_TAGS else 0.0
    if tag == "header" and not inside_article:
        lean -= 8.0
    named, inner = _named(tag, attributes) if attributes else (0.0, 0.0)
    return lean + named, lean + inner


def blocks(html: str) -> list[tuple[str, int, float]]:
    """(text, parent, price) of the page's text blocks in order; a price above 0 speaks for content."""
    found: list[tuple[str, int, float]] = []
    # Open elements: tag, number, leaning summed from the root, the same for an article inside, whether inside an article.
    stack: list[tuple[str, int, float, float, bool]] = [("", 0, 0.0, 0.0, False)]
    parts: list[str] = []
    linked, in_link, at, number = 0, False, 0, 0

    def end_block() -> None:
        nonlocal linked, in_link
        text = " ".join(unescape("".join(parts)).split())
        if text:
            tag, own, lean, _, _ = stack[-1]
            # A paragraph's parent is the element around it.
            around = stack[-2][1] if len(stack) > 1 and (tag in PROSE_TAGS or tag == "li") else own
            words = text.count(" ") + 1
            share = min(1.0, linked / len(text))
            price = lean + min(words, 40) / 20 - 2.5 * share - 0.4 + 0.4 * (text[-1] in ".!?:;\"'”»") + 0.4 * (tag in PROSE_TAGS)
            found.append((text, around, price))
        parts.clear()
        linked, in_link = 0, False

    for tag in TAG.finditer(html):
        if tag.start() > at:
            text = html[at:tag.start()]
            parts.append(text)
            linked += len(text) if in_link else 0
        at = tag.end()
        closing, name, attributes = (tag[2], tag[3], tag[4]) if tag[3] else (tag[5], tag[6], tag[7])
        if not name:
            continue
        name = name.lower()
        if name == "br":
            parts.append(" ")
        elif name == "a":
            in_link = not closing
        elif name in BLOCK_TAGS or name == "button":
            end_block()
            if closing:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] == name:
                        del stack[depth:]
                        break
            elif name not in VOID_TAGS:
                ends = SELF_ENDING.get(name, ())
                while len(stack) > 1 and (stack[-1][0] == "p" or stack[-1][0] in ends):
                    stack.pop()
                _, _, lean, inner, inside = stack[-1]
                number += 1
                own, own_inner = _leaning(name, attributes, inside)
                lean = max(-12.0, min(6.0, (inner if name in CONTENT_TAGS else lean) + own))
                stack.append((name, number, lean, max(-12.0, min(6.0, inner + own_inner)), inside or name in CONTENT_TAGS))
    parts.append(html[at:])
    end_block()
    return found


def content_side(prices: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Blocks on the content side of a minimum cut.

    A block's price is the capacity of its edge from the source (above 0) or
    to the sink (below 0); `edges` tie two blocks in both directions.  Flow
    goes along shortest ways only, all of one length before any longer ones,
    so that a page of many small alternations needs few passes.
    """
    least = 1e-9
    left, to, room = list(prices), [], []
    out: list[list[int]] = [[] for _ in prices]
    for a, b, capacity in edges:
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to += [b, a]
        room += [capacity, capacity]
    while True:
        sources = [i for i, price in enumerate(left) if price > least]
        level = [-1] * len(left)
        for block in sources:
            level[block] = 0
        queue, open_end = list(sources), False
        for block in queue:
            open_end = open_end or left[block] < -least
            for edge in out[block]:
                if level[to[edge]] < 0 and room[edge] > least:
                    level[to[edge]] = level[block] + 1
                    queue.append(to[edge])
        if not open_end:
            return [steps >= 0 for steps in level]
        tried = [0] * len(left)
        for source in sources:
            way, at = [], source
            while left[source] > least:
                if left[at] < -least:
                    flow = min(left[source], -left[at], *(room[edge] for edge in way))
                    left[source] -= flow
                    left[at] += flow
                    for edge in way:
                        room[edge] -= flow
                        room[edge ^ 1] += flow
                    way, at = [], source
                elif tried[at] < len(out[at]):
                    edge = out[at][tried[at]]
                    if room[edge] > least and level[to[edge]] == level[at] + 1:
                        way.append(edge)
                        at = to[edge]
                    else:
                        tried[at] += 1
                elif way:
                    at = to[way.pop() ^ 1]
                    tried[at] += 1
                else:
                    break


def main_text(html: str | None) -> str:
    """The page's article, one block per line; empty for a null or empty page and for one without content."""
    found = blocks(html or "")
    edges, latest = [], {}
    for i, (_, parent, _) in enumerate(found):
        if i:
            edges.append((i - 1, i, NEXT_TO))
        if parent in latest:
            edges.append((latest[parent], i, SAME_PARENT))
        latest[parent] = i
    chosen = content_side([price for _, _, price in found], edges)
    return "\n".join(text for (text, _, _), content in zip(found, chosen) if content)


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """`pages` with the column `html` replaced by the main text; all rows and other columns stay, but for an earlier column `text`."""
    kept = [field for field in pages.schema.fields if field.name not in (html, text)]
    columns = [F.col(f"`{field.name}`") for field in kept]

    def extract(batches):
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(0)], pa.string())
            yield batch.remove_column(0).append_column(text, texts)

    return pages.select(F.col(f"`{html}`"), *columns).mapInArrow(extract, T.StructType([*kept, T.StructField(text, T.StringType())]))
