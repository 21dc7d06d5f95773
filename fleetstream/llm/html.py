"""The visible text of web pages, laid out as a browser would show it in plain text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetstream.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title noframes iframe noembed xmp".split())
INVISIBLE = frozenset(
    "head script style title template noframes iframe noembed datalist object audio video canvas "
    "rp".split())
#: Drawings and formulas, their parts that browsers don't show, those that hold content of the page
#: again, and elements of the page that end a drawing or formula left open.
DRAWN = frozenset(["svg", "math"])
UNDRAWN = frozenset("defs desc metadata symbol clippath mask pattern marker filter lineargradient "
                    "radialgradient annotation annotation-xml mphantom".split())
HOLDERS = frozenset("foreignobject desc title mi mo mn ms mtext annotation-xml".split())
ENDS_DRAWN = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li "
    "listing menu meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split())
#: Labels, cells and controls that are drawn apart from the text before them.
APART = frozenset(["text", "mtd", "input", "select", "option"])
#: Inputs that show their value as a label.
BUTTONS = frozenset(["submit", "reset", "button"])
#: Blocks that stand apart by an empty line, and blocks that only start on a line of their own.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr fieldset".split())
BLOCKS = SPACED | frozenset(
    "html body div section article aside header footer nav main address li dt dd form details "
    "summary figcaption legend tr caption thead tbody tfoot hgroup search dialog menu center".split())
#: An opening tag closes the open elements it cannot stand in, up to the named boundaries.
CLOSES = {
    **dict.fromkeys(BLOCKS - {"html", "body", "li", "dt", "dd", "tr", "thead", "tbody", "tfoot",
                              "caption", "summary", "legend"},
                    (frozenset(["p"]), frozenset(["button", "td", "th", "caption", "table"]))),
    "li": (frozenset(["li", "p"]), frozenset(["ul", "ol", "menu", "td", "th"])),
    "dt": (frozenset(["dt", "dd", "p"]), frozenset(["dl", "td", "th"])),
    "dd": (frozenset(["dt", "dd", "p"]), frozenset(["dl", "td", "th"])),
    "td": (frozenset(["td", "th", "caption"]), frozenset(["table", "template"])),
    "th": (frozenset(["td", "th", "caption"]), frozenset(["table", "template"])),
    "tr": (frozenset(["tr", "td", "th", "caption"]), frozenset(["table", "template"])),
    **dict.fromkeys(["thead", "tbody", "tfoot"], (
        frozenset(["thead", "tbody", "tfoot", "tr", "td", "th", "caption"]), frozenset(["table", "template"]))),
    "option": (frozenset(["option"]), frozenset(["select", "datalist"])),
    "optgroup": (frozenset(["option", "optgroup"]), frozenset(["select", "datalist"])),
    "body": (frozenset(["head"]), frozenset()),
}
SECTIONS = frozenset(["thead", "tbody", "tfoot"])
#: The parts of a table, and what each can stand in; other elements open in the table end before it.
PARTS = {
    **dict.fromkeys(["caption", "colgroup", "col", *SECTIONS], frozenset(["table"])),
    "tr": SECTIONS | {"table"},
    **dict.fromkeys(["td", "th"], SECTIONS | {"table", "tr"}),
}
#: Elements that hold only parts of a table, and those in which any content can stand again.
FRAMES = SECTIONS | {"table", "tr"}
CELLS = frozenset(["td", "th", "caption", "template"])
#: Elements deeper than this become siblings, as in browsers.
DEEPEST = 512
#: Content that cannot stand in the head ends it.
HEAD = frozenset("head title meta link style script base noscript template".split())
TAG = re.compile(r"<(?:!--(?:>|->|.*?(?:--!?>|\Z))|[!?][^>]*(?:>|\Z)"
                 r"|(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)"
                 r"|/[^a-zA-Z][^>]*(?:>|\Z))", re.S)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
HIDING = re.compile(r"(?:^|;)\s*display\s*:\s*none\b")
VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)\b")
SPACE = re.compile(r"[ \t\n\f\r]+")
#: Numbered characters; no code point has more than seven digits.
NUMBERED = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
SPAN = re.compile(r"\s*\+?([0-9]{1,9})")
LIST_START = re.compile(r"\s*([-+]?[0-9]{1,9})")


class Node:
    """An element. ``hidden`` hides all of it; ``visible`` holds for its text, up to elements within that say
    otherwise (None: as around it). ``chosen`` marks a selected option, or a list that shows all options."""

    __slots__ = ("name", "children", "hidden", "start", "visible", "chosen", "columns", "rows")

    def __init__(self, name: str, hidden: bool = False, start: int = 1):
        self.name, self.hidden, self.start = name, hidden, start
        self.visible: bool | None = None
        self.chosen, self.columns, self.rows = False, 1, 1
        self.children: list[Node | str] = []


def characters(text: str) -> str:
    """``text`` with its character references replaced, however many digits they have."""
    return unescape(NUMBERED.sub(r"&#\1", text)) if "&" in text else text


def attributes(text: str) -> dict[str, str]:
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), characters("".join(values)))
    return found


def span(text: str | None, most: int) -> int:
    """The columns or rows that a cell covers, at most as many as browsers allow."""
    number = SPAN.match(text or "")
    return max(1, min(int(number[1]), most)) if number else 1


def innermost(open_: list[Node], names: frozenset[str], ends: frozenset[str]) -> int:
    """The place of the innermost open element of ``names``, 0 if there is none or one of ``ends``
    is open in it."""
    for depth in range(len(open_) - 1, 0, -1):
        if open_[depth].name in names:
            return depth
        if open_[depth].name in ends:
            break
    return 0


def open_table(open_: list[Node], ends: frozenset[str] = CELLS) -> int:
    return innermost(open_, frozenset(["table"]), ends)


def closes_itself(attributes_: str) -> bool:
    """Whether a tag ends in a slash that isn't part of an unquoted value."""
    last = max(map(attributes_.rfind, " \t\n\f\r\"'"))
    return attributes_.endswith("/") and "=" not in attributes_[last + 1:]


def place(open_: list[Node], child: Node | str) -> None:
    """Adds ``child`` to the innermost element, or in front of the table if it cannot stand in it."""
    if open_[-1].name in FRAMES and (SPACE.sub("", child) if isinstance(child, str) else
                                     child.name not in PARTS and child.name != "template"):
        if table := open_table(open_):
            open_[table - 1].children.insert(-1, child)
            return
    open_[-1].children.append(child)


def describe(node: Node, own: dict[str, str], drawn: bool) -> None:
    """Notes what an element's attributes say of how it is shown."""
    said = VISIBILITY.search(own["style"].lower()) if "style" in own else None
    if said or drawn and "visibility" in own:
        node.visible = (said[1] if said else own["visibility"]) == "visible"
    if node.name == "option":
        node.chosen = "selected" in own
    elif node.name == "select":
        node.chosen = "multiple" in own or span(own.get("size"), 2) > 1
    elif node.name == "input" and own.get("type", "").lower() in BUTTONS and own.get("value"):
        node.children.append(own["value"])
    elif node.name in ("td", "th"):
        node.columns, node.rows = span(own.get("colspan"), 1000), span(own.get("rowspan"), 65534)


def build(html: str) -> Node:
    """The tree of a page: missing end tags are implied, stray end tags are ignored."""
    root = Node("#root")
    open_ = [root]
    at, end = 0, len(html)
    any_drawn = False
    while at < end:
        tag = TAG.search(html, at)
        text = html[at:tag.start() if tag else end]
        if text:
            if open_[-1].name == "head" and not text.isspace():
                open_.pop()
            place(open_, characters(text))
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            if any_drawn and html.startswith("<![CDATA[", tag.start()) and innermost(
                    open_, DRAWN, frozenset(["foreignobject"])):
                at = html.find("]]>", tag.start())
                at = end if at < 0 else at
                place(open_, html[tag.start() + 9:at])
                at += 3
            continue
        if tag[1]:
            if name == "br":
                place(open_, Node("br"))
                continue
            limit = "table" if name not in ("table", "body", "html") else ""
            for depth in range(len(open_) - 1, 0, -1):
                if open_[depth].name == name:
                    del open_[depth:]
                    break
                if open_[depth].name == limit:
                    break
            continue
        drawn = innermost(open_, DRAWN, HOLDERS) if any_drawn else 0
        while drawn and name in ENDS_DRAWN:
            del open_[drawn:]
            drawn = innermost(open_, DRAWN, HOLDERS)
        any_drawn |= name in DRAWN
        if open_[-1].name == "head" and name not in HEAD:
            open_.pop()
        if name in PARTS and open_table(open_, frozenset(["template"])):
            while open_[-1].name not in PARTS[name]:
                open_.pop()
            if name in ("td", "th") and open_[-1].name != "tr" and len(open_) < DEEPEST - 1:
                row = Node("tr")
                open_[-1].children.append(row)
                open_.append(row)
            elif name in ("col", "colgroup"):
                continue
        elif name == "table" and (table := open_table(open_)):
            del open_[table:]
        elif name == "form" and open_table(open_):
            continue
        if name in CLOSES:
            closed, limits = CLOSES[name]
            for depth in range(len(open_) - 1, 0, -1):
                if open_[depth].name in limits:
                    break
                if open_[depth].name in closed:
                    del open_[depth:]
        hidden, start, own = name in INVISIBLE or bool(drawn and name in UNDRAWN), 1, {}
        if tag[3] and not tag[3].isspace():
            own = attributes(tag[3])
            hidden |= "hidden" in own or (
                "style" in own and bool(HIDING.search(own["style"].lower()))) or bool(
                drawn and own.get("display") == "none")
            if name == "ol" and (first := LIST_START.match(own.get("start", ""))):
                start = int(first[1])
        node = Node(name, hidden or (name == "dialog" and not re.search(r"\bopen\b", tag[3])), start)
        if own:
            describe(node, own, bool(drawn))
        if len(open_) == DEEPEST and name not in VOID:
            open_.pop()
        place(open_, node)
        if name in VOID or (drawn or name in DRAWN) and closes_itself(tag[3]):
            continue
        if name in RAW:
            close = re.compile(rf"</{name}(?=[\s/>])[^>]*(?:>|\Z)", re.I).search(html, at)
            content = html[at:close.start() if close else end]
            if name == "textarea":
                node.children.append(characters(content))
            at = close.end() if close else end
            continue
        open_.append(node)
    return root


class Page:
    """Lines of text that grow by words; breaks are remembered until more text comes."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.breaks = 0
        self.space = False
        self.mark = ""
        self.indents: list[str] = []

    def feed(self, lines: int) -> None:
        """Text that follows starts on a new line, after ``lines - 1`` empty ones."""
        if self.line:
            self.lines.append("".join(self.line))
            self.line, self.breaks = [], 0
        self.breaks, self.space = max(self.breaks, lines), False

    def put(self, text: str) -> None:
        if not self.line:
            if self.lines:
                self.lines += [""] * (self.breaks - 1)
            self.breaks = 0
            self.line.append("".join(self.indents) + self.mark)
            self.indents = self.indents[:-1] + [" " * len(self.mark) + self.indents[-1]] if (
                self.mark and self.indents) else self.indents
            self.mark = ""
        elif self.space:
            self.line.append(" ")
        self.space = False
        self.line.append(text)

    def flow(self, text: str) -> None:
        """Running text: any white space is one space, and none stands at a line's ends."""
        words = SPACE.sub(" ", text)
        if words[0] == " ":
            self.space = bool(self.line)
        if words != " ":
            self.put(words.strip(" "))
            self.space = words[-1] == " "

    def text(self) -> str:
        self.feed(1)
        return "\n".join(line.rstrip() for line in self.lines)


def inherit(parent: Node) -> None:
    """Hands a row's or section's visibility on to what it holds."""
    for child in parent.children:
        if isinstance(child, Node) and child.visible is None:
            child.visible = parent.visible


def options(select: Node) -> list[Node]:
    """What a list of options shows: all of them, or the last chosen one, else the first."""
    found, waiting = [], [iter(select.children)]
    while waiting:
        child = next(waiting[-1], None)
        if child is None:
            waiting.pop()
        elif isinstance(child, Node) and not child.hidden:
            if child.name == "option":
                found.append(child)
            else:
                waiting.append(iter(child.children))
    return found if select.chosen else ([one for one in found if one.chosen] or found[:1])[-1:]


def table_rows(table: Node) -> list[list[Node]]:
    """The cells of a table's own visible rows; those of nested tables belong to their cell.

    None if anything visible stands between the cells, so that it isn't lost.
    """
    rows, waiting = [], [iter(table.children)]
    while waiting:
        child = next(waiting[-1], None)
        if child is None:
            waiting.pop()
        elif isinstance(child, str):
            if SPACE.sub("", child):
                return []
        elif child.hidden:
            continue
        elif child.name == "tr":
            cells = [c for c in child.children if (SPACE.sub("", c) if isinstance(c, str) else not c.hidden)]
            if not all(isinstance(c, Node) and c.name in ("td", "th") for c in cells):
                return []
            inherit(child)
            rows.append(cells)
        elif child.name in SECTIONS:
            inherit(child)
            waiting.append(iter(child.children))
        elif child.name != "caption":
            return []
    return rows


#: Longer cells don't widen their column.
WIDEST = 100
#: Places for lines in a row of a table, for each line of text in it.
MOST_PLACES = 16
#: Tables nested deeper than this are written as running text, which keeps recursion bounded.
DEEPEST_TABLE = 8


def render(root: Node, depth: int = 0, visible: bool = True) -> str:
    """All visible text under ``root``.

    Blocks start on lines of their own, paragraphs and the like after an empty one. List items are
    marked and indented by level, preformatted text keeps its spaces, and the cells of a table are
    padded so that its columns line up.
    """
    page, pre = Page(), 0
    visible = visible if root.visible is None else root.visible
    stack: list[tuple[Iterator, Node, list[int], bool]] = [(iter(root.children), root, [root.start], visible)]
    while stack:
        children, parent, count, visible = stack[-1]
        child = next(children, None)
        if child is None:
            stack.pop()
            if parent is root:
                continue
            if parent.name in BLOCKS:
                page.feed(2 if parent.name in SPACED and not (
                    parent.name in ("ul", "ol") and page.indents) else 1)
            if parent.name == "pre":
                pre -= 1
            elif parent.name in ("li", "dd", "blockquote"):
                page.indents.pop()
                page.mark = ""
            elif parent.name in ("td", "th", "input", "option"):
                page.space = bool(page.line)
        elif isinstance(child, str):
            if not visible:
                continue
            if pre:
                for i, line in enumerate(child.split("\n")):
                    if i:
                        page.lines.append("".join(page.line))
                        page.line = []
                    if line:
                        page.put(line)
            elif child:
                page.flow(child)
        elif child.hidden:
            continue
        elif child.name == "br":
            page.put("") if not page.line else None
            page.feed(1)
        elif child.name == "table" and depth < DEEPEST_TABLE and (rows := table_rows(child)):
            page.feed(2)
            for node in child.children:
                if isinstance(node, Node) and node.name == "caption" and not node.hidden:
                    for line in render(node, depth + 1, inner(child, visible)).split("\n"):
                        page.put(line)
                        page.feed(1)
            texts = [[render(cell, depth + 1, inner(child, visible)) for cell in row] for row in rows]
            for line in aligned(texts, columns(rows)):
                page.put(line)
                page.feed(1)
            page.feed(2)
        else:
            if child.name in BLOCKS:
                page.feed(2 if child.name in SPACED and not (
                    child.name in ("ul", "ol") and page.indents) else 1)
            elif child.name in APART:
                page.space = bool(page.line)
            if child.name == "pre":
                pre += 1
            elif child.name == "li":
                page.mark = f"{count[0]}. " if parent.name == "ol" else "- "
                count[0] += 1
                page.indents.append("")
            elif child.name in ("dd", "blockquote"):
                page.indents.append("  ")
            content = options(child) if child.name == "select" else child.children
            stack.append((iter(content), child, [child.start], inner(child, visible)))
    return page.text()


def inner(node: Node, visible: bool) -> bool:
    """Whether text in ``node`` is visible, if text around it is or isn't."""
    return visible if node.visible is None else node.visible


def columns(rows: list[list[Node]]) -> list[list[tuple[int, bool]]]:
    """For each cell its column, and whether it has only that one. Cells that reach down from rows above
    keep their columns. Columns in which no cell starts are left out."""
    found, taken = [], {}
    for number, row in enumerate(rows):
        own, column = [], 0
        for cell in row:
            while column in taken and taken[column][1] > number:
                column = taken[column][0]
            own.append((column, cell.columns == 1))
            if cell.rows > 1:
                taken[column] = (column + cell.columns, number + cell.rows)
            column += cell.columns
        found.append(own)
    places = {column: i for i, column in enumerate(sorted({column for own in found for column, _ in own}))}
    return [[(places[column], alone) for column, alone in own] for own in found]


def aligned(rows: list[list[str]], places: list[list[tuple[int, bool]]]) -> Iterator[str]:
    """The lines of a table: two spaces between columns, cells of several lines side by side.

    ``places`` has each cell's column, and whether it counts for the column's width.

    Tables that only lay out a page don't grow by blanks much beyond their text: a cell over
    ``WIDEST`` runs past its column, and in a row that would be nearly empty, as one of many cells
    has very many lines, the cells stand below each other.
    """
    cells = [[cell.split("\n") for cell in row] for row in rows]
    widths = [0] * (1 + max((column for own in places for column, _ in own), default=-1))
    for row, own in zip(cells, places):
        for lines, (column, alone) in zip(row, own):
            if alone:
                widths[column] = max([widths[column], *(len(s) for s in lines if len(s) <= WIDEST)])
    starts = [0, *accumulate(width + 2 for width in widths)]
    for row, own in zip(cells, places):
        height = max(map(len, row), default=0)
        if height * len(row) > MOST_PLACES * sum(map(len, row)):
            yield from (line for lines in row if any(lines) for line in lines)
            continue
        for i in range(height):
            line, length = [], 0
            for lines, (column, _) in zip(row, own):
                if i < len(lines) and lines[i]:
                    gap = max(starts[column] - length, 2 if length else 0)
                    line.append(" " * gap + lines[i])
                    length += gap + len(lines[i])
            yield "".join(line)


def visible_text(html: str) -> str:
    return render(build(html))


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``; a null page has a null text.
    Bytes that are no UTF-8 are replaced."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if html is None else visible_text(html.decode(errors="replace"))
                     for html in batch["html"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    kinds = {name: pages.schema[name].dataType.simpleString() for name in ("page_id", "url")}
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")


def web_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return page_texts(read_table(spark, tables_dir, "pages"))
