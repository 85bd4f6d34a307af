"""A small browser-like DOM for stored result pages, built on ``html.parser``.

It applies the tree-building rules the pages rely on (void elements, implied
ends, end tags that count only within their scope, misnested links and bold
text, content that tables push out, script and style text kept out of the
markup, comments dropped) and matches the CSS
selector forms used by the extraction: tag, ``.class``, ``#id``,
``[attr]``, ``[attr="v"]``, ``[attr*="v"]``, ``[attr^="v"]``, ``[attr$="v"]``,
descendant combinators and comma groups.  Element text approximates what a
browser renders: ``<br>`` and block edges become newlines, scripts, styles
and hidden nodes contribute nothing.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser
from operator import attrgetter

VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Start tags that close an open <p>.
CLOSES_P = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul li dd dt".split()
)
P_SCOPE_STOP = frozenset("button table td th html caption marquee object applet template".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose end tag leaves blocks inside them open.
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
# No end tag reaches an element outside these.
SCOPE_STOP = frozenset("applet caption html marquee object table td template th".split())
BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table "
    "tbody thead tfoot tr td th ul".split()
)
# What follows the end tags of these still belongs to the body.
NEVER_ENDED = frozenset(("body", "html"))
# An end tag of any other element does not reach beyond one of these.
SPECIAL = BLOCK | frozenset(
    "applet button caption colgroup iframe listing marquee noembed noframes noscript object plaintext script search "
    "select style template textarea title xmp".split()
)
# An open <li>, <dt> or <dd> ends at the next one, unless one of these lies between.
ITEM_STOP = SPECIAL - frozenset("address div p li dt dd".split())
NOT_RENDERED = frozenset("script style template noscript noembed noframes iframe head title".split())
# Elements whose content is text, never markup.
TEXT_ONLY = tuple("script style textarea title iframe noscript noembed noframes xmp".split())
# Start tags inside a table, with the open elements that they close.
TABLE_CLOSES = {
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("tr",),
    "tbody": ("tbody", "thead", "tfoot"),
    "thead": ("tbody", "thead", "tfoot"),
    "tfoot": ("tbody", "thead", "tfoot"),
}
# Start tags that can end open elements, and those without content.
CHANGES_OPEN = CLOSES_P | VOID | HEADINGS | TABLE_CLOSES.keys() | {"a", "button", "option", "optgroup"}
# Of these, the ones that end nothing but an open <p>.
ONLY_CLOSES_P = CLOSES_P - VOID - HEADINGS - TABLE_CLOSES.keys() - {"li", "dd", "dt"}
TABLE_SCOPE_STOP = frozenset("table template html".split())
TABLE_PARTS = frozenset("caption table tbody td tfoot th thead tr".split())
# Where only rows and cells may stand, and what else may; a browser puts other elements before the table.
TABLE_FRAME = frozenset("table tbody tfoot thead tr".split())
IN_TABLE_FRAME = TABLE_PARTS - {"table"} | frozenset("col colgroup form script style template".split())
# What stands in a tag, with the text behind the tag.
TAG_AND_TEXT = re.compile(r'<([^<>"]*(?:"[^"]*"[^<>"]*)*)>([^<]*)')
# The inside of a tag in its usual form (all attributes quoted), and its attributes.
PLAIN_TAG = re.compile(r'/([a-zA-Z][a-zA-Z0-9]*)|([a-zA-Z][a-zA-Z0-9]*)((?: +[a-zA-Z][-a-zA-Z0-9]*="[^"]*")*) */?')
PLAIN_ATTRIBUTE = re.compile(r' ([a-zA-Z][-a-zA-Z0-9]*)="([^"]*)"')
COMMENT_END = re.compile(r"--!?>")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
HIDDEN_RULE = re.compile(r"\.([A-Za-z_][\w-]*)\s*\{[^}]*display\s*:\s*none", re.I)
CSS_SPACE = re.compile(r"[ \t\n\r\f]+")
# Stands for the end of a block while text is collected; compared by identity.
EDGE = "<end of block>"


# Tags up to this length are kept once read, since pages repeat them.
SHORT_TAG = 200


@lru_cache(maxsize=10_000)
def _classes(text: str) -> frozenset:
    return frozenset(text.split())


def _plain_attributes(text: str) -> dict:
    """The attributes of a plain tag; a repeated one keeps its first value."""
    first = {}
    for name, value in PLAIN_ATTRIBUTE.findall(text):
        first.setdefault(name.lower(), unescape(value) if "&" in value else value)
    return first


def _plain_tag(text: str) -> tuple[str, dict | None] | None:
    """Name and attributes of the tag that holds ``text``, None for the attributes of an end tag.

    None for a tag in any other form and for one whose content is no markup.
    """
    m = PLAIN_TAG.fullmatch(text)
    if m is None:
        return None
    ended, tag, attrs = m.groups()
    if ended:
        return ended.lower(), None
    tag = tag.lower()
    return None if tag in TEXT_ONLY else (tag, _plain_attributes(attrs))


# Elements with equal tags share their attributes, as nothing changes them.
_short_tag = lru_cache(maxsize=10_000)(_plain_tag)


class Element:
    __slots__ = ("tag", "attrs", "classes", "parent", "children", "removed", "pos", "end")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.classes = _classes(attrs.get("class") or "")
        self.parent = parent
        self.children: list = []
        self.removed = False
        self.pos = -1
        self.end = -1

    def adopt(self, children: list) -> None:
        """Append ``children``, which belong to this element from now on."""
        self.children.extend(children)
        for c in children:
            if isinstance(c, Element):
                c.parent = self

    def inside(self, elements: set) -> bool:
        """Whether any ancestor is among ``elements``."""
        node = self.parent
        while node is not None:
            if node in elements:
                return True
            node = node.parent
        return False

    def iter(self):
        """This element and its descendant elements in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Element))

    def descendants(self):
        it = self.iter()
        next(it)
        return it


class _Builder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = TEXT_ONLY

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]
        self.styles: list[str] = []
        # Elements as their tags come: document order, unless ``moved`` says that it differs.
        self.order: list[Element] = []
        self.moved = False
        self.paragraphs: list[Element] = []

    def updatepos(self, i, j):
        """Lines are not counted."""
        return j

    def _plain_tags(self, i: int) -> int:
        """Take the tags from ``i`` on, with the texts between them, as long as they are plain; where that ends."""
        html, n, match, stack = self.rawdata, len(self.rawdata), TAG_AND_TEXT.match, self.stack
        while m := match(html, i):
            inside, text = m.groups()
            plain = _short_tag(inside) if len(inside) <= SHORT_TAG else _plain_tag(inside)
            if plain is None:
                break
            tag, attrs = plain
            if attrs is not None:
                self._start(tag, attrs)
            elif stack[-1].tag == tag and tag not in NEVER_ENDED:
                stack.pop()
            else:
                self.handle_endtag(tag)
            i = m.end()
            if i == n:  # the last text may end within a character reference
                return m.start(2)
            if text:
                stack[-1].children.append(unescape(text) if "&" in text else text)
        return i

    def parse_starttag(self, i):
        end = self._plain_tags(i)
        return end if end > i else super().parse_starttag(i)

    def parse_endtag(self, i):
        end = self._plain_tags(i) if self.cdata_elem is None else i
        return end if end > i else super().parse_endtag(i)

    def parse_comment(self, i, report=True):
        """The end of the comment at ``i``: where a browser ends it, also for ``<!-->`` and unclosed ones."""
        for empty in ("<!-->", "<!--->"):
            if self.rawdata.startswith(empty, i):
                return i + len(empty)
        end = COMMENT_END.search(self.rawdata, i + 4)
        return end.end() if end else len(self.rawdata)

    def parse_html_declaration(self, i):
        """Any other ``<!`` is a comment up to the next ``>``."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def _close_to(self, index: int) -> None:
        del self.stack[index:]

    def _find_open(self, tags: str | frozenset, stops: frozenset) -> int:
        """The innermost open element among ``tags`` with none of ``stops`` further in; -1 if there is none."""
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tags or (t in tags and tags is HEADINGS):
                return i
            if t in stops:
                return -1
        return -1

    def _close(self, tags: str | frozenset, stops: frozenset) -> None:
        i = self._find_open(tags, stops)
        if i > 0:
            self._close_to(i)

    def _end_formatting(self, tag: str) -> None:
        """End ``tag`` and leave a block inside it open.

        The block moves out of the ended element, and what it holds so far is
        wrapped in a copy of that element.
        """
        i = self._find_open(tag, SCOPE_STOP)
        if i < 0:
            return
        at = next((k for k in range(i + 1, len(self.stack)) if self.stack[k].tag in SPECIAL), None)
        if at is None:
            self._close_to(i)
            return
        self.moved = True
        ended, block = self.stack[i], self.stack[at]
        block.parent.children.remove(block)
        inner = Element(tag, ended.attrs, block)
        inner.adopt(block.children)
        block.children = [inner]
        moved, still_open = block, []
        for node in reversed(self.stack[i + 1 : at]):
            if node.tag in FORMATTING:
                outer = Element(node.tag, node.attrs, None)
                outer.adopt([moved])
                moved = outer
                still_open.insert(0, outer)
        self.stack[i - 1].adopt([moved])
        self.stack[i:at] = still_open

    def handle_starttag(self, tag, attrs):
        first = {}
        for name, value in attrs:  # a repeated attribute keeps its first value
            first.setdefault(name, "" if value is None else value)
        self._start(tag, first)

    def _in_paragraph(self) -> bool:
        """Whether any <p> is open."""
        while self.paragraphs and self.paragraphs[-1] not in self.stack:
            self.paragraphs.pop()
        return bool(self.paragraphs)

    def _start(self, tag: str, attrs: dict) -> None:
        parent = self.stack[-1]
        if parent.tag not in TABLE_FRAME and (
            tag not in CHANGES_OPEN or (tag in ONLY_CLOSES_P and not (self.paragraphs and self._in_paragraph()))
        ):
            node = Element(tag, attrs, parent)
            parent.children.append(node)
            self.stack.append(node)
            self.order.append(node)
            if tag == "p":
                self.paragraphs.append(node)
            return
        if tag in CLOSES_P:
            self._close("p", P_SCOPE_STOP)
        if tag == "li":
            self._close("li", ITEM_STOP)
        elif tag in ("dd", "dt"):
            for other in ("dd", "dt"):
                self._close(other, ITEM_STOP)
        elif tag == "a":
            self._end_formatting("a")
        elif tag == "button":
            self._close("button", SCOPE_STOP)
        elif tag in HEADINGS and self.stack[-1].tag in HEADINGS:
            self.stack.pop()
        elif tag in ("option", "optgroup") and self.stack[-1].tag == "option":
            self.stack.pop()
        for other in TABLE_CLOSES.get(tag, ()):
            self._close(other, TABLE_SCOPE_STOP)
        parent = self.stack[-1]
        node = Element(tag, attrs, parent)
        table = self._find_open("table", frozenset()) if parent.tag in TABLE_FRAME and tag not in IN_TABLE_FRAME else -1
        self.order.append(node)
        if tag == "p":
            self.paragraphs.append(node)
        if table > 0:
            self.moved = True
            node.parent = self.stack[table].parent
            node.parent.children.insert(node.parent.children.index(self.stack[table]), node)
        else:
            parent.children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in VOID or tag in NEVER_ENDED:
            return
        if tag in FORMATTING:
            self._end_formatting(tag)
        elif tag in HEADINGS:
            self._close(HEADINGS, SCOPE_STOP)
        elif tag in TABLE_PARTS:
            self._close(tag, TABLE_SCOPE_STOP)
        elif tag == "li":
            self._close(tag, SCOPE_STOP | {"ol", "ul"})
        elif tag == "p":
            self._close(tag, P_SCOPE_STOP)
        else:
            self._close(tag, SCOPE_STOP if tag in SPECIAL else SPECIAL)

    def handle_data(self, data):
        top = self.stack[-1]
        if top.tag == "style":
            self.styles.append(data)
        top.children.append(data)


class Document:
    """A parsed page: its elements in document order and the hidden classes its styles declare."""

    def __init__(self, html: str):
        builder = _Builder()
        builder.feed(html)
        builder.close()
        self.root = builder.root
        self.order: list[Element] = builder.order
        self._moved = builder.moved
        self._shown: dict[Element, bool] = {self.root: True}
        self.hidden_classes = frozenset(m.group(1) for s in builder.styles for m in HIDDEN_RULE.finditer(s))

    def release(self) -> None:
        """Let go of the elements, so that their memory is free at once; the document can't be used afterwards."""
        for node in self.order:
            node.parent = None

    def elements(self):
        return self.root.descendants()

    def index(self) -> None:
        """Number the elements in document order and index them by class and tag.

        Each element's subtree is the position range ``(pos, end]``, so the
        first match inside an item is a bisection over a selector's matches.
        """
        if self._moved or any(e.tag == "template" for e in self.order):
            self.order = list(self._in_order())
        self.by_class_text: dict[str, list[Element]] = {}
        self.by_tag: dict[str, list[Element]] | None = None
        self.by_id: dict[str, list[Element]] = {}
        self._memo: dict[str, list[int]] = {}
        by_class_text = self.by_class_text
        for pos, node in enumerate(self.order):
            node.pos = node.end = pos
            attrs = node.attrs
            if node.classes:
                text = attrs["class"]
                if text in by_class_text:
                    by_class_text[text].append(node)
                else:
                    by_class_text[text] = [node]
            if "id" in attrs:
                self.by_id.setdefault(attrs["id"], []).append(node)
        for node in reversed(self.order):
            if node.parent.end < node.end:
                node.parent.end = node.end

    def _in_order(self):
        """The elements in document order.  What a template holds is no part of the page."""
        stack = [self.root]
        while stack:
            node = stack.pop()
            if node is not self.root:
                yield node
            if node.tag != "template":
                stack.extend(c for c in reversed(node.children) if isinstance(c, Element))

    def with_class(self, *names: str) -> list[Element]:
        """Elements with at least one of the classes ``names``, or with any class, in document order."""
        wanted = frozenset(names)
        found = [
            e for group in self.by_class_text.values() if not names or not wanted.isdisjoint(group[0].classes) for e in group
        ]
        return sorted(found, key=attrgetter("pos"))

    def candidates(self, compound: "Compound") -> list["Element"]:
        """Elements that could match ``compound``, from the smallest index that applies."""
        if compound.classes:
            wanted = frozenset(compound.classes)
            return [e for group in self.by_class_text.values() if wanted <= group[0].classes for e in group]
        if compound.id is not None:
            return self.by_id.get(compound.id, [])
        if compound.tag and compound.tag != "*":
            if self.by_tag is None:
                self.by_tag = {}
                for e in self.order:
                    self.by_tag.setdefault(e.tag, []).append(e)
            return self.by_tag.get(compound.tag, [])
        for name, op, value in compound.attrs:
            if name == "class" and op == "*=" and value.strip():
                return [e for text, group in self.by_class_text.items() if value in text for e in group]
        return self.order

    def matches_of(self, selector: "Selector") -> list[int]:
        """Sorted positions of the elements matching ``selector``."""
        hit = self._memo.get(selector.text)
        if hit is None:
            hit = sorted({e.pos for chain in selector.chains for e in self._matches_of_chain(chain)})
            self._memo[selector.text] = hit
        return hit

    def _matches_of_chain(self, chain: list["Compound"]) -> list[Element]:
        """The elements that match ``chain``, found from its first compound on."""
        found: list[Element] = []
        for i, compound in enumerate(chain):
            here = [e for e in self.candidates(compound) if not e.removed and compound.matches(e)]
            if i:
                above = set(found)
                here = [e for e in here if e.inside(above)]
            if not here:
                return []
            found = here
        return found

    def select(self, selector: "Selector") -> list[Element]:
        """All matching elements in document order."""
        return [self.order[i] for i in self.matches_of(selector)]

    def any_match(self, selector: "Selector") -> bool:
        return bool(self.matches_of(selector))

    def first_in(self, selector: "Selector", scope: Element) -> Element | None:
        """First descendant of ``scope`` matching ``selector`` (its ancestors may lie outside)."""
        hits = self.matches_of(selector)
        i = bisect_right(hits, scope.pos)
        if i < len(hits) and hits[i] <= scope.end:
            return self.order[hits[i]]
        return None

    def remove(self, node: Element) -> None:
        """Detach ``node`` and its subtree from the document; the other elements keep their positions."""
        for e in node.iter():
            e.removed = True
        self._memo.clear()
        if node.parent is not None:
            node.parent.children = [c for c in node.parent.children if c is not node]

    def hidden(self, node: Element) -> bool:
        attrs = node.attrs
        return (
            "hidden" in attrs
            or ("style" in attrs and bool(HIDDEN_STYLE.search(attrs["style"])))
            or not self.hidden_classes.isdisjoint(node.classes)
        )

    def shown(self, node: Element) -> bool:
        """Whether neither ``node`` nor an ancestor is hidden; remembered for all of them."""
        path = []
        while node is not None and node not in self._shown:
            path.append(node)
            node = node.parent
        shown = node is None or self._shown[node]
        for e in reversed(path):
            shown = self._shown[e] = shown and e.tag not in NOT_RENDERED and not self.hidden(e)
        return shown

    def text(self, node: Element) -> str:
        """Rendered text of ``node``, stripped; '' when it or an ancestor is hidden."""
        if not self.shown(node):
            return ""
        if len(node.children) == 1 and isinstance(node.children[0], str):
            return CSS_SPACE.sub(" ", node.children[0]).strip()
        parts: list[str] = []
        self._collect(node, parts)
        lines = [line.strip(" ") for line in "".join(parts).split("\n")]
        return "\n".join(line for line in lines if line).strip()

    def _collect(self, node: Element, parts: list[str]) -> None:
        stack = list(reversed(node.children))
        while stack:
            child = stack.pop()
            if isinstance(child, str):
                parts.append("\n" if child is EDGE else CSS_SPACE.sub(" ", child))
            elif child.tag == "br":
                parts.append("\n")
            elif child.tag in NOT_RENDERED or self.hidden(child):
                continue
            elif child.tag in BLOCK:
                parts.append("\n")
                stack.append(EDGE)
                stack.extend(reversed(child.children))
            else:
                stack.extend(reversed(child.children))


_TOKEN = re.compile(
    r"""\s*(?:
        (?P<tag>[A-Za-z][\w-]*|\*)
      | \#(?P<id>[\w-]+)
      | \.(?P<cls>[\w-]+)
      | \[\s*(?P<attr>[\w-]+)\s*(?:(?P<op>[*^$~|]?=)\s*(?:"(?P<dq>[^"]*)"|'(?P<sq>[^']*)'|(?P<bare>[\w-]+)))?\s*\]
    )""",
    re.X,
)


class Compound:
    __slots__ = ("tag", "id", "classes", "attrs")

    def __init__(self):
        self.tag = None
        self.id = None
        self.classes: list[str] = []
        self.attrs: list[tuple[str, str | None, str | None]] = []

    def matches(self, node: Element) -> bool:
        if self.tag and self.tag != "*" and node.tag != self.tag:
            return False
        if self.id is not None and node.attrs.get("id") != self.id:
            return False
        for c in self.classes:
            if c not in node.classes:
                return False
        for name, op, value in self.attrs:
            if name not in node.attrs:
                return False
            have = node.attrs[name]
            if op is None:
                continue
            if op == "=" and have != value:
                return False
            if op == "*=" and (not value or value not in have):
                return False
            if op == "^=" and (not value or not have.startswith(value)):
                return False
            if op == "$=" and (not value or not have.endswith(value)):
                return False
            if op == "~=" and value not in have.split():
                return False
            if op == "|=" and not (have == value or have.startswith(value + "-")):
                return False
        return True


class Selector:
    """A parsed selector group; ``matches`` tests one element with its ancestors."""

    def __init__(self, text: str):
        self.text = text
        self.chains = [self._chain(part) for part in text.split(",") if part.strip()]

    @staticmethod
    def _chain(part: str) -> list[Compound]:
        chain = []
        for word in part.split():
            compound = Compound()
            pos = 0
            while pos < len(word):
                m = _TOKEN.match(word, pos)
                if not m or m.end() == pos:
                    raise ValueError(f"unsupported selector: {part!r}")
                if m.group("tag"):
                    compound.tag = m.group("tag").lower()
                elif m.group("id"):
                    compound.id = m.group("id")
                elif m.group("cls"):
                    compound.classes.append(m.group("cls"))
                else:
                    value = m.group("dq") if m.group("dq") is not None else m.group("sq")
                    value = value if value is not None else m.group("bare")
                    compound.attrs.append((m.group("attr"), m.group("op"), value))
                pos = m.end()
            chain.append(compound)
        return chain

    def matches(self, node: Element) -> bool:
        return any(self._match_chain(node, chain, len(chain) - 1) for chain in self.chains)

    def _match_chain(self, node: Element, chain: list[Compound], i: int) -> bool:
        if not chain[i].matches(node):
            return False
        if i == 0:
            return True
        a = node.parent
        while a is not None and a.tag != "#document":
            if self._match_chain(a, chain, i - 1):
                return True
            a = a.parent
        return False
