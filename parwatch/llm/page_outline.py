"""Parse HTML, including malformed pages, into layout containers and the text blocks they contain."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Container roles inferred from markup: boilerplate, unclassified, or article content (including its headline).
FURNITURE, UNMARKED, ARTICLE = 0, 1, 2

# HTML tags grouped by purpose: layout, text structure, void elements, boilerplate and controls.
_LAYOUT_TAGS = {
    "article",
    "center",
    "details",
    "div",
    "fieldset",
    "form",
    "main",
    "section",
}
_LIST_AND_TABLE_TAGS = {"dl", "ol", "table", "td", "th", "tr", "ul"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = {
    *_HEADING_TAGS,
    "address",
    "blockquote",
    "caption",
    "dd",
    "dt",
    "figcaption",
    "figure",
    "hr",
    "li",
    "p",
    "pre",
}
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "header", "menu", "nav"}
_CONTROL_TAGS = {
    "audio",
    "button",
    "canvas",
    "label",
    "object",
    "select",
    "svg",
    "video",
}
_BLOCK_TAGS = (
    _LAYOUT_TAGS
    | _LIST_AND_TABLE_TAGS
    | _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | {"legend", "summary"}
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"tr": ("td", "th", "tr")}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = {
    *"ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments".split(),
    *"complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu modal nav".split(),
    *"navbar navigation newsletter notice pagination popup promo related replies search share sidebar social".split(),
    *"sponsor sponsored subscribe".split(),
}
# Keywords that distinguish an article header from a site header.
_ARTICLE_WORDS = {"article", "entry", "post", "story"}

_MARKUP_RE = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<unseen>iframe|noscript|script|style|template|textarea|title)(?=[\s>]).*?(?:</(?P=unseen)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
      | <[!?][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE_RE = re.compile(
    "class|hidden|id|itemprop|role|style", re.IGNORECASE
)
_NAME_PART_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DIGITS_RE = re.compile("[0-9]+")
# Eight digits are enough to detect an out-of-range code point, and Python rejects integers with thousands of digits.
_LONG_CHAR_REF_RE = re.compile("&#0*([0-9]{8})[0-9]*")
_DISPLAY_NONE_RE = re.compile(r"display\s*:\s*none", re.IGNORECASE)


@dataclass
class Container:
    """A layout element. The root has index 0, and a parent's index is always lower than its children's."""

    parent: int
    step: str
    tag: str = ""
    says_furniture: bool = False
    says_article: bool = False
    in_article: bool = False
    has_headline: bool = False
    role: int = UNMARKED
    children: list[str] = field(default_factory=list)


@dataclass
class Block:
    """A text block, such as a paragraph or heading, with collapsed whitespace and a count of its link characters."""

    container: int
    text: str
    link_chars: int


class Outline:
    """A page's ``containers`` and ``blocks`` in document order. Ignores unmatched end tags and infers missing ones."""

    def __init__(self, html: str):
        self.containers = [Container(0, "")]
        self.blocks = []
        self._stack = [("", 0, "")]
        self._open = Counter()
        self._siblings = Counter()
        self._pieces, self._link_chars = [], 0
        offset = 1 if html.startswith("\ufeff") else 0
        for markup in _MARKUP_RE.finditer(html):
            if markup.start() > offset:
                self._add_text(html[offset : markup.start()])
            offset = markup.end()
            if markup["end"]:
                self._end(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"])
        self._add_text(html[offset:])
        self._end_block()
        self._assign_roles()

    def _add_text(self, text: str) -> None:
        self._pieces.append(
            unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text) if "&#" in text else text)
        )
        if self._open["a"]:
            self._link_chars += len(text)

    def _end_block(self) -> None:
        if self._pieces:
            if text := b" ".join("".join(self._pieces).encode().split()).decode():
                self.blocks.append(
                    Block(self._stack[-1][1], text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag == "br":
            self._pieces.append(" ")
        if is_block := tag in _BLOCK_TAGS:
            self._end_block()
            while self._stack[-1][2] in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._end(self._stack[-1][2])
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or tag == "svg"
            and attribute_text.endswith("/")
        ):
            return
        # Inside code blocks, classes such as "comment" are only used for syntax highlighting.
        in_code_block = self._open["pre"] or self._open["code"]
        name, has_boilerplate_hint, has_article_hint = _classify_element(
            tag, "" if in_code_block else attribute_text
        )
        _, index, enclosing_block = self._stack[-1]
        parent = self.containers[index]
        label = f"{tag}.{name}"
        if is_block:
            parent.children.append(label)
        is_layout = (
            tag in _LAYOUT_TAGS
            or is_block
            and not parent.in_article
            and (name or tag in _LIST_AND_TABLE_TAGS)
        )
        if is_layout or has_boilerplate_hint:
            self._end_block()
            self._siblings[index, label] += 1
            path_step = f"{label}[{self._siblings[index, label]}]"
            in_article = parent.in_article or has_article_hint
            self.containers.append(
                Container(
                    index,
                    path_step,
                    tag,
                    has_boilerplate_hint,
                    has_article_hint,
                    in_article,
                )
            )
            index = len(self.containers) - 1
        self.containers[index].has_headline |= tag == "h1"
        self._stack.append((tag, index, tag if is_block else enclosing_block))
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open[tag]:
            top_tag, index, _ = self._stack[-1]
            if top_tag in _BLOCK_TAGS and tag not in _BLOCK_TAGS and tag != "a":
                return
            if index != self._stack[-2][1]:
                self._end_block()
            self._stack.pop()
            self._open[top_tag] -= 1
            if top_tag == tag:
                return

    def _assign_roles(self) -> None:
        """Assign container roles. Descendants of boilerplate and content outside a declared article are boilerplate."""
        nodes = self.containers
        n_chars = [0] * len(nodes)
        has_h1 = [node.has_headline for node in nodes]
        wraps_article = [False] * len(nodes)
        for block in self.blocks:
            n_chars[block.container] += len(block.text)
        for index in range(len(nodes) - 1, 0, -1):
            node = nodes[index]
            n_chars[node.parent] += n_chars[index]
            has_h1[node.parent] |= has_h1[index]
            is_main = node.tag == "main" or node.says_article and has_h1[index]
            wraps_article[node.parent] |= wraps_article[index] or is_main

        for index, node in enumerate(nodes):
            # Wrappers are often named after the boilerplate next to the article, and some forms wrap the whole page.
            wraps_page = (
                has_h1[index]
                and node.tag not in _BOILERPLATE_TAGS
                and 2 * n_chars[index] > n_chars[0]
            )
            is_exempt = (
                wraps_article[index] or wraps_page or has_h1[index] and node.in_article
            )
            if (
                nodes[node.parent].role == FURNITURE
                or node.says_furniture
                and not is_exempt
            ):
                node.role = FURNITURE

        candidates = [
            i
            for i, node in enumerate(nodes)
            if node.says_article and node.role != FURNITURE and n_chars[i]
        ]
        articles = set([i for i in candidates if has_h1[i]] or candidates)
        is_article_ancestor = [False] * len(nodes)
        for index in range(len(nodes) - 1, 0, -1):
            is_article_ancestor[nodes[index].parent] |= (
                is_article_ancestor[index] or index in articles
            )
        for index, node in enumerate(nodes if articles else ()):
            is_content = index > 0 and FURNITURE not in (
                node.role,
                nodes[node.parent].role,
            )
            if (
                index in articles
                and not is_article_ancestor[index]
                or is_content
                and node.has_headline
            ):
                node.role = ARTICLE
            elif not is_content:
                node.role = FURNITURE


def _classify_element(tag: str, attribute_text: str) -> tuple[str, bool, bool]:
    """Return the element's name with digits removed, and whether its markup indicates boilerplate or an article."""
    has_boilerplate_hint = (
        tag in _BOILERPLATE_TAGS or tag in _CONTROL_TAGS or tag == "form"
    )
    has_article_hint = tag in ("article", "main")
    if not _RELEVANT_ATTRIBUTE_RE.search(attribute_text):
        return "", has_boilerplate_hint, has_article_hint
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attribute_text)
    }
    # A heading's id repeats its text, so it does not indicate the heading's role in the page.
    name_attributes = (
        ("class", "role")
        if tag in _HEADING_TAGS or tag not in _BLOCK_TAGS
        else ("class", "id", "role")
    )
    names = " ".join(attributes.get(name, "") for name in name_attributes)
    is_hidden = (
        "hidden" in attributes
        or _DISPLAY_NONE_RE.search(attributes.get("style", "")) is not None
    )
    words = set(map(str.lower, _NAME_PART_RE.findall(names)))
    has_boilerplate_hint |= is_hidden or bool(
        _BOILERPLATE_WORDS & (words - {"header"} if words & _ARTICLE_WORDS else words)
    )
    has_article_hint |= (
        attributes.get("role") in ("article", "main")
        or attributes.get("itemprop") == "articleBody"
    )
    return (
        _DIGITS_RE.sub("", names.split()[0]) if names.strip() else "",
        has_boilerplate_hint,
        has_article_hint,
    )
