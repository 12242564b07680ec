"""Parse possibly malformed HTML as a balanced stream of block tags and text."""

import re
from functools import lru_cache
from html import unescape

from candlewright.llm.wrappers import (
    LAYOUT_TAGS,
    TEXT_LABEL,
    Part,
    checksum,
    collapse_repeats,
)

# Role markers derived from an element's markup: boilerplate, likely boilerplate, main content.
FURNITURE, SUSPECT, CONTENT = "!", "?", "*"

# Elements nested beyond this depth still end a text block, but get no node of their own.
MAX_DEPTH = 100
# Beyond this many distinct labels per page, new ones become generic to keep alignment cheap.
MAX_LABELS = 250

# Matches a comment, a raw text element (possibly self-closing), a tag or a declaration.
_TOKEN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>])
             (?: [^<>]*+(?<=/)>(?![^<]*+</\1) | .*?(?:</\1\s*>|\Z) )
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Python rejects integers with thousands of digits. Eight digits already exceed the Unicode range.
_LONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+$|\d{4,}")
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_SAME_PAGE_LINK = re.compile(r"""href\s*=\s*["']?#""", re.IGNORECASE)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# HTML element categories.
_BREAK_TAGS = frozenset("br hr html head body".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_INLINE_TAGS = frozenset(
    """a abbr area audio b base bdi bdo big button canvas cite code col data del dfn em embed font
    i img input ins kbd label link mark meta nobr object param picture q rp rt ruby s samp select
    small source span strike strong sub sup svg time track tt u var video wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header menu nav object select svg video".split()
)
_COMMON_TAGS = (
    _HEADING_TAGS | LAYOUT_TAGS | frozenset("main p ul ol li blockquote pre".split())
)
# Open elements implicitly closed by each start tag. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """aside banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright
    disqus foot footer gdpr header login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup related replies reply share sharing side sidebar signup social
    subscribe toolbar topbar widget""".split()
)


def parse(html: str) -> Part:
    """Parse one page into a wrapper that includes its text. Elements without text are dropped.

    Character references are decoded and whitespace is collapsed. Inline markup, comments, scripts
    and styles are stripped. A line break ends a text block, as any block element does.
    """
    builder = _PageTreeBuilder()
    tokens = _TOKEN.split(_LONG_NUMBER.sub(r"&#\1", html))
    builder.text(tokens[0])
    for slash, tag, attributes, text in zip(
        tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
    ):
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.text(text)
    return builder.finish()


class _PageTreeBuilder:
    """Builds a page's ``Part`` tree from its tokens, inferring missing end tags."""

    def __init__(self):
        self._open, self._tags = [Part("page")], ["page"]
        self._labels: set[str] = set()
        self._pending: list[str] = []
        self._interrupted: list[tuple[list[str], int]] = []
        self._link_chars = self._blocks = 0
        self._link_depth: int | None = None

    def text(self, text: str) -> None:
        text = unescape(text)
        self._pending.append(text)
        if self._link_depth is not None:
            self._link_chars += len(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            # A same-page anchor in a heading is not a navigation link.
            is_anchor = self._tags[-1] == "h" and _SAME_PAGE_LINK.search(attributes)
            is_link = "href" in attributes.lower() and not is_anchor
            self._link_depth = len(self._open) if is_link else None
        elif tag in _INLINE_TAGS:
            if (
                tag in _VOID_TAGS
                or attributes.endswith("/")
                or len(self._open) >= MAX_DEPTH
            ):
                return
            label = _get_label(tag, attributes)
            if label.endswith(FURNITURE) or self._tags[-1] == tag:
                # Save the buffered text so the enclosing sentence resumes after this element.
                self._interrupted.append((self._pending, self._link_chars))
                self._pending, self._link_chars = [], 0
                self._push(tag, label)
        else:
            self._end_block()
            if tag not in _BREAK_TAGS:
                while self._tags[-1] in _IMPLIED_END_TAGS.get(tag, ("p",)):
                    self._pop()
                if len(self._open) < MAX_DEPTH:
                    self._push(
                        "h" if tag in _HEADING_TAGS else tag,
                        _get_label(tag, attributes),
                    )

    def end(self, tag: str) -> None:
        tag = "h" if tag in _HEADING_TAGS else tag
        if tag == "a":
            self._link_depth = None
        elif tag != "page" and tag in self._tags:
            while self._pop() != tag:
                pass
        elif tag not in _INLINE_TAGS:
            self._end_block()

    def finish(self) -> Part:
        page = self._open[0]
        while self._open:
            self._pop()
        return page

    def _push(self, tag: str, label: str) -> None:
        if len(self._labels) < MAX_LABELS:
            self._labels.add(label)
        elif label not in self._labels:
            label_tag, *_, marker = label.split(" ")
            label = f"{label_tag if label_tag in _COMMON_TAGS else 'div'}  {marker}"
        self._open.append(Part(label))
        self._tags.append(tag)

    def _pop(self) -> str:
        self._end_block()
        element, tag = self._open.pop(), self._tags.pop()
        if tag in _INLINE_TAGS:
            self._pending, self._link_chars = self._interrupted.pop()
        if self._link_depth is not None and self._link_depth > len(self._open):
            self._link_depth = None
        if len(element.parts) > 1:
            collapse_repeats(element, [])
        if self._open and (element.parts or element.label.endswith(CONTENT)):
            self._add(element)
        return tag

    def _end_block(self) -> None:
        if not self._pending:
            return
        if text := " ".join("".join(self._pending).split()):
            self._blocks += 1
            slot = Part(
                TEXT_LABEL, fixed={checksum(text)}, blocks=[(self._blocks, text)]
            )
            slot.chars, slot.link_chars = len(text), min(len(text), self._link_chars)
            self._add(slot)
        self._pending, self._link_chars = [], 0

    def _add(self, part: Part) -> None:
        parent = self._open[-1]
        parent.parts.append(part)
        parent.chars += part.chars
        parent.link_chars += part.link_chars


def _get_label(tag: str, attributes: str) -> str:
    """Return an element's label: tag, first class (or id) without serial numbers, role marker."""
    return (_cached_label if len(attributes) < 200 else _parse_label)(tag, attributes)


def _parse_label(tag: str, attributes: str) -> str:
    attr_values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = f"{attr_values.get('class', '')} {attr_values.get('id', '')}".split()
    # Ignore modifiers such as "has-sidebar" or "tag-social", which do not describe the role.
    semantic_names = [
        name for name in names if not re.match(r"(has|with|no|tag|category)[-_]", name)
    ]
    words = {
        word.lower() for name in semantic_names for word in _NAME_WORD.findall(name)
    }
    role = attr_values.get("role", "").lower()
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or "hidden" in attr_values
        or _INVISIBLE.search(attr_values.get("style", "").lower())
        or (tag in _INLINE_TAGS and words & _ADVERT_WORDS)
    ):
        marker = FURNITURE
    elif tag != "main" and (tag == "form" or words & _BOILERPLATE_WORDS):
        marker = SUSPECT
    elif {tag, role} & {"article", "main"} or attr_values.get(
        "itemprop"
    ) == "articleBody":
        marker = CONTENT
    else:
        marker = ""
    return (
        f"{tag[:40]} {_SERIAL_NUMBER.sub('', names[0])[:40] if names else ''} {marker}"
    )


_cached_label = lru_cache(maxsize=10_000)(_parse_label)
