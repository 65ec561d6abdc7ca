"""Text, title and links of HTML pages, in one pass over the tags however broken they are."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

#: Elements whose content is not shown as text.
HIDDEN = frozenset({"script", "style", "template", "noscript"})
#: Elements that start a line of their own.
BLOCKS = frozenset(
    "address article aside blockquote br dd div dl dt footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table td th title tr ul".split()
)

_OPENING = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*+)|[!?/])")
_ATTRIBUTE = re.compile(r"""[\s/]*+([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:(["'])|([^\s>]*+)))?""")
_ZEROS = re.compile(r"&#0{2,}+")
_TOO_LARGE = re.compile(r"&#0?[1-9][0-9]{7,}+;?")


def unescape(text: str) -> str:
    """``text`` with its character references replaced, also those of any number of digits."""
    return html.unescape(_TOO_LARGE.sub("�", _ZEROS.sub("&#0", text))) if "&" in text else text


class _Ahead:
    """Finds the next place of a text at or after positions that only grow, so that all searches
    together read each character once."""

    def __init__(self, page: str) -> None:
        self.page, self.found = page, {}

    def __call__(self, wanted: str, start: int) -> int:
        at = self.found.get(wanted, -1)
        if at < start:
            if wanted.startswith("</"):
                match = re.compile(re.escape(wanted) + r"(?=[\s/>])", re.I | re.A).search(self.page, start)
                at = match.start() if match else len(self.page)
            else:
                at = self.page.find(wanted, start)
                at = len(self.page) if at < 0 else at
            self.found[wanted] = at
        return at


@dataclass
class Page:
    """What a page shows (``text``: a line for each block), its title, and its links in order."""

    text: str = ""
    title: str = ""
    links: list[str] = field(default_factory=list)


def _attributes(page: str, at: int, ahead: _Ahead) -> tuple[dict[str, str], int]:
    """The attributes of the tag whose name ends at ``at``, and where the tag ends."""
    found: dict[str, str] = {}
    while match := _ATTRIBUTE.match(page, at):
        name, quote, value = match.groups()
        at = match.end()
        if quote:
            end = ahead(quote, at)
            if end == len(page):  # a quote that never closes ends with its tag
                end = ahead(">", at)
                value, at = page[at:end], end
                found.setdefault(name.lower(), value)
                break
            value, at = page[at:end], end + 1
        found.setdefault(name.lower(), value or "")
    return found, min(ahead(">", at) + 1, len(page))


def read_page(page: str) -> Page:
    """Text, title and links of ``page``.

    A comment, script or style that never closes hides the rest of the page, as in a browser.  The time
    taken grows with the length of the page alone.
    """
    ahead, parts, links, title, at = _Ahead(page), [], {}, None, 0
    while at < len(page):
        start = ahead("<", at)
        parts.append(page[at:start])
        match = _OPENING.match(page, start)
        if not match:
            parts.append(page[start : start + 1])
            at = start + 1
            continue
        closing, name = match[1], (match[2] or "").lower()
        if not name:
            comment = page.startswith("<!--", start)
            at = ahead("-->", start + 2) + 3 if comment else ahead(">", start) + 1
            parts.append(" " if comment else "")
            continue
        at = ahead(">", match.end())
        inside = page[match.end() : at]
        if (name == "a" and not closing) or inside.count('"') % 2 or inside.count("'") % 2:
            attributes, at = _attributes(page, match.end(), ahead)
            if name == "a" and not closing and "href" in attributes:
                links[re.sub(r"[\t\r\n]", "", unescape(attributes["href"]).strip())] = None
        else:
            at += 1
        if name in BLOCKS:
            parts.append("\n")
        elif name in HIDDEN and not closing:
            parts.append(" ")
            at = ahead(f"</{name}", at)
        if name == "title" and not closing and title is None and (end := ahead("</title", at)) < len(page):
            title = page[at:end]
            parts.append(title)
            at = end
    lines = (" ".join(line.split()) for line in unescape("".join(parts)).split("\n"))
    return Page("\n".join(line for line in lines if line), " ".join(unescape(title or "").split()), list(links))
