"""Per-page HTML helper: tag texts and title of one product page.

This is the one piece of per-row Python in the ingest: it runs in a
UDF on the distinct, latest page per URL.  It uses the standard
library's tolerant ``html.parser``: script and style bodies are raw text,
character entities are decoded, and unclosed elements are closed the way a
browser closes them (a new ``<a>`` ends an open one; the end tag of an
enclosing element ends everything opened inside it).
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_ELEMENTS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
                 "source", "track", "wbr"}
RAW_TEXT = {"script", "style"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


def _classes(attrs) -> list[str]:
    for name, value in attrs:
        if name == "class" and value:
            return value.split()
    return []


class _PageParser(HTMLParser):
    def __init__(self, tag_element: str, tag_class: str, title_element: str, title_class: str):
        super().__init__(convert_charrefs=True)
        self.tag_element, self.tag_class = tag_element, tag_class
        self.title_element, self.title_class = title_element, title_class
        self.stack: list[str] = []
        self.tags: list[str] = []
        self.title: str | None = None
        self._tag_parts: list[str] | None = None
        self._tag_depth = 0
        self._title_parts: list[str] | None = None
        self._title_depth = 0

    # closing helpers -------------------------------------------------------
    def _finish_tag(self):
        if self._tag_parts is not None:
            self.tags.append("".join(self._tag_parts))
            self._tag_parts = None

    def _finish_title(self):
        if self._title_parts is not None:
            if self.title is None:
                self.title = "".join(self._title_parts)
            self._title_parts = None

    def _pop_to(self, depth: int):
        del self.stack[depth:]
        if self._tag_parts is not None and len(self.stack) < self._tag_depth:
            self._finish_tag()
        if self._title_parts is not None and len(self.stack) < self._title_depth:
            self._finish_title()

    def _close(self, name: str):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i] == name:
                self._pop_to(i)
                return

    # parser callbacks --------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        if tag == "a" and "a" in self.stack:
            self._close("a")
        if tag in HEADINGS and self.stack and self.stack[-1] in HEADINGS:
            self._pop_to(len(self.stack) - 1)
        if tag in VOID_ELEMENTS:
            return
        self.stack.append(tag)
        classes = _classes(attrs)
        if (tag == self.tag_element and self.tag_class in classes and self._tag_parts is None):
            self._tag_parts, self._tag_depth = [], len(self.stack)
        if (tag == self.title_element and self.title_class in classes and self.title is None
                and self._title_parts is None):
            self._title_parts, self._title_depth = [], len(self.stack)

    def handle_startendtag(self, tag, attrs):
        if tag not in VOID_ELEMENTS:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in HEADINGS and tag not in self.stack:
            for i in range(len(self.stack) - 1, -1, -1):
                if self.stack[i] in HEADINGS:
                    self._pop_to(i)
                    return
            return
        self._close(tag)

    def handle_data(self, data):
        if self.stack and self.stack[-1] in RAW_TEXT:
            return
        if self._tag_parts is not None:
            self._tag_parts.append(data)
        if self._title_parts is not None:
            self._title_parts.append(data)

    def result(self):
        self.close()
        self._finish_tag()
        self._finish_title()
        return self.tags, self.title


def page_fields(html: str | None, tag_element: str = "a", tag_class: str = "tag",
                title_element: str = "h2", title_class: str = "trackTitle"):
    """(tags, title) of one page: texts of every ``tag_element`` whose class list
    holds ``tag_class``, in document order, untrimmed; and the text of the first
    ``title_element`` whose class list holds ``title_class`` (None if absent)."""
    if html is None:
        return [], None
    parser = _PageParser(tag_element, tag_class, title_element, title_class)
    parser.feed(html)
    return parser.result()
