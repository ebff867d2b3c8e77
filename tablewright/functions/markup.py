"""Web pages as rows: headings, paragraphs, list items and table cells."""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The kind of element that each tag starts.
ELEMENT_TYPES = {"h1": "heading", "h2": "heading", "h3": "heading", "h4": "heading", "h5": "heading", "h6": "heading",
                 "p": "paragraph", "li": "list_item", "td": "table_cell", "th": "table_cell"}
# tags that hold nothing and have no end tag
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

# what is not text: comments, scripts and styles with all they hold, other
# declarations, tags (also with an open quote), and a tag that the page's end cuts off
_MARKUP = re.compile(r"""(?isx)
    <!--.*?(?:-->|\Z)
  | <(script|style)\b(?:"[^"]*"|'[^']*'|[^>"'])*(?:>.*?(?:</\1\s*>|\Z)|\Z)
  | <[!?][^>]*(?:>|\Z)
  | <(/?)([a-z][^\s/>]*)(?:"[^"]*"|'[^']*'|[^>"'])*(?:(>)|\Z|["'][^>]*(?:(>)|\Z))
""")


def split_elements(page: str) -> list[tuple[str, str]]:
    """Kind and text of each element of a page, in order, if it has text.

    An element ends with its own end tag, with that of an element around it,
    where the next listed element starts, or with the page. Other text is left
    out. End tags that nothing started are ignored.
    """
    found: list[tuple[str, str]] = []
    opened: list[str] = []  # tags around the current place, outermost first
    current, depth, text, at = None, 0, [], 0

    def finish() -> None:
        nonlocal current, text
        if current:
            content = " ".join(html.unescape("".join(text)).split())
            if content:
                found.append((current, content))
        current, text = None, []

    for tag in _MARKUP.finditer(page):
        if current:
            text.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name or not (tag[4] or tag[5]):
            continue
        if tag[2]:
            if name in opened:
                while opened.pop() != name:
                    pass
                if len(opened) < depth:
                    finish()
        elif name == "br":
            text.append(" ")
        elif name in ELEMENT_TYPES:
            finish()
            opened.append(name)
            current, depth = ELEMENT_TYPES[name], len(opened)
        elif name not in _VOID:
            opened.append(name)
    if current:
        text.append(page[at:])
    finish()
    return found


def page_elements(pages: DataFrame, key: str = "page_id", page: str = "html") -> DataFrame:
    """A row per element of every page: ``key``, ``element_id`` (from 0 in page
    order), ``element_type`` and ``content``. Missing pages give no rows."""
    kind = pa.list_(pa.struct([("element_type", pa.string()), ("content", pa.string())]))

    @F.arrow_udf("array<struct<element_type: string, content: string>>")
    def split(batch: pa.Array) -> pa.Array:
        return pa.array([[{"element_type": t, "content": c} for t, c in split_elements(p.as_py() or "")] for p in batch], kind)

    element: Column = F.posexplode(split(F.col(page)))
    return pages.where(F.col(page).isNotNull()).select(F.col(key), element.alias("element_id", "e")).select(key, "element_id", "e.*")
