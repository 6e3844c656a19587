"""Parse an HTML page into flat lists of elements. This is the only extraction step that runs in Python.

Tracking nesting requires a stack, which Spark expressions lack, and the `xpath` functions reject the
malformed markup that retailers serve. No implicit elements are inserted: an end tag closes the nearest open
element of that name and its descendants, unmatched end tags are ignored, and unclosed elements extend to the
end of the page.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from html import unescape
from html.entities import html5

from trolleyline.functions.text import WHITE_SPACE

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Every alternative can also terminate at the end of the input, so no text is scanned twice.
_MARKUP = re.compile(
    r"""<(?:
        /([a-zA-Z][^\s/>]*+)[^>]*+>?                                    # end tag
      | ((?i:(script|style))(?=[\s/>])|[a-zA-Z][^\s/>]*+)               # start tag: its name,
        ([^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+>?)   # its attributes and bracket,
        (?(3)(?:(?<=/>)|.*?(?=</(?i:\3)[\s/>]|\Z)))                     # and a script's or style's body
      | !--.*?(?:-->|\Z)                                                # comment
      | [!?/][^>]*+>?                                                   # declaration
    )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?""", re.ASCII
)
_CLASS_TOKEN = re.compile(f"[^{WHITE_SPACE}]+")
_LONG_NUMERIC_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_ENTITY_NAME = re.compile(r"&([a-zA-Z][a-zA-Z0-9]*[;=]?)")


def decode(text: str) -> str:
    """Decode HTML entities. Overlong numeric references are truncated first because Python cannot convert them."""
    return unescape(_LONG_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def decode_attribute(text: str) -> str:
    """Decode an attribute value as browsers do: an entity name followed by a letter, digit or `=` stays literal."""
    if "&" not in text:
        return text
    return decode(
        _ENTITY_NAME.sub(
            lambda match: match[0] if match[1] in html5 else f"&amp;{match[1]}", text
        )
    )


@dataclass(frozen=True)
class Selector:
    """A rule for locating a field's elements and extracting its value.

    `match_kind` sets how the class attribute is compared with `class_value`: `exact` (same tokens in the same
    order), `token` (any one token) or `contains` (substring). If unset, only the tag is matched.
    The value is the attribute `attr_name` if set, otherwise the element's text.
    """

    tag: str
    match_kind: str | None = None
    class_value: str | None = None
    attr_name: str | None = None
    spacing: str = "keep"
    fallback: str | None = None

    def accepts(self, class_attr: str | None) -> bool:
        """Return whether the class attribute matches this selector. The tag is not checked."""
        if self.match_kind is None:
            return True
        if class_attr is None:
            return False
        if self.match_kind == "contains":
            return self.class_value in class_attr
        class_tokens = _CLASS_TOKEN.findall(class_attr)
        if self.match_kind == "token":
            return self.class_value in class_tokens
        return class_tokens == _CLASS_TOKEN.findall(self.class_value)


class Page:
    """A parsed HTML page whose elements are indexed from 0 in document order."""

    def __init__(self, html: str):
        parts = _MARKUP.split(html)
        tags = []
        parents = []
        attribute_texts = []
        text_from = []
        text_to = {}
        last_descendants = {}
        by_tag = defaultdict(list)
        open_counts = defaultdict(int)
        current = None
        node = -1
        for text_idx, (end_tag, start_tag, attr_text) in enumerate(
            zip(parts[1::5], parts[2::5], parts[4::5]), 1
        ):
            if start_tag and attr_text.endswith(">"):
                tag, node = start_tag.lower(), node + 1
                tags.append(tag)
                parents.append(current)
                attribute_texts.append(attr_text)
                text_from.append(text_idx)
                by_tag[tag].append(node)
                if tag in VOID_TAGS or (
                    attr_text.endswith("/>")
                    and _ATTRIBUTE.sub(" ", attr_text).endswith("/>")
                ):
                    last_descendants[node], text_to[node] = node, text_idx
                else:
                    current = node
                    open_counts[tag] += 1
            elif end_tag and open_counts[end_tag := end_tag.lower()]:
                closed_tag = None
                while closed_tag != end_tag:
                    last_descendants[current], text_to[current] = node, text_idx
                    closed_tag = tags[current]
                    current = parents[current]
                    open_counts[closed_tag] -= 1
        while current is not None:
            last_descendants[current], text_to[current] = node, len(parts)
            current = parents[current]

        self.html = html
        self.tags = tags
        self.parents = parents
        self.last_descendants = last_descendants
        self._texts = parts[0::5]
        self._text_from = text_from
        self._text_to = text_to
        self._by_tag = by_tag
        self._attribute_texts = attribute_texts
        self._attributes = {}

    def attributes(self, node: int) -> Mapping[str, str]:
        """Return the element's decoded attributes by lowercase name, keeping the last value of any duplicate."""
        text = self._attribute_texts[node]
        if text not in self._attributes:
            matches = _ATTRIBUTE.findall(text)
            self._attributes[text] = {
                name.lower(): decode_attribute(double or single or bare)
                for name, double, single, bare in matches
            }
        return self._attributes[text]

    def text(self, node: int) -> str:
        """Return the text of the element and its descendants."""
        return self._join(self._text_from[node], self._text_to[node])

    def own_text(self, node: int) -> str:
        """Return the element's direct text, excluding that of its descendants."""
        text = ""
        start = self._text_from[node]
        child = node + 1
        while child <= self.last_descendants[node]:
            text += self._join(start, self._text_from[child])
            start = self._text_to[child]
            child = self.last_descendants[child] + 1
        return text + self._join(start, self._text_to[node])

    def find(self, selector: Selector) -> list[int]:
        """Return the matching elements in document order."""
        candidates = self._by_tag[selector.tag.lower()]
        classes = [self.attributes(node).get("class") for node in candidates]
        matching_classes = set(filter(selector.accepts, set(classes)))
        return [
            node
            for node, class_attr in zip(candidates, classes)
            if class_attr in matching_classes
        ]

    def first_inside(self, scopes: list[int], selector: Selector) -> list[int | None]:
        """Return the first matching descendant of each element in `scopes`, or None where there is no match."""
        matches = [*self.find(selector), len(self.tags)]
        next_matches = (matches[bisect_right(matches, scope)] for scope in scopes)
        return [
            node if node <= self.last_descendants[scope] else None
            for scope, node in zip(scopes, next_matches)
        ]

    def value(self, node: int | None, selector: Selector) -> str | None:
        """Return the selector's value before whitespace normalisation; None if the element or attribute is missing."""
        if node is None:
            return None
        return (
            self.text(node)
            if selector.attr_name is None
            else self.attributes(node).get(selector.attr_name.lower())
        )

    def _join(self, start: int, stop: int) -> str:
        return (
            decode(self._texts[start])
            if stop == start + 1
            else "".join(map(decode, self._texts[start:stop]))
        )
