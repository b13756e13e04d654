"""Extract values from HTML that may be malformed.

Spark's ``xpath`` requires XML, so this is the only crawl step that runs in Python. A single pass
over a page's tags tracks the open elements and evaluates all selectors without building a DOM.
"""

import re
from collections.abc import Container, Sequence
from dataclasses import dataclass
from html import unescape
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8, size, when
from pyspark.sql.types import ArrayType, StringType

# Element categories from the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = ("script", "style", "xmp", "iframe", "noembed", "noframes")
_TEXT_ONLY_TAGS = (*_RAW_TEXT_TAGS, "title", "textarea")
_TABLE_TAGS = frozenset("table caption thead tbody tfoot tr td th".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hr li main menu nav ol p pre section ul".split()
).union(_TABLE_TAGS, _HEADING_TAGS)
_TABLE_CHILD_TAGS = _TABLE_TAGS - {"table"}
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)

# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_LIST_ITEM_SCOPE_TAGS = _BLOCK_TAGS - {"address", "div", "p"}
_IMPLIED_END_TAGS = {
    "button": ({"button"}, _TABLE_TAGS),
    "option": ({"option"}, _BLOCK_TAGS),
    "li": ({"li"}, _LIST_ITEM_SCOPE_TAGS),
    "dd": ({"dd", "dt"}, _LIST_ITEM_SCOPE_TAGS),
    "dt": ({"dd", "dt"}, _LIST_ITEM_SCOPE_TAGS),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
}

# A page is tokenized into tags, comments and declarations, each with its trailing text.
# The "whole" group is empty for a tag truncated by the end of the page.
_TAG_PATTERN = (
    rf"<(?P<closing>/?)(?P<tag>(?<=<)(?P<text_only>(?i:{'|'.join(_TEXT_ONLY_TAGS)}))(?=[\s/>])"
    r"(?![^>]*/>)|[a-zA-Z][^\s/>]*)"
    r"""(?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?|[^\s>]*))*+)(?P<whole>>?)"""
)
_COMMENT_PATTERN = r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?"
_RAW_TEXT_PATTERN = r"(?:[^<]+|<(?!/(?i:(?P=text_only))[\s/>]))*+"
_TEXT_PATTERN = r"(?:[^<]+|<(?![a-zA-Z!?/]))*+"
_MARKUP_RE = re.compile(
    rf"(?:{_TAG_PATTERN}|{_COMMENT_PATTERN})(?P<text>(?(text_only){_RAW_TEXT_PATTERN}|{_TEXT_PATTERN}))",
    re.ASCII | re.DOTALL,
)
_CONTENT_RE_BY_TAG = {
    tag: re.compile(rf"(?ais).*?(?=</{tag}[\s/>]|\Z)") for tag in _TEXT_ONLY_TAGS
}
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

# In attributes, only complete entity names are decoded, which keeps '?a=1&copy=2&region' intact.
_ATTRIBUTE_ENTITY_RE = re.compile(
    r"&#\w+;?|&(?P<name>[a-zA-Z0-9]++(?:;|(?!=)))", re.ASCII
)

# Python rejects integers with thousands of digits, and eight already exceed the Unicode range.
_DECIMAL_ENTITY_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_MATCHES_TYPE = pa.list_(pa.list_(pa.string()))

# Python strings use up to four times the memory of Arrow strings, so flush to Arrow frequently.
_MAX_CHARS_PER_BATCH = 250_000


@dataclass(frozen=True)
class Selector:
    """Specifies which elements to match anywhere in a page and what to extract from them.

    ``path`` lists lowercase tags, each a direct child of the previous one. ``where`` is an
    ``(attribute, value)`` pair that the first element must match exactly. The result is the last
    element's ``attribute``, or its direct text nodes if no attribute is given.
    """

    path: tuple[str, ...]
    where: tuple[str, str] | None = None
    attribute: str | None = None


def select_values(html: Column, *selectors: Selector) -> Column:
    """Return an array of unstripped matches per selector, in document order; never null.

    As in a browser, names are case-insensitive, entities are decoded except in scripts, unclosed
    elements are closed implicitly, and markup inside comments and scripts is not parsed.
    """
    return_type = ArrayType(ArrayType(StringType()))

    def select_batch(pages: pa.Array) -> pa.Array:
        chunks, matches, n_chars = [], [], 0
        for page in pages:
            matches.append(_extract_matches(text := page.as_py() or "", selectors))
            if (n_chars := n_chars + len(text)) >= _MAX_CHARS_PER_BATCH:
                chunks.append(pa.array(matches, _MATCHES_TYPE))
                matches, n_chars = [], 0
        return pa.concat_arrays([*chunks, pa.array(matches, _MATCHES_TYPE)])

    return arrow_udf(select_batch, return_type)(make_valid_utf8(html))


def has_match(html: Column, selector: Selector) -> Column:
    """Return whether the selector matches.

    Pages that cannot contain an alphanumeric or hyphenated ``where`` value, either literally or
    entity-encoded, are prefiltered in the JVM so their HTML is never sent to Python.
    """
    if selector.where and re.fullmatch("[a-zA-Z0-9-]+", selector.where[1]):
        value = selector.where[1]
        code_point_pattern = "|".join(
            f"0*{ord(char)}|x0*{ord(char):x}" for char in sorted(set(value))
        )
        is_encoded = html.contains("&") & html.rlike(
            f"(?i)&(?:#(?:{code_point_pattern})|fjlig)"
        )
        html = when(html.contains(value) | is_encoded, html)
    return size(select_values(html, selector)[0]) > 0


def _extract_matches(html: str, selectors: Sequence[Selector]) -> list[list[str]]:
    matches = [[] for _ in selectors]
    attribute_target_tags = {
        selector.path[-1] for selector in selectors if selector.attribute
    }
    text_target_tags = {
        selector.path[-1] for selector in selectors if not selector.attribute
    }
    tag_stack, attr_stack = [""], [""]

    def collect_matches(text: str | None) -> None:
        """Evaluate the selectors against the innermost open element or one of its text nodes."""
        for selector, values in zip(selectors, matches):
            root_depth = len(tag_stack) - len(selector.path)
            if (
                bool(text) == bool(selector.attribute)
                or tuple(tag_stack[root_depth:]) != selector.path
            ):
                continue
            if (
                selector.where
                and _get_attribute(attr_stack[root_depth], selector.where[0])
                != selector.where[1]
            ):
                continue
            if (
                value := text or _get_attribute(attr_stack[-1], selector.attribute)
            ) is not None:
                values.append(value)

    position = 0
    while token := _MARKUP_RE.search(html, position):
        end_tag_slash, name, text_only_tag, raw_attributes, closing_bracket, text = (
            token.groups("")
        )
        tag, position = name.lower(), token.end()
        if end_tag_slash:
            _handle_end_tag(tag_stack, attr_stack, tag)
        elif closing_bracket and (tag not in _TABLE_CHILD_TAGS or "table" in tag_stack):
            if tag == "a" and tag in tag_stack:
                _close_formatting_tag(tag_stack, attr_stack, tag)
            elif tag in _IMPLIED_END_TAGS:
                _close_in_scope(tag_stack, *_IMPLIED_END_TAGS[tag])
            if tag in _BLOCK_TAGS and "p" in tag_stack:
                _close_in_scope(tag_stack, ("p",), _BLOCK_TAGS)
            attr_stack[len(tag_stack) :] = [raw_attributes]
            tag_stack.append(tag)
            if tag in attribute_target_tags:
                collect_matches(None)
            if (
                tag in _VOID_TAGS
                or raw_attributes.endswith("/")
                and ("svg" in tag_stack or "math" in tag_stack)
            ):
                tag_stack.pop()
            elif tag in _CONTENT_RE_BY_TAG and not text_only_tag:
                # Self-closing syntax ('/>') has no effect outside SVG and MathML.
                content = _CONTENT_RE_BY_TAG[tag].match(html, token.start("text"))
                text, position = content[0], content.end()
        if text and tag_stack[-1] in text_target_tags:
            collect_matches(
                text if tag_stack[-1] in _RAW_TEXT_TAGS else _decode_text(text)
            )
    return matches


def _handle_end_tag(tag_stack: list[str], attr_stack: list[str], tag: str) -> None:
    """Apply an end tag. Unmatched tags are ignored, and inline tags cannot close a block."""
    if tag in ("body", "html"):
        return
    if tag == tag_stack[-1]:
        tag_stack.pop()
    elif tag in _FORMATTING_TAGS:
        _close_formatting_tag(tag_stack, attr_stack, tag)
    elif tag in _TABLE_TAGS:
        _close_in_scope(tag_stack, (tag,), ("table",))
    elif tag in _HEADING_TAGS:
        _close_in_scope(tag_stack, _HEADING_TAGS, _TABLE_TAGS)
    elif tag == "li":
        _close_in_scope(tag_stack, (tag,), ("table", "ol", "ul"))
    else:
        _close_in_scope(
            tag_stack,
            (tag,),
            _TABLE_TAGS if tag in _BLOCK_TAGS or tag == "button" else _BLOCK_TAGS,
        )


def _close_formatting_tag(
    tag_stack: list[str], attr_stack: list[str], tag: str
) -> None:
    """Close a link or formatting element. Open blocks inside it stay open under its parent."""
    if depth := _find_in_scope(tag_stack, (tag,), _TABLE_TAGS):
        inner_depths = range(depth + 1, len(tag_stack))
        block_depths = {
            i
            for i in inner_depths
            if tag_stack[i] in _BLOCK_TAGS or tag_stack[i] == "button"
        }
        candidate_depths = range(depth + 1, max(block_depths, default=0) + 1)
        retained_depths = [
            i
            for i in candidate_depths
            if i in block_depths or tag_stack[i] in _FORMATTING_TAGS
        ]
        for stack in (tag_stack, attr_stack):
            stack[depth:] = [stack[i] for i in retained_depths]


def _close_in_scope(
    tag_stack: list[str], target_tags: Container[str], boundary_tags: Container[str]
) -> None:
    if depth := _find_in_scope(tag_stack, target_tags, boundary_tags):
        del tag_stack[depth:]


def _find_in_scope(
    tag_stack: list[str], target_tags: Container[str], boundary_tags: Container[str]
) -> int:
    """Return the depth of the innermost open target, or 0 if none precedes a scope boundary."""
    for depth in range(len(tag_stack) - 1, 0, -1):
        if tag_stack[depth] in target_tags:
            return depth
        if tag_stack[depth] in boundary_tags:
            break
    return 0


def _get_attribute(raw_attributes: str, name: str) -> str | None:
    for key, *value_groups in _ATTRIBUTE_RE.findall(raw_attributes):
        if key.lower() == name:
            return _ATTRIBUTE_ENTITY_RE.sub(_decode_entity, "".join(value_groups))
    return None


def _decode_entity(entity: re.Match) -> str:
    return (
        html5.get(entity["name"], entity[0])
        if entity["name"]
        else _decode_text(entity[0])
    )


def _decode_text(text: str) -> str:
    return unescape(_DECIMAL_ENTITY_RE.sub(r"&#\1", text))
