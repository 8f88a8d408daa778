"""Extract the main text of web pages using line-block text density.

Stripping the markup leaves one line per text block, with blank lines between layout containers.
The sliding-window sum of line lengths rises sharply where an article begins and drops to zero
where it ends. Pages are processed independently, so no shuffle is needed.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import null_to_empty

# Matches comments, raw-text elements, tags and declarations. Unclosed ones run to the end of input.
MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript)(?=[\s>])(?![^<>]*+(?<=/)>)
      .*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")
SENTENCE_END_PATTERN = re.compile(r"[.!?…](?!\w)|[。！？।؟]")

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
ARTICLE_TAGS = frozenset(("article", "main"))
LAYOUT_TAGS = ARTICLE_TAGS | {"div", "section", "td"}
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (
    LAYOUT_TAGS
    | HEADING_TAGS
    | frozenset(
        """address aside blockquote body br caption center dd details dialog dl dt fieldset figcaption
    figure footer form header hr li menu nav ol p pre summary table th tr ul""".split()
    )
)
# Maps each start tag to the open elements it implicitly closes when their end tags are omitted.
IMPLIED_END_TAGS = {
    **{tag: (tag,) for tag in ("a", "li", "option")},
    **dict.fromkeys(("dd", "dt"), ("dd", "dt")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
}
# Tags, and keywords in a class, id or role, that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer header iframe label menu nav object select svg
    template video""".split()
)
BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright foot footer masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply share
    side sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Names such as "has-sidebar" or "tag-cookies" describe the content and not the element's purpose.
MODIFIER_NAMES = frozenset("category has no tag with without".split())


@dataclass(frozen=True)
class LineBlockConfig:
    """Window size and thresholds for text density analysis."""

    window: int = 3
    # Minimum characters for a window to count as dense, capped at the page's largest window sum.
    surge_chars: int = 80
    # Dense segments at least this fraction of the longest are kept, regardless of page position.
    min_share: float = 0.5
    # Lines with a higher link density (fraction of characters in links) are treated as menus.
    max_link_share: float = 0.6


@dataclass(eq=False, slots=True)
class Part:
    """A layout container, or the page root, which has no parent (`outer`)."""

    tag: str = ""
    outer: "Part | None" = None
    # Hash of the tag and class path from the root; containers with the same path share it.
    route: int = 0


class Line(NamedTuple):
    text: str
    # The layout container enclosing the line's block, shared by all lines in that container.
    part: Part
    # The innermost enclosing tag in `ARTICLE_TAGS`, if any.
    within: str
    # The innermost enclosing tag in `HEADING_TAGS`, if any.
    heading: str
    # Offset of the innermost enclosing form or element matching `BOILERPLATE_NAMES`; 0 if none.
    furniture: int
    # Whether the page's semantic tags mark the line as main content.
    marked: bool = False


class Segment(NamedTuple):
    """A run of lines between two zero-density gaps."""

    start: int
    lines: list[Line]
    surges: bool


class _Element(NamedTuple):
    tag: str = ""
    hidden: bool = False
    in_link: bool = False
    within: str = ""
    heading: str = ""
    furniture: int = 0
    # The layout containers for the element's own text and for its nested blocks, respectively.
    part: Part = Part()
    inner_part: Part = part


def _is_hidden(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    if tag in BOILERPLATE_TAGS and not (tag == "header" and in_article):
        return True
    return "hidden" in attributes or bool(
        HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _has_boilerplate_name(attributes: dict[str, str], in_article: bool) -> bool:
    for attribute in ("class", "id", "role"):
        for name in attributes.get(attribute, "").split():
            tokens = {token.lower() for token in NAME_PART_PATTERN.findall(name)}
            has_keyword = (
                tokens & BOILERPLATE_NAMES or "header" in tokens and not in_article
            )
            if has_keyword and not tokens & MODIFIER_NAMES:
                return True
    return False


def _make_child_part(parent: Part, tag: str, classes: str) -> Part:
    """Create a child container. A nested section is treated as a sibling of its parent section."""
    if tag == parent.tag == "section":
        parent = parent.outer
    return Part(tag, parent, hash((parent.route, tag, classes)))


def _open_element(parent: _Element, tag: str, match: re.Match) -> _Element:
    attribute_pairs = (
        ()
        if tag in ("html", "body", "main")
        else ATTRIBUTE_PATTERN.findall(match["attributes"])
    )
    attributes = {name.lower(): value for name, value in attribute_pairs}
    in_article = bool(parent.within)
    is_boilerplate = tag == "form" or _has_boilerplate_name(attributes, in_article)
    opens_part = tag == "article" or tag in LAYOUT_TAGS and not in_article
    parent_part = parent.inner_part
    return _Element(
        tag,
        hidden=parent.hidden or _is_hidden(tag, attributes, in_article),
        in_link=parent.in_link or tag == "a",
        within=tag if tag in ARTICLE_TAGS else "" if is_boilerplate else parent.within,
        heading=tag if tag in HEADING_TAGS else parent.heading,
        furniture=match.end() if is_boilerplate else parent.furniture,
        part=parent.inner_part if tag in BLOCK_TAGS else parent.part,
        inner_part=(
            _make_child_part(parent_part, tag, attributes.get("class", ""))
            if opens_part
            else parent_part
        ),
    )


def _iter_visible_text(html: str) -> Iterator[tuple[str, _Element] | None]:
    """Yield each visible text node with its enclosing element, and None at each block boundary."""
    stack = [_Element()]
    open_tags = Counter()
    position = 0

    def close_tag(tag: str) -> None:
        target_depth = open_tags[tag] - 1
        while open_tags[tag] > target_depth >= 0:
            open_tags[stack.pop().tag] -= 1

    for match in MARKUP_PATTERN.finditer(html):
        if match.start() > position and not stack[-1].hidden:
            yield html[position : match.start()], stack[-1]
        position = match.end()
        if not (tag := (match["tag"] or "").lower()):
            continue
        if tag in BLOCK_TAGS:
            yield None
        if match["closing"]:
            close_tag(tag)
        elif tag not in VOID_TAGS and (
            tag == "a" or not match["attributes"].endswith("/")
        ):
            if tag in BLOCK_TAGS:
                close_tag("p")
            while stack[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
                close_tag(stack[-1].tag)
            stack.append(_open_element(stack[-1], tag, match))
            open_tags[tag] += 1
    if not stack[-1].hidden:
        yield html[position:], stack[-1]
    yield None


def _build_line(
    text_nodes: list[tuple[str, _Element]], max_link_share: float
) -> Line | None:
    """Build a block's line, or None if blank or a menu. In articles, menus must be links only."""
    text = " ".join("".join(unescape(raw) for raw, _ in text_nodes).split())
    link_chars = sum(len(raw.strip()) for raw, element in text_nodes if element.in_link)
    block = text_nodes[0][1]
    if block.within:
        non_link_text = "".join(
            raw for raw, element in text_nodes if not element.in_link
        )
        is_menu = (
            link_chars
            and not block.heading
            and not any(map(str.isalnum, unescape(non_link_text)))
        )
    else:
        is_menu = link_chars > max_link_share * len(text)
    if is_menu or not text:
        return None
    part = block.inner_part if block.within else block.part
    return Line(text, part, block.within, block.heading, block.furniture)


def strip_markup(html: str, max_link_share: float) -> list[Line]:
    """Return visible text blocks as lines, excluding link lists. Boilerplate gets its own lines."""
    lines = []
    for _, text_nodes in groupby(
        _iter_visible_text(OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html)), bool
    ):
        nodes_by_boilerplate = defaultdict(list)
        for raw, element in filter(None, text_nodes):
            nodes_by_boilerplate[element.furniture].append((raw, element))
        lines += (
            _build_line(nodes, max_link_share)
            for nodes in nodes_by_boilerplate.values()
        )
    return list(filter(None, lines))


def find_dense_ranges(
    lengths: np.ndarray, blocks: LineBlockConfig
) -> list[tuple[int, int]]:
    """Return the line ranges between zero-density gaps that contain at least one dense window."""
    window_sums = np.convolve(lengths, np.ones(blocks.window, np.int64))
    dense_windows = np.flatnonzero(
        window_sums >= max(1, min(blocks.surge_chars, window_sums.max()))
    )
    gaps = np.concatenate(([-1], np.flatnonzero(window_sums == 0), [len(window_sums)]))
    return [
        (gaps[i - 1] + 1, gaps[i])
        for i in np.unique(np.searchsorted(gaps, dense_windows))
    ]


def _count_chars(lines: list[Line]) -> int:
    return sum(len(line.text) for line in lines)


def _remove_boilerplate(lines: list[Line], min_content_chars: int) -> list[Line]:
    """Drop boilerplate lines, or fall back to the boilerplate element that likely has the article.

    Some sites wrap a whole page in a form, or in an element with a name like "sidebar-layout".
    """
    content_lines = [line for line in lines if not line.furniture]
    if _count_chars(content_lines) >= min_content_chars or any(
        line.within or line.heading for line in content_lines
    ):
        return content_lines
    headlines = [line for line in lines if line.heading == "h1"]
    candidates = [line for line in headlines if line.within]
    if not content_lines:
        candidates += [line for line in lines if line.within] + headlines[-1:]
    if not candidates:
        return content_lines
    fallback_lines = [
        line for line in lines if line.furniture == candidates[0].furniture
    ]
    return (
        fallback_lines
        if candidates[0].within or _count_chars(fallback_lines) >= min_content_chars
        else content_lines
    )


def _mark_article_lines(lines: list[Line]) -> list[Line]:
    """Mark the lines in the page's single `<article>`, falling back to `<main>` if present.

    If one of several articles has a headline, those without one are treated as comments or teasers.
    """
    article_lines = [line for line in lines if line.within == "article"]
    headline_parts = {line.part for line in article_lines if line.heading == "h1"}
    prose_parts = {line.part for line in article_lines if not line.heading}
    candidate_parts = headline_parts & prose_parts or {
        line.part for line in article_lines
    }
    if len(candidate_parts) == 1:
        return [line._replace(marked=line.part in candidate_parts) for line in lines]
    has_main = any(line.within == "main" for line in lines)
    return [line._replace(marked=has_main and bool(line.within)) for line in lines]


def _merge_insets(lines: list[Line]) -> list[Line]:
    """Merge callouts and tables into the container with the most text, if between its lines."""
    chars_by_part = Counter()
    for line in lines:
        chars_by_part[line.part] += len(line.text)
    largest_part = max(chars_by_part, key=chars_by_part.get)
    line_indices = [i for i, line in enumerate(lines) if line.part == largest_part]
    return [
        (
            line._replace(part=largest_part)
            if largest_part.outer and line_indices[0] < i < line_indices[-1]
            else line
        )
        for i, line in enumerate(lines)
    ]


def _split_segments(lines: list[Line], blocks: LineBlockConfig) -> list[Segment]:
    """Split the lines into segments at layout boundaries, where the window sums drop to zero."""
    lengths, runs = [], defaultdict(list)
    start = 0
    for previous, line in zip([lines[0], *lines], lines):
        if (
            line.marked != previous.marked
            or line.part != previous.part
            and not previous.heading
        ):
            lengths += [0] * blocks.window
            start = len(lengths)
        lengths.append(len(line.text))
        runs[start].append(line)
    dense_ranges = dict(find_dense_ranges(np.array(lengths), blocks))
    return [Segment(start, run, start in dense_ranges) for start, run in runs.items()]


def _lines(segments: list[Segment]) -> list[Line]:
    return [line for segment in segments for line in segment.lines]


def _has_headline(lines: list[Line]) -> bool:
    return any(line.heading == "h1" for line in lines)


def _is_prose(segment: Segment, blocks: LineBlockConfig, above_headline: bool) -> bool:
    """Return whether a segment is prose, not a label or a one-line notice above the headline."""
    last_line = segment.lines[-1]
    if not segment.surges and last_line.part.tag != "section":
        return False
    if (
        len(segment.lines) > 1
        or len(last_line.text) >= blocks.window * blocks.surge_chars
    ):
        return True
    return not above_headline and bool(SENTENCE_END_PATTERN.search(last_line.text))


def _iter_sibling_keys(parts: list[Part]) -> Iterator[set[Part | int]]:
    """Yield each container's sibling keys: path hash, parent and nearest non-wrapper ancestor."""
    descendant_counts = Counter()
    for part in parts:
        while part and descendant_counts[part] < 2:
            descendant_counts[part] += 1
            part = part.outer
    for part in parts:
        ancestor = part
        while ancestor.outer and (
            descendant_counts[ancestor] < 2 or ancestor.tag == "section"
        ):
            ancestor = ancestor.outer
        yield {part.route, part.outer or part, ancestor}


def _find_article_segments(
    segments: list[Segment], blocks: LineBlockConfig
) -> list[Segment]:
    """Return the range covering the longest dense segments, sibling prose and their headline."""
    dense_sizes = [_count_chars(segment.lines) * segment.surges for segment in segments]
    if not any(dense_sizes):
        return []
    min_size = blocks.min_share * max(dense_sizes)
    selected_indices = [
        i for i, size in enumerate(dense_sizes) if size and size >= min_size
    ]
    last_lines = [segment.lines[-1] for segment in segments]
    sibling_keys = list(_iter_sibling_keys([line.part for line in last_lines]))
    selected_keys = {
        (last_lines[i].within, key) for i in selected_indices for key in sibling_keys[i]
    }
    selected_parts = {
        last_lines[i].part for i in selected_indices if last_lines[i].part.outer
    }
    headline_indices = [
        i for i in range(selected_indices[0] + 1) if _has_headline(segments[i].lines)
    ]
    headline_index = max(headline_indices, default=0)
    for i, line in enumerate(last_lines):
        is_sibling = line.part.tag == "section" or any(
            (line.within, key) in selected_keys for key in sibling_keys[i]
        )
        if (
            line.part in selected_parts
            or is_sibling
            and _is_prose(segments[i], blocks, i < headline_index)
        ):
            selected_indices.append(i)
    if headline_indices and not any(
        dense_sizes[headline_index + 1 : min(selected_indices)]
    ):
        selected_indices.append(headline_index)
    return segments[min(selected_indices) : max(selected_indices) + 1]


def _is_teaser(lines: list[Line], blocks: LineBlockConfig) -> bool:
    """Return whether the lines are an `<article>` of headings and at most one short paragraph."""
    prose = [line for line in lines if not line.heading]
    is_short = (
        len(prose) <= 1 and _count_chars(prose) < blocks.window * blocks.surge_chars
    )
    return is_short and all(line.within == "article" for line in lines)


def _select_main_segments(
    segments: list[Segment], blocks: LineBlockConfig
) -> list[Segment]:
    """Select the article from the marked segments, the unmarked segments, or both if ambiguous."""
    marked = [segment for segment in segments if segment.lines[0].marked]
    marked = _find_article_segments(marked, blocks) or marked
    unmarked = _find_article_segments(
        [segment for segment in segments if not segment.lines[0].marked], blocks
    )
    combined = sorted(marked + unmarked)
    marked_lines = _lines(marked)
    unmarked_lines = _lines(unmarked)
    unmarked_is_longer = _count_chars(unmarked_lines) > _count_chars(marked_lines)
    if _has_headline(marked_lines):
        return (
            combined if unmarked_is_longer and _has_headline(unmarked_lines) else marked
        )
    if unmarked_is_longer and _is_teaser(marked_lines, blocks):
        return unmarked if _has_headline(unmarked_lines) else combined
    return combined if _has_headline(unmarked_lines) else marked


def extract_page_text(html: str, blocks: LineBlockConfig = LineBlockConfig()) -> str:
    """Extract the article text from one page, with one line per block."""
    lines = _remove_boilerplate(
        strip_markup(html, blocks.max_link_share), blocks.surge_chars
    )
    if not lines:
        return ""
    segments = _split_segments(_merge_insets(_mark_article_lines(lines)), blocks)
    return "\n".join(
        line.text for line in _lines(_select_main_segments(segments, blocks))
    )


def extract_main_text(
    pages: DataFrame, blocks: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Add the main `text` of each row's `html`, and its length `n_chars` in code points.

    Null, empty or boilerplate-only HTML produces an empty string. Malformed markup is parsed on a
    best-effort basis, and pages are never truncated. Duplicate rows are preserved. The two added
    columns overwrite input columns with the same name; other columns pass through unchanged.
    All segments tied for the longest are kept, along with the prose in their sibling elements,
    regardless of its relative length. Empty input returns no rows.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py(), blocks) for html in html_batch),
            pa.string(),
        )

    return pages.withColumn(
        "text", extract(F.make_valid_utf8(null_to_empty("html")))
    ).withColumn("n_chars", F.length("text").cast("long"))
