"""Main content extraction from web pages by scoring their element trees.

Paragraphs are scored by length and comma count, and their scores propagate to their ancestors.
The article consists of the highest-scoring container, after a link density penalty, and any
siblings that appear to continue it.
"""

import re
from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.columns import single_eval_udf, sanitize_text
from footfall.llm.html_trees import HEADINGS, Element, TextRun, parse

# Tags and class, id or role keywords that identify page sections.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
_PAGE_TAGS = ("html", "body", "main")
_CONTENT_TAGS = ("article", "main")
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_LABEL_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Elements treated as a single paragraph, and those that only group paragraphs for their parent.
_PARAGRAPH_TAGS = HEADINGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
_GROUPING_TAGS = frozenset("blockquote dl figure hgroup ol ul".split())

# Fractions of a paragraph's score added to its container and to each successive ancestor.
_ANCESTOR_WEIGHTS = 1, 1 / 2, 1 / 6, 1 / 9, 1 / 12
# Score multiplier applied once per content signal: tag, keyword and headline.
_CONTENT_SIGNAL_BOOST = 1.5
# Thresholds for including a sibling of the best container: a fraction of the top score, and an
# absolute minimum if the sibling is dissimilar.
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10
_MIN_WRAPPER_CHARS = 200
_MAX_LINK_DENSITY = 0.5


class _Paragraph(NamedTuple):
    text: str
    element: int
    link_chars: int


def extract_articles(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add the main ``text`` of each page and its length in code points, ``n_chars``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are
    removed. Character references are decoded, whitespace within a block is collapsed, and blocks
    are joined in document order with a blank line. Ties between containers go to the first.

    Rows are processed independently, without a shuffle: other columns and duplicate rows are
    preserved, and empty input produces an empty result. Pages are parsed in full regardless of
    length or depth. A page that is null, empty or has no article yields an empty string. The new
    columns overwrite existing columns of the same name.
    """

    @F.arrow_udf("string")
    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(page.as_py()) for page in batch), pa.string()
        )

    pages = pages.withColumn(
        "text", single_eval_udf(extract_batch)(sanitize_text(html_column))
    )
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def extract_main_text(html: str) -> str:
    """Extract the article text from a single page."""
    elements, runs = parse(html)
    labels = [_extract_labels(element) for element in elements]
    is_boilerplate = _detect_boilerplate(elements, labels, runs)
    paragraphs = list(
        _iter_paragraphs(
            elements, [run for run in runs if not is_boilerplate[run.element]]
        )
    )
    char_counts = _subtree_sums(
        elements, [(p.element, len(p.text)) for p in paragraphs]
    )
    link_chars = _subtree_sums(
        elements, [(p.element, p.link_chars) for p in paragraphs]
    )
    link_density = [
        linked / total if total else 1.0
        for linked, total in zip(link_chars, char_counts)
    ]
    signal_counts = _count_content_signals(elements, labels, paragraphs, char_counts)
    scores = [
        base_score * (1 - density) * _CONTENT_SIGNAL_BOOST**count
        for base_score, density, count in zip(
            _score_elements(elements, paragraphs), link_density, signal_counts
        )
    ]
    headlines = [
        (p.element, len(p.text)) for p in paragraphs if elements[p.element].tag == "h1"
    ]
    is_headline = [
        0 < h1_chars == total
        for h1_chars, total in zip(_subtree_sums(elements, headlines), char_counts)
    ]
    is_selected = _select_article_elements(
        elements, labels, scores, link_density, is_headline
    )
    return "\n\n".join(
        paragraph.text for paragraph in paragraphs if is_selected[paragraph.element]
    )


def _extract_labels(element: Element) -> frozenset[str]:
    """Return an element's tag and the words in its class, id and role attributes.

    Attributes are ignored in code and headings, where they describe the subject matter.
    """
    if not element.attributes or element.is_code or element.tag in HEADINGS:
        return frozenset([element.tag])
    attr_text = " ".join(
        element.attributes.get(name) or "" for name in ("class", "id", "role")
    )
    return frozenset(
        [element.tag, *map(str.lower, _LABEL_WORD_PATTERN.findall(attr_text))]
    )


def _subtree_sums(elements: list[Element], values: list[tuple[int, int]]) -> list[int]:
    sums = [0] * len(elements)
    for index, value in values:
        sums[index] += value
    for index in range(len(elements) - 1, 0, -1):
        sums[elements[index].parent] += sums[index]
    return sums


def _detect_boilerplate(
    elements: list[Element], labels: list[frozenset[str]], runs: list[TextRun]
) -> list[bool]:
    """Flag elements labelled as boilerplate, along with their descendants.

    The label is ignored on page wrappers, such as a page-wide form or an unclosed menu. A wrapper
    is an element that contains the headline or main element and most of the non-link text.
    """
    landmarks = [
        (i, 1) for i, element in enumerate(elements) if element.tag in ("h1", "main")
    ]
    landmark_counts = _subtree_sums(elements, landmarks)
    flagged = {
        index
        for index, ((tag, *_), words) in enumerate(zip(elements, labels))
        if tag in _BOILERPLATE_TAGS
        or (words & _BOILERPLATE_WORDS and tag not in _PAGE_TAGS)
    }
    wrapper_candidates = {index for index in flagged if landmark_counts[index]}
    is_boilerplate = _propagate_boilerplate(elements, flagged - wrapper_candidates)
    if not wrapper_candidates:
        return is_boilerplate
    run_lengths = [
        (run.element, len(run.text.strip())) for run in runs if not run.is_link
    ]
    prose_chars = _subtree_sums(
        elements, [entry for entry in run_lengths if not is_boilerplate[entry[0]]]
    )
    threshold = min(
        max(prose_chars[0] / 2, _MIN_WRAPPER_CHARS),
        sum(chars for _, chars in run_lengths) / 2,
    )
    return _propagate_boilerplate(
        elements,
        flagged
        - {index for index in wrapper_candidates if prose_chars[index] > threshold},
    )


def _propagate_boilerplate(
    elements: list[Element], boilerplate_roots: set[int]
) -> list[bool]:
    is_boilerplate = [False] * len(elements)
    for index, element in enumerate(elements):
        parent = elements[element.parent]
        if index in boilerplate_roots:
            is_boilerplate[index] = True
        elif element.tag in HEADINGS and parent.tag == "header":
            # The headline in an article's own header belongs to the article.
            in_article = elements[parent.parent].tag == "article"
            is_boilerplate[index] = is_boilerplate[
                parent.parent if in_article else element.parent
            ]
        else:
            is_boilerplate[index] = is_boilerplate[element.parent]
    return is_boilerplate


def _iter_paragraphs(
    elements: list[Element], runs: list[TextRun]
) -> Iterator[_Paragraph]:
    for _, line_runs in groupby(runs, attrgetter("line")):
        line_runs = list(line_runs)
        if text := " ".join("".join([run.text for run in line_runs]).split()):
            link_chars = sum(len(run.text.strip()) for run in line_runs if run.is_link)
            yield _Paragraph(
                text, elements[line_runs[0].element].block, min(link_chars, len(text))
            )


def _score_elements(
    elements: list[Element], paragraphs: list[_Paragraph]
) -> list[float]:
    """Compute each element's base score from the paragraphs it contains."""
    containers = list(range(len(elements)))
    for index, element in enumerate(elements):
        is_text_block = element.tag in _PARAGRAPH_TAGS or element.tag in _GROUPING_TAGS
        if is_text_block or element.block != index:
            containers[index] = containers[element.parent]
    scores = [0.0] * len(elements)
    for text, index, _ in paragraphs:
        commas = text.count(",") + text.count("，") + text.count("、")
        paragraph_score = min(len(text) / 25, 1) + len(text) / 100 + commas
        for weight in _ANCESTOR_WEIGHTS:
            index = containers[index]
            scores[index] += weight * paragraph_score
            if index == 0:
                break
            index = elements[index].parent
    return scores


def _count_content_signals(
    elements: list[Element],
    labels: list[frozenset[str]],
    paragraphs: list[_Paragraph],
    char_counts: list[int],
) -> list[int]:
    """Count each element's content signals: a content tag, a content keyword and a headline."""
    # Attribute each headline to its nearest ancestor that contains additional text.
    larger_ancestors = [0] * len(elements)
    for index, element in enumerate(elements):
        parent = element.parent
        larger_ancestors[index] = (
            parent
            if char_counts[parent] > char_counts[index]
            else larger_ancestors[parent]
        )
    h1_containers = {
        larger_ancestors[p.element]
        for p in paragraphs
        if elements[p.element].tag == "h1"
    }
    return [
        (element.tag in _CONTENT_TAGS)
        + bool(words & _CONTENT_WORDS)
        + (index in h1_containers)
        for index, (element, words) in enumerate(zip(elements, labels))
    ]


def _select_article_elements(
    elements: list[Element],
    labels: list[frozenset[str]],
    scores: list[float],
    link_density: list[float],
    is_headline: list[bool],
) -> list[bool]:
    """Flag elements in the best container or a qualifying sibling, excluding link lists."""
    is_selected = [False] * len(elements)
    best = ancestor = scores.index(top_score := max(scores))
    if not top_score:
        return is_selected
    while ancestor and elements[ancestor].tag != "article":
        ancestor = elements[ancestor].parent
    best = ancestor or best
    # An explicit <article> or <main> is continued only by siblings with the same labels.
    has_content_tag = elements[best].tag in _CONTENT_TAGS
    for index, element in enumerate(elements):
        is_prose = link_density[index] <= _MAX_LINK_DENSITY
        is_paragraph = element.tag in _PARAGRAPH_TAGS
        if index == best:
            is_selected[index] = True
        elif is_selected[element.parent]:
            is_selected[index] = (
                is_prose or is_paragraph or element.tag in ("td", "th", "tr", "a")
            )
        elif index and element.parent == elements[best].parent and is_prose:
            is_similar = labels[index] == labels[best] and (
                has_content_tag or len(labels[best]) > 1
            )
            min_score = 0 if is_similar else _SIBLING_POINTS
            meets_threshold = scores[index] >= max(
                _SIBLING_SHARE * top_score, min_score
            )
            is_text_block = is_paragraph or element.tag in _GROUPING_TAGS
            is_continuation = (
                is_similar and meets_threshold
                if has_content_tag
                else is_similar or meets_threshold or is_text_block
            )
            is_selected[index] = is_continuation or is_headline[index]
    return is_selected
