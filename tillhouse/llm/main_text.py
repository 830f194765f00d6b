"""Main text extraction, using a page's markup and its neighbouring pages to remove boilerplate."""

from collections.abc import Collection, Sequence

from tillhouse.llm.alignment import lcs_indices
from tillhouse.llm.html_lines import ARTICLE, PAGE, Line

# Block-level tags that typically contain authored content.
_PROSE_TAGS = frozenset(
    "article blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)


def find_shared_lines(
    line_hashes: Sequence[int],
    content_indices: Sequence[int],
    neighbours: Sequence[tuple[int, Sequence[int]]],
) -> set[int]:
    """Return the indices of the page's ``line_hashes`` that align with its nearest neighbour.

    Each neighbour is a (proximity, line hashes) pair. On a tie, a line must align with all the nearest neighbours.
    A neighbour that matches all ``content_indices`` is a duplicate page. It is skipped, since it says nothing
    about the site's boilerplate.
    """
    alignments = [
        (proximity, set(lcs_indices(line_hashes, other_hashes)))
        for proximity, other_hashes in neighbours
    ]
    candidates = [
        (proximity, indices)
        for proximity, indices in alignments
        if not indices.issuperset(content_indices)
    ]
    if not candidates:
        return set()
    max_proximity = max(proximity for proximity, _ in candidates)
    return set.intersection(
        *(indices for proximity, indices in candidates if proximity == max_proximity)
    )


def main_text(lines: Sequence[Line], shared_indices: Collection[int]) -> str:
    """Return the page text, excluding shared lines and boilerplate identified from the markup.

    Prose in an ``article`` element is kept even if it is shared, since two articles may quote the same text.
    """
    indices = [
        index
        for index in find_content_indices(lines)
        if index not in shared_indices
        or (lines[index].zone == ARTICLE and lines[index].tag in _PROSE_TAGS)
    ]
    if indices and lines[indices[0]].zone != ARTICLE:
        indices = _restrict_to_headline_container(lines, indices)
    return " ".join(lines[index].text for index in indices)


def find_content_indices(lines: Sequence[Line]) -> list[int]:
    """Return the indices of lines that the markup does not identify as boilerplate.

    Adverts, teasers and comments vary between pages, so comparing neighbours misses them. They are detected by
    their element or its name, or by being outside the page's article or main element.
    """
    # Treat an element with the headline and most of the text as a page wrapper, even if it is a form or named like a menu.
    wrapper = next((line.furniture for line in reversed(lines) if line.tag == "h1"), 0)
    if 2 * sum(len(line.text) for line in lines if line.furniture == wrapper) <= sum(
        len(line.text) for line in lines
    ):
        wrapper = 0
    indices = [
        index for index, line in enumerate(lines) if line.furniture in (0, wrapper)
    ]
    zone = max((lines[index].zone for index in indices), default=PAGE)
    return [
        index
        for index in indices
        if lines[index].zone == zone and not _is_menu_entry(lines[index])
    ]


def _is_menu_entry(line: Line) -> bool:
    return line.is_link and line.zone != ARTICLE and line.tag not in ("h1", "p")


def _restrict_to_headline_container(
    lines: Sequence[Line], indices: list[int]
) -> list[int]:
    """Filter ``indices`` to the smallest element containing the headline and most of their text, if one exists."""
    headline_index = next(
        (index for index in indices if lines[index].tag == "h1"), None
    )
    if headline_index is None:
        return indices
    depths = {headline_index: float("inf")}
    for index in range(headline_index + 1, len(lines)):
        depths[index] = min(depths[index - 1], lines[index].depth)
    for index in reversed(range(headline_index)):
        depths[index] = min(depths[index + 1], lines[index + 1].depth)

    body_indices = sorted(
        (index for index in indices if index != headline_index),
        key=depths.get,
        reverse=True,
    )
    chars_needed = sum(len(lines[index].text) for index in body_indices) * 2 / 3
    for index in body_indices:
        chars_needed -= len(lines[index].text)
        if chars_needed <= 0:
            return [
                other_index
                for other_index in indices
                if depths[other_index] >= depths[index]
            ]
    return indices
