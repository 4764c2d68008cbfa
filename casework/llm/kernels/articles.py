"""Identify the text blocks of a page that form its article. Block sets are boolean masks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from casework.llm.kernels.markup import Element, Outline, Role, get_outermost_elements

# Containers are elements that define the page layout rather than the structure of the text.
_CONTAINER_TAGS = set(
    "article aside center div footer form header main nav section td".split()
)

# A container with more prose characters than this is never removed based on its skeleton alone.
_SHORT_CONTAINER_LENGTH = 300

# Within a marked article, a subtree is template only if it is on this fraction of the host's pages.
_SITE_WIDE_SHARE = 0.9

# If fewer pages than this share most of an article, treat them as versions of it, not a template.
_FEW_VERSIONS_THRESHOLD = 10

# Minimum link count and link density (fraction of text inside links) for a menu.
_MENU_LINKS, _MENU_SHARE = 3, 0.75


class TemplateOccurrence(NamedTuple):
    """A template subtree's block range, with the number and ``share`` of ``pages`` containing it.

    ``verbatim`` is true for an exact match and false for a skeleton match.
    """

    first: int
    end: int
    pages: int
    share: float
    verbatim: bool


class PageMetrics:
    """Computes metrics for the elements of an ``outline`` from the text blocks they contain."""

    def __init__(self, outline: Outline) -> None:
        self._outline = outline
        self._elements = outline.elements
        self._chars = np.array([len(block) for block in outline.blocks], np.int64)
        self._prose = self._chars - np.array(outline.link_chars, np.int64)
        self._articles = [elem for elem in self._elements if elem.role is Role.ARTICLE]
        self._in_article = self._blocks_of(self._articles)
        self._headlines = self._blocks_of(
            elem for elem in self._elements if elem.tag == "h1"
        )
        self._boxes = get_outermost_elements(
            elem for elem in self._elements if elem.tag in _CONTAINER_TAGS
        )
        self._prose_before, self._headlines_before = map(
            _prefix_sums, (self._prose, self._headlines)
        )

    def skeletons(self) -> Iterator[tuple[Element, int, bool]]:
        """Yield ``(container, skeleton, outside_main)`` for short containers without a headline.

        A skeleton is a hash of the distinct tag and class paths leading to a container's blocks.
        It does not depend on their text or on the number of entries in a list.
        """
        paths = [elem.slot for elem in self._elements if not elem.tag]
        main = _prefix_sums(self._main())
        for container in self._boxes:
            length = (
                _sum_over_element(self._prose_before, container)
                + container.end
                - container.first
            )
            if length <= _SHORT_CONTAINER_LENGTH and not _sum_over_element(
                self._headlines_before, container
            ):
                path_digest = sum(set(paths[container.first : container.end])).to_bytes(
                    16
                )
                yield container, xxh3_64_intdigest(
                    path_digest, container.slot
                ), not _sum_over_element(main, container)

    def template(
        self, subtrees: Sequence[TemplateOccurrence], boilerplate: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the blocks to remove as template, given the recurring ``subtrees``.

        Articles quote and copy one another, so stricter thresholds apply inside a marked article.
        Skeleton matches are ignored if they would leave no text, or if the main container is itself
        duplicated or ``boilerplate``, which indicates a short article next to a long notice or many
        comments.
        """
        verbatim = [subtree for subtree in subtrees if subtree.verbatim]
        site_wide = [
            subtree for subtree in verbatim if subtree.share >= _SITE_WIDE_SHARE
        ]
        article_chars = self._chars * self._in_article
        if (
            site_wide
            and 2 * (article_chars @ self._blocks_of(site_wide)) > article_chars.sum()
        ):
            site_wide = [
                subtree
                for subtree in site_wide
                if subtree.pages >= _FEW_VERSIONS_THRESHOLD
            ]
        verbatim_mask = self._blocks_of(verbatim) & ~self._in_article | self._blocks_of(
            site_wide
        )
        combined_mask = verbatim_mask | self._blocks_of(subtrees) & ~self._in_article
        ignore_skeletons = (combined_mask | boilerplate).all() or (
            verbatim_mask | boilerplate
        )[self._main()].all()
        return verbatim_mask if ignore_skeletons else combined_mask

    def furniture(self) -> np.ndarray:
        """Return a mask of boilerplate identified by markup, plus link lists outside articles.

        Boilerplate markup is ignored on elements that wrap the main text, such as a page-wide form.
        """
        headlines = self._headlines_before
        prose = self._prose_before
        in_article = _prefix_sums(self._in_article)
        chars = _prefix_sums(self._chars)
        links = list(accumulate(self._outline.links, initial=0))
        main_candidates = [
            elem
            for elem in self._articles
            if elem.tag == "main" or _sum_over_element(headlines, elem)
        ]
        main_article = max(
            main_candidates,
            key=lambda elem: _sum_over_element(prose, elem),
            default=None,
        )

        def is_boilerplate(element: Element) -> bool:
            if (
                main_article
                and element.first <= main_article.first
                and main_article.end <= element.end
            ):
                return False
            if element.role is Role.FURNITURE:
                return not (
                    _sum_over_element(headlines, element)
                    and 2 * _sum_over_element(prose, element) > prose[-1]
                )
            is_menu = (
                _sum_over_element(links, element) >= _MENU_LINKS
                and 1
                - _sum_over_element(prose, element) / _sum_over_element(chars, element)
                >= _MENU_SHARE
                and not _sum_over_element(headlines, element)
                and 2 * _sum_over_element(prose, element) <= prose[-1]
            )
            return (element.role is Role.HEADER or is_menu) and not _sum_over_element(
                in_article, element
            )

        candidates = (
            elem
            for elem in self._elements
            if elem.role is not Role.PLAIN
            or links[elem.end] - links[elem.first] >= _MENU_LINKS
        )
        return self._blocks_of(filter(is_boilerplate, candidates))

    def article(self, remaining: np.ndarray) -> np.ndarray:
        """Return the block mask of the main text element, chosen using the ``remaining`` blocks.

        Prefer the largest marked article with a headline. Otherwise use the smallest marked article
        that holds most of the text, then the smallest such element with a headline, and finally the
        whole page. Other elements in the same slot are included as parts of the same article.
        """
        headlines = _prefix_sums(self._headlines & remaining)
        text = _prefix_sums(self._prose * (remaining & ~self._headlines))
        with_headline = [
            elem
            for elem in self._articles
            if _sum_over_element(headlines, elem) and _sum_over_element(text, elem)
        ]
        best = max(
            with_headline,
            key=lambda elem: (elem.tag == "article", _sum_over_element(text, elem)),
            default=None,
        )
        fallbacks = [
            *self._articles,
            *(elem for elem in self._elements if _sum_over_element(headlines, elem)),
        ]
        best = best or next(
            (
                elem
                for elem in fallbacks
                if 2 * _sum_over_element(text, elem) > text[-1]
            ),
            None,
        )
        return self._with_other_parts(best)

    def _main(self) -> np.ndarray:
        """Return the mask of the smallest container with most of the prose and a headline, if any."""
        prose = self._prose_before
        headlines = self._headlines_before
        large_containers = (
            elem
            for elem in self._boxes
            if 2 * _sum_over_element(prose, elem) > prose[-1]
        )
        candidates = (
            elem
            for elem in large_containers
            if _sum_over_element(headlines, elem) or not headlines[-1]
        )
        return self._with_other_parts(next(candidates, None))

    def _with_other_parts(self, part: Element | None) -> np.ndarray:
        """Return the mask of all elements in the slot of ``part``, or of the whole page if None."""
        return self._blocks_of(
            elem for elem in self._elements if not part or elem.slot == part.slot
        )

    def _blocks_of(self, ranges: Iterable[Element | TemplateOccurrence]) -> np.ndarray:
        mask = np.zeros(len(self._chars), bool)
        for span in ranges:
            mask[span.first : span.end] = True
        return mask


def _prefix_sums(per_block: np.ndarray) -> list[int]:
    return list(accumulate(per_block.tolist(), initial=0))


def _sum_over_element(prefix_sums: list[int], element: Element) -> int:
    return prefix_sums[element.end] - prefix_sums[element.first]
