"""Induce a site's wrapper by aligning its pages with simple tree matching (Yang, 1991).

Aligned blocks map to the same *slot*, a node in the merged tree. Text that appears in a slot on
nearly every page is template text; the main content is the region whose slots vary most. Menus
and adverts often vary too, so blocks marked up as page chrome are never treated as content.
Likewise, headlines and the body of an explicit ``<article>`` are never treated as template.

Slots are only valid across pages that were aligned together. For site-wide line counts, a block
is also identified by its *path*: the labels from the root to the block, each with its position
among siblings with the same label.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

from farecraft.llm.html_tree import PROSE, Block, Line, Page
from farecraft.llm.tree_matching import TreeMatcher

# A line is constant if it appears in its slot on at least this fraction of pages with text there.
CONSTANT_SHARE = 0.8
MIN_PAGES = 2
# Different articles occasionally share sentences, so body lines need a higher minimum support.
MIN_PAGES_IN_BODY = 8
# The main content search descends into a block with more than this fraction of the varying text.
DOMINANT_SHARE = 2 / 3


@dataclass(eq=False)
class _Slot:
    label: str
    children: list["_Slot"] = field(default_factory=list)
    pages: int = 0
    lines: Counter[tuple[str, int]] = field(default_factory=Counter)
    # Page count for each candidate template line.
    support: Counter[str] = field(default_factory=Counter)
    template: frozenset[str] = frozenset()
    varying_chars: float = 0.0

    def chars(self) -> int:
        return sum(unlinked_chars * n for (_, unlinked_chars), n in self.lines.items())

    def repeats_one_line(self) -> bool:
        return (
            len(self.lines) == 1 and max(self.pages, self.support.total()) >= MIN_PAGES
        )

    def settle(self, min_pages: float) -> None:
        """Select the template lines and set ``varying_chars`` to the rest's mean size per page."""
        min_support = max(min_pages, CONSTANT_SHARE * self.pages)
        self.template = frozenset(
            text for text, n in self.support.items() if n >= min_support
        )
        total_varying_chars = sum(
            chars * n
            for (text, chars), n in self.lines.items()
            if text not in self.template
        )
        self.varying_chars = total_varying_chars / self.pages


def _iter_content_blocks(block: Block) -> Iterator[Block]:
    """Yield a block and its descendants, parents first, skipping subtrees marked as chrome."""
    stack = [block]
    while stack:
        block = stack.pop()
        yield block
        stack.extend(child for child in block.children if not child.chrome)


def _lines_in_region(page: Page, region: Block) -> list[Line]:
    blocks = set(_iter_content_blocks(region))
    return [line for line in page.lines if line.block in blocks]


def _hash(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash, which fits in a signed long."""
    return xxh3_64_intdigest(text.encode(errors="surrogatepass"), seed) >> 1


def _hash_block_paths(page: Page) -> dict[Block, int]:
    """Return the path hash of each block outside the page chrome."""
    paths = {page.root: 0}
    for block in _iter_content_blocks(page.root):
        label_counts = {}
        for child in block.children:
            if not child.chrome:
                label_counts[child.label] = position = (
                    label_counts.get(child.label, 0) + 1
                )
                paths[child] = _hash(f"{position} {child.label}", paths[block])
    return paths


def fingerprint_page(page: Page) -> tuple[int, list[tuple[int, int | None]]]:
    """Return a content hash for deduplication and the page's entries for site-wide line counts.

    The entries are ``(path, key)`` for each distinct line and ``(path, None)`` for each path that
    contains text.
    """
    paths = _hash_block_paths(page)
    lines = _lines_in_region(page, page.root)
    entries = dict.fromkeys(
        (paths[block], key)
        for block, text, _ in lines
        for key in (None, _hash(text, paths[block]))
    )
    return _hash("\n".join(line.text for line in lines)), list(entries)


class Wrapper:
    """The template shared by a set of pages from one site. Duplicate pages are counted once.

    If ``pages`` is only part of the site, ``site_constants`` maps the ``fingerprint_page`` key of
    each site-wide constant line to its page count.
    """

    def __init__(
        self, pages: Sequence[Page], site_constants: Mapping[int, int] | None = None
    ) -> None:
        self._root = _Slot("")
        self._slot_of: dict[Block, _Slot] = {}
        matcher, unique_pages = TreeMatcher(), {}
        for page in pages:
            self._slot_of.update(matcher.match(page.root, self._root))
            self._graft(page.root)
            lines = _lines_in_region(page, page.root)
            unique_pages.setdefault(tuple(line.text for line in lines), lines)
        resolved_slots = (
            set() if site_constants is None else self._adopt(pages, site_constants)
        )
        self._find_template(
            [lines for lines in unique_pages.values() if lines], resolved_slots
        )

    def _graft(self, block: Block) -> None:
        """Insert a new slot for each unmatched block, right after its previous sibling's slot."""
        slots, index = self._slot_of[block].children, 0
        for child in block.children:
            if child in self._slot_of:
                index = slots.index(self._slot_of[child], index)
            else:
                self._slot_of[child] = _Slot(child.label)
                slots.insert(index, self._slot_of[child])
            index += 1
            self._graft(child)

    def _adopt(
        self, pages: Sequence[Page], site_constants: Mapping[int, int]
    ) -> set[_Slot]:
        """Apply the site-wide line counts and return the slots for which they are authoritative.

        These are the slots that map one-to-one to a path. When a block's position varies between
        pages, alignment can detect constant lines that path-based counts miss.
        """
        slot_path_pairs = set()
        for page in pages:
            paths = _hash_block_paths(page)
            for block, text, _ in _lines_in_region(page, page.root):
                slot = self._slot_of[block]
                slot_path_pairs.add((slot, paths[block]))
                if page_count := site_constants.get(_hash(text, paths[block])):
                    slot.support[text] = max(slot.support[text], page_count)
        counts = Counter(item for pair in slot_path_pairs for item in pair)
        return {
            slot for slot, path in slot_path_pairs if counts[slot] == counts[path] == 1
        }

    def _find_template(
        self, pages: list[list[Line]], resolved_slots: set[_Slot]
    ) -> None:
        text_slots = set()
        body_slots = set()
        article_slots = set()
        for lines in pages:
            char_counts = Counter()
            for block, text, unlinked_chars in dict.fromkeys(lines):
                slot = self._slot_of[block]
                slot.lines[text, unlinked_chars] += 1
                char_counts[slot] += 0 if block.tag == "h1" else unlinked_chars
                if block.article_prose:
                    article_slots.add(slot)
            for slot in char_counts:
                slot.pages += 1
            text_slots.update(char_counts)
            body_slots.add(max(char_counts, key=char_counts.get))
        for slot in text_slots - resolved_slots:
            for (text, _), n in slot.lines.items():
                slot.support[text] = max(slot.support[text], n)
        for slot in text_slots:
            slot.settle(MIN_PAGES)
        headline_slots = {slot for slot in text_slots if slot.label.startswith("h1.")}
        has_varying_text = any(
            slot.varying_chars for slot in text_slots - headline_slots
        )
        for slot in body_slots:
            if slot.varying_chars or not has_varying_text:
                slot.settle(MIN_PAGES_IN_BODY)
                # A mostly constant body means the pages are versions of the same article.
                if (
                    slot in article_slots
                    or 2 * slot.varying_chars * slot.pages < slot.chars()
                ):
                    slot.settle(math.inf)
        for slot in headline_slots:
            slot.settle(math.inf)

    def _region(self, page: Page) -> Block:
        """Find the main content by descending into the only landmark or the dominant child."""
        weights, has_landmark, has_headline = {}, {}, {}
        for block in reversed(list(_iter_content_blocks(page.root))):
            children = [child for child in block.children if not child.chrome]
            weights[block] = self._slot_of[block].varying_chars + sum(
                map(weights.get, children)
            )
            is_landmark = block.tag in ("article", "main") and weights[block] > 0
            has_landmark[block] = is_landmark or any(map(has_landmark.get, children))
            slot = self._slot_of[block]
            is_headline = block.tag == "h1" and not slot.repeats_one_line()
            has_headline[block] = is_headline or any(map(has_headline.get, children))
        region = page.root
        while region.tag != "article":
            children = [child for child in region.children if not child.chrome]
            landmarks = [child for child in children if has_landmark[child]]
            best_child = max(landmarks or children, key=weights.get, default=None)
            if len(landmarks) != 1 and (
                best_child is None
                or best_child.tag in (PROSE, "h1")
                or weights[best_child] <= DOMINANT_SHARE * weights[region]
                or has_headline[region] > has_headline[best_child]
            ):
                break
            region = best_child
        return region

    def main_text(self, page: Page) -> str:
        """Return the non-template lines of an aligned page's main content, in document order."""
        lines = _lines_in_region(page, self._region(page))
        content = (
            text
            for block, text, _ in lines
            if text not in self._slot_of[block].template
        )
        return "\n".join(content)
