"""Spaced seed masks that guarantee a seed hit for every overlap within the mismatch tolerance.

See Kucherov et al., "Multiseed lossless filtration", 2005.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, combinations


@dataclass(frozen=True)
class SpacedSeeds:
    """Seeds for overlaps of ``window`` aligned words with at most ``substitutions`` mismatches.

    An item's *span* is the smaller of the window and its length. For shorter items, the allowed
    number of mismatches is scaled proportionally and rounded down.
    """

    masks: Sequence[str] = ("1111011", "111010011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= 31:
            raise ValueError(
                "a window has at most 31 words, and more words than substitutions"
            )
        if any(
            mask.strip("01") or mask != mask.strip("0") or not mask
            for mask in self.masks
        ):
            raise ValueError(
                "a mask consists of ones and zeros, and has a one at both ends"
            )
        for match_positions in self.agreements(self.window):
            if _find_mask_placement(self.masks, match_positions) is None:
                raise ValueError(
                    f"the masks miss an overlap of the words {match_positions}"
                )

    def needed(self, span: int) -> int:
        """Return the minimum number of matching words required for a span."""
        return span - self._tolerated(span)

    def agreements(self, span: int) -> Iterator[tuple[int, ...]]:
        """Enumerate all combinations of matching word positions that count as an overlap."""
        match_counts = range(self.needed(span), span + 1)
        return chain.from_iterable(
            combinations(range(span), count) for count in match_counts
        )

    def masks_for(self, span: int) -> Sequence[str]:
        """Return the seed masks for items with the given span.

        Spans too short for ``masks`` are split into blocks, and each mask ignores one block per
        allowed mismatch. Spans with the same tolerance share the masks of the shortest such span.
        """
        if self.needed(span) == self.needed(self.window):
            return self.masks
        if not (max_mismatches := self._tolerated(span)):
            return ["1" * span]
        min_span = next(
            length
            for length in range(1, span + 1)
            if self._tolerated(length) == max_mismatches
        )
        blocks = [
            position * 4 * max_mismatches // min_span for position in range(min_span)
        ]
        return [
            "".join("0" if block in ignored else "1" for block in blocks).strip("0")
            for ignored in combinations(sorted(set(blocks)), max_mismatches)
        ]

    def _tolerated(self, span: int) -> int:
        return span * self.substitutions // self.window


class SeedPlan:
    """Precomputed seed search plan for items with the given spans.

    Masks are identified by their index in ``masks``, and ``masks_of`` maps each span to its mask
    indices. ``context`` holds the offsets of the words to compare, relative to a seed hit.
    ``patterns`` lists each distinct match pattern as a tuple of the index of a mask that detects
    it, a bitmask of its positions in the context, and the spans for which it counts as an overlap.
    """

    def __init__(self, seeds: SpacedSeeds, spans: Iterable[int]):
        masks_by_span = {
            span: seeds.masks_for(span) for span in sorted({seeds.window, *spans})
        }
        self.window = seeds.window
        self.masks = sorted(set(chain.from_iterable(masks_by_span.values())))
        self.masks_of = {
            span: list(map(self.masks.index, span_masks))
            for span, span_masks in masks_by_span.items()
        }

        spans_by_pattern = defaultdict(set)
        for span, masks in masks_by_span.items():
            for match_positions in seeds.agreements(span):
                mask, hit = _find_mask_placement(masks, match_positions)
                spans_by_pattern[
                    self.masks.index(mask),
                    tuple(position - hit for position in match_positions),
                ].add(span)
        self.context = range(
            min(offsets[0] for _, offsets in spans_by_pattern), seeds.window
        )
        self.patterns = [
            (
                mask,
                sum(1 << self.context.index(offset) for offset in offsets),
                sorted(pattern_spans),
            )
            for (mask, offsets), pattern_spans in spans_by_pattern.items()
        ]


def mask_offsets(mask: str) -> list[int]:
    """Return the offsets of the words that a mask selects for hashing."""
    return [offset for offset, symbol in enumerate(mask) if symbol == "1"]


def _find_mask_placement(
    masks: Sequence[str], match_positions: Sequence[int]
) -> tuple[str, int] | None:
    """Return a mask and start position where all its ones align with matching words, or None."""
    for start in match_positions:
        for mask in masks:
            if all(start + offset in match_positions for offset in mask_offsets(mask)):
                return mask, start
    return None


SPACED_SEEDS = SpacedSeeds()
