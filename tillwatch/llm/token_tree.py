"""A segment tree that incrementally updates a document's token count as it is edited.

A BPE tokenizer first splits text into pre-tokens and never merges across them. Each leaf is a short run of whole
pre-tokens, so the leaf counts sum to the document's count, and an edit affects only the surrounding leaves.
"""

import re
from collections.abc import Callable
from itertools import accumulate, pairwise

# Guaranteed pre-token boundaries, determined only by the two adjacent characters: where whitespace begins, and
# where punctuation follows a letter or digit.
_SAFE_SPLIT_PATTERN = re.compile(r"(?<=\S)[ \n]|(?<=[^\W_])[,./，。、]")


class TokenTree:
    """A text split into `leaves`, with per-node `chars` and `tokens` totals in heap order. Node 1 is the root.

    `count` returns a string's token count. Leaves end at the first safe split point after `leaf_chars` characters.
    """

    def __init__(
        self,
        text: str,
        chars: list[int],
        tokens: list[int],
        count: Callable[[str], int],
        leaf_chars: int,
    ):
        self.chars = list(chars)
        self.tokens = list(tokens)
        self.leaves = [
            text[start:end]
            for start, end in pairwise([0, *accumulate(chars[len(chars) // 2 :])])
        ]
        self.count, self.leaf_chars = count, leaf_chars
        self.encoded_chars = 0

    @classmethod
    def build(
        cls, text: str, count: Callable[[str], int], leaf_chars: int
    ) -> "TokenTree":
        """Build a tree by encoding the full text."""
        tree = cls("", [0, 0], [0, 0], count, leaf_chars)
        tree.replace(0, 0, text)
        return tree

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    @property
    def total(self) -> int:
        return self.tokens[1]

    def replace(self, start: int, end: int, replacement: str) -> None:
        """Replace the characters in [`start`, `end`) with `replacement`, clamping both offsets to the text.

        The re-encoded region includes the character on each side of the edit, so its ends remain safe split points.
        """
        start = min(max(start, 0), self.chars[1])
        end = min(max(end, start), self.chars[1])
        (first_leaf, offset), (last_leaf, _) = self._leaf_at(start - 1), self._leaf_at(
            end
        )
        old_region = "".join(self.leaves[first_leaf : last_leaf + 1])
        region = old_region[: start - offset] + replacement + old_region[end - offset :]
        self.encoded_chars += len(region)

        slots = last_leaf - first_leaf + 1
        fits = len(region) <= max(len(old_region), 4 * self.leaf_chars * slots)
        chunks = _split_text(
            region,
            max(self.leaf_chars, -(-len(region) // slots)) if fits else self.leaf_chars,
        )
        counts = [self.count(chunk) for chunk in chunks]
        free_slots = slots - len(chunks)
        if free_slots >= 0:
            self._overwrite(
                first_leaf, chunks + [""] * free_slots, counts + [0] * free_slots
            )
        else:
            leaves = list(self.leaves)
            leaf_counts = self.tokens[len(self.leaves) :]
            (
                leaves[first_leaf : last_leaf + 1],
                leaf_counts[first_leaf : last_leaf + 1],
            ) = (chunks, counts)
            self._lay_out(leaves, leaf_counts)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing `position`, or the nearest leaf if out of range."""
        node, offset = 1, 0
        while node < len(self.leaves):
            node *= 2
            if position - offset >= self.chars[node] and self.chars[node + 1]:
                offset += self.chars[node]
                node += 1
        return node - len(self.leaves), offset

    def _overwrite(self, first_leaf: int, chunks: list[str], counts: list[int]) -> None:
        """Overwrite consecutive leaves and recompute their ancestors' totals."""
        self.leaves[first_leaf : first_leaf + len(chunks)] = chunks
        low = len(self.leaves) + first_leaf
        high = low + len(chunks) - 1
        self.chars[low : high + 1], self.tokens[low : high + 1] = (
            map(len, chunks),
            counts,
        )
        while low > 1:
            low, high = low // 2, high // 2
            for sums in (self.chars, self.tokens):
                sums[low : high + 1] = [
                    sums[2 * node] + sums[2 * node + 1] for node in range(low, high + 1)
                ]

    def _lay_out(self, chunks: list[str], counts: list[int]) -> None:
        """Rebuild the tree to fit the non-empty `chunks`, without re-encoding them."""
        counts = [count for chunk, count in zip(chunks, counts) if chunk]
        width = 1 << (len(counts) - 1).bit_length()
        self.leaves, self.chars, self.tokens = (
            [""] * width,
            [0] * 2 * width,
            [0] * 2 * width,
        )
        self._overwrite(0, [chunk for chunk in chunks if chunk], counts)


def _split_text(text: str, min_chars: int) -> list[str]:
    chunks, start = [], 0
    while start < len(text):
        boundary = _SAFE_SPLIT_PATTERN.search(text, start + min_chars)
        end = boundary.start() if boundary else len(text)
        chunks.append(text[start:end])
        start = end
    return chunks
