"""Exact edit similarity check using only Spark built-in functions. Runs in linear time for most similar texts."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    call_function,
    floor,
    get,
    greatest,
    length,
    levenshtein,
    lit,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substring,
    when,
)

from tillwatch.llm.documents import evaluate_once

_LOOKAHEAD_WORDS = 8
_MIN_ANCHOR_WORD_CHARS = 5
# Probe offsets as fractions of text length. Texts are likely similar if one contains a probe substring of the other.
_PROBE_POSITIONS = (0.25, 0.4, 0.55, 0.7)
_PROBE_CHARS = 12
# Above this length the quadratic checks are so expensive that the greedy alignment is always worth trying first.
_LONG_TEXT_CHARS = 4000


def are_similar(left: Column, right: Column, min_similarity: float) -> Column:
    """Check whether `1 - Levenshtein distance / longer length` is at least `min_similarity`.

    The full quadratic computation is skipped if a greedy upper bound accepts the pair, or if a lower bound from the
    lengths, prefixes or suffixes rejects it. All bounds are exact; the probe heuristic only decides which are tried.
    """

    def check_pair(pair: Column) -> Column:
        source, target = pair["ours"], pair["theirs"]
        max_length = greatest(source["length"], target["length"])
        max_edits = floor(max_length * (1 - min_similarity) + 1e-9).cast("int")
        words = array(*(split(side["text"], " ") for side in (source, target)))
        greedy_cost = evaluate_once(
            words, lambda arrays: _greedy_edit_cost(arrays[0], arrays[1], max_edits)
        )
        prefix_ok, suffix_ok = (
            _passes_affix_filter(affix, source, target, max_edits)
            for affix in (F.left, F.right)
        )
        distance = call_function(
            "levenshtein", source["text"], target["text"], max_edits
        )
        return (
            when(F.abs(source["length"] - target["length"]) > max_edits, False)
            .when(
                ((max_length > _LONG_TEXT_CHARS) | _has_probe_match(source, target))
                & (greedy_cost <= max_edits),
                True,
            )
            .otherwise(prefix_ok & suffix_ok & (distance >= 0))
        )

    # Spark scans the whole string on every length call, so compute each length once.
    source, target = (
        struct(text.alias("text"), length(text).alias("length"))
        for text in (left, right)
    )
    return evaluate_once(
        struct(source.alias("ours"), target.alias("theirs")), check_pair
    )


def _has_probe_match(source: Column, target: Column) -> Column:
    starts = (
        (source["length"] * fraction).cast("int") + 1 for fraction in _PROBE_POSITIONS
    )
    return reduce(
        or_,
        (
            target["text"].contains(substring(source["text"], start, _PROBE_CHARS))
            for start in starts
        ),
    )


def _passes_affix_filter(
    affix: Callable[[Column, Column], Column],
    source: Column,
    target: Column,
    max_edits: Column,
) -> Column:
    """Check whether the prefixes or suffixes (`affix` is `F.left` or `F.right`) are within `max_edits` edits.

    There are no false negatives: trimming the same number of characters from the other end of both texts never
    increases their distance. Unrelated text costs over two edits per three characters, so the affixes are sized
    to reject most pairs in which they are unrelated.
    """
    trim = greatest(
        greatest(source["length"], target["length"])
        - max_edits
        - shiftright(max_edits, 1)
        - 4,
        lit(0),
    )
    # Spark's levenshtein is faster per character pair without a threshold.
    return (
        levenshtein(
            *(affix(side["text"], side["length"] - trim) for side in (source, target))
        )
        <= max_edits
    )


def _greedy_edit_cost(source: Column, target: Column, max_edits: Column) -> Column:
    """Return the edit cost of greedily aligning two word arrays and replacing the gaps between matched words.

    The accumulator changes only at edits. It holds the `shift` from the source position to the first unconsumed
    target word, the source characters `skipped` since the last match, and the `cost` up to that match. It stops
    updating once the cost exceeds `max_edits`.
    """

    def make_state(*values: Column) -> Column:
        return struct(
            *(
                value.alias(name)
                for name, value in zip(("shift", "skipped", "cost"), values)
            )
        )

    def add_gap_cost(acc: Column, gap_words: Column) -> Column:
        gap_chars = length(array_join(gap_words, "")) + size(gap_words)
        return acc["cost"] + greatest(acc["skipped"], gap_chars)

    def align_word(acc: Column, source_pos: Column) -> Column:
        word = source[source_pos]
        target_pos = source_pos + acc["shift"]

        def advance(offset: Column) -> Column:
            # The alignment cannot backtrack, so a jump must be confirmed by the next word.
            next_matches = get(target, target_pos + offset + 1) == get(
                source, source_pos + 1
            )
            matched = make_state(
                acc["shift"] + offset,
                lit(0),
                add_gap_cost(acc, F.slice(target, target_pos + 1, offset)),
            )
            unmatched = make_state(
                acc["shift"] - 1, acc["skipped"] + length(word) + 1, acc["cost"]
            )
            return when(
                (offset >= 0) & ((offset <= 1) | next_matches), matched
            ).otherwise(unmatched)

        # Short words match by chance, so only long ones get the full lookahead, which grows with the unmatched gap.
        lookahead = when(length(word) < _MIN_ANCHOR_WORD_CHARS, 2).otherwise(
            acc["skipped"] + _LOOKAHEAD_WORDS
        )
        offset = (
            array_position(F.slice(target, target_pos + 1, lookahead), word).cast("int")
            - 1
        )
        is_aligned = (acc["skipped"] == 0) & (get(target, target_pos) == word)
        exceeds_limit = acc["cost"] + acc["skipped"] > max_edits
        return when(is_aligned | exceeds_limit, acc).otherwise(
            evaluate_once(offset, advance)
        )

    def finish(acc: Column) -> Column:
        return add_gap_cost(
            acc, F.slice(target, size(source) + acc["shift"] + 1, size(target))
        )

    return aggregate(
        sequence(lit(0), size(source) - 1),
        make_state(*[lit(0)] * 3),
        align_word,
        finish,
    )
