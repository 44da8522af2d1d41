"""SimHashes of lines and their pigeonhole buckets, with built-in functions only.

A SimHash has several 64-bit words, each cut into four blocks. Lines that agree in two blocks of one word share a
bucket. By the pigeonhole principle that includes all lines that differ in fewer than three bits per word on
average, and it includes many that differ in more.
"""

from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    col,
    collect_list,
    concat,
    encode,
    explode,
    expr,
    length,
    lit,
    lower,
    regexp_replace,
    repeat,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)

from tillwatch.llm.documents import evaluate_once

# Lines of every length vote with n-grams of this size. Unrelated long lines would share too many shorter ones.
NGRAM_CHARS = 5
BLOCK_BITS = 16

# Features that are added up within one row, so that few rows are summed. One less than a power of two.
_BATCH_SIZE = 15
# The votes on two bits are counted at once, in the lanes of one long. A lane's top bit stays free, for the sign, and
# the others can count as many features as an array can hold.
_LANE_BITS = 32
_LANE_ONES = sum(1 << shift for shift in range(0, 64, _LANE_BITS))
_MAJORITY_BIT = _LANE_BITS - 2


def normalise_line(raw: str) -> Column:
    """A line in lower case, with one space for each inner run of other characters than letters, marks and digits."""
    # Lone spaces are left unmatched, which spares most of the replacements.
    gap = r"[^\p{L}\p{M}\p{N}]"
    return trim(regexp_replace(lower(raw), rf"{gap}(?:{gap}+|(?<! ))", " "))


def padded(text: Column, spaces: Column) -> Column:
    """A text with spaces on both sides, at four bytes a character, so that any place is reached in constant time."""
    margin = repeat(lit(" "), spaces)
    return encode(concat(margin, text, margin), "UTF-32")


def compute_line_simhashes(
    lines: DataFrame, hash_words: int, column: str = "raw"
) -> DataFrame:
    """Replace the text `column` of distinct lines by its `simhash`: the bits set in over half its features' hashes.

    The texts are hashed as they are, so normalise them first. Empty ones get no row.
    """
    others = lines.drop(column).columns
    texts = lines.withColumn("text", padded(col(column), lit(NGRAM_CHARS - 1)))
    batches = _with_ngram_hashes(texts).withColumn("voters", size("features"))
    batches = batches.withColumn("word", explode(lit(list(range(hash_words)))))
    batches = batches.withColumn(
        "first",
        expr(f"explode(IF(voters > 0, sequence(0, voters - 1, {_BATCH_SIZE}), NULL))"),
    )
    hashes = [
        f"IF(first + {n} < voters, xxhash64(get(features, first + {n}), word), 0L)"
        for n in range(_BATCH_SIZE)
    ]
    votes, digits = _with_bit_counts(batches, hashes)

    def majorities(shift: int) -> str:
        bits = (
            f"shiftrightunsigned({digit}, {shift}) & {_LANE_ONES}" for digit in digits
        )
        counts = " | ".join(
            f"shiftleft({bit}, {place})" for place, bit in enumerate(bits)
        )
        lanes = f"sum(({counts}) + head_start)"
        return (
            f"shiftleft(shiftright({lanes}, {_MAJORITY_BIT}) & {_LANE_ONES}, {shift})"
        )

    # With this head start, a lane reaches the majority bit exactly if it gets over half the votes.
    head_start = f"IF(first = 0, {(1 << _MAJORITY_BIT) - 1} - shiftright(voters, 1), 0) * {_LANE_ONES} AS head_start"
    votes = votes.selectExpr(*others, "word", head_start, *digits)
    bits = expr(" | ".join(majorities(shift) for shift in range(_LANE_BITS)))
    words = votes.groupBy(*others, "word").agg(bits.alias("bits"))
    return words.groupBy(others).agg(
        sort_array(collect_list(struct("word", "bits")))["bits"].alias("simhash")
    )


def _with_bit_counts(rows: DataFrame, hashes: list[str]) -> tuple[DataFrame, list[str]]:
    """Count the hashes that have each bit, by full adders. Also returns the columns of the digits, lowest first."""
    terms = [f"vote_{number}" for number in range(len(hashes))]
    digits = []
    rows = rows.withColumns(dict(zip(terms, map(expr, hashes))))
    while terms:
        carries = []
        while len(terms) > 1:
            a, b, c, *terms = terms
            rows = rows.selectExpr(
                "*",
                f"{a} ^ {b} ^ {c} AS {a}s",
                f"({a} & {b}) | ({c} & ({a} ^ {b})) AS {a}c",
            )
            terms.append(f"{a}s")
            carries.append(f"{a}c")
        digits, terms = digits + terms, carries
    return rows, digits


def _with_ngram_hashes(texts: DataFrame) -> DataFrame:
    """Add the hashes of the distinct n-grams."""
    last = shiftright(length("text"), 2) - NGRAM_CHARS

    def grams(text: Column) -> Column:
        starts = sequence(lit(1), 4 * last + 1, lit(4))
        return transform(
            starts, lambda start: xxhash64(substring(text, start, 4 * NGRAM_CHARS))
        )

    features = when(
        last >= NGRAM_CHARS - 1, array_distinct(evaluate_once(col("text"), grams))
    )
    return texts.withColumn("features", features)


def buckets(simhash: Column, hash_words: int) -> Column:
    """One key for every two blocks of a word: the number of that choice, and the blocks' bits."""

    def block(word: int, index: int) -> Column:
        return shiftrightunsigned(simhash[word], index * BLOCK_BITS).bitwiseAND(
            (1 << BLOCK_BITS) - 1
        )

    choices = [
        (word, *pair)
        for word in range(hash_words)
        for pair in combinations(range(64 // BLOCK_BITS), 2)
    ]
    return array(
        *(
            shiftleft(block(word, high), BLOCK_BITS)
            .bitwiseOR(block(word, low))
            .bitwiseOR(number << 2 * BLOCK_BITS)
            for number, (word, low, high) in enumerate(choices)
        )
    )


def hamming_distance(left: Column, right: Column, hash_words: int) -> Column:
    """The Hamming distance of two SimHashes."""
    return reduce(
        add,
        (bit_count(left[word].bitwiseXOR(right[word])) for word in range(hash_words)),
    )
