"""Whether a token looks as if it had been drawn at random, in built-in functions only.

A token's encoding is the first one whose alphabet holds it. Against the hypothesis that each character is uniform
over that alphabet, four tests are run: chi-squared over the characters, chi-squared over digits, capitals and small
letters, the runs of characters from one half of the alphabet, and serial correlation. Fisher's method combines them.
"""

import re
import string
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    cbrt,
    coalesce,
    col,
    concat_ws,
    create_map,
    desc,
    exp,
    floor,
    greatest,
    instr,
    least,
    lit,
    log,
    log2,
    pi,
    regexp_count,
    replace,
    split,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

_ALPHANUMERIC = string.ascii_uppercase + string.ascii_lowercase + string.digits
# Each encoding's characters in the order of their values, from the narrowest encoding to the widest.
ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": _ALPHANUMERIC,
    "base64": _ALPHANUMERIC + "+/",
    "base64url": _ALPHANUMERIC + "-_",
}
_CHARACTER_CLASSES = ("[A-Z]", "[a-z]", "[^A-Za-z]")
# In a random token, the correlation between the scores for runs and for serial correlation.
_SCORE_CORRELATION = -0.75
_LEVELS_PER_NAT = 20


def with_randomness_p_value(tokens: DataFrame) -> DataFrame:
    """Add the `encoding` of each `token` and the `p_value` of the battery. Both are null if no alphabet fits.

    A token of letters alone is held against the alphabets of both cases, since a word is no sign of an encoding.
    """
    token = col("token")

    def fits(alphabet: str) -> Column:
        inside = token.rlike(f"^[{re.escape(alphabet)}]+$")
        return (
            inside
            if len(alphabet) >= len(_ALPHANUMERIC)
            else inside & token.rlike("[0-9]")
        )

    encoding = coalesce(
        *(when(fits(alphabet), name) for name, alphabet in ALPHABETS.items())
    )
    alphabets = create_map(
        *(lit(part) for entry in ALPHABETS.items() for part in entry)
    )
    typed = tokens.withColumn("encoding", encoding).withColumn(
        "alphabet", alphabets[col("encoding")]
    )
    middle = (F.length("alphabet") + 1) / 2
    values = transform(
        split(token, ""), lambda character: instr("alphabet", character) - middle
    )
    typed = typed.withColumn("values", when(col("encoding").isNotNull(), values))

    scores = _chi_squared() | _serial_z_scores()
    scored = typed.withColumns(
        {
            name: when(col("encoding").isNotNull(), score)
            for name, score in scores.items()
        }
    )
    # Fisher's method needs independent tests, so what the classes and the runs explain is taken out of the others.
    classes = col("classes")
    class_count = col("class_count")
    within_classes = _chi_squared_to_z_score(
        col("characters") - classes, F.length("alphabet") - class_count
    )
    serial = (col("serial") - _SCORE_CORRELATION * col("runs")) / (
        1 - _SCORE_CORRELATION**2
    ) ** 0.5
    tails = [
        _normal_upper_tail(within_classes),
        _normal_upper_tail(_chi_squared_to_z_score(classes, class_count - 1)),
    ]
    tails += [2 * _normal_upper_tail(F.abs(score)) for score in (col("runs"), serial)]
    combined = scored.withColumn(
        "surprise", -reduce(add, (log(greatest(tail, lit(1e-60))) for tail in tails))
    )

    surprise = col("surprise")
    p_value = exp(-surprise) * (1 + surprise + surprise**2 / 2 + surprise**3 / 6)
    return combined.select(
        *tokens.columns,
        "encoding",
        when(col("encoding").isNotNull(), p_value).alias("p_value"),
    )


def stratum() -> Column:
    """Tokens of one encoding and about one length, on which the tests have about the same power."""
    return concat_ws("/", "encoding", floor(2 * log2(F.length("token")))).alias(
        "stratum"
    )


def level() -> Column:
    """`p_value` rounded up to a fine logarithmic grid, as the number of steps below 1."""
    return floor(-log(least("p_value", lit(1.0))) * _LEVELS_PER_NAT).alias("level")


def compute_rejection_thresholds(
    tested: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """For each `stratum` that has one, the `level` from which a token is declared not random, as `dismissed_from`.

    This is the Benjamini-Hochberg procedure over the stratum's distinct tokens: among those dismissed, the expected
    share of truly random ones is at most the given rate. Tokens are counted by level, so they are never sorted.
    """
    counts = (
        tested.filter("p_value IS NOT NULL")
        .select(stratum(), level(), xxhash64("token"))
        .distinct()
    )
    counts = counts.groupBy("stratum", "level").count()
    whole = Window.partitionBy("stratum")
    rank_share = F.sum("count").over(whole.orderBy(desc("level"))) / F.sum(
        "count"
    ).over(whole)
    passing = exp(-col("level") / _LEVELS_PER_NAT) <= false_discovery_rate * rank_share
    passed = counts.withColumn("passing", passing).filter("passing")
    return passed.groupBy("stratum").agg(F.min("level").alias("dismissed_from"))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _chi_squared() -> dict[str, Column]:
    """The statistics over the `characters` and over their `classes`, and the alphabet's `class_count`."""
    length = F.length("token")
    size = F.length("alphabet")
    squares = transform(
        split("alphabet", ""),
        lambda symbol: (length - F.length(replace("token", symbol))) ** 2,
    )

    def class_term(pattern: str) -> Column:
        expected = regexp_count("alphabet", lit(pattern)) / size * length
        return coalesce(
            try_divide((regexp_count("token", lit(pattern)) - expected) ** 2, expected),
            lit(0),
        )

    return {
        "characters": _array_sum(squares) * size / length - length,
        "classes": reduce(add, map(class_term, _CHARACTER_CLASSES)),
        "class_count": reduce(
            add,
            (
                col("alphabet").rlike(pattern).cast("int")
                for pattern in _CHARACTER_CLASSES
            ),
        ),
    }


def _serial_z_scores() -> dict[str, Column]:
    """Standard scores of the changes between the halves of the alphabet, and of the products of neighbours."""
    steps = F.size("values") - 1
    products = zip_with(
        F.slice("values", 1, steps),
        F.slice("values", 2, steps),
        lambda left, right: left * right,
    )
    changes = F.size(F.filter(products, lambda product: product < 0))
    variance = (F.length("alphabet") ** 2 - 1) / 12
    return {
        "runs": (2.0 * changes - steps) / sqrt(steps),
        "serial": _array_sum(products) / (variance * sqrt(steps)),
    }


def _chi_squared_to_z_score(chi_squared: Column, freedom: Column) -> Column:
    """The Wilson-Hilferty transformation."""
    spread = 2 / (9 * freedom)
    return (cbrt(chi_squared / freedom) - 1 + spread) / sqrt(spread)


def _normal_upper_tail(score: Column) -> Column:
    """The normal distribution's tail beyond `score`, within about 1% (Börjesson and Sundberg, 1979)."""
    size = F.abs(score)
    tail = exp(-(size**2) / 2) / (
        (0.661 * size + 0.339 * sqrt(size**2 + 5.51)) * sqrt(2 * pi())
    )
    return when(score >= 0, tail).otherwise(1 - tail)
