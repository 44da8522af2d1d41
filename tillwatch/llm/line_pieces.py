"""Spaced-seed blocking for similar lines whose SimHashes are too far apart to share a bucket.

A piece is the characters that a spaced seed selects at one position of a line, so edits elsewhere do not change it.
Pieces are sampled by hash, so similar lines tend to sample the same ones. Longer lines have more chance matches and
therefore use wider seeds. Length classes overlap: a line also gets keys for the class of any longer line it could
match. The shortest lines have too few pieces and use deletion-neighbourhood keys instead, which give no false
negatives.

A key is shared if another line has the same piece at a compatible position and with similar context. Two lines with a
shared key are candidates if shared keys span most of both lines, or if their prefixes or suffixes are similar. The keys
are several times larger than the texts, so they are never fully materialized and are shuffled in passes, with cleanup
after each. Each key carries its piece's context, so chance matches are dropped within the join and never stored. A
class that needs several passes is partitioned by position in the line, so each pass packs only the part it needs.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import accumulate
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    bit_xor,
    bool_or,
    col,
    count_if,
    explode,
    expr,
    factorial,
    flatten,
    floor,
    greatest,
    inline,
    instr,
    least,
    lit,
    min_by,
    overlay,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tillwatch.llm.documents import evaluate_once
from tillwatch.llm.line_hashes import padded
from tillwatch.llm.packed_chars import (
    WORD_CHARS,
    missing_bigram_count_sql,
    code_columns,
    nibble_plane_sql,
    spaced_seed_mask,
    window,
)
from tillwatch.operators.keys import key_bucket
from tillwatch.sources.scratch import (
    materialize_compacted,
    materialize_low_disk,
    create_scratch_folder,
    scratch_scope,
)

_TINY_LINE_CHARS = 14
# (min length, max length, approximate pieces per seed, spaced seeds). Lengths refer to the longer line of a pair.
_LENGTH_CLASSES = (
    (1, _TINY_LINE_CHARS, 0, ()),
    (_TINY_LINE_CHARS + 1, 24, 64, ("xxxxxxx", "xxx.xxxx", "xxxx.xxx")),
    (25, 40, 64, ("xxxxxxxx", "xxxx.xxxx")),
    (41, 64, 64, ("xxx.xx.xxx",)),
    (65, 128, 48, ("xx.xx.x.xxx",)),
    (129, 256, 56, ("xx.x.xx.x.xxx",)),
    (257, 512, 48, ("xx.x.xx.x.x.xx",)),
    (513, (1 << 31) - 1, 48, ("xx.x.xx.x.xx.xx",)),
)
_NUM_ZONES = 5
# Lines are packed in overlapping blocks. Three words per block are overlap for pieces and their context to extend into.
_BLOCK_WORDS = 8
_BLOCK_POSITIONS = (_BLOCK_WORDS - 3) * WORD_CHARS
_MIN_COVERAGE_RATIO = 0.6
# Prefix and suffix matching: characters per end, words per trigram bitmap, and the minimum overlap ratio.
_END_CHARS = 48
_END_WORDS = 4
_END_MATCH_RATIO = 0.42
# Limit each pass to one key per this many characters, which keeps its shuffle about the size of the texts.
_CHARS_PER_KEY = 32
KEYS_PER_PASS_SETTING = "spark.tillwatch.minKeysPerPass"
_MIN_KEYS_PER_PASS = 2_000_000
_MAX_BROADCAST_KEYS = 300_000
ROWS_PER_PASS_SETTING = "spark.tillwatch.minRowsPerPass"
_MIN_ROWS_PER_PASS = 200_000

# Piece schema: line length, 1-based start position, and one word of packed context on each side.
_PIECE_COLUMNS = {
    "length": "int",
    "start": "int",
    "before": "bigint",
    "after": "bigint",
}

# (length class index, lower bound, upper bound). The bounds apply to zone midpoints, as fractions of the line length.
KeyRange = tuple[int, float, float]


def with_length_stats(texts: DataFrame) -> DataFrame:
    """Add the `length` of each `text` and its `variety`, the approximate length excluding repeated content."""
    length = col("length")
    positions = ((length * fraction).cast("int") + 1 for fraction in (0.3, 0.6, 0.9))
    has_repeats = reduce(
        or_, (instr("text", substring("text", pos, 12)) < pos for pos in positions)
    )
    chunks = array_distinct(regexp_extract_all("text", lit(".{1,4}"), 0))
    effective_length = least(length, when(has_repeats, 4 * size(chunks)))
    return texts.withColumn("length", F.length("text")).withColumn(
        "variety", effective_length
    )


def assign_piece_buckets(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Return one row per `line` and candidate `bucket`. `texts` must be materialized and include the length stats.

    Covered lines, whose shared keys span most of their length, keep their buckets. The rest either have edits
    throughout or share only a passage, such as a quotation, and are paired by prefix or suffix. If a bucket may contain
    several clusters of lines, its members carry `pieces` so that `pieces_match` can tell them apart.
    """
    folder = create_scratch_folder(texts.sparkSession, "pieces")
    with scratch_scope(texts.sparkSession):
        keys = _find_shared_keys(texts, min_similarity)
        line_stats = materialize_compacted(
            _compute_line_stats(keys, texts), f"{folder}/lines"
        )
        bucket_stats = materialize_low_disk(_compute_bucket_stats(keys, line_stats))
        covered_buckets = materialize_low_disk(
            _bucket_covered_lines(keys, line_stats, bucket_stats), f"{folder}/covered"
        )
        fallback_keys = materialize_compacted(
            keys.join(bucket_stats.filter("loose"), "bucket", "left_semi"),
            f"{folder}/loose",
        )
    pair_buckets = join_in_passes(
        fallback_keys,
        "bucket",
        line_stats,
        lambda batch: _bucket_by_line_ends(
            batch.join(line_stats, "line"), min_similarity
        ),
    )
    return covered_buckets.union(
        pair_buckets.distinct().withColumn("pieces", empty_pieces())
    )


def join_in_passes(
    df: DataFrame,
    key: str,
    lookup: DataFrame,
    join_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Split `df` into batches by `key`, apply `join_fn` to each, and union the materialized results.

    `join_fn` joins a batch to `lookup`. Both inputs must be materialized. Batches are limited to roughly the row count
    of `lookup`, or the configured minimum if larger, which keeps each shuffle about that size.
    """
    max_rows = max(
        int(df.sparkSession.conf.get(ROWS_PER_PASS_SETTING, str(_MIN_ROWS_PER_PASS))),
        lookup.count(),
    )
    num_passes = max(1, ceil(df.count() / max_rows))
    results = (
        materialize_compacted(join_fn(df.filter(key_bucket([key], num_passes) == i)))
        for i in range(num_passes)
    )
    return reduce(DataFrame.union, results)


def empty_pieces() -> Column:
    """Return an empty `pieces` array, which matches every other member of a bucket."""
    return array().cast(
        f"array<struct<{', '.join(map(':'.join, _PIECE_COLUMNS.items()))}>>"
    )


def pieces_match(left: str, right: str, min_similarity: float) -> Column:
    """Check whether the `pieces` of two bucket members have compatible positions and similar context."""
    return expr(
        f"forall({left}, mine -> forall({right}, yours -> {_piece_match_sql('mine', 'yours', min_similarity)}))"
    )


def filter_matched_keys(
    keys: DataFrame, condition: str = "true", broadcast: bool = False
) -> DataFrame:
    """Keep the keys that match another line's key in the same `bucket`, using a semi join to avoid generating pairs.

    `condition` refers to the two sides as `own` and `other`. All columns must be numeric and non-null. Set `broadcast`
    if the keys are small enough for a broadcast join.
    """
    keys = _select_with_barrier(
        keys, *(f"coalesce({column}, 0) AS {column}" for column in keys.columns)
    )
    join_condition = expr(
        f"own.bucket = other.bucket AND own.line != other.line AND {condition}"
    )
    return keys.alias("own").join(
        keys.alias("other").hint("broadcast" if broadcast else "merge"),
        join_condition,
        "left_semi",
    )


def _select_with_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Select through a generator to block join and filter pushdown, so both sides of a self-join keep the same plan."""
    return df.selectExpr(f"inline(array(struct({', '.join(columns)})))")


def _find_shared_keys(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Find the keys whose piece matches in another line, materializing the result of each pass."""
    spark = texts.sparkSession
    total_chars, *key_counts = (
        total or 0
        for total in texts.agg(
            *map(F.sum, ["length", *_estimate_key_counts(min_similarity)])
        ).first()
    )
    max_keys = max(
        int(spark.conf.get(KEYS_PER_PASS_SETTING, str(_MIN_KEYS_PER_PASS))),
        total_chars / _CHARS_PER_KEY,
    )
    keys_per_pass = (
        ceil(sum(key_counts) / ceil(sum(key_counts) / max_keys))
        if any(key_counts)
        else 1
    )
    repetitive = materialize_low_disk(texts.filter("2 * variety < length"))
    non_repetitive = texts.filter("2 * variety >= length")
    first_piece_aggs = [
        min_by(column, "start").alias(column) for column in _PIECE_COLUMNS
    ]

    shared_keys = _generate_tiny_line_keys(texts, (0, 0, 1), min_similarity).limit(0)
    for key_ranges in _plan_passes(key_counts, keys_per_pass):
        deduped_keys = (
            _generate_blocking_keys(repetitive, key_ranges, min_similarity)
            .groupBy("bucket", "line")
            .agg(*first_piece_aggs)
        )
        keys = _generate_blocking_keys(
            non_repetitive, key_ranges, min_similarity
        ).union(deduped_keys)
        matched_keys = filter_matched_keys(
            keys,
            _piece_match_sql("own", "other", min_similarity),
            keys_per_pass <= _MAX_BROADCAST_KEYS,
        )
        shared_keys = shared_keys.union(materialize_compacted(matched_keys))
    return shared_keys


def _plan_passes(key_counts: list[int], keys_per_pass: int) -> Iterator[list[KeyRange]]:
    """Yield the key ranges for each pass, given the number of keys in each length class."""
    spans = [
        (class_id, end - count, count)
        for class_id, (count, end) in enumerate(zip(key_counts, accumulate(key_counts)))
        if count
    ]
    for offset in range(0, sum(key_counts), keys_per_pass):
        key_ranges = [
            (
                class_id,
                (offset - start) / count,
                (offset + keys_per_pass - start) / count,
            )
            for class_id, start, count in spans
        ]
        yield [
            (class_id, lower, upper)
            for class_id, lower, upper in key_ranges
            if lower < 1 and upper > 0
        ]


def _piece_match_sql(left: str, right: str, min_similarity: float) -> str:
    """Build the SQL predicate for matching two pieces.

    The position shift must be within the edit budget, and at most half the context bigrams plus one may be missing.
    """
    shift = f"({right}.start - {left}.start)"
    length_diff = f"({right}.length - {left}.length)"
    max_edits = (
        f"greatest({left}.length, {right}.length) * {1 - min_similarity}D + 1e-9"
    )
    is_aligned = f"abs({shift}) + abs({length_diff} - {shift}) <= {max_edits}"
    contexts = [(f"{left}.{side}", f"{right}.{side}") for side in ("before", "after")]
    same_context = " AND ".join(
        f"{left_word} = {right_word}" for left_word, right_word in contexts
    )
    missing_bigrams = " + ".join(
        missing_bigram_count_sql(left_word, missing_from=right_word)
        for left_word, right_word in contexts
    )
    total_bigrams = " + ".join(
        missing_bigram_count_sql(left_word) for left_word, _ in contexts
    )
    return f"{is_aligned} AND ({same_context} OR 2 * ({missing_bigrams} - 1) <= {total_bigrams})"


def _compute_line_stats(keys: DataFrame, texts: DataFrame) -> DataFrame:
    """Compute prefix and suffix bitmaps for each `line` in `keys`, and flag it `covered` if they span most of it."""
    key_span = F.max("start") - F.min("start") + _END_CHARS
    lines = keys.groupBy("line").agg(
        (key_span >= F.max("length") * _MIN_COVERAGE_RATIO).alias("covered")
    )
    ends = array(*(slice_fn("text", lit(_END_CHARS)) for slice_fn in (F.left, F.right)))
    return _with_end_bitmaps(
        lines.join(texts.select("line", ends.alias("ends")), "line")
    )


def _compute_bucket_stats(keys: DataFrame, line_stats: DataFrame) -> DataFrame:
    """Aggregate the line stats per `bucket`.

    `name` is a fingerprint of the covered lines, or null if there are fewer than two. `agree` is true if there are
    exactly two or they all have the same context. `loose` is true if the bucket has any uncovered line.
    """
    members = keys.selectExpr("bucket", "line", "hash(before, after) AS context").join(
        line_stats, "line"
    )
    is_covered = col("covered")
    covered_count = count_if(is_covered)
    context = when(is_covered, col("context"))
    return members.groupBy("bucket").agg(
        when(covered_count > 1, bit_xor(when(is_covered, xxhash64("line")))).alias(
            "name"
        ),
        ((covered_count == 2) | (F.min(context) == F.max(context))).alias("agree"),
        bool_or(~is_covered).alias("loose"),
    )


def _bucket_covered_lines(
    keys: DataFrame, line_stats: DataFrame, bucket_stats: DataFrame
) -> DataFrame:
    """Assign covered lines to buckets, dropping redundant buckets.

    Similar lines share many buckets. Among buckets with the same members, a single one with `agree` set is sufficient.
    """
    canonical_bucket = F.min(when(col("agree"), col("bucket"))).over(
        Window.partitionBy("name")
    )
    deduped_buckets = (
        bucket_stats.filter("name IS NOT NULL")
        .withColumn("enough", canonical_bucket)
        .filter("enough IS NULL OR enough = bucket")
    )
    members = keys.join(deduped_buckets, "bucket").join(
        line_stats.filter("covered").select("line"), "line"
    )
    pieces = when(col("agree"), empty_pieces()).otherwise(
        array(struct(*_PIECE_COLUMNS))
    )
    return members.select("line", "bucket", pieces.alias("pieces"))


def _bucket_by_line_ends(keys: DataFrame, min_similarity: float) -> DataFrame:
    """Pair uncovered lines with lines that have a matching key and a similar prefix or suffix, one bucket per pair."""

    def ends_match(end: int) -> Column:
        def count_bits(template: str) -> Column:
            return expr(
                " + ".join(
                    f"bit_count({template.format(f'bits_{end}_{n}')})"
                    for n in range(_END_WORDS)
                )
            )

        return (
            count_bits("own.{0} & other.{0}")
            >= least(count_bits("own.{0}"), count_bits("other.{0}")) * _END_MATCH_RATIO
        )

    # There are no nulls here, but making the columns non-nullable shortens the generated code run for every pair.
    keys = keys.fillna(0)
    is_candidate = expr(
        "own.bucket = other.bucket AND (other.covered OR own.line < other.line)"
    )
    is_match = expr(_piece_match_sql("own", "other", min_similarity)) & (
        ends_match(0) | ends_match(1)
    )
    pairs = (
        keys.filter("NOT covered")
        .alias("own")
        .join(keys.alias("other"), is_candidate & is_match)
    )
    pair_buckets = pairs.selectExpr(
        "explode(array(own.line, other.line))",
        "xxhash64(own.line) ^ xxhash64(other.line)",
    )
    return pair_buckets.toDF("line", "bucket").distinct()


def _with_end_bitmaps(lines: DataFrame) -> DataFrame:
    """Replace the prefix and suffix in `ends` with bitmaps in which each hashed trigram sets one bit."""
    trigrams = lines.select("line", "covered", posexplode("ends").alias("end", "text"))
    trigrams = trigrams.withColumn(
        "start", expr("explode(sequence(1, greatest(1, length(text) - 2)))")
    )
    trigrams = trigrams.withColumn(
        "bit",
        expr(
            f"stack(1, INT(pmod(xxhash64(substr(text, start, 3)), {64 * _END_WORDS})))"
        ),
    )
    bitmap_words = (
        expr(
            f"bit_or(IF(end = {end} AND bit div 64 = {word}, shiftleft(1L, bit % 64), 0L)) AS bits_{end}_{word}"
        )
        for end in range(2)
        for word in range(_END_WORDS)
    )
    return trigrams.groupBy("line", "covered").agg(*bitmap_words)


def _length_bounds(class_id: int, min_similarity: float) -> tuple[int, int]:
    """Return a length class's bounds, extended down to the shortest line that could match one of its members."""
    min_length, max_length, _, _ = _LENGTH_CLASSES[class_id]
    return max(1, ceil(min_length * min_similarity - 1e-9)), max_length


def _in_length_class(class_id: int, min_similarity: float) -> Column:
    return col("length").between(*_length_bounds(class_id, min_similarity))


def _max_edits(length: Column, min_similarity: float) -> Column:
    return floor(length * (1 - min_similarity) + 1e-9).cast("int")


def _sampling_rate(target_pieces: int | Column) -> Column:
    return target_pieces / greatest("variety", lit(target_pieces))


def _estimate_key_counts(min_similarity: float) -> Iterator[Column]:
    """Yield a line's estimated key count for each length class."""
    length = col("length")
    edits = _max_edits(col("length"), min_similarity)
    for class_id, (_, _, target_pieces, seeds) in enumerate(_LENGTH_CLASSES):
        distinct_keys = least(length, col("variety") * (_NUM_ZONES + 1))
        count = (
            distinct_keys * _sampling_rate(target_pieces) * len(seeds)
            if seeds
            else length**edits / factorial(edits)
        )
        yield when(_in_length_class(class_id, min_similarity), F.ceil(count))


def _hash_to_fraction(hash_value: Column, index: int) -> Column:
    """Extract one of three independent values in [0, 1) from a hash."""
    return (
        shiftrightunsigned(hash_value, 21 * index).bitwiseAND((1 << 21) - 1) * 2.0**-21
    )


def _generate_blocking_keys(
    texts: DataFrame, key_ranges: list[KeyRange], min_similarity: float
) -> DataFrame:
    """Generate one row per key in `key_ranges`, with its `bucket`, `line` and piece columns."""
    tiny_keys = [
        _generate_tiny_line_keys(texts, key_range, min_similarity)
        for key_range in key_ranges
        if key_range[0] == 0
    ]
    seed_ranges = key_ranges[len(tiny_keys) :]
    return reduce(
        DataFrame.union,
        (
            [*tiny_keys, _generate_spaced_seed_keys(texts, seed_ranges, min_similarity)]
            if seed_ranges
            else tiny_keys
        ),
    )


def _generate_tiny_line_keys(
    texts: DataFrame, key_range: KeyRange, min_similarity: float
) -> DataFrame:
    class_id, lower, upper = key_range
    deletion_keys = explode(_deletion_neighbourhood_keys(col("text"), min_similarity))
    fraction = _hash_to_fraction(col("bucket"), 2)
    keys = texts.filter(_in_length_class(class_id, min_similarity)).select(
        deletion_keys.alias("bucket"), "line", "length"
    )
    return keys.filter((fraction >= lower) & (fraction < upper)).selectExpr(
        "*", "0 AS start", "0L AS before", "0L AS after"
    )


def _split_into_blocks(
    texts: DataFrame, key_ranges: list[KeyRange], min_similarity: float
) -> DataFrame:
    """Return the `origin`, `chars`, `line` and length stats of each block that can contain a key in `key_ranges`."""

    def overlaps_range_sql(class_id: int, lower: float, upper: float) -> str:
        # A piece is at most half a zone from its zone's midpoint, which wraps around at the ends of the line.
        (min_length, max_length), lower, upper = (
            _length_bounds(class_id, min_similarity),
            max(0, lower),
            min(1, upper),
        )
        end_offset = f"pmod((origin + {_BLOCK_POSITIONS}) / length - {lower - 0.5 / _NUM_ZONES}D, 1D)"
        max_offset = (
            f"{upper - lower + 1 / _NUM_ZONES}D + {_BLOCK_POSITIONS + 1} / length"
        )
        return f"(length >= {min_length} AND length <= {max_length} AND {end_offset} <= {max_offset})"

    def extract_blocks(chars: Column) -> Column:
        def extract_block(origin: Column) -> Column:
            return struct(
                origin, substring(chars, 4 * origin + 1, 4 * WORD_CHARS * _BLOCK_WORDS)
            )

        overlaps_any = " OR ".join(
            overlaps_range_sql(*key_range) for key_range in key_ranges
        )
        return transform(
            expr(
                f"filter(sequence(0, length - 1, {_BLOCK_POSITIONS}), origin -> {overlaps_any})"
            ),
            extract_block,
        )

    lines = texts.filter(
        reduce(
            or_,
            (
                _in_length_class(class_id, min_similarity)
                for class_id, _, _ in key_ranges
            ),
        )
    )
    blocks = inline(
        evaluate_once(padded(col("text"), lit(WORD_CHARS + 1)), extract_blocks)
    ).alias("origin", "chars")
    return lines.select("line", "length", "variety", blocks)


def _generate_spaced_seed_keys(
    texts: DataFrame, key_ranges: list[KeyRange], min_similarity: float
) -> DataFrame:
    def seed_struct_sql(seed: str, class_id: int, lower: float, upper: float) -> str:
        min_length, max_length = _length_bounds(class_id, min_similarity)
        return (
            f"struct({spaced_seed_mask(seed)}L AS visible, {len(seed)} AS width, {_LENGTH_CLASSES[class_id][2]} AS wanted, "
            f"{min_length} AS shortest, {max_length} AS longest, {lower}D AS lower, {upper}D AS upper)"
        )

    line_columns = ["line", "length", "variety"]
    max_start = "greatest(0, length + 2 - {})"

    # Pass the seeds as data so all passes reuse the same generated code. Filtering them alongside the packing also makes
    # Spark compile these two steps separately from the rest; a single method would be too large for the JVM to optimise.
    seed_structs = ", ".join(
        seed_struct_sql(seed, *key_range)
        for key_range in key_ranges
        for seed in _LENGTH_CLASSES[key_range[0]][3]
    )
    line_seeds = f"filter(array({seed_structs}), one -> length >= one.shortest AND length <= one.longest) AS stencils"
    block_seeds = f"filter(stencils, one -> origin <= {max_start.format('one.width')}) AS stencils"
    blocks = _split_into_blocks(texts, key_ranges, min_similarity)
    encoded = blocks.selectExpr(
        *line_columns, "origin", line_seeds, *code_columns("chars", _BLOCK_WORDS)
    )
    planes = (
        f"{nibble_plane_sql(nibble, _BLOCK_WORDS)} AS {name}"
        for nibble, name in enumerate(("low", "high"))
    )
    packed = encoded.selectExpr(
        *line_columns, "origin", block_seeds, *planes
    ).selectExpr("*", "inline_outer(stencils)")

    positions = f"sequence(0, least({_BLOCK_POSITIONS - 1}, {max_start.format('width')} - origin))"
    pieces = packed.selectExpr(
        "*", f"explode(IF(width IS NOT NULL, {positions}, NULL)) AS place"
    )
    low, high = (
        f"{window(name, f'place + {WORD_CHARS}')} & visible" for name in ("low", "high")
    )
    sample_hash = col("draw")
    pieces = pieces.selectExpr(
        "*", f"xxhash64({low}) AS draw", "origin + place AS start"
    )
    sampled = pieces.filter(
        _hash_to_fraction(sample_hash, 0) < _sampling_rate(col("wanted"))
    )
    keys = _select_with_barrier(
        sampled,
        *(
            "line",
            "length",
            "draw",
            f"xxhash64({high}, visible) AS rest",
            "start",
            "lower",
            "upper",
        ),
        *(
            f"{window('low', 'place')} AS before",
            f"{window('low', f'place + {WORD_CHARS} + width')} AS after",
        ),
    )
    # Jitter the zone boundaries per piece, so that a position shift moves only some pieces into another zone.
    zone = floor(
        col("start") / col("length") * _NUM_ZONES + _hash_to_fraction(sample_hash, 1)
    )
    midpoint = (zone + 0.5 - _hash_to_fraction(sample_hash, 1)) / _NUM_ZONES
    fraction = midpoint - floor(midpoint)
    keys = keys.filter((fraction >= col("lower")) & (fraction < col("upper")))
    return keys.select(
        xxhash64(sample_hash, "rest", zone).alias("bucket"), "line", *_PIECE_COLUMNS
    )


def _deletion_neighbourhood_keys(text: Column, min_similarity: float) -> Column:
    """Hash every variant of `text` obtained by deleting at most as many characters as the edit budget allows."""

    def delete_one_char(variant: Column) -> Column:
        return transform(
            sequence(lit(1), F.length(variant) + 1),
            lambda pos: overlay(variant, lit(""), pos, 1),
        )

    def expand_variants(variants: Column, _: Column) -> Column:
        return array_distinct(flatten(transform(variants, delete_one_char)))

    max_edits = _max_edits(F.length(text), min_similarity)
    variants = aggregate(array_repeat(lit(0), max_edits), array(text), expand_variants)
    return transform(variants, lambda variant: xxhash64(variant))
