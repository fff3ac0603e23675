"""Exact edit distance threshold checks that avoid computing the full distance for most pairs.

Spark's `levenshtein` takes O(n * m) time even with a threshold. Much cheaper upper and lower bounds
resolve most pairs, so it only runs on the remainder.
"""

from collections.abc import Callable
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    concat,
    contains,
    explode,
    expr,
    floor,
    greatest,
    levenshtein,
    lit,
    log2,
    pmod,
    position,
    regexp_replace,
    repeat,
    replace,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

# Up to this length, a character count fits in a byte and the exact distance is cheap to compute.
MAX_COUNTED_LENGTH = 200
_NUM_CHAR_CLASSES = 32
_COUNTS_PER_LONG = 7
_CODE_COLUMNS = [f"code{n}" for n in range(_NUM_CHAR_CLASSES // 8)]
# A count is encoded as the 8 bits of this mask at that offset, so adjacent counts differ by a bit.
_ALTERNATE_BYTE_MASK = 0xFF00FF
_PIECE_LENGTH = 32
_ANCHOR_LENGTH = 10
# Short enough that a line has more snippets than allowed edits, yet unlikely to match by chance.
_SNIPPET_LENGTH = 3
# Up to this length, computing the distance between prefixes is cheaper than a snippet search.
_SHORT_LINE_LENGTH = 360
# Above this length, the exact distance is so expensive that the bounds are always tried first.
_LONG_LINE_LENGTH = 2_000
# Each distinct character counted needs a pass over both lines. Skipping some only lowers the bound.
_NUM_CHAR_BUCKETS = 64


def allowed_edits(length: Column, similarity: float) -> Column:
    """Return the maximum edit distance between similar lines, given the longer line's length."""
    return floor(length * (1 - lit(similarity).cast("decimal(7,6)"))).cast("int")


def is_within_edit_distance(a: Column, b: Column, max_edits: Column) -> Column:
    """Check whether the edit distance between two lines is at most `max_edits`.

    Upper bounds cannot reject a pair, so they are reserved for likely matches and very long lines.
    Lower bounds then reject most dissimilar pairs without computing the full distance. Common
    prefixes and suffixes need no edits and are stripped.
    """

    def check_pair(pair: Column) -> Column:
        a = pair["a"]
        b = pair["b"]
        max_edits = pair["edits"]
        same_prefix = a.startswith(substring(b, 1, _ANCHOR_LENGTH))
        same_suffix = a.endswith(substring(b, -_ANCHOR_LENGTH, _ANCHOR_LENGTH))
        is_likely_match = same_prefix | same_suffix | (F.length(a) > _LONG_LINE_LENGTH)
        upper_bound_ok = is_likely_match & (_wordwise_upper_bound(a, b) <= max_edits)
        stripped = when(is_likely_match, _strip_common_affixes(pair)).otherwise(pair)
        is_match = _bind(
            stripped, lambda rest: _check_with_bounds(rest, is_likely_match)
        )
        return (F.length(a) - F.length(b) <= max_edits) & (upper_bound_ok | is_match)

    # Put the longer line first, as it has more snippets that can fail to match.
    ordered = when(F.length(a) >= F.length(b), _make_pair(a, b, max_edits)).otherwise(
        _make_pair(b, a, max_edits)
    )
    return _bind(ordered, check_pair)


def piecewise_upper_bound(a: Column, b: Column, max_edits: Column) -> Column:
    """Return an upper bound on the distance by summing it over segments between shared anchors.

    Stops accumulating once the total exceeds `max_edits`.
    """

    def add_segment(acc: Column, end_a: Column, end_b: Column) -> Column:
        segment_a = a.substr(acc["a"], end_a - acc["a"])
        segment_b = b.substr(acc["b"], end_b - acc["b"])
        distance = call_function(
            "levenshtein", segment_a, segment_b, max_edits - acc["cost"]
        )
        # `levenshtein` returns -1 above its threshold, which `pmod` maps to `max_edits` + 1.
        cost = when(segment_a == segment_b, 0).otherwise(pmod(distance, max_edits + 2))
        updated = struct(
            end_a.alias("a"), end_b.alias("b"), (acc["cost"] + cost).alias("cost")
        )
        return when(acc["cost"] <= max_edits, updated).otherwise(acc)

    def split_at_anchor(acc: Column, anchor_pos: Column) -> Column:
        def advance_to_match(pos: Column) -> Column:
            return when(
                pos > 0, add_segment(acc, anchor_pos, acc["b"] + pos - 1)
            ).otherwise(acc)

        # Limit the search: a distant match is more likely a repeat than the corresponding anchor.
        search_window = b.substr(acc["b"], 2 * (anchor_pos - acc["a"]) + _ANCHOR_LENGTH)
        match_pos = position(a.substr(anchor_pos, lit(_ANCHOR_LENGTH)), search_window)
        return _bind(match_pos, advance_to_match)

    return aggregate(
        sequence(
            lit(1), greatest(F.length(a) - _ANCHOR_LENGTH, lit(1)), lit(_PIECE_LENGTH)
        ),
        expr("named_struct('a', 1, 'b', 1, 'cost', 0)"),
        split_at_anchor,
        lambda acc: add_segment(acc, F.length(a) + 1, F.length(b) + 1)["cost"],
    )


def with_character_counts(lines: DataFrame, similarity: float) -> DataFrame:
    """Keep lines up to MAX_COUNTED_LENGTH and add allowed `edits` and encoded character counts.

    The Hamming distance between two lines' codes never exceeds the L1 distance of their counts.
    """
    lines = lines.filter(col("length") <= MAX_COUNTED_LENGTH)
    chars = lines.select("node", explode(split("line", "")).alias("character"))
    char_classes = chars.select(
        "node", (F.ascii("character") % _NUM_CHAR_CLASSES).alias("kind")
    )
    increment = f"shiftleft(1L, shiftleft(kind % {_COUNTS_PER_LONG}, 3))"
    sums = [
        f"sum(if(kind BETWEEN {start} AND {start + _COUNTS_PER_LONG - 1}, {increment}, 0)) AS counts{n}"
        for n, start in enumerate(range(0, _NUM_CHAR_CLASSES, _COUNTS_PER_LONG))
    ]

    def encode_count(char_class: int) -> str:
        long_index, byte_index = divmod(char_class, _COUNTS_PER_LONG)
        count = f"int(shiftright(counts{long_index}, {8 * byte_index}) & 15)"
        return f"shiftleft(shiftright({_ALTERNATE_BYTE_MASK}L, {count}) & 255, {8 * (char_class % 8)})"

    codes = [
        " | ".join(map(encode_count, batch))
        for batch in batched(range(_NUM_CHAR_CLASSES), 8)
    ]
    encoded = (
        char_classes.groupBy("node").agg(*map(expr, sums)).selectExpr("node", *codes)
    )
    with_counts = lines.join(encoded.toDF("node", *_CODE_COLUMNS), "node")
    return with_counts.withColumn("edits", allowed_edits(col("length"), similarity))


def are_counted_lines_similar(left: str, right: str) -> Column:
    """Build the similarity join condition for two aliases of `with_character_counts` output.

    Each edit either decrements one count and increments another, or changes one count and the
    length.
    """
    bit_diff = expr(
        " + ".join(
            f"bit_count({left}.{name} ^ {right}.{name})" for name in _CODE_COLUMNS
        )
    )
    length_diff = expr(f"abs({left}.length - {right}.length)")
    max_edits = greatest(f"{left}.edits", f"{right}.edits")
    is_similar = _is_exactly_within(
        col(f"{left}.line"), col(f"{right}.line"), max_edits
    )
    return when(
        (length_diff <= max_edits) & (length_diff + bit_diff <= 2 * max_edits),
        is_similar,
    ).otherwise(False)


def _make_pair(longer: Column, shorter: Column, max_edits: Column) -> Column:
    return struct(longer.alias("a"), shorter.alias("b"), max_edits.alias("edits"))


def _strip_common_affixes(pair: Column) -> Column:
    """Strip the pair's common prefix and suffix, which leaves its edit distance unchanged."""

    def strip_affix(
        pair: Column,
        take_affix: Callable[..., Column],
        take_rest: Callable[..., Column],
    ) -> Column:
        a, b = pair["a"], pair["b"]

        def extend(affix_len: Column, bit: Column) -> Column:
            new_len = affix_len + call_function("shiftleft", lit(1), bit)
            return when(
                take_affix(a, new_len) == take_affix(b, new_len), new_len
            ).otherwise(affix_len)

        def trim(affix_len: Column) -> Column:
            lines = [take_rest(line, F.length(line) - affix_len) for line in (a, b)]
            return _make_pair(*lines, pair["edits"])

        # Binary search for the affix length, starting from the most significant bit.
        bits = sequence(log2(F.length(b) + 1).cast("int"), lit(0))
        return aggregate(bits, lit(0), extend, trim)

    return _bind(
        strip_affix(pair, F.left, F.right),
        lambda rest: strip_affix(rest, F.right, F.left),
    )


def _check_with_bounds(pair: Column, is_likely_match: Column) -> Column:
    """Check a pair, computing the exact distance only when the bounds are inconclusive."""
    a = pair["a"]
    b = pair["b"]
    max_edits = pair["edits"]

    def check_with_ngrams(encoded: Column) -> Column:
        # With few matching anchors, the segments are large and cost as much as the full distance.
        unanchored_len = _PIECE_LENGTH * size(
            _find_unmatched_grams(encoded, max_edits, _ANCHOR_LENGTH, _PIECE_LENGTH)
        )
        upper_bound_ok = (unanchored_len <= 0.75 * F.length(a)) & (
            piecewise_upper_bound(a, b, max_edits) <= max_edits
        )
        # Snippets do not overlap, so each unmatched snippet requires a separate edit.
        lower_bound_ok = (
            size(
                _find_unmatched_grams(
                    encoded, max_edits, _SNIPPET_LENGTH, _SNIPPET_LENGTH
                )
            )
            <= max_edits
        )
        return upper_bound_ok | (
            lower_bound_ok & _check_dissimilar_end_first(a, b, max_edits, encoded)
        )

    is_candidate = (F.length(a) <= _LONG_LINE_LENGTH) | (
        _char_count_lower_bound(a, b) <= max_edits
    )
    is_short = F.length(a) <= when(is_likely_match, MAX_COUNTED_LENGTH).otherwise(
        _SHORT_LINE_LENGTH
    )
    return (
        when(F.length(a) <= max_edits, True)
        .when(is_short, _check_prefixes_first(a, b, max_edits))
        .otherwise(
            is_candidate & _bind(_align_bytes(a, b, max_edits), check_with_ngrams)
        )
    )


def _char_count_lower_bound(a: Column, b: Column) -> Column:
    """Return a lower bound on the distance: each surplus character in `a` requires an edit."""

    def add_surplus(acc: Column, char: Column) -> Column:
        count_a, count_b = (
            F.length(line) - F.length(replace(line, char)) for line in (a, b)
        )
        return acc + greatest(count_a - count_b, lit(0))

    return aggregate(
        F.slice(array_distinct(split(a, "")), 1, _NUM_CHAR_BUCKETS), lit(0), add_surplus
    )


def _is_exactly_within(a: Column, b: Column, max_edits: Column) -> Column:
    return call_function("levenshtein", a, b, max_edits) >= 0


def _check_prefixes_first(a: Column, b: Column, max_edits: Column) -> Column:
    """Check the exact distance, trying the prefixes first to reject mismatches early.

    Trimming the same number of characters from the end of both lines never increases the distance.
    """
    trim_len = greatest(F.length(a), F.length(b)) - 2 * max_edits
    prefixes = [F.left(line, F.length(line) - trim_len) for line in (a, b)]
    return (
        (trim_len <= 0) | _is_exactly_within(*prefixes, max_edits)
    ) & _is_exactly_within(a, b, max_edits)


def _check_dissimilar_end_first(
    a: Column, b: Column, max_edits: Column, encoded: Column
) -> Column:
    """Check the exact distance, starting from the end where the lines appear least similar."""
    unmatched = _find_unmatched_grams(encoded, max_edits, _ANCHOR_LENGTH, _PIECE_LENGTH)
    midpoint = F.length(encoded["a"]) / 2
    should_reverse = (
        aggregate(unmatched, lit(0.0), lambda acc, pos: acc + pos - midpoint) > 0
    )
    reversed_pair = struct(reverse(a).alias("a"), reverse(b).alias("b"))
    oriented = when(should_reverse, reversed_pair).otherwise(
        struct(a.alias("a"), b.alias("b"))
    )
    return _bind(
        oriented, lambda pair: _check_prefixes_first(pair["a"], pair["b"], max_edits)
    )


def _align_bytes(a: Column, b: Column, max_edits: Column) -> Column:
    """Encode both lines as bytes, padding `b` so each search window starts at its offset in `a`.

    The edit budget must cover both a shift and the gap from that shift to the length difference,
    so only `max_edits` + 1 shifts are feasible.
    """

    def encode(line: Column) -> Column:
        # Two-byte code units allow constant-time slicing. All non-BMP characters compare as equal.
        return F.encode(
            regexp_replace(line, r"[\x{10000}-\x{10FFFF}]", "?"), "UTF-16LE"
        )

    padding = repeat(lit("#"), shiftright(max_edits + F.length(a) - F.length(b), 1))
    return struct(encode(a).alias("a"), encode(concat(padding, b)).alias("b"))


def _find_unmatched_grams(
    encoded: Column, max_edits: Column, width: int, step: int
) -> Column:
    """Return the byte offsets of n-grams in `a` that are missing from their search window in `b`.

    An n-gram of `width` characters is taken every `step` characters.
    """

    def is_missing(start: Column) -> Column:
        search_window = substring(encoded["b"], start, 2 * (max_edits + width))
        return ~contains(search_window, substring(encoded["a"], start, 2 * width))

    num_bytes = greatest(F.length(encoded["a"]), lit(1))
    return F.filter(sequence(lit(1), num_bytes, lit(2 * step)), is_missing)


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once instead of at every reference."""
    return transform(array(value), func)[0]


def _wordwise_upper_bound(a: Column, b: Column) -> Column:
    """Return an upper bound on the distance by summing it over words at the same position."""

    def compute_word_cost(word_a: Column, word_b: Column) -> Column:
        # A word past the end of the other line is inserted in full, along with its space.
        cost = coalesce(
            levenshtein(word_a, word_b), F.length(coalesce(word_a, word_b)) + 1
        )
        return when(word_a == word_b, 0).otherwise(cost)

    costs = zip_with(split(a, " "), split(b, " "), compute_word_cost)
    return aggregate(costs, lit(0), lambda acc, cost: acc + cost)
