"""Find and replace text spans using only native column expressions.

Positions are zero-based code point offsets, and ``end`` is exclusive. All operations are row-local
and run in near-linear time, even for texts with very many spans.
"""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

_BLOCK_SIZE = 128
_CONTEXT_CHARACTERS = 48


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside a lambda.
    """
    return transform(array(value), body)[0]


def matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of a pattern, which must not match an empty string.

    Each match is a struct of ``value``, ``start``, ``end`` and ``before``, the preceding context,
    which extends no further back than the previous match.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(segment_lengths, lambda acc, x: acc + x),
            lambda end, i: struct(
                values[i].alias("value"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                right(gaps[i], lit(_CONTEXT_CHARACTERS)).alias("before"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps_expr = when(size(values) > 0, split(text, pattern))
        return let(gaps_expr, lambda gaps: build_spans(values, gaps))

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers, block by block."""

    def scan_block(block: Column) -> Column:
        return aggregate(
            block,
            array(lit(0)),
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
        )

    def apply_prefixes(blocks: Column, prefixes: Column) -> Column:
        def apply_prefix(block: Column, i: Column) -> Column:
            return transform(
                F.slice(block, 2, _BLOCK_SIZE), lambda x: combine(prefixes[i], x)
            )

        return flatten(transform(blocks, apply_prefix))

    def split_and_scan(values: Column) -> Column:
        block_starts = sequence(lit(1), size(values) + 1, lit(_BLOCK_SIZE))
        return transform(
            block_starts, lambda start: scan_block(F.slice(values, start, _BLOCK_SIZE))
        )

    def merge_blocks(blocks: Column) -> Column:
        totals = transform(blocks, lambda block: element_at(block, -1))
        return let(
            scan_block(totals), lambda prefixes: apply_prefixes(blocks, prefixes)
        )

    return let(let(numbers, split_and_scan), merge_blocks)


def replaced(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text with ``replacement(span)``. Spans must be sorted by start.

    Overlapping spans are merged and use the first span's replacement.
    """

    def rebuild_text(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve a U+FEFF in the text.
            chunk = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            segment = concat(slice_text(max_ends[i], span.start), replacement(span))
            return when(span.start >= max_ends[i], segment)

        tail = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, build_segment), ""), tail)

    # UTF-32 is fixed-width, so a character can be indexed without scanning the preceding text.
    max_ends = array_prepend(prefix_scan(spans.end, greatest), 0)
    result = let(
        encode(text, "UTF-32"),
        lambda encoded: let(max_ends, lambda ends: rebuild_text(encoded, ends)),
    )
    return when(size(spans) > 0, result).otherwise(text)
