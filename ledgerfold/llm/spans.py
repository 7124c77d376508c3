"""Column expressions that find, format and mask text spans entirely in the JVM.

A span has a ``start`` and an exclusive ``end``, both zero-based code point offsets. These helpers
avoid seeking by character position, which would take linear time in the text length for each
span. One long text with many spans therefore costs about the same as many short texts.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

# The decoder strips one leading byte order mark, so prepend one to keep each substring intact.
_UTF32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in O(log n) passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(
                combine(get(acc, i - stride), x)
            ),
        )

    def scan(array: Column) -> Column:
        passes = sequence(lit(0), log2(size(array) + 1).cast("int"))
        strides = transform(
            passes, lambda exponent: F.pow(lit(2), exponent).cast("int")
        )
        return aggregate(strides, transform(array, _nullable), scan_step)

    return let(values, scan)


def _nullable(value: Column) -> Column:
    return when(value.isNotNull(), value)


def find_matches(text: Column, pattern: str, prefilter: Column | None = None) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match empty text.

    Each match has a ``value``, ``start`` and ``end``, plus the unmatched text ``before`` and
    ``after`` it. Rows that fail the cheap ``prefilter`` condition skip the regex and have no matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        lengths = transform(
            values, lambda value, i: length(get(gaps, i)) + length(value)
        )
        return transform(
            prefix_scan(lengths, lambda acc, x: acc + x),
            lambda end, i: struct(
                get(values, i).alias("value"),
                (end - length(get(values, i))).alias("start"),
                end.alias("end"),
                get(gaps, i).alias("before"),
                get(gaps, i + 1).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        matches = let(split(text, pattern), lambda gaps: build_matches(values, gaps))
        return when(size(values) > 0, matches).otherwise(F.array())

    values = regexp_extract_all(text, lit(pattern), 0)
    return let(values if prefilter is None else when(prefilter, values), locate_matches)


def sort_spans(spans_by_kind: Sequence[Column]) -> Column:
    """Concatenate span arrays and sort by ``start``, breaking ties by the order of the arrays."""

    def with_sort_key(spans: Column, rank: int) -> Column:
        return transform(
            spans,
            lambda span: struct(
                span["start"].alias("start"),
                lit(rank).alias("rank"),
                span.alias("span"),
            ),
        )

    keyed_spans = concat(
        *(with_sort_key(spans, rank) for rank, spans in enumerate(spans_by_kind))
    )
    return sort_array(keyed_spans)["span"]


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans whose ``kind`` is in ``kinds``."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def encode_utf32(text: Column) -> Column:
    """Encode ``text`` as UTF-32 (four bytes per code point) for use with ``utf32_substring``."""
    return encode(make_valid_utf8(text), "UTF-32")


def utf32_substring(utf32: Column, start: Column, end: Column) -> Column:
    """Extract a substring from ``encode_utf32`` output without scanning the preceding text."""
    span_bytes = substring(utf32, 4 * start + 1, 4 * (end - start))
    return decode(concat(lit(_UTF32_BOM), span_bytes), "UTF-32")


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a tag such as ``[EMAIL]``.

    ``spans`` must be sorted by start. Overlapping spans are merged and take the tag of the first.
    """

    def rebuild_text(sorted_spans: Column, utf32: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            unmasked = utf32_substring(utf32, prev_end, span["start"])
            return when(span["start"] >= prev_end, concat(unmasked, tag))

        tail = utf32_substring(utf32, element_at(max_ends, -1), length(text))
        return concat(array_join(transform(sorted_spans, build_segment), ""), tail)

    def apply_masks(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], greatest)
        encoded = encode_utf32(text)
        masked = let(
            encoded,
            lambda utf32: let(
                max_ends, lambda ends: rebuild_text(sorted_spans, utf32, ends)
            ),
        )
        return when(size(sorted_spans) > 0, masked).otherwise(text)

    return let(spans, apply_masks)
