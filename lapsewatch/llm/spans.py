"""Find and replace text spans using built-in Spark functions, in near-linear time even for dense matches.

A span is a struct of code point offsets: `start` (inclusive) and `end` (exclusive).
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a higher-order function, Spark would recompute it per element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the cumulative sum or maximum of an array of non-negative integers with a Hillis-Steele prefix scan."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - offset), F.lit(0))
            ),
        )

    def step_indices(array: Column) -> Column:
        return F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1)

    return let(values, lambda array: F.aggregate(step_indices(array), array, scan_step))


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as spans with a `value` field. `pattern` must not match empty text."""

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = running(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            ),
            lambda a, b: a + b,
        )
        return F.zip_with(
            matches,
            ends,
            lambda value, end: span(end - F.length(value), end, value=value),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)


def span(start: Column, end: Column, **fields: Column) -> Column:
    return F.struct(
        start.alias("start"),
        end.alias("end"),
        *(field.alias(name) for name, field in fields.items())
    )


def to_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 (four bytes per code point) so that `slice_fixed_width` can index it without scanning."""
    return F.encode(text, "UTF-32")


def slice_fixed_width(utf32: Column, start: Column, end: Column) -> Column:
    """Return the substring `[start, end)` of text encoded by `to_fixed_width`, or an empty string for an empty range."""
    slice_bytes = F.substring(
        utf32, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
    )
    # Prepend a byte order mark so the decoder does not strip a leading U+FEFF that is part of the text.
    return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text with `replacement(span)`.

    When spans overlap, the earliest takes precedence, with ties going to the longest. A span that extends
    past a higher-precedence span is trimmed to start at that span's end and is also replaced.
    """

    def build_output(utf32: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def build_segment(current_span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            trimmed_span = current_span.withField(
                "start", F.greatest(current_span["start"], previous_end)
            )
            return F.when(
                current_span["end"] > previous_end,
                F.concat(
                    slice_fixed_width(utf32, previous_end, current_span["start"]),
                    replacement(trimmed_span),
                ),
            )

        suffix = slice_fixed_width(utf32, F.array_max(max_ends), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def replace_sorted(sorted_spans: Column) -> Column:
        max_ends_expr = running(sorted_spans["end"], F.greatest)
        return let(
            to_fixed_width(text),
            lambda utf32: let(
                max_ends_expr,
                lambda max_ends: build_output(utf32, sorted_spans, max_ends),
            ),
        )

    def compare_spans(a: Column, b: Column) -> Column:
        return F.when(a["start"] == b["start"], b["end"] - a["end"]).otherwise(
            a["start"] - b["start"]
        )

    return let(
        spans,
        lambda all_spans: F.when(
            F.size(all_spans) > 0,
            let(F.array_sort(all_spans, compare_spans), replace_sorted),
        ).otherwise(text),
    )
