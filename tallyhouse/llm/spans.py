"""Column expressions for arrays of spans (half-open intervals) within a document."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, stop: int>>"
MAX_POSITION = 2**31 - 1


def spans_or_empty(spans: Column) -> Column:
    """Return ``spans``, or an empty array if it is null."""
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into sorted, disjoint spans."""

    def spans_between_gaps(gaps: Column) -> Column:
        num_spans = F.size(gaps) - 1
        return _zip_spans(
            F.slice(gaps["stop"], 1, num_spans), F.slice(gaps["start"], 2, num_spans)
        )

    return bind_once(
        _pair_sorted_bounds(
            F.array_append(spans["stop"], -1),
            F.array_append(spans["start"], MAX_POSITION),
        ),
        spans_between_gaps,
    )


def without(spans: Column, excluded: Column) -> Column:
    """Subtract ``excluded`` from ``spans``. Each must hold disjoint spans, and ``excluded`` must lie within ``spans``."""
    return _pair_sorted_bounds(
        F.concat(spans["start"], excluded["stop"]),
        F.concat(spans["stop"], excluded["start"]),
    )


def span(start: Column, stop: Column) -> Column:
    """Build a span struct from ``start`` and ``stop``."""
    return F.struct(start.alias("start"), stop.alias("stop"))


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["stop"] - x["start"]
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _pair_sorted_bounds(starts: Column, stops: Column) -> Column:
    """Sort starts and stops independently, pair them by position, and keep the non-empty spans."""
    return F.filter(
        _zip_spans(F.sort_array(starts), F.sort_array(stops)),
        lambda x: x["start"] < x["stop"],
    )


def _zip_spans(starts: Column, stops: Column) -> Column:
    return F.zip_with(starts, stops, span)
