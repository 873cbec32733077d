"""Linear-time helpers for processing array columns without exploding them."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``func``.

    An expression referenced inside a lambda is re-evaluated for every element, which makes a pass
    over an array quadratic. Binding it to a lambda variable prevents this, regardless of what the
    optimizer inlines.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def split_into_segments(
    items: Column, is_segment_start: Callable[[Column, Column], Column]
) -> Column:
    """Split ``items`` before every element for which ``is_segment_start(element, index)`` is true.

    Returns only positions, as ``array<struct<offset, size>>``, because every lambda result is copied.
    ``items`` must be a plain column or a variable bound by :func:`bind_once`.
    """

    def offsets_to_segments(offsets: Column) -> Column:
        def build_segment(offset: Column, segment_index: Column) -> Column:
            end = F.coalesce(F.get(offsets, segment_index + 1), F.size(items))
            return F.struct(offset.alias("offset"), (end - offset).alias("size"))

        return F.transform(offsets, build_segment)

    start_offsets = F.transform(
        items,
        lambda item, index: F.when((index == 0) | is_segment_start(item, index), index),
    )
    return bind_once(
        F.filter(start_offsets, lambda offset: offset.isNotNull()), offsets_to_segments
    )


def slice_segment(items: Column, segment: Column) -> Column:
    """Return the elements of ``items`` in a segment produced by :func:`split_into_segments`."""
    return F.slice(items, segment["offset"] + 1, segment["size"])
