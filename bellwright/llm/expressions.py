"""Array expressions that scale to long arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if it is used in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indexes(values: Column) -> Column:
    """Return the zero-based index of each array element."""
    return F.transform(values, lambda _, index: index)


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def offsets(lengths: Column) -> Column:
    """Return the prefix sums of ``lengths``: each start offset, followed by the total length.

    Appending to an array copies it, so the sums are computed in blocks.
    """

    def prefix_sums(initial: Column, values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial.cast("long")),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(values), F.lit(_BLOCK))
        return F.transform(starts, lambda start: F.slice(values, start + 1, _BLOCK))

    def compute_offsets(blocks: Column) -> Column:
        block_totals = F.transform(
            blocks,
            lambda block: F.aggregate(
                block, F.lit(0).cast("long"), lambda acc, x: acc + x
            ),
        )
        end_offsets = F.zip_with(
            blocks,
            F.slice(prefix_sums(F.lit(0), block_totals), 1, F.size(blocks)),
            lambda block, base_offset: F.slice(
                prefix_sums(base_offset, block), 2, _BLOCK
            ),
        )
        return F.array_prepend(F.flatten(end_offsets), F.lit(0).cast("long"))

    return let(let(lengths, split_into_blocks), compute_offsets)


def split_around_spans(value: Column, spans: Column) -> Column:
    """Split a string or binary into the parts before, between and after sorted, disjoint spans."""

    def extract_part(index: Column) -> Column:
        start = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
        end = F.coalesce(F.get(spans, index)["start"], F.length(value))
        return F.substring(value, (start + 1).cast("int"), (end - start).cast("int"))

    return F.transform(F.sequence(F.lit(0), F.size(spans)), extract_part)


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )
