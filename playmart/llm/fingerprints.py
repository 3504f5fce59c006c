"""Subtractable text fingerprints for finding the paragraphs that differ between two versions.

A fingerprint is an invertible Bloom lookup table (Eppstein et al., "What's the difference?", 2011)
of a text's paragraph digests. Each digest is inserted into three cells, which store a count, the XOR
of their digests and the XOR of their checksums. Subtracting two tables cancels any number of shared
paragraphs. The remainder is decoded by peeling: a pure cell holds exactly one digest, and removing
that digest from its other cells exposes more pure cells, until the table is empty.

Only built-in, per-row expressions are used, so no shuffle or Python worker is needed.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    forall,
    getbit,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

_NUM_SUBTABLES = 3
_SUBTABLE_BITS = 3
CELLS = _NUM_SUBTABLES << _SUBTABLE_BITS

# A table that fails to decode is split into 2 ** _GROWTH_BITS tables, partitioned by the next bits of the digest.
_GROWTH_BITS = 2

_ENTRIES_TYPE = "array<struct<count:int,digest:bigint,check:int>>"
_BLOCKS_TYPE = "array<array<struct<count:int,digest:bigint,check:int>>>"


def compare_versions(
    df: DataFrame, versions: Mapping[str, str], text_col: str = "text"
) -> DataFrame:
    """Add the ``fingerprint`` of ``text_col`` and compare it with other versions in the same row.

    ``versions`` maps a name to a text column. Each adds ``<name>_fingerprint`` and ``<name>_difference``,
    the :func:`diff_fingerprints` result from ``text_col`` to that version. Existing columns with these names
    are overwritten and all others are preserved. Rows are processed independently and are not deduplicated.
    """
    fingerprints = {
        f"{name}_fingerprint": fingerprint(col(column))
        for name, column in versions.items()
    }
    differences = {
        f"{name}_difference": diff_fingerprints(
            col("fingerprint"), col(f"{name}_fingerprint"), col(text_col), col(column)
        )
        for name, column in versions.items()
    }
    return df.withColumns(
        {"fingerprint": fingerprint(col(text_col)), **fingerprints}
    ).withColumns(differences)


def paragraph_digests(text: Column) -> Column:
    """Return the distinct ``xxhash64`` values of a text's non-empty lines. Null text is treated as empty."""
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    return array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))


def fingerprint(text: Column) -> Column:
    """Encode a text of any length as a table of ``CELLS`` comma-separated ``count:digest:check`` cells.

    Texts with the same set of paragraphs have the same fingerprint.
    """

    def serialize_cell(cell: Column) -> Column:
        fields = concat_ws(
            ":", cell["count"], F.hex(cell["digest"]), F.hex(cell["check"])
        )
        return when(cell["count"] > 0, fields).otherwise("")

    return array_join(transform(_build_table(_entries(text, 1)), serialize_cell), ",")


def subtract(old: Column, new: Column) -> Column:
    """Decode the ``removed`` and ``added`` digests from two fingerprints, without reading the texts.

    ``complete`` indicates whether decoding succeeded, which it almost always does if up to six paragraphs differ.
    """

    def build_result(peeled: Column) -> Column:
        return struct(
            _is_empty(peeled["cells"]).alias("complete"),
            *_split_removed_added(peeled["found"]),
        )

    return _let(_peel(_subtract_fingerprints(old, new)), build_result)


def diff_fingerprints(
    old: Column, new: Column, old_text: Column, new_text: Column
) -> Column:
    """Return the ``removed`` and ``added`` digests, the ``likeness`` score and the number of ``cells`` used.

    The texts are read only if the fingerprints are too small to decode the difference. The table is then
    rebuilt at four times the size, as four independent blocks, and any block that still fails is split again.
    The result is therefore always complete, at a cost of about n log n for n paragraphs.
    ``likeness`` is the Jaccard similarity of the paragraph sets, or 1 if both are empty.
    """

    def init_state(peeled: Column) -> Column:
        initial_blocks = array(concat(_entries(old_text, 1), _entries(new_text, -1)))
        success_state = _decode_state(peeled["found"], array(), lit(CELLS))
        return when(_is_empty(peeled["cells"]), success_state).otherwise(
            _decode_state(array(), initial_blocks, lit(CELLS))
        )

    def build_result(progress: Column) -> Column:
        removed, added = _split_removed_added(progress["found"])
        old_size = (
            aggregate(
                _parse_fingerprint(old), lit(0), lambda acc, cell: acc + cell["count"]
            )
            / _NUM_SUBTABLES
        )
        jaccard = coalesce(
            try_divide(old_size - size(removed), old_size + size(added)), lit(1.0)
        )
        return struct(
            removed, added, jaccard.alias("likeness"), progress["cells"].alias("cells")
        )

    shifts = sequence(lit(64 - _GROWTH_BITS), lit(0), lit(-_GROWTH_BITS))
    return aggregate(
        shifts,
        _let(_peel(_subtract_fingerprints(old, new)), init_state),
        _split_and_retry,
        build_result,
    )


def _split_and_retry(progress: Column, shift: Column) -> Column:
    """Partition each failed block by the digest bits at ``shift`` and retry decoding on each sub-block."""

    def split_block(block: Column) -> Column:
        def select_bucket(bucket_id: Column) -> Column:
            return F.filter(
                block,
                lambda entry: _extract_bits(entry["digest"], shift, _GROWTH_BITS)
                == bucket_id,
            )

        return transform(lit(list(range(1 << _GROWTH_BITS))), select_bucket)

    def decode_block(acc: Column, block: Column) -> Column:
        def update_state(peeled: Column) -> Column:
            decoded = acc["found"]
            failed = acc["failed"]
            num_cells = acc["cells"] + CELLS
            success_state = _decode_state(
                concat(decoded, peeled["found"]), failed, num_cells
            )
            failure_state = _decode_state(
                decoded, concat(failed, array(block)), num_cells
            )
            return when(_is_empty(peeled["cells"]), success_state).otherwise(
                failure_state
            )

        return _let(_peel(_build_table(block)), update_state)

    def merge_results(results: Column) -> Column:
        decoded = concat(progress["found"], flatten(results["found"]))
        num_cells = aggregate(
            results["cells"], progress["cells"], lambda acc, x: acc + x
        )
        return _decode_state(decoded, flatten(results["failed"]), num_cells)

    empty_state = _decode_state(array(), array(), lit(0))
    results = transform(
        progress["failed"],
        lambda block: aggregate(split_block(block), empty_state, decode_block),
    )
    return when(size(progress["failed"]) == 0, progress).otherwise(
        _let(results, merge_results)
    )


def _peel(table: Column) -> Column:
    """Peel pure cells until none remain, returning the decoded entries (``found``) and the residual ``cells``."""

    def build_state(cells: Column, decoded: Column) -> Column:
        pure_cells = F.filter(
            cells,
            lambda cell: (F.abs(cell["count"]) == 1)
            & (cell["check"] == _checksum(cell["digest"])),
        )
        fields = {"cells": cells, "found": decoded, "lone": array_distinct(pure_cells)}
        return struct(
            *(value.cast(_ENTRIES_TYPE).alias(name) for name, value in fields.items())
        )

    def peel_step(state: Column, _: Column) -> Column:
        negated_entries = transform(
            state["lone"],
            lambda entry: _entry(-entry["count"], entry["digest"], entry["check"]),
        )
        decoded = concat(state["found"], state["lone"])
        next_state = _let(
            _insert_entries(state["cells"], negated_entries),
            lambda cells: build_state(cells, decoded),
        )
        return when(size(state["lone"]) == 0, state).otherwise(next_state)

    # Each step permanently empties a cell, so the cell count bounds the number of iterations.
    return aggregate(
        sequence(lit(1), lit(CELLS)),
        _let(table, lambda cells: build_state(cells, array())),
        peel_step,
    )


def _build_table(entries: Column) -> Column:
    return _insert_entries(
        array_repeat(_entry(lit(0), lit(0).cast("long"), lit(0)), CELLS), entries
    )


def _insert_entries(cells: Column, entries: Column) -> Column:
    """Insert each entry into one cell per subtable and return the updated cells."""

    def with_cell_mask(entry: Column) -> Column:
        offsets = (
            _extract_bits(
                entry["digest"], lit(subtable * _SUBTABLE_BITS), _SUBTABLE_BITS
            )
            for subtable in range(_NUM_SUBTABLES)
        )
        masks = (
            call_function("shiftleft", lit(1 << (subtable << _SUBTABLE_BITS)), offset)
            for subtable, offset in enumerate(offsets)
        )
        return struct(sum(masks).alias("places"), entry.alias("entry"))

    def apply_updates(updates: Column) -> Column:
        def update_cell(cell: Column, index: Column) -> Column:
            cell_updates = F.filter(
                updates, lambda update: getbit(update["places"], index) == 1
            )
            return aggregate(
                cell_updates,
                cell,
                lambda acc, update: _combine_cells(acc, update["entry"], 1),
            )

        return transform(cells.cast(_ENTRIES_TYPE), update_cell)

    return _let(transform(entries, with_cell_mask), apply_updates)


def _subtract_fingerprints(old: Column, new: Column) -> Column:
    return zip_with(
        _parse_fingerprint(old),
        _parse_fingerprint(new),
        lambda old_cell, new_cell: _combine_cells(old_cell, new_cell, -1),
    )


def _parse_fingerprint(serialized: Column) -> Column:
    def parse_cell(fields: Column) -> Column:
        digest, checksum = (conv(fields[index], 16, -10) for index in (1, 2))
        parsed = _entry(
            fields[0].cast("int"), digest.cast("long"), checksum.cast("int")
        )
        return when(size(fields) > 1, parsed).otherwise(
            _entry(lit(0), lit(0).cast("long"), lit(0))
        )

    return transform(
        transform(split(serialized, ","), lambda text: split(text, ":")), parse_cell
    )


def _entries(text: Column, count: int) -> Column:
    return transform(
        paragraph_digests(text),
        lambda digest: _entry(lit(count), digest, _checksum(digest)),
    )


def _entry(count: Column, digest: Column, checksum: Column) -> Column:
    return struct(count.alias("count"), digest.alias("digest"), checksum.alias("check"))


def _combine_cells(cell: Column, other: Column, sign: int) -> Column:
    count = (
        cell["count"] + other["count"] if sign > 0 else cell["count"] - other["count"]
    )
    return _entry(
        count,
        cell["digest"].bitwiseXOR(other["digest"]),
        cell["check"].bitwiseXOR(other["check"]),
    )


def _decode_state(decoded: Column, failed: Column, num_cells: Column) -> Column:
    return struct(decoded, failed, num_cells).cast(
        f"struct<found:{_ENTRIES_TYPE},failed:{_BLOCKS_TYPE},cells:int>"
    )


def _split_removed_added(decoded: Column) -> list[Column]:
    def select_digests(count: int) -> Column:
        return sort_array(
            F.filter(decoded, lambda entry: entry["count"] == count)["digest"]
        )

    return [select_digests(1).alias("removed"), select_digests(-1).alias("added")]


def _is_empty(cells: Column) -> Column:
    return forall(
        cells,
        lambda cell: (cell["count"] == 0)
        & (cell["digest"] == 0)
        & (cell["check"] == 0),
    )


def _checksum(digest: Column) -> Column:
    return shiftrightunsigned(F.hash(digest), 1)


def _extract_bits(digest: Column, shift: Column, num_bits: int) -> Column:
    return (
        call_function("shiftrightunsigned", digest, shift)
        .bitwiseAND((1 << num_bits) - 1)
        .cast("int")
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it for each use in a lambda."""
    return transform(array(value), body)[0]
