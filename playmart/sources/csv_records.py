"""Parse CSV files with a header and one record per line.

Fields are mapped by position. A double-quoted field may contain commas and doubled quotes, a backslash
is a literal character, whitespace is preserved, and an empty field is null. Spark's CSV reader is avoided
because it pads short lines and repairs unclosed quotes, which would load truncated lines as complete records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat,
    get,
    isnotnull,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

from playmart.functions.text import is_blank
from playmart.sources.lines import CSV_EXTENSIONS, is_data_file
from playmart.sources.records import convert_fields, evaluate_once
from playmart.specs import Field

# Matches one field and its trailing comma, anchored to the end of the previous match.
_CELL_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'


def parse_csv(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse the lines of the CSV data files, skipping headers and blank lines."""
    line = col("line_text")
    record_lines = lines.filter(
        is_data_file(CSV_EXTENSIONS) & (col("line_no") != 1) & ~is_blank(line)
    )
    cells = regexp_extract_all(concat(line, lit(",")), lit(_CELL_PATTERN), 1)
    split_df = record_lines.withColumn("_cells", evaluate_once(cells))
    well_formed = (array_size("_cells") == len(fields)) & (
        array_join("_cells", ",") == line
    )
    unquoted_df = split_df.withColumn(
        "_texts", evaluate_once(when(well_formed, transform("_cells", _unquote_cell)))
    )
    raw_values = {
        field: get("_texts", position) for position, field in enumerate(fields)
    }
    return convert_fields(unquoted_df, isnotnull("_texts"), raw_values)


def _unquote_cell(cell: Column) -> Column:
    content = substring(cell, 2, length(cell) - 2)
    unquoted = when(cell != '""', replace(content, lit('""'), lit('"')))
    return when(cell.startswith('"'), unquoted).when(octet_length(cell) > 0, cell)
