"""Readers and writers: Parquet tables, text files as line tables, labelled CSV."""

from namewatch.sources.tables import read_table
from namewatch.sources.lines import lines_under, read_text_lines, strip_cr
from namewatch.sources.labeled import (
    parse_labeled_lenient,
    parse_labeled_strict,
    parse_score_names,
    validate_labeled_rows,
)

__all__ = [
    "lines_under",
    "parse_labeled_lenient",
    "parse_labeled_strict",
    "parse_score_names",
    "read_table",
    "read_text_lines",
    "strip_cr",
    "validate_labeled_rows",
]
