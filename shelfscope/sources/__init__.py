"""Readers for exports and writers for published outputs."""

from .exports import (ExportLayout, MissingColumnsError, path_exists, read_catalogue,
                      read_review_shards, read_text_table, required_column_report)

__all__ = [
    "ExportLayout", "MissingColumnsError", "path_exists", "read_catalogue", "read_review_shards",
    "read_text_table", "required_column_report",
    
]
