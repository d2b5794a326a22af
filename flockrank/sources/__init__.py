"""Readers for the landing tables and uploaded files."""

from flockrank.sources.tables import read_presets, read_table, read_upload_files, read_uploads
from flockrank.sources.routing import format_routing, read_upload_file

__all__ = [
    "format_routing",
    "read_presets",
    "read_table",
    "read_upload_file",
    "read_upload_files",
    "read_uploads",
]
