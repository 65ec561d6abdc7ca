"""Sources: the landing listing, file classification, CSV record scans and header checks."""

from curata.sources.listing import (
    classify_files,
    inventory,
    landing_listing,
    list_directory,
    readable_csv_objects,
)

__all__ = [
    "classify_files",
    "inventory",
    "landing_listing",
    "list_directory",
    "readable_csv_objects",
]
