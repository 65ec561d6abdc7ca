"""Column expressions used across the curation: lenient casts, text tests, time parsing, keys.

Everything here builds plain Spark SQL expressions, so it runs inside whole-stage code
generation on the executors; no Python runs per row.
"""

from curata.functions.casts import lenient_float, lenient_int, trim_controls
from curata.functions.files import batch_month_from_key, file_kind, is_readable_csv
from curata.functions.text import is_missing, is_present, normalise_code, uprn_form
from curata.functions.time import parse_lodged

__all__ = [
    "batch_month_from_key",
    "file_kind",
    "is_missing",
    "is_present",
    "is_readable_csv",
    "lenient_float",
    "lenient_int",
    "normalise_code",
    "parse_lodged",
    "trim_controls",
    "uprn_form",
]
