"""Table operators of the curation, each a function from DataFrame to DataFrame."""

from curata.operators.clean import at_least, cast_columns, non_empty_sources, require_present
from curata.operators.dedup import keep_first, keep_one
from curata.operators.route import route_column, split_by
from curata.operators.union import union_all

__all__ = [
    "at_least",
    "cast_columns",
    "keep_first",
    "keep_one",
    "non_empty_sources",
    "require_present",
    "route_column",
    "split_by",
    "union_all",
]
