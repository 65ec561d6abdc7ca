"""Composed plans: the curation transform and the directory-to-tables job built from it."""

from curata.plans.curation import CurationSpec, clean_and_split, curated_columns

__all__ = ["CurationSpec", "clean_and_split", "curated_columns"]
