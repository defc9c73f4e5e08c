"""Inputs: typed reads of the monthly delivery tables and their normalisation."""

from tolk.sources.tables import INPUT_SCHEMAS, MissingInputError, Sources, load_sources

__all__ = ["INPUT_SCHEMAS", "MissingInputError", "Sources", "load_sources"]
