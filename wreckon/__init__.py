"""Spark jobs that ingest, validate and analyse police records of road crashes."""

from wreckon.sources.catalog import Catalog

__all__ = ["Catalog"]
