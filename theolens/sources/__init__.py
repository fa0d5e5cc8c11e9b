"""Declared schemas, readers and sinks for the CRM tables."""

from theolens.sources.schemas import SCHEMAS
from theolens.sources.tables import Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
