"""Readers with declared schemas and writers that protect their inputs."""

from tessera.sources.sinks import UnsafeWriteError, snapshot, write_table
from tessera.sources.tables import SCHEMAS, Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table", "write_table", "snapshot", "UnsafeWriteError"]
