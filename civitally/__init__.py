"""Performance measures for a city's code-enforcement and permit offices, on Spark."""

from civitally.rules import Rules
from civitally.sources.database import Database
from civitally.sources.records import Records
from civitally.sources.store import StoredTable

__all__ = ["Database", "Records", "Rules", "StoredTable"]
