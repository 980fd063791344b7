"""Column expressions for periods, text and null-aware aggregates. All run natively in the JVM."""

from pyspark.sql import Column

ColumnOrName = Column | str
