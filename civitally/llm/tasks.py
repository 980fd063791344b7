"""Stream rows and groups through Python functions to keep per-task memory usage low."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civitally.functions import ColumnOrName

Rows = Iterable[tuple]

_MAX_BATCH_ROWS = 256
_MAX_BATCH_BYTES = 16 << 20


def map_rows(df: DataFrame, func: Callable[[Rows], Rows], schema: str) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of tuples, transferred in Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for results in _batch_rows(func(_batches_to_tuples(batches))):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*results), arrow_schema)
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, Rows], Rows],
    schema: str,
    order: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Call ``func`` with each group's key and an iterator of its rows, sorted by ``order``.

    The rows exclude the key columns. Small groups share an Arrow batch, and a large group is never
    fully loaded unless ``func`` materializes it. Callers must keep groups small enough for one task.
    """
    n_keys = len(keys)

    def process_groups(rows: Rows) -> Rows:
        for key, group in groupby(rows, lambda row: row[:n_keys]):
            yield from func(key, (row[n_keys:] for row in group))

    value_columns = [name for name in df.columns if name not in keys]
    partitioned_df = (
        df.select(*keys, *value_columns)
        .repartition(*keys)
        .sortWithinPartitions(*keys, *order)
    )
    return map_rows(partitioned_df, process_groups, schema)


def chunked(items: Iterable, size: int = _MAX_BATCH_ROWS) -> Iterator[list]:
    """Yield consecutive lists of at most ``size`` items."""
    items = iter(items)
    while chunk := list(islice(items, size)):
        yield chunk


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker caches its copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Unpickles as the wrapped object, shipping its class via cloudpickle like a task closure."""

    def __init__(self, model: object):
        self._model = model

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self._model),)


def _batch_rows(rows: Rows) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(map(sys.getsizeof, row))
        if len(batch) == _MAX_BATCH_ROWS or batch_bytes >= _MAX_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _batches_to_tuples(batches: Iterable[pa.RecordBatch]) -> Rows:
    for batch in batches:
        for start in range(0, batch.num_rows, _MAX_BATCH_ROWS):
            columns = batch.slice(start, _MAX_BATCH_ROWS).columns
            yield from zip(*(column.to_pylist() for column in columns))
