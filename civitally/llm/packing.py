"""Best-fit bin packing of documents into training sequences, with conflict constraints.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). The pieces are hash-partitioned into shards of bounded size, without grouping by
source or cluster, and each shard is packed in decreasing order of length.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.functions import ColumnOrName
from civitally.llm.columns import as_column, text_or_empty
from civitally.llm.tasks import Rows, map_groups
from civitally.sources.scratch import materialize

_BINS_PER_SHARD = 1 << 24
_PLACEMENT_SCHEMA = "bin_id long, bin_offset int, id long, piece int, start long, length int, source string"


def pack_best_fit(
    documents: DataFrame,
    tokens: ColumnOrName,
    cluster: ColumnOrName,
    source: ColumnOrName = "source",
    id_column: str = "doc_id",
    *,
    capacity: int = 2_048,
    max_sources: int = 4,
    distinct_sources: bool = False,
    shard_pieces: int = 4_096,
) -> DataFrame:
    """Assign each document piece to the fullest bin that has enough space and no conflict.

    A bin holds up to ``capacity`` tokens from at most ``max_sources`` sources, and at most one
    piece per duplicate ``cluster``. ``distinct_sources`` also limits it to one piece per source.

    Returns one row per piece: ``bin_id``, ``bin_offset``, the document's ``id``, the ``piece``
    number, its ``start`` in the document, its ``length`` and its ``source``. Bin ids are unique but
    not consecutive.

    A null cluster never conflicts, and a null source is treated as an empty string. A document with
    a null, zero or negative token count yields one zero-length piece with no bin. Duplicate rows
    are packed once. Pieces of equal length are packed in id order, and ties between bins go to the
    one that reached that fill level first. Rows with a null id are packed normally, empty input
    returns no rows, and other columns are ignored.
    """
    if min(capacity, max_sources) < 1:
        raise ValueError("a bin must have room for a token and a source")
    token_counts = documents.select(
        F.col(id_column).cast("long"),
        F.greatest(as_column(tokens).cast("long"), F.lit(0)),
        text_or_empty(source),
        as_column(cluster).cast("string"),
    )
    token_counts = materialize(
        token_counts.toDF("id", "tokens", "source", "cluster").distinct()
    )
    pieces = token_counts.selectExpr(
        "*",
        f"posexplode(sequence(0, greatest(tokens - 1, 0), {capacity})) AS (piece, start)",
    ).withColumn("length", F.expr(f"int(least(tokens - start, {capacity}))"))
    num_shards = pieces.count() // shard_pieces + 1
    shard = F.pmod(F.xxhash64(*pieces.columns), F.lit(num_shards)).alias("shard")
    return map_groups(
        pieces.select(shard, "id", "piece", "start", "length", "source", "cluster"),
        ["shard"],
        partial(
            _pack_shard,
            rules=_PackingConstraints(capacity, max_sources, distinct_sources),
        ),
        _PLACEMENT_SCHEMA,
        order=[F.desc("length"), "id", "piece", "source", "cluster"],
    )


@dataclass(frozen=True)
class _PackingConstraints:
    capacity: int
    max_sources: int
    distinct_sources: bool


@dataclass(eq=False)
class _Bin:
    """A bin's state. ``sources`` and ``clusters`` are bitmaps over the values seen in the shard."""

    number: int
    room: int
    sources: int = 0
    clusters: int = 0


class _OpenBins:
    """Partially filled bins, ordered by remaining capacity."""

    def __init__(self, rules: _PackingConstraints):
        self._rules = rules
        self._numbers = count()
        self._rooms: list[int] = []
        self._with_room: dict[int, list[_Bin]] = {}

    def place(self, length: int, source_bit: int, cluster_bit: int) -> tuple[int, int]:
        """Add a piece to the best-fitting bin or a new one; return the bin number and offset."""
        best_bin = self._take_tightest(length, source_bit, cluster_bit)
        best_bin = best_bin or _Bin(next(self._numbers), self._rules.capacity)
        offset = self._rules.capacity - best_bin.room
        best_bin.room -= length
        best_bin.sources |= source_bit
        best_bin.clusters |= cluster_bit
        if best_bin.room:
            if best_bin.room not in self._with_room:
                insort(self._rooms, best_bin.room)
            self._with_room.setdefault(best_bin.room, []).append(best_bin)
        return best_bin.number, offset

    def _take_tightest(
        self, length: int, source_bit: int, cluster_bit: int
    ) -> _Bin | None:
        source_conflict_mask = source_bit if self._rules.distinct_sources else 0
        for capacity_index in range(bisect_left(self._rooms, length), len(self._rooms)):
            bins = self._with_room[self._rooms[capacity_index]]
            for position, candidate in enumerate(bins):
                if (
                    candidate.clusters & cluster_bit
                    or candidate.sources & source_conflict_mask
                ):
                    continue
                if (
                    candidate.sources | source_bit
                ).bit_count() <= self._rules.max_sources:
                    if len(bins) == 1:
                        del self._with_room[self._rooms.pop(capacity_index)]
                    return bins.pop(position)
        return None


def _pack_shard(key: tuple, pieces: Rows, rules: _PackingConstraints) -> Rows:
    bins = _OpenBins(rules)
    source_bits = _bit_allocator()
    cluster_bits = _bit_allocator()
    for doc_id, piece, start, length, source, cluster in pieces:
        bin_id = offset = None
        if length:
            cluster_bit = 0 if cluster is None else cluster_bits[cluster]
            bin_number, offset = bins.place(length, source_bits[source], cluster_bit)
            bin_id = key[0] * _BINS_PER_SHARD + bin_number
        yield bin_id, offset, doc_id, piece, start, length, source


def _bit_allocator() -> dict[str, int]:
    """Return a mapping that assigns each key a unique bit on first access."""
    positions = count()
    return defaultdict(lambda: 1 << next(positions))
