"""Exact lags, leads and running aggregates over skewed groups.

A window function processes each group in a single task, which adaptive query execution cannot
split. This module samples the data to detect skewed groups and range-partitions them into pieces
along their sort order. Each piece is windowed in its own task, and only boundary rows or subtotals
are exchanged between pieces. Sampling affects the partitioning, never the result. Without skewed
groups, the plan is a single ordinary window.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    desc_nulls_first,
    explode,
    from_json,
    get,
    greatest,
    isnull,
    lead,
    least,
    lit,
    rand,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillwatch.frames import union_all
from tillwatch.session import rows_per_task
from tillwatch.storage.scratch import materialize

# More pieces per shuffle partition than this would not improve load balancing.
PIECES_PER_PARTITION = 8
MIN_PIECE_BUDGET = 8192
SAMPLES_PER_PIECE = 16

_SEED = 20240115
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

Shift = tuple[str, int]


@dataclass(frozen=True)
class OrderedGroups:
    """A skew-aware window partitioned by ``keys`` and sorted by ``order`` (ascending, nulls last).

    Rows that tie on all sort columns must be interchangeable in the columns that are shifted or
    accumulated. ``is_large`` selects the rows of skewed groups, and ``cuts`` holds the split points
    as the levels of a binary search tree. The split points are literals, so they are deterministic
    across task retries.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_large: Column | None = None
    position: Column | None = None
    cuts: tuple[Column, ...] = ()

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Sample ``df`` to detect skewed groups and choose their split points.

        The result is exact for any DataFrame with these columns, and balanced for those distributed
        like ``df``. Prefer measuring a plain scan and applying the result after joins and filters.
        """
        limit = rows_per_task(df.sparkSession)
        group_hash = xxhash64(*keys)
        group_sizes = _estimate_large_group_sizes(df.select(*keys), group_hash, limit)
        if not group_sizes:
            return cls(tuple(keys), tuple(order))
        is_large = group_hash.isin(list(group_sizes))
        parts = [
            group_hash,
            *[part for name in order for part in (isnull(name), col(name))],
        ]
        position = struct(
            *[part.alias(f"part{index}") for index, part in enumerate(parts)]
        )
        row_count = sum(group_sizes.values())
        num_pieces = min(_piece_budget(df), int(2 * row_count / limit))
        splits = _pick_split_points(
            df.filter(is_large).select(position.alias("at")), row_count, num_pieces
        )
        return cls(tuple(keys), tuple(order), is_large, position, splits)

    @property
    def is_split(self) -> bool:
        """Whether any group is split across multiple tasks."""
        return self.is_large is not None

    def then_by(self, *columns: str) -> "OrderedGroups":
        """Return a copy with extra tie-breaker columns and the same groups and split points."""
        return replace(self, order=self.order + columns)

    def with_piece(self, df: DataFrame) -> DataFrame:
        """Add a ``_piece`` index, non-decreasing in sort order and null for unskewed groups."""
        piece = col("_piece")
        df = df.withColumns(
            {"_position": self.position, "_piece": when(self.is_large, 0)}
        )
        for level in self.cuts:
            is_right_child = coalesce(get(level, piece) <= col("_position"), lit(False))
            df = df.withColumn("_piece", 2 * piece + is_right_child.cast("int"))
        return df.drop("_position")

    def shift(self, df: DataFrame, **shifts: Shift) -> DataFrame:
        """Add lags or leads given as ``name=(column, offset)``: -1 is the prior row, 1 the next."""
        if not self.is_split:
            return df.withColumns(_lead_lag_columns(self._window(), shifts))
        return self._shift_pieces(df, df.filter(self.is_large), shifts)

    def shift_folding_copies(self, df: DataFrame, **shifts: Shift) -> DataFrame:
        """Apply ``shift`` to heavily duplicated data, adding each row's count as ``copies``.

        Split points cannot separate identical rows, so duplicates in skewed groups are collapsed
        into one row before the shuffle. Other groups are not deduplicated, so use this only when
        downstream logic accounts for ``copies``.
        """
        single_rows = df.withColumn("copies", lit(1).cast("bigint"))
        if not self.is_split:
            return self.shift(single_rows, **shifts)
        deduped_df = (
            df.filter(self.is_large)
            .groupBy(*df.columns)
            .agg(F.count("*").alias("copies"))
        )
        skewed_df = materialize(deduped_df, "folded")
        return self._shift_pieces(
            single_rows.filter(~self.is_large).union(skewed_df), skewed_df, shifts
        )

    def lag_every_copy(self, df: DataFrame, **lags: Shift) -> DataFrame:
        """Add lag columns to heavily duplicated data, with the same result as ``shift``.

        Duplicates are collapsed for the window only, then expanded with their correct lag values.
        """
        if not self.is_split:
            return self.shift(df, **lags)
        steps = range(1, 1 - min(offset for _, offset in lags.values()))
        columns = sorted({"copies", *(column for column, _ in lags.values())})
        helper_lags = {
            f"_{name}_{step}": (name, -step) for name in columns for step in steps
        }

        def resolve_lag(column: str, offset: int) -> Column:
            preceding_count = col("_copy")
            value = when(preceding_count >= -offset, col(column))
            for step in range(1, 1 - offset):
                preceding_count += col(f"_copies_{step}")
                value = value.when(preceding_count >= -offset, col(f"_{column}_{step}"))
            return value

        limit = rows_per_task(df.sparkSession)
        last_index = col("copies") - 1
        chunk_indices = sequence("_first", least(col("_first") + limit - 1, last_index))
        return (
            self.shift_folding_copies(df, **helper_lags)
            .withColumn("_first", explode(sequence(lit(0), last_index, lit(limit))))
            .repartition(*df.columns, "_first")
            .withColumn("_copy", explode(chunk_indices))
            .select(
                *df.columns,
                *[resolve_lag(*lag).alias(name) for name, lag in lags.items()],
            )
        )

    def accumulate(
        self,
        df: DataFrame,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running ``sums`` and ``maxima`` of non-null values, up to and including each row."""
        sums = {name: coalesce(value, lit(0)) for name, value in (sums or {}).items()}
        maxima = dict(maxima or {})
        df = df.withColumns(sums | maxima)
        aggregates = {name: F.sum(name) for name in sums} | {
            name: F.max(name) for name in maxima
        }

        def build_running_aggs(window: WindowSpec, frame_end: int) -> dict[str, Column]:
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return {
                name: aggregate.over(frame) for name, aggregate in aggregates.items()
            }

        if not self.is_split:
            return df.withColumns(build_running_aggs(self._window(), 0))

        df = self.with_piece(df)
        piece_id = struct(*self.keys, "_piece")
        prefix_df = (
            df.filter(self.is_large)
            .groupBy(*self.keys, "_piece")
            .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
            .withColumns(
                build_running_aggs(Window.partitionBy(*self.keys).orderBy("_piece"), -1)
            )
            .select(piece_id.alias("_piece_id"), struct(*aggregates).alias("_before"))
        )
        prefix = col("_before")
        return (
            df.withColumns(build_running_aggs(self._window("_piece"), 0))
            # Safe to broadcast: one row per piece, and the piece budget caps groups and splits.
            .join(broadcast(prefix_df), piece_id == col("_piece_id"), "left")
            .withColumns(
                {name: col(name) + coalesce(prefix[name], lit(0)) for name in sums}
            )
            .withColumns({name: greatest(name, prefix[name]) for name in maxima})
            .drop("_piece", "_piece_id", "_before")
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        order = [asc_nulls_last(name) for name in self.order]
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*order)

    def _shift_pieces(
        self, df: DataFrame, skewed_df: DataFrame, shifts: Mapping[str, Shift]
    ) -> DataFrame:
        """Shift unskewed groups and pieces in one window, padding pieces with adjacent rows."""
        offsets = [0, *(offset for _, offset in shifts.values())]
        boundary_dfs = [
            self._borrowed(skewed_df, bound)
            for bound in (min(offsets), max(offsets))
            if bound
        ]
        overlap_df = materialize(union_all(boundary_dfs), "piece-edges").withColumn(
            "_is_own", lit(False)
        )
        return (
            self.with_piece(df)
            .withColumn("_is_own", lit(True))
            .unionByName(overlap_df)
            .withColumns(_lead_lag_columns(self._window("_piece"), shifts))
            .filter("_is_own")
            .drop("_piece", "_is_own")
        )

    def _borrowed(self, skewed_df: DataFrame, offset: int) -> DataFrame:
        """Return the rows that each ``_piece`` needs from others for shifts up to ``offset``."""
        direction = asc_nulls_last if offset > 0 else desc_nulls_first
        piece_window = Window.partitionBy(*self.keys, "_piece").orderBy(
            *map(direction, self.order)
        )
        group_window = Window.partitionBy(*self.keys).orderBy(
            direction("_piece"), "_depth"
        )
        target_pieces = [
            F.lag("_piece", step).over(group_window)
            for step in range(1, abs(offset) + 1)
        ]
        return (
            self.with_piece(skewed_df)
            .withColumn("_depth", row_number().over(piece_window))
            .filter(col("_depth") <= abs(offset))
            .withColumn(
                "_to", array_except(array(*target_pieces), array("_piece", lit(None)))
            )
            .withColumn("_piece", explode("_to"))
            .drop("_depth", "_to")
        )


def _piece_budget(df: DataFrame) -> int:
    """Return the cap on both the number of groups to split and the number of split points.

    Any group excluded by this cap is much smaller than an average shuffle partition.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(MIN_PIECE_BUDGET, PIECES_PER_PARTITION * num_partitions)


def _lead_lag_columns(
    window: WindowSpec, shifts: Mapping[str, Shift]
) -> dict[str, Column]:
    return {
        name: (lead(column, offset) if offset > 0 else F.lag(column, -offset)).over(
            window
        )
        for name, (column, offset) in shifts.items()
    }


def _estimate_large_group_sizes(
    df: DataFrame, group_hash: Column, limit: int
) -> dict[int, float]:
    """Estimate the row counts of groups with more than ``limit`` rows."""
    fraction = min(1.0, 4 * SAMPLES_PER_PIECE / limit)
    counts = df.sample(fraction, _SEED).groupBy(group_hash).count()
    large_groups = counts.filter(col("count") > fraction * limit).orderBy(desc("count"))
    return {
        key: count / fraction for key, count in large_groups.take(_piece_budget(df))
    }


def _pick_split_points(
    positions: DataFrame, row_count: float, num_pieces: int
) -> tuple[Column, ...]:
    """Return approximate quantiles of ``at`` as one literal array per binary search tree level."""
    fraction = min(1.0, num_pieces * SAMPLES_PER_PIECE / row_count)
    sampled_df = positions.sample(fraction, _SEED).orderBy(rand(_SEED))
    capped_df = sampled_df.limit(_piece_budget(positions) * SAMPLES_PER_PIECE)
    sorted_df = capped_df.agg(sort_array(collect_list("at")))
    serialized = transform(
        "sample", lambda position: to_json(position, _LOSSLESS_JSON_OPTIONS)
    )
    sample = sorted_df.toDF("sample").select(serialized).first()[0]
    step = max(ceil(len(sample) / num_pieces), 1)
    splits = sample[step::step]
    schema = ArrayType(positions.schema["at"].dataType)
    strides = [1 << bit for bit in reversed(range(len(splits).bit_length()))]
    levels = [",".join(splits[stride - 1 :: 2 * stride]) for stride in strides]
    return tuple(
        from_json(lit(f"[{level}]"), schema, _LOSSLESS_JSON_OPTIONS) for level in levels
    )
