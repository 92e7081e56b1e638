"""Skew-resistant window features that never send an entire hot key to a single task.

Features with the same leading key column share one shuffle. Non-hot keys are not split and use
regular windows. Hot keys are split into slices (see `slices`), and the state each slice needs from
the key's other slices is precomputed by map-side aggregation of the hot rows only. That state goes
through the same shuffle as extra *carry rows*, one per key and slice, which are dropped after the
windows are evaluated. This avoids a join back to the input, regardless of the number of features.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from clickmill.operators.chunks import Chunk, Kernel, map_chunks
from clickmill.operators.lookup import Lookup, attach, null_safe_join
from clickmill.operators.slices import SLICE, Slices, is_small
from clickmill.session import map_concurrently
from clickmill.sources.dataset import require_columns
from clickmill.sources.scratch import materialize

# True on input rows and null on carry rows.
IS_INPUT = "_is_input"


@dataclass(frozen=True, kw_only=True)
class Feature(ABC):
    """A named column computed over rows partitioned by `keys`. `order` defines a total ordering."""

    name: str
    keys: tuple[str, ...]
    order: tuple[str, ...]
    target: str | None = None

    @property
    def grain(self) -> tuple[str, ...]:
        """The columns that carry rows are keyed by."""
        return self.keys

    @property
    def inputs(self) -> set[str]:
        """All columns that the feature reads."""
        return {*self.grain, *self.order, self.target} - {None}

    @property
    def value(self) -> Column:
        """The target column, or 1 for a feature that counts rows."""
        return F.col(self.target) if self.target else F.lit(1)

    def named(self, name: str) -> Self:
        """Return a copy of the feature with the given name."""
        return replace(self, name=name)

    def within(self, *columns: str) -> Self:
        """Return a copy of the feature that is also partitioned by `columns`, such as a fold."""
        return replace(self, keys=(*self.keys, *columns))

    def kernel(self, schema: StructType) -> Kernel | None:
        """Return the vectorized kernel for `schema`, if any. Its output is passed to `finished`."""
        return None

    def finished(self, value: Column) -> Column:
        """Convert the intermediate result for the key's rows into the final feature value."""
        return value


class OrderedFeature(Feature):
    """A feature that depends on the row order within each key."""

    @abstractmethod
    def summary(self) -> Column:
        """Return the per-slice partial aggregate that the key's other slices depend on."""

    @abstractmethod
    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Return the state carried into a slice, from an ordered window on its key's summaries."""

    @abstractmethod
    def column(self, window: WindowSpec, carried: Column | None) -> Column:
        """Build the feature over an ordered window. `carried` is None if no key is split."""


class GroupFeature(Feature):
    """A feature with one value per `grain`."""

    @property
    def by_lookup(self) -> bool:
        """Whether to use an aggregation and lookup join instead of shuffling rows for a window."""
        return False

    @property
    def ignores_repeats(self) -> bool:
        """Whether values are deduplicated within each group before being passed to `column`."""
        return False

    def aggregate(self) -> Column | None:
        """Return the feature as an aggregate with bounded state, or None if unsupported."""
        return None

    def summary(self) -> Column | None:
        """Return a per-slice partial aggregate for `merge` to combine, or None if unsupported."""
        return None

    def merge(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Merge partial aggregates into the feature, over a window on all the group's summaries."""
        raise NotImplementedError

    def table(self, rows: DataFrame) -> DataFrame:
        """Compute the feature per grain without shuffling all rows of a group to one task."""
        return rows.groupBy(*self.grain).agg(self.aggregate().alias(self.name))

    @abstractmethod
    def column(self, window: WindowSpec, value: Column, is_integral: bool) -> Column:
        """Build the feature over a window that contains all rows of a non-hot key."""


def add_features(
    rows: DataFrame, features: Sequence[Feature], vectorized: bool = False
) -> DataFrame:
    """Append one column per feature, preserving all rows.

    List each key's most selective column first, as in (ip, app): features are grouped by it.
    Set `vectorized` when there are many different keys: a large table is then sorted once per
    shuffle rather than once per key (see `chunks`), with the same result. This mode supports
    lag/lead values, counts and means of integral columns. Drop unused columns first, as it
    prevents Spark's column pruning.
    """
    names = [feature.name for feature in features]
    columns = [*rows.columns, *names]
    if len(set(columns)) < len(columns):
        raise ValueError(f"feature names must be new and distinct: {', '.join(names)}")
    require_columns(rows.columns, _inputs(features), "the table")

    lookup_features = [
        f for f in features if isinstance(f, GroupFeature) and f.by_lookup
    ]
    shuffle_groups = _group_by_shuffle_keys(
        [f for f in features if f not in lookup_features]
    )
    n_rows = rows.count() if shuffle_groups else 0
    vectorized = vectorized and not is_small(rows.sparkSession, n_rows)

    def plan_group(group: Sequence[Feature]) -> Lookup | Slices:
        if group[0] in lookup_features:
            return Lookup.computed(
                aggregate_group_features(rows, group), group[0].grain
            )
        return Slices.plan(rows, get_shared_keys(group), group[0].order, n_rows)

    plans = map_concurrently(
        rows.sparkSession,
        plan_group,
        [*shuffle_groups, *_group_by_grain(lookup_features).values()],
    )
    lookups = plans[len(shuffle_groups) :]
    result_df = attach(rows, *[lookup for lookup in lookups if not lookup.is_small])
    for group, slices in zip(shuffle_groups, plans):
        result_df = add_sliced_features(
            result_df, group, slices, rows, vectorized
        ).drop(SLICE)
    return attach(result_df, *[lookup for lookup in lookups if lookup.is_small]).select(
        *columns
    )


def add_sliced_features(
    rows: DataFrame,
    features: Sequence[Feature],
    slices: Slices,
    source: DataFrame | None = None,
    vectorized: bool = False,
) -> DataFrame:
    """Append features in a single shuffle. Each feature's keys must include `slices.keys`.

    If any key is hot, the result keeps the slice column and the partitioning of `Slices.spread`.
    Without keys, partition i holds slice i, so the result is globally sorted. Carry rows are
    derived from `source` if given, which must contain the same rows but be cheaper to scan.
    """
    df = rows.withColumn(IS_INPUT, F.lit(True))
    shared = list(slices.keys)
    vectorized = vectorized and all(_has_kernel(rows, feature) for feature in features)
    if slices.any_hot:
        hot_df = (rows if source is None else source).filter(slices.is_hot)
        hot_df = slices.assign(hot_df.select(*sorted(_inputs(features))))
        df = slices.assign(df)
        for carry_df in _build_all_carry_rows(hot_df, features, slices, vectorized):
            df = df.unionByName(carry_df, allowMissingColumns=True)
        shared.append(SLICE)
    if vectorized:
        return _add_vectorized_features(
            slices.spread(df), features, shared, slices.order
        )
    return (
        _add_window_features(slices.spread(df), features, shared)
        .filter(IS_INPUT)
        .drop(IS_INPUT)
    )


def get_shared_keys(features: Sequence[Feature]) -> list[str]:
    """Return the key columns common to all features."""
    return [
        key
        for key in features[0].keys
        if all(key in feature.keys for feature in features)
    ]


def aggregate_group_features(
    rows: DataFrame, features: Sequence[GroupFeature]
) -> DataFrame:
    """Return one row per group with the given features, which must have the same grain."""
    grain = features[0].grain
    aggregates = {feature: feature.aggregate() for feature in features}
    tables = [
        feature.table(rows) for feature, column in aggregates.items() if column is None
    ]
    agg_exprs = [
        column.alias(f.name) for f, column in aggregates.items() if column is not None
    ]
    if agg_exprs:
        tables.append(rows.groupBy(*grain).agg(*agg_exprs))
    return reduce(lambda left, right: null_safe_join(left, right, grain), tables)


def whole(window: WindowSpec) -> WindowSpec:
    """Return the window with an unbounded frame covering the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def slice_summary_window(keys: Sequence[str]) -> WindowSpec:
    """Return an ordered window over a key's summaries, bounded to one row per slice."""
    # Without keys, the summaries form one small partition. An always-true partition expression
    # avoids Spark's "No Partition Defined" warning.
    return Window.partitionBy(*keys or [F.col(SLICE) >= 0]).orderBy(SLICE)


def is_integral(rows: DataFrame, target: str | None) -> bool:
    """Return whether the target is an integer column, so sums are exact. None means a row count."""
    return target is None or dict(rows.dtypes)[target] in (
        "tinyint",
        "smallint",
        "int",
        "bigint",
    )


def _inputs(features: Sequence[Feature]) -> set[str]:
    return {name for feature in features for name in feature.inputs}


def _group_by_grain(
    features: Sequence[Feature],
) -> dict[tuple[str, ...], list[Feature]]:
    features_by_grain = defaultdict(list)
    for feature in features:
        features_by_grain[tuple(sorted(feature.grain))].append(feature)
    return features_by_grain


def _group_by_shuffle_keys(features: Sequence[Feature]) -> list[list[Feature]]:
    """Group features that can share a shuffle, smallest first to keep shuffled rows narrow."""
    groups = defaultdict(list)
    for feature in sorted(
        features, key=lambda feature: isinstance(feature, GroupFeature)
    ):
        leading_key, order = feature.keys[:1], feature.order
        if isinstance(feature, GroupFeature):
            order = next(
                (group_order for key, group_order in groups if key == leading_key),
                order,
            )
        groups[leading_key, order].append(feature)
    return sorted(groups.values(), key=len)


def _build_all_carry_rows(
    hot_df: DataFrame, features: Sequence[Feature], slices: Slices, vectorized: bool
) -> list[DataFrame]:
    """Build the carry rows for all features, scanning the source of the hot rows once."""
    rollup_features = [
        f for f in features if _is_distinct_count(f) or f.summary() is not None
    ]
    if len(rollup_features) < 2:
        rollup_features = []
    by_grain = _group_by_grain(
        [feature for feature in features if feature not in rollup_features]
    )
    if len(by_grain) + bool(rollup_features) > 1:
        hot_df = materialize(hot_df, "hot-rows")
    carry_dfs = [
        _build_carry_rows(hot_df, grain, group, slices)
        for grain, group in by_grain.items()
    ]
    if rollup_features:
        carry_dfs.append(
            _build_rollup_carry_rows(hot_df, rollup_features, slices, vectorized)
        )
    return carry_dfs


def _is_distinct_count(feature: Feature) -> bool:
    return isinstance(feature, GroupFeature) and feature.ignores_repeats


def _build_rollup_carry_rows(
    hot_df: DataFrame, features: Sequence[Feature], slices: Slices, vectorized: bool
) -> DataFrame:
    """Build carry rows for any number of grains from a single grouping sets aggregation.

    Distinct counts also group by their target, and count each value only in its first slice.
    """
    distinct_features = [feature for feature in features if _is_distinct_count(feature)]
    mergeable_features = [
        feature for feature in features if feature not in distinct_features
    ]
    grains = {frozenset(feature.grain) for feature in features}
    key_sets = grains | {
        frozenset([*feature.grain, feature.target]) for feature in distinct_features
    }
    keys = sorted(frozenset().union(*key_sets))

    def get_grouping_id(names: Collection[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in names
        )

    def restrict_to_grain(feature: Feature, value: Column) -> Column:
        return F.when(F.col("_set") == get_grouping_id(feature.grain), value)

    def build_carry(feature: Feature) -> Column:
        if isinstance(feature, OrderedFeature):
            return restrict_to_grain(
                feature, feature.carry(F.col(feature.name), window)
            )
        return restrict_to_grain(
            feature, feature.merge(F.col(feature.name), whole(window))
        )

    window = slice_summary_window(["_set", *keys])
    grouped = hot_df.groupingSets(
        sorted([SLICE, *sorted(names)] for names in key_sets), SLICE, *keys
    )
    aggregates = [
        feature.summary().alias(feature.name) for feature in mergeable_features
    ]
    summaries_df = grouped.agg(F.grouping_id().alias("_set"), *aggregates)
    if vectorized:
        sets_by_id = {get_grouping_id(names): names for names in key_sets}
        summaries_df = _summarize_slices_vectorized(
            hot_df, mergeable_features, slices, sets_by_id, summaries_df.schema
        )
    carry_df = summaries_df.withColumns(
        {feature.name: build_carry(feature) for feature in mergeable_features}
    )
    if not distinct_features:
        return carry_df.drop("_set")

    def build_record(
        set_id: Column, slice_id: Column, feature_index: int, names: Collection[str]
    ) -> Column:
        key_cols = [F.when(F.lit(key in names), F.col(key)).alias(key) for key in keys]
        tags = (
            set_id.alias("_set"),
            slice_id.alias(SLICE),
            F.lit(feature_index).alias("_vote"),
        )
        return F.struct(*tags, *key_cols)

    is_grain_row = F.col("_set").isin(*map(get_grouping_id, grains))
    records = [
        F.when(is_grain_row, build_record(F.col("_set"), F.col(SLICE), -1, keys))
    ]
    for i, feature in enumerate(distinct_features):
        is_value_row = F.col("_set") == get_grouping_id(
            [*feature.grain, feature.target]
        )
        record = build_record(
            F.lit(get_grouping_id(feature.grain)), F.lit(None), i, feature.grain
        )
        is_first_occurrence = (
            is_value_row & F.col("_is_first") & F.col(feature.target).isNotNull()
        )
        records.append(F.when(is_first_occurrence, record))
    return (
        carry_df.withColumn("_is_first", F.row_number().over(window) == 1)
        .withColumn("_addresses", F.array(*records))
        .select(
            *[feature.name for feature in mergeable_features], F.inline("_addresses")
        )
        .filter(F.col("_set").isNotNull())
        .groupBy("_set", SLICE, *keys)
        .agg(
            *[
                F.max(feature.name).alias(feature.name)
                for feature in mergeable_features
            ],
            *[
                F.count_if(F.col("_vote") == n).alias(f.name)
                for n, f in enumerate(distinct_features)
            ],
        )
        .withColumns(
            {
                f.name: restrict_to_grain(f, F.sum(f.name).over(whole(window)))
                for f in distinct_features
            }
        )
        .filter(F.col(SLICE).isNotNull())
        .drop("_set")
    )


def _build_carry_rows(
    hot_df: DataFrame, grain: Sequence[str], features: Sequence[Feature], slices: Slices
) -> DataFrame:
    """Build one carry row per hot group and slice, with a column named after each feature."""
    ordered_features = [
        feature for feature in features if isinstance(feature, OrderedFeature)
    ]
    group_features = [
        feature for feature in features if isinstance(feature, GroupFeature)
    ]
    if ordered_features:
        window = slice_summary_window(grain)
        carry_df = (
            hot_df.groupBy(*grain, SLICE)
            .agg(
                *[feature.summary().alias(feature.name) for feature in ordered_features]
            )
            .withColumns(
                {f.name: f.carry(F.col(f.name), window) for f in ordered_features}
            )
        )
    elif set(grain) == set(slices.keys):
        # A hot key appears in all of its slices, so no scan is needed to find them.
        return slices.replicate(aggregate_group_features(hot_df, group_features))
    else:
        carry_df = hot_df.select(*grain, SLICE).distinct()
    return (
        null_safe_join(
            carry_df, aggregate_group_features(hot_df, group_features), grain
        )
        if group_features
        else carry_df
    )


def _has_kernel(rows: DataFrame, feature: Feature) -> bool:
    all_integral = all(
        is_integral(rows, name) for name in (*feature.keys, feature.target)
    )
    return all_integral and feature.kernel(rows.schema) is not None


def _summarize_slices_vectorized(
    hot_df: DataFrame,
    features: Sequence[Feature],
    slices: Slices,
    sets_by_id: Mapping[int, frozenset[str]],
    schema: StructType,
) -> DataFrame:
    """Compute summaries per slice and grouping set without duplicating each row for every set."""
    shared = [SLICE, *slices.keys]
    kernels = [(f.name, set(f.grain), f.kernel(hot_df.schema)) for f in features]

    def summarize_batch(batch: pa.RecordBatch) -> Iterator[dict[str, pa.Array]]:
        chunk = Chunk(batch)
        for set_id, keys in sets_by_id.items():
            groups = chunk.groups([*shared, *sorted(keys)])
            first_indices = groups.ends(first=True)
            yield {
                "_set": pa.repeat(set_id, len(first_indices)),
                **{name: batch[name].take(first_indices) for name in (SLICE, *keys)},
                **{
                    name: kernel.summary(groups)
                    for name, grain, kernel in kernels
                    if grain == keys
                },
            }

    return map_chunks(
        slices.spread(hot_df), shared, slices.order, summarize_batch, schema
    )


def _add_vectorized_features(
    rows: DataFrame,
    features: Sequence[Feature],
    shared: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Compute the features over shuffled rows with one sort, and drop the carry rows."""
    kernels = [
        (feature.name, feature.keys, feature.kernel(rows.schema))
        for feature in features
    ]
    group_feature_names = {
        feature.name for feature in features if isinstance(feature, GroupFeature)
    }
    passthrough_schema = rows.drop(
        IS_INPUT, *[feature.name for feature in features]
    ).schema
    feature_fields = [
        StructField(name, kernel.data_type) for name, _, kernel in kernels
    ]

    def compute_batch(batch: pa.RecordBatch) -> Iterator[dict[str, pa.Array]]:
        chunk = Chunk(batch, batch[IS_INPUT].is_valid())
        columns = {name: chunk.rows[name] for name in passthrough_schema.names}
        for name, keys, kernel in kernels:
            groups = chunk.groups([*shared, *sorted(keys)])
            carried = groups.carried(name) if SLICE in shared else None
            columns[name] = kernel.values(groups, carried)
            if carried is not None and name in group_feature_names:
                columns[name] = pc.if_else(
                    pc.less(columns[SLICE], 0), columns[name], carried
                )
        yield columns

    result_df = map_chunks(
        rows,
        shared,
        order,
        compute_batch,
        StructType([*passthrough_schema, *feature_fields]),
    )
    return result_df.withColumns({f.name: f.finished(F.col(f.name)) for f in features})


def _add_window_features(
    rows: DataFrame, features: Sequence[Feature], shared: Sequence[str]
) -> DataFrame:
    """Compute the features over shuffled rows, with one window per distinct set of keys."""
    features_by_keys = defaultdict(list)
    dedup_features = defaultdict(list)
    orders = {}
    for feature in features:
        keys = frozenset([*shared, *feature.keys])
        features_by_keys[keys].append(feature)
        if isinstance(feature, OrderedFeature):
            orders[keys] = feature.order
        elif feature.ignores_repeats:
            dedup_features[keys | {feature.target}].append(feature)

    is_int = {feature.name: is_integral(rows, feature.target) for feature in features}
    for partition_cols in _plan_sort_order(
        {*features_by_keys, *dedup_features}, set(orders), shared
    ):
        keys, window = frozenset(partition_cols), Window.partitionBy(*partition_cols)
        window = window.orderBy(*orders[keys]) if keys in orders else window
        columns = {
            _first_occurrence_name(f): _nullify_duplicates(f.value, window)
            for f in dedup_features[keys]
        }
        for feature in features_by_keys[keys]:
            carried = None
            if SLICE in shared:
                extra_keys = [name for name in feature.grain if name not in keys]
                carry_window = (
                    Window.partitionBy(*partition_cols, *extra_keys)
                    if extra_keys
                    else window
                )
                carried = F.max(feature.name).over(whole(carry_window))
            columns[feature.name] = _build_feature_column(
                feature, window, carried, is_int[feature.name]
            )
        rows = rows.withColumns(columns).drop(
            *map(_first_occurrence_name, features_by_keys[keys])
        )
    return rows


def _build_feature_column(
    feature: Feature, window: WindowSpec, carried: Column | None, is_int: bool
) -> Column:
    if isinstance(feature, OrderedFeature):
        return feature.column(window, carried)
    value = (
        F.col(_first_occurrence_name(feature))
        if feature.ignores_repeats
        else feature.value
    )
    if carried is None:
        return feature.column(window, value, is_int)
    is_unsplit = F.col(SLICE) < 0
    window_value = feature.column(window, F.when(is_unsplit, value), is_int)
    return F.when(is_unsplit, window_value).otherwise(carried)


def _first_occurrence_name(feature: Feature) -> str:
    return f"_once_{feature.name}"


def _nullify_duplicates(value: Column, value_window: WindowSpec) -> Column:
    """Keep the first occurrence in each partition of equal values and set the rest to null."""
    running_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.when(F.count_if(value.isNotNull()).over(running_window) == 1, value)


def _plan_sort_order(
    key_sets: set[frozenset[str]],
    ordered_key_sets: set[frozenset[str]],
    shared: Sequence[str],
) -> list[tuple[str, ...]]:
    """Return partition columns for each key set, supersets first, ordered to reuse sorts.

    Rows sorted by (ip, day, hour) are also sorted by (ip, day), so where possible a key set with
    no row ordering directly follows a superset and forms a prefix of that superset's columns.
    """
    chains = []
    for keys in sorted(key_sets, key=lambda keys: (-len(keys), sorted(keys))):
        superset_chains = [chain for chain in chains if keys < chain[0]]
        if (
            keys not in ordered_key_sets
            and superset_chains
            and keys < superset_chains[-1][-1]
        ):
            superset_chains[-1].append(keys)
        else:
            chains.append([keys])
    partition_specs = []
    for chain in chains:
        columns = dict.fromkeys(
            [*shared, *(name for keys in chain[::-1] for name in sorted(keys))]
        )
        partition_specs += [tuple(columns)[: len(keys)] for keys in chain]
    return partition_specs
