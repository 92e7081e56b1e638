"""Target, rare-value, ordinal and one-hot encodings of the logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickmill import defaults
from clickmill.defaults import CATEGORY_COLUMNS, RARE_VALUE_THRESHOLD
from clickmill.encoders.target import (
    TargetEncoder,
    add_empirical_encoding,
    add_target_encodings,
    fit_target_encoders,
)
from clickmill.encoders.vocabulary import (
    Vocabulary,
    declare_categorical,
    embedding_sizes,
)
from clickmill.functions.keys import Keys, key_name
from clickmill.models.tree_inputs import TreeInputs, encoded_name
from clickmill.operators.folds import assign_folds, expanding_folds
from clickmill.operators.log import add_click_hour, add_crosses, split_rows
from clickmill.plans.ingest import read_log
from clickmill.plans.matrix import CATEGORY_INPUTS, build_target_encoded_matrix
from clickmill.plans.network_inputs import (
    store_embedding_inputs,
    store_one_hot_by_type,
    store_one_hot_inputs,
)
from clickmill.queries.common import (
    FOLDS_SQL,
    LOG_SQL,
    select_added_columns,
    crossed_sql,
    lowercase_columns,
    next_click_sql,
    select_per_click,
)
from clickmill.schema import LABEL, TRAIN
from clickmill.session import map_concurrently
from clickmill.sources.dataset import read_input
from clickmill.sources.scratch import create_scratch_folder


def _target_encoded_sql(
    relation: str, split_column: str, key_sets: Sequence[str], scope: str = "1"
) -> str:
    """Return SQL that adds a target encoding per key set to `relation`, fitted on 'train' rows."""
    relation = f"(SELECT *, if({split_column} = 'train', is_attributed, NULL) AS label FROM {relation})"
    for keys in key_sets:
        relation = f"""(
        SELECT * EXCLUDE (n, rate),
               CASE WHEN n > 1000 THEN rate
                    WHEN n > 0 THEN avg(label) FILTER (n <= 1000) OVER (PARTITION BY {scope})
                    ELSE avg(label) OVER (PARTITION BY {scope}) END AS {keys.replace(", ", "_")}_te
        FROM (SELECT *, count(label) OVER key AS n, avg(label) OVER key AS rate FROM {relation}
              WINDOW key AS (PARTITION BY {scope}, {keys})))"""
    return relation


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five target encoders on the training log, save them and apply them to both logs."""
    log = read_log(spark, data_dir)
    folder = create_scratch_folder(spark, "encoders")

    def fit_and_save_encoder(keys: Keys) -> TargetEncoder:
        path = f"{folder}/{key_name(keys)}"
        TargetEncoder.fit(split_rows(log, TRAIN), keys).save(path)
        return TargetEncoder.load(spark, path)

    key_sets = [
        "ip",
        ("ip", "app"),
        ("app", "channel"),
        ("channel", "os"),
        ("app", "os"),
    ]
    encoders = map_concurrently(spark, fit_and_save_encoder, key_sets)
    return select_added_columns(
        log, add_target_encodings(log, encoders, is_training=log.split == TRAIN)
    )


TARGET_ENCODE_SQL = f"""
WITH {LOG_SQL}
SELECT split, row_id, ip_te, ip_app_te, app_channel_te, channel_os_te, app_os_te FROM
{_target_encoded_sql("log", "split", ["ip", "ip, app", "app, channel", "channel, os", "app, os"])}
"""


def target_encode_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and apply target encoders separately in each fold to avoid leaking validation labels."""
    folds = expanding_folds(defaults.CROSS_VALIDATION_BOUNDS)
    folds_df = assign_folds(read_input(spark, data_dir, "train_log"), folds)
    train_df = folds_df.filter(folds_df.role == TRAIN)
    encoders = fit_target_encoders(train_df, ["ip", ("app", "channel")], scope="fold")
    encoded_columns = [encoder.name for encoder in encoders]
    encoded_df = add_target_encodings(
        folds_df, encoders, is_training=folds_df.role == TRAIN
    )
    return encoded_df.select("fold", "role", "row_id", *encoded_columns)


TARGET_ENCODE_FOLDS_SQL = f"""
WITH {FOLDS_SQL}
SELECT fold, role, row_id, ip_te, app_channel_te
FROM {_target_encoded_sql("folds", "role", ["ip", "app, channel"], scope="fold")}
"""


def empirical_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each (app, channel) by its conversion rate, weighted by its share of training rows."""
    log = read_log(spark, data_dir)
    return select_added_columns(
        log, add_empirical_encoding(log, split_rows(log, TRAIN), ("app", "channel"))
    )


EMPIRICAL_ENCODE_SQL = f"""
WITH {LOG_SQL}, parts AS (
    SELECT *, count(is_attributed) OVER key / count(is_attributed) OVER () AS c,
           avg(is_attributed) OVER key AS rate, avg(is_attributed) OVER () AS prior
    FROM log WINDOW key AS (PARTITION BY app, channel)
)
SELECT split, row_id, c * rate + (1 - c) + prior AS app_channel_te,
       c * rate + (1 - c) * prior AS app_channel_te_convex
FROM parts WHERE rate IS NOT NULL
"""


def encoded_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven-input matrix of target encodings, a next-click gap and two group counts."""
    return lowercase_columns(build_target_encoded_matrix(read_log(spark, data_dir)))


ENCODED_MATRIX_SQL = f"""
WITH {LOG_SQL}
SELECT split, row_id, ip_te, app_channel_te, device_os_te, app_os_te,
       {next_click_sql("ip, app, device, os")} AS nextclick,
       count(channel) OVER (PARTITION BY ip, day, hour) AS ip_day_hour_channel_count,
       count(DISTINCT app) OVER (PARTITION BY ip) AS ip_app_nunique
FROM {_target_encoded_sql("log", "split", ["ip", "app, channel", "device, os", "app, os"])}
"""

_KEPT_OR_POOLED_SQL = ", ".join(
    f"""if({name} IN (SELECT {name} FROM log WHERE split = 'train'
                      GROUP BY {name} HAVING count({name}) > 100), {name}, -1) AS {name}"""
    for name in CATEGORY_COLUMNS
)
_POOLED_SQL = f"pooled AS (SELECT split, row_id, {_KEPT_OR_POOLED_SQL} FROM log)"


def _ordinal_encoded_sql(relation: str, columns: Sequence[str]) -> str:
    """Return SQL that ordinal-encodes each column using its sorted distinct training values."""
    index_exprs, joins = [], []
    for name in columns:
        index_type = "BIGINT" if name == "ip" else "INT"
        index_exprs.append(f"coalesce({name}_index, -1)::{index_type} AS {name}")
        joins.append(f"""
        LEFT JOIN (SELECT DISTINCT {name}, dense_rank() OVER (ORDER BY {name}) - 1 AS {name}_index
                   FROM {relation} WHERE split = 'train') USING ({name})""")
    return f"SELECT split, row_id, {', '.join(index_exprs)} FROM {relation} {''.join(joins)}"


def _one_hot_indices_sql(relation: str) -> str:
    """Return SQL for each row's active one-hot index per categorical column."""
    index_exprs, offset = [], "0"
    for name in CATEGORY_COLUMNS:
        index_expr = f"{offset} + dense_rank() OVER (ORDER BY {name}) - 1"
        index_exprs.append(
            f"if({name} IS NULL, NULL, {index_expr})::INT AS {name}_slot"
        )
        offset += f" + (SELECT count(DISTINCT {name}) FROM {relation})"
    return f"SELECT split, row_id, {', '.join(index_exprs)}, ({offset})::INT AS width FROM {relation}"


def collapse_rare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace categorical values that are rare or unseen in training with -1 in both logs."""
    clicks_df = add_click_hour(read_log(spark, data_dir))
    vocabulary = Vocabulary.fit(
        split_rows(clicks_df, TRAIN), CATEGORY_COLUMNS, RARE_VALUE_THRESHOLD
    )
    return select_per_click(vocabulary.collapse(clicks_df), *CATEGORY_COLUMNS)


COLLAPSE_RARE_SQL = f"WITH {LOG_SQL}, {_POOLED_SQL} SELECT * FROM pooled"


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode `ip` and the categorical columns as dense indices fitted on the training log."""
    clicks_df = add_click_hour(read_log(spark, data_dir))
    columns = ["ip", *CATEGORY_COLUMNS]
    return select_per_click(
        Vocabulary.fit(split_rows(clicks_df, TRAIN), columns).encode(clicks_df),
        *columns,
    )


ORDINAL_ENCODE_SQL = (
    f"WITH {LOG_SQL} {_ordinal_encoded_sql('log', ['ip', *CATEGORY_COLUMNS])}"
)


def mark_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode both logs' categories for boosted trees: one level per training value, otherwise 0."""
    log = read_log(spark, data_dir)
    tree_inputs = TreeInputs.fit(
        split_rows(log, TRAIN), CATEGORY_INPUTS, CATEGORY_INPUTS
    )
    rename_map = {encoded_name(name): f"{name}_level" for name in CATEGORY_INPUTS}
    return select_added_columns(
        log, tree_inputs.encode(log).withColumnsRenamed(rename_map)
    )


_LEVEL_JOINS_SQL = "".join(f"""
    LEFT JOIN (SELECT {name}, row_number() OVER (ORDER BY {name}) AS {name}_rank
               FROM log WHERE split = 'train' AND {name} IS NOT NULL
               GROUP BY {name}) USING ({name})""" for name in CATEGORY_INPUTS)
_LEVELS_SQL = ", ".join(
    f"coalesce({n}_rank, 0)::INT AS {n}_level" for n in CATEGORY_INPUTS
)

MARK_CATEGORICAL_SQL = f"""
WITH {LOG_SQL} SELECT split, row_id, {_LEVELS_SQL} FROM log {_LEVEL_JOINS_SQL}
"""


def embedding_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare both logs for an embedding network: pool rare values, then ordinal-encode."""
    clicks_df, _ = store_embedding_inputs(
        read_log(spark, data_dir), create_scratch_folder(spark, "inputs")
    )
    return select_per_click(clicks_df, *CATEGORY_COLUMNS)


EMBEDDING_INPUTS_SQL = (
    f"WITH {LOG_SQL}, {_POOLED_SQL} {_ordinal_encoded_sql('pooled', CATEGORY_COLUMNS)}"
)


def embedding_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the embedding table size for each categorical column."""
    train_df = add_click_hour(read_input(spark, data_dir, "train_log"))
    return embedding_sizes(train_df, defaults.EMBEDDING_WIDTHS, RARE_VALUE_THRESHOLD)


EMBEDDING_SPEC_SQL = f"WITH {LOG_SQL}, {_POOLED_SQL}" + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name,
           (SELECT count(DISTINCT {name}) FROM log WHERE split = 'train') AS cardinality,
           (SELECT count(DISTINCT {name}) FROM pooled WHERE split = 'train') AS pooled_cardinality,
           {3 if name == "click_hour" else 20} AS width""" for name in CATEGORY_COLUMNS)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each click's active one-hot indices, using the full vocabulary of both logs."""
    log = read_log(spark, data_dir)
    folder = create_scratch_folder(spark, "inputs")
    clicks_df, vocabulary = store_one_hot_inputs(log, folder)
    return select_per_click(clicks_df, *vocabulary.slot_columns, "width")


ONE_HOT_SQL = f"WITH {LOG_SQL} {_one_hot_indices_sql('log')}"


def sparse_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare both logs for a sparse network: pool rare values, then one-hot encode."""
    log = read_log(spark, data_dir)
    folder = create_scratch_folder(spark, "inputs")
    clicks_df, vocabulary = store_one_hot_inputs(
        log, folder, pool_up_to=RARE_VALUE_THRESHOLD
    )
    return select_per_click(clicks_df, *vocabulary.slot_columns, "width")


SPARSE_INPUTS_SQL = f"WITH {LOG_SQL}, {_POOLED_SQL} {_one_hot_indices_sql('pooled')}"


def one_hot_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode a mixed-type table based on its schema and summarise the output columns."""
    clicks_df = add_crosses(
        read_input(spark, data_dir, "train_log"), [("app", "device")]
    )
    input_df = declare_categorical(
        clicks_df.select("ip", LABEL, "os", "app_device"), "os"
    )
    return store_one_hot_by_type(input_df, create_scratch_folder(spark, "inputs"))


ONE_HOT_AUTO_SQL = f"""
WITH listed(place, source, number, text, n_nonzero) AS (
    SELECT 0, 'ip', NULL::INT, NULL::VARCHAR, count(*) FILTER (ip <> 0) FROM train_log
    UNION ALL SELECT 1, 'is_attributed', NULL, NULL, count(*) FILTER (is_attributed <> 0)
              FROM train_log
    UNION ALL SELECT 2, 'os', os, NULL, count(*) FROM train_log WHERE os IS NOT NULL GROUP BY os
    UNION ALL SELECT 3, 'app_device', NULL, {crossed_sql("app, device")}, count(*)
              FROM train_log GROUP BY app, device
)
SELECT concat_ws('_', source, number, text) AS column_name,
       (row_number() OVER (ORDER BY place, number, text) - 1)::INT AS ordinal, source, n_nonzero
FROM listed
"""
