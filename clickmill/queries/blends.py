"""Queries that normalise, validate and blend score files from previous runs."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators import blending
from clickmill.operators.sketches import estimate_rank_blend
from clickmill.plans.scores import blend_score_files
from clickmill.sources import files
from clickmill.sources.csv import write_csv
from clickmill.sources.dataset import read_input
from clickmill.sources.scratch import create_scratch_folder


def _export_runs(spark: SparkSession, data_dir: str, folder: str) -> list[str]:
    """Write all runs as CSV in one pass and return their paths, sorted by run file name."""
    scores_df = read_input(spark, data_dir, "run_scores")
    runs_folder = f"{folder}/runs"
    write_csv(scores_df, runs_folder, partition_by=["file_name"])
    names = [
        name
        for name in files.list_names(spark, runs_folder)
        if name.startswith("file_name=")
    ]
    if not names:
        names = ["empty.csv"]
        write_csv(scores_df.drop("file_name"), f"{runs_folder}/empty.csv")
    return [f"{runs_folder}/{name}" for name in sorted(names, key=unquote)]


def _ranked_sql(table: str) -> str:
    """Return SQL that adds twice the average rank and the file's row count to each score."""
    return f"""(
    SELECT *, count(*) OVER (PARTITION BY file_name) AS n,
           if(is_attributed IS NULL, NULL, rank() OVER up + count(*) OVER up) AS twice_rank
    FROM {table} WINDOW up AS (PARTITION BY file_name ORDER BY is_attributed))"""


def _blend_sql(table: str, agg_expr: str = "avg(twice_rank / (2 * n))") -> str:
    return f"""
    SELECT click_id,
           if(count(twice_rank) = (SELECT count(DISTINCT file_name) FROM {table}), {agg_expr}, NULL)
               AS is_attributed
    FROM {_ranked_sql(table)}
    GROUP BY click_id HAVING min(file_name) = (SELECT min(file_name) FROM {table})"""


def rank_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert scores to normalised ranks so that differently calibrated files are comparable."""
    ranked_df = blending.add_rank_score(
        read_input(spark, data_dir, "run_scores"), "file_name"
    )
    return ranked_df.select("file_name", "click_id", "rank_score")


RANK_NORMALIZE_SQL = f"""
SELECT file_name, click_id, twice_rank / (2 * n) AS rank_score FROM {_ranked_sql("run_scores")}
"""


def rank_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the score files of all runs by averaging their normalised ranks."""
    folder = create_scratch_folder(spark, "blend")
    return blend_score_files(
        spark, _export_runs(spark, data_dir, folder), f"{folder}/blend.csv"
    )


RANK_BLEND_SQL = _blend_sql("run_scores")


def blend_of_blends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the first two runs, then blend the result with the remaining runs."""
    folder = create_scratch_folder(spark, "blend")
    paths = _export_runs(spark, data_dir, folder)
    first_blend_path = f"{folder}/earlier_blend.csv"
    blend_score_files(spark, paths[:2], first_blend_path)
    return blend_score_files(
        spark, [first_blend_path, *paths[2:]], f"{folder}/blend.csv"
    )


# Only the ordering of the first-stage scores matters, so use their exact numerators.
_NUMERATOR_SQL = """
    arg_min(twice_rank, file_name) * arg_max(n, file_name)
    + arg_max(twice_rank, file_name) * arg_min(n, file_name)"""

BLEND_OF_BLENDS_SQL = f"""
WITH
runs AS (SELECT * REPLACE (dense_rank() OVER (ORDER BY file_name) AS file_name) FROM run_scores),
first_inputs AS (FROM runs WHERE file_name <= 2),
second_inputs AS (
    SELECT 0 AS file_name, * FROM ({_blend_sql("first_inputs", _NUMERATOR_SQL)})
    UNION ALL BY NAME FROM runs WHERE file_name > 2
)
{_blend_sql("second_inputs")}
"""


def approx_rank_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `rank_blend` to within 0.002, using estimated ranks to avoid a sort."""
    return estimate_rank_blend(read_input(spark, data_dir, "run_scores"))


def score_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each score file covers exactly the requested click IDs."""
    scores_df, requests_df = (
        read_input(spark, data_dir, t) for t in ("run_scores", "score_requests")
    )
    return blending.check_coverage(scores_df, requests_df, "file_name")


SCORE_FILE_CHECK_SQL = """
SELECT file_name, count(*) AS n_rows, count(*) - count(is_attributed) AS n_null,
       (SELECT count(DISTINCT click_id) FROM score_requests) - count(*) FILTER (requested)
           AS n_missing,
       count(*) FILTER (NOT requested) AS n_stray,
       bool_and(requested AND is_attributed IS NOT NULL)
           AND count(*) = (SELECT count(DISTINCT click_id) FROM score_requests) AS ok
FROM (SELECT *, click_id IN (SELECT click_id FROM score_requests) AS requested FROM run_scores)
GROUP BY file_name
"""
