"""Queries that deduplicate clicks and map IDs and scores between requests and the supplement."""

from pyspark.sql import DataFrame, SparkSession

from clickmill import defaults
from clickmill.operators import matching
from clickmill.plans.features import store_request_ids
from clickmill.plans.scores import write_requested_scores
from clickmill.queries.common import CLICK_COLUMNS_SQL, click_match_sql
from clickmill.sources.csv import read_scores, write_csv
from clickmill.sources.dataset import read_input
from clickmill.sources.scratch import create_scratch_folder


def _read_supplement_and_requests(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return [
        read_input(spark, data_dir, table)
        for table in ("supplement_log", "score_requests")
    ]


def keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the training log, keeping each click's first occurrence in input order."""
    return matching.keep_first(
        read_input(spark, data_dir, "train_log").drop("attributed_time")
    )


KEEP_FIRST_SQL = f"""
SELECT row_id, {CLICK_COLUMNS_SQL}, is_attributed, count(*) OVER click - 1 AS n_dropped
FROM train_log WINDOW click AS (PARTITION BY {CLICK_COLUMNS_SQL})
QUALIFY row_id = min(row_id) OVER click
"""


def flag_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag clicks in the training log that duplicate an earlier row."""
    flagged_df = matching.flag_repeats(read_input(spark, data_dir, "train_log"))
    return flagged_df.select("row_id", "is_repeat")


FLAG_REPEATS_SQL = f"""
SELECT row_id, row_id > min(row_id) OVER (PARTITION BY {CLICK_COLUMNS_SQL}) AS is_repeat
FROM train_log
"""


def scores_to_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map supplement scores to the requested click IDs, write the score file and read it back."""
    supplement, requests = _read_supplement_and_requests(spark, data_dir)
    scores = read_input(spark, data_dir, "supplement_scores")
    scratch_dir = create_scratch_folder(spark, "scores")
    write_csv(requests, f"{scratch_dir}/requests.csv")
    path = write_requested_scores(
        supplement,
        scores,
        f"{scratch_dir}/requests.csv",
        scratch_dir,
        "supplied",
        defaults.BOOSTING_SEED,
    )
    return read_scores(spark, path)


REQUEST_ANSWERS_SQL = f"""
WITH firsts AS (
    SELECT request.click_id, min(click.row_id) AS row_id
    FROM score_requests request
    LEFT JOIN supplement_log click ON {click_match_sql("request", "click")}
    GROUP BY ALL
)
SELECT click_id, row_id, score AS is_attributed
FROM firsts LEFT JOIN supplement_scores USING (row_id)
"""

SCORES_TO_IDS_SQL = f"SELECT click_id, is_attributed FROM ({REQUEST_ANSWERS_SQL})"


def ids_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match request IDs to supplement rows and store them with the test features."""
    supplement, requests = _read_supplement_and_requests(spark, data_dir)
    return store_request_ids(
        supplement, requests, create_scratch_folder(spark, "features")
    )


IDS_TO_LOG_SQL = f"""
SELECT row_id,
       if(row_number() OVER (PARTITION BY request.click_id ORDER BY row_id) = 1,
          coalesce(request.click_id, -1), -1) AS click_id
FROM supplement_log click LEFT JOIN score_requests request ON {click_match_sql("request", "click")}
"""


def ids_to_log_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match request IDs to supplement rows one-to-one, pairing duplicates with IDs in order."""
    return matching.request_ids_one_to_one(
        *_read_supplement_and_requests(spark, data_dir)
    )


IDS_TO_LOG_ONE_TO_ONE_SQL = f"""
WITH click AS (
    SELECT *, row_number() OVER (PARTITION BY {CLICK_COLUMNS_SQL} ORDER BY row_id) AS k
    FROM supplement_log
), request AS (
    SELECT *, row_number() OVER (PARTITION BY {CLICK_COLUMNS_SQL} ORDER BY click_id) AS k
    FROM (SELECT DISTINCT * FROM score_requests)
)
SELECT row_id, coalesce(request.click_id, -1) AS click_id
FROM click LEFT JOIN request ON {click_match_sql("request", "click")} AND request.k = click.k
"""
