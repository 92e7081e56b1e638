"""Small synthetic input tables that cover edge cases.

The data is skewed towards one IP address, one app and one duplicated click. It includes nulls,
ties, late-arriving rows, outlier timestamps, timestamps on fold boundaries and in
daylight-saving gaps, and ids at the limits of their ranges.
"""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from clickmill.defaults import CROSS_VALIDATION_BOUNDS
from clickmill.schema import CLICK_KEY, TABLE_SCHEMAS

_EDGE_CASE_TIMESTAMPS = (
    "1970-01-01 00:00:00",
    "2017-03-12 02:30:00",
    "2017-10-09 05:00:00",
    "2017-11-05 01:30:00",
    "2017-11-08 23:59:59",
    "2040-02-29 12:00:00",
    *CROSS_VALIDATION_BOUNDS,
)

_HEADER = "ip,app,device,os,channel,click_time,is_attributed"

# Synthetic CSV exports with deliberately malformed rows and headers.
CSV_FILES = {
    "mixed.csv": [
        _HEADER,
        "7,3,1,2,5,2017-03-12 02:30:00,0",
        "7,3,1,2,5,2017-03-12 02:30:00,0",
        "4294967295,65535,,,,2016-02-29 23:59:59,1",
        "000000000000000000000007,003,1,2,5,1970-01-01 00:00:00,0",
        "",
        _HEADER,
        "7,3,1,2,5",
        "7,3,1,2,5,2017-11-07 10:00:00,0,",
        "4294967296,3,1,2,5,2017-11-07 10:00:00,0",
        "99999999999999999999999,3,1,2,5,2017-11-07 10:00:00,0",
        " 7,3,1,2,5,2017-11-07 10:00:00,0",
        '"7",3,1,2,5,2017-11-07 10:00:00,0',
        "7,,1,2,5,2017-11-07 10:00:00,0",
        "7,3,65536,2,5,2017-11-07 10:00:00,0",
        "7,3,1,\N{ARABIC-INDIC DIGIT TWO},5,2017-11-07 10:00:00,0",
        "7,3,1,2,+5,2017-11-07 10:00:00,0",
        "7,3,1,2,5,2017-02-29 10:00:00,0",
        "7,3,1,2,5,2017-11-07 24:00:00,0",
        "7,3,1,2,5,2017-11-07T10:00:00,0",
        "7,3,1,2,5,2017-11-7 10:00:00,0",
        "7,3,1,2,5,2017-11-07 10:00:00,01",
    ],
    "reordered + extra.csv": [
        "is_attributed,note,click_time,channel,os,device,app,ip",
        "1,anything,2017-11-07 10:00:00,5,2,1,3,7",
    ],
    "no_label.csv": [
        "ip,app,device,os,channel,click_time",
        "7,3,1,2,5,2017-11-07 10:00:00",
    ],
    "doubled_column.csv": [f"{_HEADER},ip", "7,3,1,2,5,2017-11-07 10:00:00,0,7"],
    "header_only.csv": [_HEADER],
}


def build() -> dict[str, pd.DataFrame]:
    """Generate all input tables deterministically."""
    rng = np.random.default_rng(7)
    train = _generate_clicks(rng, 9000, "2017-11-08 20:00:00", hours=20.2)
    train["is_attributed"] = (
        rng.random(len(train)) < (train.app % 4) / 8 + 0.02
    ).astype(int)
    train["attributed_time"] = train.click_time.where(train.is_attributed == 1)
    supplement = _generate_clicks(rng, 2500, "2017-11-09 15:55:00", hours=12)
    supplement.loc[::9, ["ip", "app", "channel"]] = (2**41, 999, 998)
    supplement["click_id"] = rng.permutation(len(supplement))

    requested_clicks = pd.concat(
        [supplement.sample(500, random_state=rng), train.head(10)]
    )
    requests = requested_clicks[list(CLICK_KEY)].assign(
        click_id=3 * np.arange(len(requested_clicks)) - 6
    )
    runs = {
        "b.csv": 1,
        "a.csv": 2,
        "Z.csv": 12,
        "\N{LATIN SMALL LETTER E WITH ACUTE}.csv": 0,
    }
    run_scores = pd.concat(
        _generate_scores(rng, [*requests.click_id, 10**12], digits).assign(
            file_name=name
        )
        for name, digits in runs.items()
    )
    holdout = pd.concat(
        _generate_scores(rng, [*train.row_id[:n_rows], 5], digits).assign(model=model)
        for model, n_rows, digits in [
            ("fine", 900, 12),
            ("coarse", 800, 1),
            ("Lone", 1, 3),
        ]
    )
    return {
        "train_log": train,
        "supplement_log": supplement,
        "score_requests": pd.concat(
            [requests, requests.head(20), *[requests.head(1)] * 250]
        ),
        "csv_lines": _build_csv_lines(),
        "feature_lines": _generate_feature_lines(rng, len(train), len(supplement)),
        "supplement_scores": _generate_scores(rng, supplement.row_id, 17),
        "run_scores": run_scores.rename(
            columns={"row_id": "click_id", "score": "is_attributed"}
        ),
        "holdout_scores": pd.concat([holdout, holdout.head(100)]),
        "epoch_scores": pd.concat(
            _generate_scores(rng, train.row_id[:40], 2).assign(
                run_name=run, epoch=epoch
            )
            for run, epochs in {"long": range(0, 90, 2), "short": range(3)}.items()
            for epoch in epochs
        ),
        "net_weights": _generate_net_weights(rng),
    }


def write(tables: dict[str, pd.DataFrame], data_dir: Path) -> str:
    """Write each table to Parquet in shuffled row order and return the directory path."""
    for name, pdf in tables.items():
        schema = to_arrow_schema(TABLE_SCHEMAS[name])
        table = pa.Table.from_pandas(pdf.sample(frac=1, random_state=0), schema, False)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _generate_clicks(
    rng: np.random.Generator, n_rows: int, start: str, hours: float
) -> pd.DataFrame:
    def sample_skewed(hot_key: int, hot_fraction: float, other_keys: list) -> pd.Series:
        values = pd.Series(
            rng.choice(np.array(other_keys, object), n_rows), dtype="Int64"
        )
        return values.mask(rng.random(n_rows) < hot_fraction, hot_key)

    seconds = np.sort(rng.integers(0, hours * 180, n_rows)) * 20
    seconds -= (rng.random(n_rows) < 0.05) * rng.integers(0, 4000, n_rows)
    clicks = pd.DataFrame(
        {
            "row_id": [-(2**63), *(np.arange(n_rows - 2) ** 3 - 1000), 2**63 - 1],
            "ip": sample_skewed(2**40, 0.3, [*range(300), 126413, 126414]),
            "app": sample_skewed(12, 0.35, [*range(40), 65535]),
            "device": sample_skewed(1, 0.6, [0, 2, 65535, None]),
            "os": sample_skewed(13, 0.3, [*range(60), None]),
            "channel": sample_skewed(5, 0.3, [0, 1, 9, 10, 100, None]),
            "click_time": pd.Timestamp(start) + pd.to_timedelta(seconds, "s"),
        }
    )
    is_duplicate = rng.random(n_rows) < 0.2
    clicks.loc[is_duplicate, list(CLICK_KEY)] = (
        2**40,
        12,
        None,
        13,
        5,
        clicks.click_time[n_rows // 2],
    )
    edge_case_indices = rng.choice(
        n_rows, 3 * len(_EDGE_CASE_TIMESTAMPS), replace=False
    )
    clicks.loc[edge_case_indices, "click_time"] = pd.to_datetime(
        _EDGE_CASE_TIMESTAMPS * 3
    )
    return clicks


def _generate_scores(
    rng: np.random.Generator, ids: list[int], digits: int
) -> pd.DataFrame:
    """Generate random scores for 97% of the ids, with about 3% of the scores null."""
    scores = pd.DataFrame(
        {"row_id": list(ids), "score": rng.random(len(ids)).round(digits)}
    )
    scores["score"] = scores.score.mask(rng.random(len(ids)) < 0.03)
    return scores.sample(frac=0.97, random_state=rng)


def _build_csv_lines() -> pd.DataFrame:
    files = {**CSV_FILES, "null_header.csv": [None, "7,3", None]}
    files["large.csv"] = CSV_FILES["mixed.csv"] * 20
    rows = [
        (name, 3 * n + 5, line) for name in files for n, line in enumerate(files[name])
    ]
    return pd.DataFrame(rows, columns=["file_name", "line_no", "line"])


def _generate_feature_lines(
    rng: np.random.Generator, n_train: int, n_test: int
) -> pd.DataFrame:
    line_counts = {
        "test_ip_app_dwell.csv": n_test + 30,
        "test_channel_bid.csv": n_test - 700,
        "test_IP.csv": n_test,
        "test_v1.2 `odd`.csv": 4,
        "Test_channel_bid.csv": 9,
        "train_channel_bid.csv": n_train,
        "plain": 3,
    }
    return pd.concat(
        pd.DataFrame(
            {
                "file_name": name,
                "line_pos": rng.integers(1, 10**9, n_lines).cumsum(),
                "value": pd.Series(rng.random(n_lines)).mask(rng.random(n_lines) < 0.1),
            }
        )
        for name, n_lines in line_counts.items()
    )


def _generate_net_weights(rng: np.random.Generator) -> pd.DataFrame:
    codes = {"app": [-1, 3, 12, 65535], "device": [-1, 1], "os": [13], "output": [0]}
    codes["click_hour"] = list(range(20))
    rows = [(name, code, rng.normal(size=20)) for name in codes for code in codes[name]]
    return pd.DataFrame(rows, columns=["input_name", "code", "weights"])
