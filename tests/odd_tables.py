"""Small test tables with edge-case values. All cards, merchants and payments are synthetic."""

import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from txnrisk.columns import MODEL_FEATURES
from txnrisk.sources import tables

MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
MERCHANTS = ["shop"] * 6 + ["Shop", "shop ", "", None, "NULL"]
MERCHANTS += ["café", "café", 'a,"b"\\\n']
LABELS = [0] * 8 + [1, 1, 1, None, 2, -1]


def transactions(count: int, seed: int = 1) -> list[tuple]:
    """Generate transactions in random order, with late, duplicate and missing values.

    The data is skewed: about half of the rows belong to one card.
    """
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        card_id = rng.choice(
            [7] * 6 + [None, None, 2**62, 2**62 + 1, rng.randrange(40), -1]
        )
        event_time = rng.choice([i * 60] * 6 + [i * 60 - 5_000, 600, 600, None])
        price = round(rng.expovariate(0.02), 2)
        amount = rng.choice([price] * 9 + [2.99] * 4 + [0.0, -0.0, -5.0])
        latitude = rng.choice(
            [rng.uniform(-60, 60)] * 8 + [0.0, 48.5, 48.5, 90.0, 90.5, None]
        )
        longitude = rng.choice(
            [rng.uniform(60, 180)] * 8 + [-179.9, 180.0, 181.0, math.nan]
        )
        rows.append(
            (
                i * 3 - 10,
                card_id,
                event_time,
                rng.choice(MERCHANTS),
                rng.choice([amount] * 30 + MISSING_VALUES),
                latitude,
                longitude,
                rng.choice([0, 1, None]),
                rng.choice([rng.gauss(0, 1)] * 10 + MISSING_VALUES),
                rng.choice([0.1, 0.1, None]),
                rng.choice(LABELS),
            )
        )
    return rng.sample(rows, count)


def scores(count: int, seed: int = 1) -> list[tuple]:
    """Generate model scores, including values at or near thresholds and out of range.

    One model has no fraud labels and is missing a month of data.
    """
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        model = rng.choice(["a", "a", "B", "é", "clean"])
        label = 0 if model == "clean" else rng.choice(LABELS)
        day = rng.choice([0, 30, 59, 89] if model == "clean" else range(90))
        timestamp_us = (
            1_735_689_600 + day * 86_400 + rng.choice([0, 86_399])
        ) * 1_000_000
        base_score = rng.uniform(0.3, 1) if label == 1 else rng.uniform(0.05, 0.7)
        edge_cases = [
            0.35,
            35 * 0.01,
            0.5,
            0.3,
            1.0,
            1.5,
            round(base_score, 1),
            round(base_score, 2),
        ]
        score = rng.choice(
            [base_score] * 12
            + edge_cases
            + MISSING_VALUES
            + ([0.0, -0.5] if model == "a" else [])
        )
        amount = rng.choice([round(rng.uniform(-5, 90), 2)] * 12 + MISSING_VALUES)
        merchant = rng.choice(MERCHANTS)
        rows.append(
            (
                rng.randrange(count // 3 + 1),
                model,
                timestamp_us,
                merchant,
                amount,
                label,
                score,
            )
        )
    return rows + rows[: count // 10]


def make_feature_rows(count: int, seed: int = 1) -> list[tuple]:
    """Generate feature rows, some with duplicate values.

    The last feature is constant and the second to last is always null.
    """
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        label = rng.choice(LABELS)
        features = [
            rng.choice(
                [round(rng.gauss(label == 1, 1) * 3**feature_idx, 1)] * 30
                + MISSING_VALUES
            )
            for feature_idx in range(len(MODEL_FEATURES) - 2)
        ]
        new_values = (*features, None, 0.3, label)
        rows.append((i * 2, *(rng.choice(rows)[1:] if i % 4 == 3 else new_values)))
    return rng.sample(rows, count)


def make_requests(count: int) -> list[tuple]:
    def build_payload(row: tuple) -> str:
        features = zip(MODEL_FEATURES, row[1:])
        return json.dumps(
            {name: x for name, x in features if x is None or math.isfinite(x)}
        )

    invalid_payloads = [
        None,
        "",
        "{}",
        "[]",
        '{"amount": "1"}',
        '{"amount": 1',
        '{"AMOUNT": true}',
    ]
    payloads = [
        *map(build_payload, make_feature_rows(count)),
        *invalid_payloads[:count],
    ]
    rows = [(request_id, 0, payload) for request_id, payload in enumerate(payloads)]
    return rows + rows[::5]


def make_feed_lines(count: int) -> list[tuple]:
    valid_lines = [
        "-10,1,2,shop,1.5,,,1,,,0",
        '-10,,,"a,""b""",,,,,,,1',
        "5000,,,,,,,,,,",
    ]
    texts = ["header", *valid_lines, "cut off", ""]
    file_names = ["a.csv", "b.CSV", "c.csv.tmp"]
    lines = [
        (name, line_no, text)
        for name in file_names
        for line_no, text in enumerate(texts, 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines[:count])]


def write_data_folder(data_dir: Path, count: int, model_dir: str) -> str:
    """Write a complete data directory with about ``count`` rows per table."""
    for table, rows in (
        (tables.TRANSACTIONS, transactions(count)),
        (tables.MODEL_SCORES, scores(count)),
        (tables.MODEL_INPUTS, make_feature_rows(count)),
        (tables.SCORE_REQUESTS, make_requests(count)),
        (tables.FEED_LINES, make_feed_lines(count)),
    ):
        pq.write_table(to_arrow_table(table, rows), table.path(data_dir))
    for name in ("model_features.parquet", "model_leaves.parquet"):
        pq.write_table(pq.read_table(Path(model_dir, name)), data_dir / name)
    return str(data_dir)


def to_arrow_table(table: tables.Table, rows: list[tuple]) -> pa.Table:
    records = [dict(zip(table.schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))
