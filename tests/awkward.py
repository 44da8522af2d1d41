"""Small synthetic input tables with a high density of edge cases.

The data is skewed: one user has a third of the events. Timestamps use a few fixed offsets with microsecond
jitter, so ties and boundary values are common. IDs and countries include empty, whitespace-padded and
mixed-case values, and some payloads are deliberately malformed.
"""

from random import Random

from pyspark.sql import SparkSession

from tests.rows import (
    SECONDS_PER_DAY,
    at,
    make_event,
    create_df,
    make_payload,
    make_bronze_record,
    make_topic_record,
)
from tillwatch.events import FUNNEL_STEPS
from tillwatch.sources import schemas
from tillwatch.sources.datasets import dataset_path
from tillwatch.sources.scratch import materialize

RUN_STARTS = {"0070": 0, "20260308_01": 1, "late run: 3": 9}
USERS = ["user_1"] * 6 + [
    "user_2",
    "User_2",
    "user_2 ",
    "",
    "7",
    "user_3_old",
    f"user_{10**25 + 2}",
]
USERS += ['a,"b"\n', "é", "😀", "ｚ"]
COUNTRIES = ["KR"] * 5 + ["US", "US", "kr", "KR ", "", "unknown", None]
SAMPLE_AMOUNTS = [10.0, 10.0, 19.99, 25.0, 30.0, 35.5, 0.0, -5.25, None] * 3
SAMPLE_AMOUNTS += [400.0, 450.0, 479.99, 480.0, 495.0, 500.01, 1e7]
SEARCH_QUERIES = [
    "tent",
    " Tent ",
    "tent\t\n stove",
    "TENT  STOVE",
    "",
    None,
    "THÉIÈRE",
    "우산",
    'say "hi"',
    " tent",
]
EVENT_OFFSETS_SEC = [
    0,
    0,
    60,
    120,
    121,
    300,
    301,
    600,
    1800,
    1800,
    2100,
    3600,
    5400,
    SECONDS_PER_DAY - 300,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "17",
    "[]",
    "{}",
    '{"event_id": "cut',
    "health check",
]


def write_edge_case_tables(spark: SparkSession, data_dir: str, seed: int = 11) -> None:
    rng = Random(seed)
    events = _generate_events(rng)
    bronze_records = _generate_bronze_records(rng, events)
    topic_records = [
        make_topic_record(row | {"kafka_offset": 2**33 + 2 * i})
        for i, row in enumerate(bronze_records)
    ]
    tables = {
        "clean_events": (events, schemas.CLEAN_EVENTS),
        "raw_events": (bronze_records, schemas.RAW_EVENTS),
        "topic_records": (topic_records, schemas.TOPIC_RECORDS),
        "purchase_labels": (_generate_labels(rng), schemas.PURCHASE_LABELS),
        "run_catalog": (_make_run_catalog(), schemas.RUN_CATALOG),
    }
    for name, (rows, schema) in tables.items():
        rng.shuffle(rows)
        materialize(
            create_df(spark, rows, schema).repartition(3), dataset_path(data_dir, name)
        )


def _generate_event(rng: Random, run_id: str, event_id: str) -> dict:
    seconds = (
        RUN_STARTS.get(run_id, 2) + rng.randrange(3)
    ) * SECONDS_PER_DAY + rng.choice(EVENT_OFFSETS_SEC)
    seconds += rng.choice([0, 0, 0, 0, 1e-6, -1e-6, 0.5])
    user_id = rng.choice(USERS)
    return make_event(
        event_id,
        seconds,
        rng.choice(FUNNEL_STEPS),
        run_id=run_id,
        user_id=user_id,
        session_id=f"s{rng.choice([0, 0, 0, 1])}-{user_id if rng.random() < 0.993 else rng.choice(USERS)}",
        product_id=rng.choice(
            [
                "prod_1",
                "prod_1",
                "prod_2",
                "PROD_2",
                "",
                None,
                f"prod_{rng.randrange(40)}",
            ]
        ),
        search_query=rng.choice(SEARCH_QUERIES),
        amount=rng.choice(SAMPLE_AMOUNTS),
        country=rng.choice(COUNTRIES),
        kafka_partition=rng.randrange(2),
        kafka_offset=rng.randrange(120),
        kafka_timestamp=at(
            seconds + rng.choice([-1e-6, 0, 59.999999, 60, 3600, SECONDS_PER_DAY])
        ),
    )


def _generate_events(rng: Random) -> list[dict]:
    events = [
        _generate_event(rng, run_id, f"e{i}")
        for run_id in RUN_STARTS
        for i in rng.sample(range(900), 400)
    ]
    return [*events, make_event("only", 5, "search", run_id="idle")]


def _generate_bronze_records(rng: Random, events: list[dict]) -> list[dict]:
    records_by_key = {}
    for _ in range(500):
        run_id = rng.choice(["20260308_01", "fresh"])
        event = _generate_event(rng, run_id, f"e{rng.randrange(200)}")
        if rng.random() < 0.2:
            event = rng.choice(events[400:800]) | {"amount": rng.choice(SAMPLE_AMOUNTS)}
        overrides = rng.choice(
            [{}] * 12
            + [
                {"amount": "12.5"},
                {"amount": {"value": 1}},
                {"product_id": 77},
                {"Device": [1]},
                {"new": True},
            ]
            + [
                {"event_id": None},
                {"user_id": None},
                {"session_id": None},
                {"event_type": "View"},
            ]
            + [
                {"event_time": value}
                for value in (
                    "2026-03-08 02:30:00",
                    "2026-03-08",
                    "2026-02-30T00:00:00Z",
                    1774,
                )
            ]
        )
        metadata = {
            "run_id": run_id,
            "topic": rng.choice(["raw-events"] * 5 + ["replay"]),
            "kafka_partition": rng.randrange(2),
            "kafka_timestamp": at(rng.choice([0, 1, 2 * SECONDS_PER_DAY])),
        }
        offset = rng.randrange(120)
        payload = (
            rng.choice(MALFORMED_PAYLOADS)
            if rng.random() < 0.08
            else make_payload(event, **overrides)
        )
        records_by_key[offset, *metadata.values()] = make_bronze_record(
            offset, payload, message_key=rng.choice(["ü", "", None]), **metadata
        )
    records = list(records_by_key.values())
    return records + rng.choices(records, k=40)


def _generate_labels(rng: Random) -> list[dict]:
    return [
        {
            "event_id": f"e{rng.randrange(950)}",
            "labeled_at": at(20 * SECONDS_PER_DAY + rng.randrange(2)),
            "is_fraud": rng.choice([True, False, False, None]),
        }
        for _ in range(1500)
    ]


def _make_run_catalog() -> list[dict]:
    columns = (
        "run_id",
        "export_listed",
        "folder_exists",
        "has_funnel_mart",
        "has_fraud_mart",
    )
    rows = [
        ("0070", True, True, True, True),
        ("1_no_marts", True, True, False, False),
        ("1_no_folder", True, False, False, False),
        ("20260308_01", False, True, True, True),
        ("idle", True, True, True, True),
        ("late run: 3", True, True, True, True),
    ]
    return [dict(zip(columns, row)) for row in rows]
