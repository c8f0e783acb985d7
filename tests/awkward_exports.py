"""Synthetic table exports covering the edge cases that the source systems allow.

Values are sampled from small pools to produce key collisions, half-cent rounding ties and violations of every rule.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from terrace.sources import schemas
from terrace.trips import MONTHLY_TRIP_KEY
from tests.builders import delivered, trip, write_parquet_file

LEGACY_SCHEMA = """
    VendorID string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    PassengerCount string, TripDistance string, RateCodeID bigint, storeAndFwdFlag string,
    PULocationID bigint, DOLocationID bigint, FareAmount string, TipAmount double, tip_amount double,
    Tolls_Amount double, TotalAmount string, MeterNote string, source_month string
"""

MALFORMED_MONTHS = [
    "",
    " 2023-08",
    "2023-08\n",
    "２０２３-08",
    "2023-13",
    "a/b=c*",
    "__HIVE_DEFAULT_PARTITION__",
]

# Synthetic numeric strings, many of them deliberately malformed.
NUMERIC_STRINGS = [
    *(
        "1",
        " 2.9",
        "+3\t",
        "007",
        "-.5",
        ".75",
        "7.",
        "\n4\r",
        "2147483647",
        "2147483648",
        "-2147483648.9",
    ),
    *(
        "1.25e1",
        "1E-2",
        "NaN",
        "-inf",
        "Infinity",
        "1e",
        "1f",
        "0x10",
        "1_000",
        "1,5",
        "$4",
        "１２",
        "1 2",
        "1.2.3",
    ),
    *(".", "-", "", " ", "\N{NO-BREAK SPACE}1", "9" * 30, "?" * 5000, None),
]

# Includes a pre-epoch timestamp and one in New York's daylight saving time gap.
_START_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 40),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 7, 31, 23, 59, 50),
    *(
        datetime(2023, 7, 1, 1) + timedelta(days=day, hours=5 * day)
        for day in range(0, 75, 3)
    ),
]


def _generate_valid_trip(rng: random.Random, months: list[str | None]) -> dict:
    pickup = rng.choice(_START_TIMESTAMPS) + timedelta(
        seconds=rng.choice([0, 0, 0.9, 5, 10, 15.000001])
    )
    month = rng.choice(months)
    has_non_finite_total = rng.random() < 0.02
    return trip(
        month=month,
        vendor_id=None if rng.random() < 0.015 else rng.choice([1, 1, 2]),
        pickup_ts=pickup,
        dropoff_ts=pickup
        + timedelta(seconds=rng.choice([0.05, 2.2, 3, 9, 600, 604, 90_000])),
        passenger_count=rng.choice([1, 1, 2, 8]),
        trip_distance=(
            math.nan
            if rng.random() < 0.01
            else rng.choice([0.01, 1.005, 2.5, 2.51, 9000.0])
        ),
        pickup_location_id=rng.choice([None, 1, 1, 2, 3, 999]),
        dropoff_location_id=rng.choice([None, 1, 1, 2, -4]),
        rate_code_id=rng.choice([1, 1, 1, 2, None]),
        store_and_fwd_flag=rng.choice(["N", "n", "Y ", "", None]),
        payment_type=rng.choice([1, None]),
        fare_amount=rng.choice([10.0, 10.0, 10.01, 31.5, None, math.nan]),
        extra=rng.choice([0.0, -0.0, None]),
        tip_amount=rng.choice([0.0, 0.0, 0.0, 1.0, None, math.inf]),
        total_amount=rng.choice(
            [math.nan, math.inf]
            if has_non_finite_total
            else [10.0, 10.005, 10.01, 10.02, 0.015, 123456789.125]
        ),
        _run_id=rng.choice(["a", "B", "é"]),
        _ingested_at=rng.choice(
            [datetime(2023, 9, 1), datetime(2023, 10, 10), datetime(2023, 11, 5, 1, 30)]
        ),
        _silver_at=(
            datetime(2023, 12, 1) if month == "2023-07" else datetime(2023, 10, 1)
        ),
    )


def _generate_loaded_trips(
    rng: random.Random, months: list[str | None], failing_month: str
) -> list[dict]:
    edge_case_overrides = [
        *(
            {"passenger_count": count}
            for count in (None, 0.9, 8.9, 9.0, math.nan, 1e12)
        ),
        *({"total_amount": total} for total in (None, 0.0, -0.005, -500_000_000.005)),
        *({"trip_distance": distance} for distance in (None, -0.0)),
        {"pickup_ts": None},
        {"dropoff_ts": None, "passenger_count": 0.0},
        {"dropoff_ts": datetime(1960, 1, 1)},
    ]
    trips = [_generate_valid_trip(rng, months) for _ in range(900)]
    trips += [
        {**rng.choice(trips), **rng.choice(edge_case_overrides)} for _ in range(150)
    ]
    trips += [
        {**row, "fare_amount": 11.0, "_run_id": "B"} for row in rng.sample(trips, 60)
    ]
    trips += [
        {**trips[0], "vendor_id": 2**40},
        *rng.sample(trips, 60),
        *[trips[1]] * 500,
    ]
    return [
        *trips,
        trip(24 * 365 * 60, failing_month, total_amount=0.004, trip_distance=0.001),
    ]


def _generate_snapshots(rng: random.Random) -> tuple[list[dict], list[dict]]:
    paths = [f"data/{i}.parquet" for i in range(150)]
    timestamps = [
        datetime(2024, 5, 1),
        datetime(2024, 5, 31),
        datetime(2024, 6, 1),
        datetime(2024, 6, 28),
    ]
    snapshots = [
        {
            "snapshot_id": i,
            "parent_id": rng.choice([i - 4] * 8 + [i + 4, i - 8, i, i - 1, None]),
            "table_name": ["t", "T", "t ", "é"][i % 4],
            "committed_at": rng.choice(timestamps[: 2 + i % 2]),
            "commit_kind": rng.choice(["append", "overwrite", "Append", None]),
            "added_rows": rng.choice([5, None]),
            "data_files": rng.choice(
                [None, [], *[rng.choices([*paths[:120], None], k=5)] * 3]
            ),
        }
        for i in range(80)
    ]
    file_listing = [
        {
            "file_path": path,
            "table_name": "t",
            "size_bytes": rng.choice([0, 9, None]),
            "modified_at": rng.choice(timestamps),
        }
        for path in paths[20:]
    ]
    return snapshots, file_listing


def write_edge_case_exports(folder: Path, *, empty: bool = False, seed: int = 7) -> str:
    """Write all nine tables to ``folder`` with edge-case rows, or with no rows if ``empty`` is set."""
    rng = random.Random(seed)
    bronze = _generate_loaded_trips(
        rng,
        ["2023-07", "2023-08", "2023-09", "2023-12"] * 8 + MALFORMED_MONTHS,
        "2023-09",
    )
    bronze.append(trip(month="2023-06", passenger_count=0.0))
    feed = _generate_loaded_trips(
        rng,
        ["2023-12", "2024-01", "2024-02", "2024-04"] * 8 + [*MALFORMED_MONTHS, None],
        "2024-05",
    )
    feed += [
        row
        for row in bronze
        if row["_partition_month"] == "2023-12" and rng.random() < 0.8
    ]

    silver_months = [
        "2022-12",
        "2023-01",
        "2023-03",
        "2023-06",
        *["2023-07", "2023-08", "2023-09"] * 3,
        "",
        "2023-13",
    ]
    silver_candidates = [
        *(_generate_valid_trip(rng, silver_months) for _ in range(900)),
        *bronze[:300],
        trip(dropoff_ts=_START_TIMESTAMPS[2]),
    ]
    silver = list(
        {
            tuple(row[name] for name in MONTHLY_TRIP_KEY): row
            for row in silver_candidates
        }.values()
    )

    target_trips = [*rng.sample(silver, 60), *rng.sample(bronze[:900], 20)]
    target_trips += [trip(pickup_ts=None), trip(month=None), silver[-1]]
    changes = [
        {
            **rng.choice(target_trips),
            "change_id": change_id,
            "changed_at": datetime(2024, 1, rng.randint(1, 3)),
            "change_kind": rng.choice(
                ["upsert"] * 5 + ["delete", "delete", "UPSERT", "delete ", None]
            ),
            "fare_amount": rng.choice([None, 5.0]),
            "total_amount": rng.choice(
                [10.0, 10.0, 7.775, 7.775, math.nan, -1.0, None]
            ),
        }
        for change_id in rng.sample(range(1000), 200)
    ]
    string_columns = ("VendorID", "PassengerCount", "TripDistance", "FareAmount")
    legacy = [
        {
            **delivered(
                _generate_valid_trip(rng, ["2022-11", "2023-02", "2022-7", None])
            ),
            **{name: rng.choice(NUMERIC_STRINGS) for name in string_columns},
            **{
                name: rng.choice([None, 1.5, math.nan])
                for name in ("TipAmount", "tip_amount")
            },
            "TotalAmount": "12.50",
        }
        for _ in range(300)
    ]
    checks = [
        {
            "check_id": check_id,
            "check_kind": kind,
            "column_name": column,
            "lo": lo,
            "hi": hi,
            "max_rate": max_rate,
        }
        for check_id, (kind, column, lo, hi, max_rate) in enumerate(
            [
                ("not_empty", "nowhere", None, None, None),
                ("null_rate", "vendor_id", None, None, 0.02),
                ("null_rate", "_partition_month", None, None, None),
                ("null_rate", "_run_id", None, None, -1.0),
                ("null_rate", "extra", None, None, math.nan),
                ("null_rate", None, None, None, 0.5),
                ("null_rate ", "extra", None, None, 0.5),
                ("value_range", "fare_amount", 10.0, None, None),
                ("value_range", "fare_amount", None, math.inf, None),
                ("value_range", "vendor_id", 1.5, 0.0, None),
                ("value_range", "Vendor_id", 0.0, 9.0, None),
                ("value_range", "pickup_ts", 0.0, None, None),
                ("no_future_timestamps", "dropoff_ts", None, None, None),
                ("no_future_timestamps", "extra", None, None, None),
            ]
        )
    ]
    zones = [
        {"location_id": 1, "zone_name": "Évry Quay", "district": "North"},
        {"location_id": 2, "zone_name": None, "district": "north"},
        {"location_id": 3, "zone_name": "Évry Quay", "district": None},
    ]
    snapshots, file_listing = _generate_snapshots(rng)

    tables = {
        "trip_feed": (list(map(delivered, feed)), schemas.FEED),
        "trip_feed_legacy": (legacy, LEGACY_SCHEMA),
        "trips_bronze": (bronze, schemas.BRONZE),
        "trips_silver": (silver, schemas.SILVER),
        "trip_corrections": (changes + changes[:30], schemas.CORRECTIONS),
        "zone_lookup": (zones, schemas.ZONES),
        "quality_checks": (checks, schemas.DECLARED_CHECKS),
        "table_snapshots": (snapshots, schemas.SNAPSHOTS),
        "warehouse_files": (file_listing, schemas.FILE_LISTING),
    }
    for name, (rows, schema) in tables.items():
        write_parquet_file(
            folder / f"{name}.parquet",
            [] if empty else rng.sample(rows, len(rows)),
            schema,
        )
    return str(folder)
