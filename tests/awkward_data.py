"""Small synthetic tables covering the edge cases that the input feeds may contain."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import INF, NAN

HOT_ID = "sensor_17"
EDGE_CASE_IDS = [
    "sensor_1",
    "sensor_10",
    "Sensor_1",
    "sensor_1 ",
    "",
    "温度_2",
    "a\"b\\c'/",
    "sensor_1🌡",
    "z",
]
EDGE_CASE_TEMPERATURES = [30.0, 20.0, 40.0, 0.0, -0.0, 5e-4, 1e7, NAN, INF, -INF, None]
EDGE_CASE_TIMESTAMPS = [0, 7, -1, 1_741_989_600_123, 10**13, -(2**63), 2**63 - 1, None]
EDGE_CASE_FILE_NAMES = ["gw-0.txt", "gw-1.txt", "_hidden.txt", "a b+c%20/é.gz", ""]
EDGE_CASE_LINES = [
    None,
    "",
    "  ",
    ",,,",
    ",1741989610,5",
    "id,ts,temperature",
    "sensor_1,1741989601",
    "sensor_1, 1741989601,2",
    "sensor_1,9223372036854775808,2",
    "sensor_1,+01741989620, \t2.15e1 ,extra,,",
    "sensor_1,1741989621,-.5",
    "sensor_1,1741989622,7.",
    "sensor_1,1741989623,2e23",
    "sensor_1,1741989624,1.5d",
    "sensor_1,1741989625,nan",
    "sensor_1,1741989626,3.5\r\n",
    "sensor_1,1741989627\n,3.5",
    "\ufeffsensor_1,1741989628,3.5",
    "sensor_1;1741989629;3.5",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    " lead",
    "two  spaces",
    "trail  ",
    "tab\there",
    "é e\u0301 É 🌡",
]

# Start just before a slab (time bucket) boundary, so that windows and sessions span it.
START_TS = 1_741_989_800
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    tables = {
        "sensor_readings": _generate_readings(rng, 900),
        "sensor_lines": _generate_lines(rng),
        "sensor_messages": _generate_messages(rng),
        "text_lines": _texts(rng),
        "group_offsets": [
            {
                "group_id": group,
                "topic": topic,
                "partition_no": partition,
                "next_offset": offset,
            }
            for group in ("consumer-group", "Consumer-Group")
            for topic, partition, offset in [
                ("sensor", 0, rng.randrange(200)),
                ("sensor", 1, 10**9),
                ("sensor", 2, 0),
                ("sensor", 9, 5),
                ("other", 0, 0),
            ]
        ],
        "sensor_temp": [
            {
                "id": rng.choice([*EDGE_CASE_IDS[:5], "retired", None]),
                "temperature": rng.choice(EDGE_CASE_TEMPERATURES),
            }
            for _ in range(16)
        ],
        "sensor_hash": [
            {"hash_field": name, "hash_value": rng.choice(["", "n/a", "21.50"])}
            for name in [*EDGE_CASE_IDS[:5], "retired"]
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{name}.parquet")


def _generate_readings(rng: random.Random, num_rows: int) -> list[dict]:
    """Generate skewed readings, about a third of them from one sensor.

    Sequence numbers start below zero, and timestamps sometimes move backward.
    """
    rows = []
    seq = -5_000
    clock = float(START_TS)
    temperatures = {}
    for _ in range(num_rows):
        seq += rng.choice([1, 2, 97, 2**33])
        clock += rng.choice([0, 0, 0, 0, 0.25, 0.5, 1, 1]) + 25 * (rng.random() < 0.005)
        sensor_id = (
            HOT_ID if rng.random() < 1 / 3 else rng.choice([*EDGE_CASE_IDS, None])
        )
        temperatures[sensor_id] = temperatures.get(sensor_id, 29.0) + rng.choice(
            [-1.5, 0, 0, 0.5, 1]
        )
        ts = int(clock) - rng.choice([0] * 12 + [1, 1, 2, 16, 40, 90])
        row = {
            "id": sensor_id,
            "ts": rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.04 else ts,
            "temperature": (
                rng.choice(EDGE_CASE_TEMPERATURES)
                if rng.random() < 0.12
                else temperatures[sensor_id]
            ),
        }
        if rows and rng.random() < 0.15:
            row = rng.choice(rows[-3:] + rows[:1] + rows[-200:-199])
        arrival_time = clock - 150 * (rng.random() < 0.03)
        rows.append(
            row | {"seq": seq, "ingest_time": _EPOCH + timedelta(seconds=arrival_time)}
        )
    return rows


def _generate_line(rng: random.Random, reading: dict) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_LINES)
    temperature_str = (
        str(reading["temperature"]).replace("nan", "NaN").replace("inf", "Infinity")
    )
    return f"{reading['id']},{reading['ts']},{temperature_str}"


def _generate_lines(rng: random.Random) -> list[dict]:
    return [
        {
            "seq": reading["seq"],
            "file_name": rng.choice(EDGE_CASE_FILE_NAMES),
            "line": _generate_line(rng, reading),
        }
        for reading in _generate_readings(rng, 700)
    ]


def _generate_messages(rng: random.Random) -> list[dict]:
    messages = [
        {
            "msg_offset": 3 * (index // 4),
            "topic": rng.choice(["sensor", "sensor", "sensor", "Sensor", "other"]),
            "partition_no": index % 4,
            "msg_time": reading["ingest_time"].replace(second=0, microsecond=0),
            "msg_key": reading["id"],
            "payload": _generate_line(rng, reading),
        }
        for index, reading in enumerate(_generate_readings(rng, 400))
    ]
    return messages + rng.choices(messages, k=60)


def _texts(rng: random.Random) -> list[dict]:
    words = ["the"] * 5 + ["The", "the,", "of", "a", "b", "c", "é", "🌡", "￠", ""]
    return [
        {
            "seq": reading["seq"],
            "line": rng.choice(
                [*EDGE_CASE_TEXTS, *[" ".join(rng.choices(words, k=6))] * 16]
            ),
            "ingest_time": reading["ingest_time"],
        }
        for reading in _generate_readings(rng, 200)
    ]
