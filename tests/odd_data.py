"""A small synthetic test dataset in which nearly every row covers an edge case."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from lanewise.sources.tables import TABLE_FIELDS, table_path
from tests.support import make_delivery, make_dataframe, make_reading

NAN, INFINITY = float("nan"), float("inf")
SMALLEST, LARGEST = -(2**31), 2**31 - 1

_EDGE_CASE_NUMBERS = [None, 0, -1, 255, SMALLEST, LARGEST]
_EDGE_CASE_CLOCKS = [None, -5, 60, 126000, 240000, 1234567, SMALLEST, 235959]
_EDGE_CASE_VALUES = {
    "device_id": [
        None,
        "",
        "-",
        "STN",
        "STN-1",
        "STN-1-A-x",
        "stn-1-a",
        " STN-1-A",
        "É-𝟙-A",
        "--",
    ],
    "detector_id": [None, "", "det-1", "DET-1 ", "Ｄ", "𝒟"],
    "lane_id": [None, 0, 4],
    "link_direction": [None, "", "n", "NB"],
    "status": [None, "", "sensor_failure", "SENSOR_FAILURE ", "DEGRADED"],
    "date": _EDGE_CASE_NUMBERS,
    "time": _EDGE_CASE_CLOCKS,
    "start_time": _EDGE_CASE_CLOCKS,
    "end_time": _EDGE_CASE_CLOCKS,
    "cst_time": [
        None,
        datetime(2000, 1, 1),
        datetime(1, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59),
    ],
    "month": [*_EDGE_CASE_NUMBERS, 2, 13],
    "day": [*_EDGE_CASE_NUMBERS, 29, 31, 32],
    "lane_count": _EDGE_CASE_NUMBERS,
    "lane_occupancy": [None, 0, -1, 100, 101, 4095],
    "lane_speed": _EDGE_CASE_NUMBERS,
    "small_class_count": _EDGE_CASE_NUMBERS,
    "medium_class_count": _EDGE_CASE_NUMBERS,
    "large_class_count": _EDGE_CASE_NUMBERS,
}
# Covers the year boundaries, both DST transitions in the test time zone, and the forecast cutoff.
_DAYS = [
    "01-01",
    "03-13",
    "11-06",
    "12-04",
    "12-11",
    "12-16",
    "12-17",
    "12-18",
    "12-19",
    "12-31",
]

# Deliberately corrupted exports.
_READING_FILES = [
    "",
    "\n\n",
    "device-id,lane-count",
    "device_id,lane_count,lane-count\nunknown header,x,1\n",
    "\nSTN-1-A\n",
    'device-id,"lane-count\nSTN-1-A,3\n',
    'Lane-Count,note,DEVICE-ID,lane-count\r\n007,"a, ""b""",STN-1-A,x\r\n\r\n"",,"",\r\n1,2,3',
    'device-id,lane-count\n"STN-1-A"x,1\nST"N,1\n"open,1\n'
    " A , 1\nA,+1\nA,1.0\nA,2147483648\nA,-0\n",
    "device-id,lane-count,day,date\nA,-2147483648,1.5,9223372036854775808\ndevice-id,1,2,3\n",
    "device-id,detector-id,lane-id,cst-time,start-ime,start-time,lane-count\n"
    "STN-1-A,DET-1,1,2022-12-04 00:00:00,1,2,5\n"
    "STN-9-A,DET-9,1,2022-03-13 02:30:00,1,2,6\n"
    "STN-9-A,DET-9,1,2022-03-13 02:30:00,1,2,7\n"
    "STN-9-A,DET-9,1,2022-11-31 00:00:00,1,2,8\n"
    "STN-9-A,DET-9,1,2022-11-30 24:00:00,1,2,9\n"
    "STN-9-A,DET-9,1,2022-11-30T10:00:00,1,2,9\n"
    "STN-9-A,,1,2022-11-30 10:00:00,1,2,9\n",
]
_EDITED_FILES = [
    *_READING_FILES,
    '\ufeff"Lane-Speed",,uptime-ms,checked-by,seen\r\n57.5,x,4294967296,,2022-11-01 00:00:00\r\n',
    "\ufefflane-speed,note\n60,a\ufeffb\nlane-speed,note\n \n-1,\n",
    "\ufeff\nunheaded\n1\n",
    "Start_Ime,start-time,file-id,É,é,a.b`c,partition\n1,x,2,3,4,5,6\n",
    '""\nno columns\n',
]
_LOCATION_FILES = [
    "Site-Id,Infodevice-Id,Latitude,Longitude\nwrong,STN-7,1,2\nwrong,STN-7,3,4\nx,STN-7,91,0\n",
    "",
    'LONGITUDE,Description,infodevice-id,Latitude\r\n3,"a, b",STN-1,3.0\r\n4,,STN-2,2\r\n',
    "Infodevice-Id,Latitude,Longitude\nHUB-3,tbd,1e1\n,.5,5.\nSTN-4,38,5,-99\n\nSTN-5,38.28°N,-0.5",
    "Infodevice-Id\nSTN-6\n",
]
_SITE_LOCATIONS = [
    ("STN-1", 3.0, 3.0),
    ("STN-1", 3.0, 3.0),
    ("STN-1", 2.0, 4.0),
    ("STN-2", 3.01, 3.0),
    ("STN-2", NAN, NAN),
    ("STN-2", NAN, NAN),
    ("HUB-3", None, 1.0),
    ("HUB-3", 2.0, -INFINITY),
    ("HUB-3", 1e300, -1e300),
    ("stn-1", 1.5, 1.5),
    ("-", 0.0, 0.0),
    ("-", -0.0, 0.0),
    ("STN-7", 0.5, 10.5),
    (None, 3.0, 3.0),
]


def make_rectangle(
    west: float, south: float, east: float, north: float
) -> list[list[float]]:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def feature(county_name: str | None, geometry_type: str, coordinates: list) -> dict:
    geometry = {"type": geometry_type, "coordinates": coordinates}
    return {
        "type": "Feature",
        "properties": {"county_name": county_name},
        "geometry": geometry,
    }


def make_feature_collection(*features: dict | None) -> str:
    return json.dumps({"type": "FeatureCollection", "features": features}, indent=1)


COUNTIES = make_feature_collection(
    feature("A", "Polygon", [make_rectangle(0, 0, 4, 4), make_rectangle(1, 1, 2, 2)]),
    None,
    feature("Dot", "Point", [3, 3]),
    feature("Nothing", "Polygon", []),
    feature(
        "B",
        "MultiPolygon",
        [[make_rectangle(4, 0, 8, 4)[::-1]], [], [[[10, 0, 9], [12, 0], [10, 2]]]],
    ),
    feature("a", "Polygon", [make_rectangle(3.5, 3.5, 5, 5)]),
    feature(None, "Polygon", [make_rectangle(-30, -30, 30, 30)]),
)
_BOUNDARY_FILES = [
    COUNTIES,
    "",
    "not JSON",
    "[]",
    COUNTIES[:-9],
    COUNTIES.replace("Collection", ""),
]


def _generate_readings(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(1500):
        site = rng.choice(["STN-1", "STN-2", "HUB-3"])
        failed = rng.random() < 0.3
        time_of_day = f"{rng.choice([0, 1, 2, 3, 5, 23]):02d}:{rng.choice([0, 30]):02d}"
        row = make_reading(
            f"2022-{rng.choice(_DAYS)} {time_of_day}",
            device_id=f"{site}-A",
            detector_id=f"DET-{site[-1]}",
            lane_id=rng.choice([1, 2]),
            status="SENSOR_FAILURE" if failed else "OK",
        )
        if site != "STN-2":
            measures = ("lane_count", "lane_occupancy", "lane_speed")
            row |= {name: rng.randrange(70) for name in measures}
        row |= {
            name: rng.choice(values)
            for name, values in _EDGE_CASE_VALUES.items()
            if rng.random() < 0.04
        }
        row["reading_id"] = len(rows) - 100
        delay = timedelta(hours=rng.choice([0, 24, 500]), microseconds=rng.randrange(2))
        row["received_at"] += delay
        rows += [row] * rng.choice([1, 1, 1, 3])
    return rng.sample(rows, len(rows))


def _generate_speed_samples(rng: random.Random) -> list[dict]:
    return [
        make_reading(
            sample_id=sample_id,
            lane_count=rng.choice([None, 1, 5, 9, 400]),
            lane_occupancy=(
                rng.choice([None, NAN]) if sample_id % 9 == 0 else rng.uniform(0, 30)
            ),
            lane_speed=(
                rng.gauss(60, 9)
                if sample_id % 7
                else rng.choice([NAN, INFINITY, -INFINITY])
            ),
        )
        for sample_id in range(200)
    ]


def write_tables(
    spark: SparkSession, data_dir: Path, tables: dict[str, list[dict]]
) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables not in ``tables`` are written empty."""
    for name, fields in TABLE_FIELDS.items():
        df = make_dataframe(spark, fields, tables.get(name, []))
        pq.write_table(df.toArrow(), table_path(str(data_dir), name))
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(1)
    return {
        "lane_readings": _generate_readings(rng),
        "reading_files": [
            make_delivery(
                file_id, content, name=f"log-{file_id % 6}.csv", day=file_id % 4 + 1
            )
            for file_id, content in enumerate(_READING_FILES * 3)
        ],
        "site_locations": [
            dict(zip(TABLE_FIELDS["site_locations"], row)) for row in _SITE_LOCATIONS
        ],
        "edited_files": [
            make_delivery(*entry) for entry in enumerate(_EDITED_FILES * 2)
        ],
        "location_files": [
            make_delivery(*entry) for entry in enumerate(_LOCATION_FILES)
        ],
        "boundary_files": [
            {"file_name": f"{file_id}.geojson", "content": content}
            for file_id, content in enumerate(_BOUNDARY_FILES)
        ],
        "speed_samples": _generate_speed_samples(rng),
    }
