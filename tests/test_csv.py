"""CSV parsing tests. All input is synthetic, and much of it is deliberately malformed."""

import csv
import io
import random
from datetime import datetime
from itertools import product

from pyspark.sql import functions as F

from lanewise.functions.csv_text import split_fields
from lanewise.schema import READING_FIELDS
from lanewise.sources import files
from lanewise.sources.deliveries import (
    filter_valid_lines,
    infer_schemas,
    parse_locations,
    parse_reading_lines,
    parse_schemaless_lines,
    rejected_lines,
)
from lanewise.sources.tables import create_small_dataframe
from tests.odd_data import make_edge_case_tables
from tests.support import make_deliveries_df, make_delivery, rows_of


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(3)
    records = [
        [
            "".join(rng.choices('ab," \\é', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(300)
    ]
    records.append(['a,"' * 50_000, "after a very long field"])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = create_small_dataframe(
        spark, enumerate(buffer.getvalue().splitlines()), "no int, line string"
    )
    parsed_df = lines_df.withColumn("line", split_fields(F.col("line")))
    assert rows_of(parsed_df) == list(enumerate(records))


def test_every_line_is_accepted_or_rejected_with_a_reason(spark):
    content = "\r\n".join(
        [
            "LANE-COUNT,note,start-ime,cst-time",
            '007,"a, ""b""",240000,2022-11-01 00:05:00',
            "",
            '"",,,',
            "1,x,2",
            '1,"x,2,',
            "n/a,x,2,",
            "1,x,2,2022-11-31 00:00:00",
        ]
    )
    lines_df = parse_reading_lines(make_deliveries_df(spark, make_delivery(1, content)))
    assert rows_of(
        filter_valid_lines(lines_df), "line_no", "lane_count", "start_time", "cst_time"
    ) == [
        (2, 7, 240000, datetime(2022, 11, 1, 0, 5)),
        (4, None, None, None),
    ]
    assert rows_of(rejected_lines(lines_df)) == [
        (1, 5, "wrong field count", "1,x,2"),
        (1, 6, "broken quoting", '1,"x,2,'),
        (1, 7, "invalid lane_count", "n/a,x,2,"),
        (1, 8, "invalid cst_time", "1,x,2,2022-11-31 00:00:00"),
    ]


def test_schema_inference_picks_narrowest_compatible_type(spark):
    content = "a,b,c,d,e,f\n1,1,1,2022-11-01 00:00:00,1,\n-2,2147483648,0.5,,2022-11-01 00:00:00,\n"
    schema_df = infer_schemas(make_deliveries_df(spark, make_delivery(1, content)))
    types = [data_type for _, data_type in rows_of(schema_df, "position", "data_type")]
    assert types == ["int", "bigint", "double", "timestamp", "string", "string"]


def test_unparseable_coordinate_becomes_null_without_dropping_site(spark):
    delivery = make_delivery(
        1, "Longitude,infodevice-id,LATITUDE\n-99.5,stn-1,tbd\n-99,5,STN-2,38\n"
    )
    assert rows_of(parse_locations(make_deliveries_df(spark, delivery))) == [
        (1, 2, "stn-1", None, -99.5)
    ]


def test_read_readings_maps_columns_by_header(spark, tmp_path):
    (tmp_path / "log.csv").write_text(
        'note,Start-Ime,device-id\n"a ""b""",500,STN-1-A\nc,n/a,\n'
    )
    declared_df = files.read_readings(spark, str(tmp_path))
    assert dict(declared_df.dtypes) == READING_FIELDS
    assert rows_of(declared_df, "device_id", "start_time", "day") == [
        (None, None, None),
        ("STN-1-A", 500, None),
    ]
    inferred_df = files.read_readings(spark, str(tmp_path), fields=None)
    assert rows_of(inferred_df, "note", "start_time") == [
        ('a "b"', "500"),
        ("c", "n/a"),
    ]


def test_site_id_comes_only_from_infodevice_id_column(spark, tmp_path):
    content = (
        "Site-Id,site_id,Infodevice-Id,Latitude,Longitude\nwrong,wrong,STN-1,1,2\n"
    )
    (tmp_path / "sheet.csv").write_text(content)
    parsed_df = parse_locations(make_deliveries_df(spark, make_delivery(1, content)))
    assert rows_of(parsed_df) == [(1, 2, "STN-1", 1, 2)]
    assert rows_of(files.read_locations(spark, str(tmp_path))) == [("STN-1", 1, 2)]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", 500)
    csv_files = {
        "1.csv": "Infodevice-Id,Latitude,Longitude\n" + "STN-1,38.5,-99\n" * 100,
        "odd [2]%.csv": '\ufeff"LONGITUDE",Infodevice-Id,Latitude,latitude\r\n-98,STN-2,37,0\r\n',
        "3.csv": "\nInfodevice-Id\nSTN-3",
        "empty.csv": "",
    }
    for name, content in csv_files.items():
        (tmp_path / name).write_bytes(content.encode())
    assert rows_of(files.read_locations(spark, str(tmp_path))) == [
        *[("STN-1", 38.5, -99)] * 100,
        ("STN-2", 37, -98),
        ("STN-3", None, None),
    ]


def test_schema_inference_across_files_preserves_fractional_speeds(spark, tmp_path):
    (tmp_path / "1.csv").write_text("lane-speed,day,note\n60,1,7\n")
    (tmp_path / "2.csv").write_text("note,Lane-Speed\nworn,57.5\n")
    inferred_df = files.read_readings(spark, str(tmp_path), fields=None)
    assert dict(inferred_df.dtypes) == {
        "lane_speed": "double",
        "day": "int",
        "note": "string",
    }
    assert rows_of(inferred_df, "lane_speed", "day", "note") == [
        (57.5, None, "worn"),
        (60, 1, "7"),
    ]


def test_read_deliveries_assigns_stable_ids_and_strips_bom(spark, tmp_path):
    (tmp_path / "unit").mkdir()
    for name, encoding in {"a.csv": "utf-8", "unit/a.csv": "utf-8-sig"}.items():
        (tmp_path / name).write_bytes("day\r\n1\r\n".encode(encoding))
    first_read, second_read = (
        rows_of(files.read_deliveries(spark, str(tmp_path)), "file_id", "content")
        for _ in range(2)
    )
    assert first_read == second_read
    assert len({file_id for file_id, *_ in first_read}) == 2
    assert {content for *_, content in first_read} == {"day\r\n1\r\n"}


def test_chunked_read_of_large_file_preserves_rows_and_line_numbers(
    spark, tmp_path, set_conf
):
    lines = [
        "day,lane-count",
        *(["", "cut", f'"{n}",{n}'][min(n % 9, 2)] for n in range(3000)),
    ]
    (tmp_path / "large.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "other.csv").write_bytes(
        "\n".join(["month,day", *lines[:500]]).encode()
    )
    (tmp_path / "small.csv").write_bytes(b"lane-count\n1\n")
    expected = rows_of(parse_reading_lines(files.read_deliveries(spark, str(tmp_path))))

    set_conf("spark.sql.files.maxPartitionBytes", 5000)
    chunked_df = files.read_deliveries(
        spark, str(tmp_path), whole_bytes=100, lines_per_part=150
    )
    assert chunked_df.count() > 20
    assert rows_of(parse_reading_lines(chunked_df)) == expected


def test_chunked_and_whole_file_reads_match_on_edge_cases(spark, tmp_path):
    line_endings = ("", "\r", "\r\r", "\n\r")
    contents = [
        *(file["content"] for file in make_edge_case_tables()["edited_files"]),
        "day\r\n1",
        "day",
    ]
    for index, (content, line_ending) in enumerate(
        product(set(contents), line_endings)
    ):
        (tmp_path / f"{index}.csv").write_bytes((content + line_ending).encode())
    whole_file_df = files.read_deliveries(spark, str(tmp_path))
    chunked_df = files.read_deliveries(
        spark, str(tmp_path), whole_bytes=0, lines_per_part=2
    )
    assert rows_of(parse_reading_lines(chunked_df)) == rows_of(
        parse_reading_lines(whole_file_df)
    )
    assert rows_of(parse_schemaless_lines(chunked_df)) == rows_of(
        parse_schemaless_lines(whole_file_df)
    )
