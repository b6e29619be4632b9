"""Small input tables of edge-case rows. All data, including the corrupted lines, is synthetic."""

import itertools
import math
import random

from tests.building import (
    HEADER,
    make_archive_rows,
    parse_time,
    make_export_line,
    make_message,
    make_reading,
    make_run_point,
    make_run_record,
)

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "Italy ",
    "ITALY",
    'a "b", c=d',
    "Île",
    "back\\slash",
    "#hash",
    "Ａ",
    "\U0001f600",
]


def readings() -> list[dict]:
    rng = random.Random(1)
    zones = {
        "IT": "Italy",
        "IT-N": "Italy",
        "IT-S-2": "Italy",
        "SE": "Sweden",
        "SE-1": "Sweden",
        "XX-A": None,
    }
    rows = []
    # The time ranges cover a year boundary, a leap day, and both DST transitions in Europe/Rome.
    time_ranges = {
        "2021-03-27": 60,
        "2021-10-30": 50,
        "2022-03-20": 340,
        "2023-12-29": 150,
        "2024-02-28": 60,
    }
    for start, num_hours in time_ranges.items():
        for hour, (index, zone) in itertools.product(
            range(num_hours), enumerate(zones)
        ):
            weather = 90 * math.sin(hour / 40 + (2 if zone == "IT-S-2" else 0))
            carbon = round(
                360
                - 40 * index
                + weather
                + 30 * math.sin(hour / 3.82)
                + rng.gauss(0, 4),
                2,
            )
            row = make_reading(
                parse_time(start, hour),
                carbon,
                round(100 - carbon / 6, 2),
                zone,
                zones[zone],
            )
            random_value = rng.random()
            if random_value < 0.02:
                row["co2_intensity_direct"] = rng.choice([None, -4.0, 5000.0, 400.0])
            elif random_value < 0.04:
                row["carbon_free_energy_percent"] = rng.choice([None, 104.0, -1.0])
            elif random_value < 0.07:
                overrides = {
                    "country": rng.choice(EDGE_CASE_STRINGS),
                    "zone_name": rng.choice(EDGE_CASE_STRINGS),
                }
                rows.append(
                    row
                    | overrides
                    | {"data_estimated": rng.choice([True, False, None])}
                )
            elif random_value < 0.08:
                rows.append(
                    row
                    | {
                        "co2_intensity_direct": carbon + 7,
                        "renewable_energy_percent": None,
                    }
                )
            elif random_value < 0.09:
                rows.append(row)
            elif random_value < 0.10:
                continue
            rows.append(row)
    rows += [
        make_reading(parse_time("2022-03-20", hour), 12.5, 99.0, "SE-FLAT", "Sweden")
        for hour in range(300)
    ]
    rows += [
        make_reading(parse_time("2022-06-30 20:00", hour), hour * 1.5, None, "IT-GAPS")
        for hour in (0, 7, 15, 17, 18, 9000)
    ]
    rows += [
        make_reading("2023-05-01", None, None, "VOID", "Void"),
        make_reading("2021-07-01", None, 55.0),
    ]
    rows += [make_reading("2023-08-01", 1e-9, 1.25e8, "TINY", "Tiny")]
    rows += [make_reading("1969-12-31 23:00", zone="OLD", country="Old")]
    rows += [
        make_reading(f"2020-{month:02}-01", 250.0 + month * 1e-8, 50.0)
        for month in (3, 2, 1)
    ]
    rows += [make_reading("2024-02-28 05:00", 410.0)] * 200
    for source in [
        None,
        "",
        " ; ;",
        "A.example; a.example ;b",
        "É;é",
        "\tx",
        "x;" * 3000,
    ]:
        rows.append(
            make_reading(
                "2023-01-01",
                data_source=source,
                data_estimated=True,
                data_estimation_method=source,
            )
        )
    rng.shuffle(rows)
    return rows


def reading_updates() -> list[dict]:
    rng = random.Random(2)
    rows = []
    for update_id in range(300):
        time = parse_time(
            rng.choice(["2023-12-31 20:00", "2024-03-31", "2025-01-05"]),
            rng.randrange(6),
        )
        published = parse_time(
            str(time), rng.choice([0, 1, 1, 48, 48.001, 168, 169, 169.001, 900])
        )
        row = make_message(
            update_id,
            published,
            time,
            rng.choice([None, 100.0, 250.5, 410.25]),
            cfe=rng.choice([None, 20.0, 60.5]),
            zone=rng.choice(["IT", "SE", "it"]),
            country=rng.choice(["Italy", "Italy", "Sweden", None, ""]),
            data_estimated=rng.choice([True, True, False, False, None]),
            data_estimation_method=rng.choice([None, "MODEL"]),
        )
        rows += [row] * rng.choice([1, 1, 2])
    rows.append(make_message(1000, "2024-03-01", "2024-02-28 05:00", None))
    rng.shuffle(rows)
    return rows


def export_lines() -> list[dict]:
    valid_lines = [
        make_export_line(),
        make_export_line(),
        make_export_line(
            "2021-03-28 02:00:00", name='"North, ""Upper"" Italy"', flag="TRUE"
        ),
        make_export_line(
            "2024-02-29 23:59:59", country="", name=" spaced ", carbon="-0.5", flag=""
        ),
        make_export_line(
            '"2022-01-01 00:00:00"',
            country='""',
            zone='"IT"',
            carbon='"12.5"',
            flag='"False"',
        ),
        make_export_line(
            country="Sweden", name='"' + 'long, ""text"" ' * 2000 + '"', carbon=""
        ),
        make_export_line(country="Île ", name="back\\slash\\", zone=" "),
    ]
    invalid_lines = [
        "",
        " ",
        HEADER,
        valid_lines[0][:40],
        valid_lines[0] + ",extra",
        make_export_line(name='"unclosed'),
        make_export_line(name='stray"quote'),
        *(
            make_export_line(time)
            for time in [
                "",
                "2021-02-29 00:00:00",
                "2021-01-01 24:00:00",
                "2021-1-1 0:00:00",
            ]
        ),
        *(make_export_line(zone=zone) for zone in ["", '""']),
        *(
            make_export_line(carbon=number)
            for number in [
                "n/a",
                '"41,7"',
                "12%",
                "1e3",
                "NaN",
                " 1",
                "1.",
                ".5",
                "+1",
                "٣",
            ]
        ),
        *(make_export_line(flag=flag) for flag in ["yes", "t", "true "]),
        "",
    ]
    early_files = {
        "IT_2021_hourly.csv": [
            "\N{BYTE ORDER MARK}" + HEADER,
            *valid_lines,
            *invalid_lines,
        ],
        "IT-SE9_2022_hourly.csv": [HEADER, *valid_lines],
        "SE_2023_hourly.csv": [HEADER],
        "IT_2021_daily.csv": [HEADER, *valid_lines],
        "notes": ["made-up note", ""],
        "_IT_2021_hourly.csv": [HEADER, *valid_lines[:2], ""],
        "FR_2021_hourly.csv": [
            HEADER,
            *[make_export_line(zone="FR", carbon="7")] * 8760,
        ],
    }
    late_files = {
        "IT_2021_hourly.csv.1": [HEADER, *valid_lines],
        "SE_2024_hourly.csv": ["", *invalid_lines],
        "SE [é+%20:]_2022_hourly.csv": [*valid_lines],
        "se_2021_hourly.csv": [HEADER, *valid_lines],
        "IT_2023_hourly.csv.gz": [HEADER, *valid_lines],
    }
    return make_archive_rows(early_files, "2025-02-28 23:59:59") + make_archive_rows(
        late_files, "2025-03-01"
    )


def _generate_tags(rng: random.Random) -> dict:
    tags = {
        "mode": rng.choice(["composed", "composed", "local", None]),
        "api": rng.choice(["rdd", "df", "sql", "baseline", None]),
        "format": rng.choice(["csv", "csv", "avro", None]),
        "cache": rng.choice(["True", "False", None]),
        "custom": rng.choice(["country", "region", "region ", "a b,c=d", None]),
    }
    return tags | (
        {"format": None, "cache": None, "coalesce": None}
        if tags["api"] == "baseline"
        else {}
    )


def run_points() -> list[dict]:
    rng = random.Random(3)
    rows = []
    for index in range(900):
        point = {"measurement": rng.choice(["t_q1", "t_q2"]), **_generate_tags(rng)}
        fields = ["query_duration", "fs_duration", "influx_duration"][
            rng.choice([0, 0, 0, 1]) : rng.choice([2, 3])
        ]
        time = parse_time("2023-01-01", index * 29)
        rows += [
            make_run_point(time, rng.choice([0.0, 0.5, 12.0, 7.125]), field, **point)
            for field in fields
        ]
    straggler_durations = [10.0 + index / 100 for index in range(40)] + [
        14.0,
        30.0,
        500.0,
        12000000.0,
    ]
    rows += [
        make_run_point(parse_time("2024-06-01", index), value, custom="stragglers")
        for index, value in enumerate(straggler_durations)
    ]
    rows += [
        make_run_point(time, 0.001)
        for time in ["2024-01-01", "2025-01-01", "2024-03-31 02:30:00.123"]
    ]
    rows.append(
        make_run_point("2024-05-05", 100.0, "fs_duration", custom="never computed")
    )
    return rows


def run_log() -> list[dict]:
    existing_time = "2024-03-31 02:30:00.123"
    baseline = {
        "tag_api": "baseline",
        "tag_format": "",
        "tag_cache": None,
        "tag_coalesce": None,
    }
    rows = [
        make_run_record(
            1,
            f"{existing_time}999",
            1.23456,
            fs_duration=2.0625,
            influx_duration=0.0004,
        ),
        make_run_record(3, f"{existing_time}001", 5.0),
        make_run_record(2, existing_time, 4.0, fs_duration=3.0),
        make_run_record(4, existing_time, None),
        make_run_record(5, existing_time, 6.0, tag_custom=""),
        make_run_record(6, existing_time, 7.0, tag_custom=None),
        make_run_record(7, "2023-12-31 23:59:59.9999", 8.0, **baseline),
        make_run_record(
            8,
            "2025-01-01",
            None,
            fs_duration=1.0,
            tag_cache=True,
            tag_custom=" ",
            measurement="t q/2",
        ),
    ]
    return rows + rows[:2] * 20


def point_lines() -> list[dict]:
    time = "1711852200123456789"
    invalid_series = [
        "t=q",
        "t,api",
        "t,api=",
        "t,=x",
        "t,a=b=c",
        "t,",
        "t,a=1,b=2,a=1",
    ]
    lines = [
        f"t_q1,api=df,custom=two\\ nodes query_duration=9.25,fs_duration=1 {time}",
        f"t_q1,custom=two\\ nodes,api=df,host=ignored query_duration=-3 {time[:-1]}0",
        f"t_q1 query_duration=1.5 {time}",
        f"odd\\ name\\,/é,custom=a\\,api\\=b\\c,xapi=no two\\ words\\==2 {time}",
        f"t_q2,custom=ends\\\\,mode=local query_duration=1 {time}",
        "t_q2,mode=local query_duration=1 9999999999999999999",
        "t_q2,mode=local query_duration=1 0000000000000000001",
        f"t_q2,api=api api=1 {time}",
        "",
        f"#t_q1 query_duration=1 {time}",
        f" t_q1 query_duration=1 {time}",
        f"t_q1  query_duration=1 {time}",
        f"t_q1 query_duration=1 {time} ",
        f"t_q1 query_duration=1 {time[:13]}",
        "t_q1 query_duration=1",
        *(f"{series} query_duration=1 {time}" for series in invalid_series),
        *(
            f"t_q1 {fields} {time}"
            for fields in [
                "a=~1",
                "a=1e3",
                "a=1i",
                "a=",
                "=1",
                "a=1,",
                "a=1,b=2,a=3",
                "a=1b=2",
            ]
        ),
    ]
    return [{"line_id": index, "line_text": text} for index, text in enumerate(lines)]


def build_all_tables() -> dict[str, list[dict]]:
    builders = [
        readings,
        reading_updates,
        export_lines,
        run_points,
        run_log,
        point_lines,
    ]
    return {build.__name__: build() for build in builders}
