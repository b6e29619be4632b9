"""Test the CSV and line protocol parsers against pure-Python reference parsers on synthetic and corrupted lines."""

import math
import re
from datetime import datetime, timedelta

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from gridtally.operators.line_protocol import decode_points, encode_points
from gridtally.plans.ingest.validate import parse_valid_readings, get_rejected_lines
from tests.building import parse_time, make_export_line, make_dataframe
from tests.comparing import assert_rows_equal

# Skip shrinking: each example runs a full Spark job over many lines, so it would be too slow.
few_examples = settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)

POINT_SCHEMA = (
    "point_time timestamp_ntz, measurement string, tag_mode string, tag_api string, "
    "field_name string, field_value double"
)


def corrupt_line(rng, line: str, alphabet: str) -> str:
    for _ in range(rng.randrange(3)):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", *alphabet])
            + line[pos + rng.choice([0, 1, 2]) :]
        )
    return line


def is_decimal(text: str) -> bool:
    return all(
        part.isascii() and part.isdigit()
        for part in text.removeprefix("-").split(".", 1)
    )


def parse_csv_fields(line: str) -> list[str] | None:
    tokens = [""]
    for char in line:
        if char == "," and tokens[-1].count('"') % 2 == 0:
            tokens.append("")
        else:
            tokens[-1] += char
    fields = [
        token[1:-1].replace('""', '"') if '"' in token else token for token in tokens
    ]
    requoted = [
        '"' + field.replace('"', '""') + '"' if '"' in token else field
        for token, field in zip(tokens, fields)
    ]
    return fields if requoted == tokens else None


def check_export_line(line: str) -> str | tuple:
    fields = parse_csv_fields(line)
    if fields is None or len(fields) != 11:
        return "field_count" if line else "blank"
    try:
        timestamp = datetime.strptime(fields[0], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return "time"
    flags = {"": None, "true": True, "false": False}
    violations = {
        "time": str(timestamp) != fields[0],
        "zone": not fields[3],
        "number": any(field and not is_decimal(field) for field in fields[4:8]),
        "flag": fields[9].lower() not in flags,
    }
    if any(violations.values()):
        return next(reason for reason, failed in violations.items() if failed)
    strings = [field or None for field in fields]
    numbers = [float(field) if field else None for field in fields[4:8]]
    return (
        timestamp,
        *strings[1:4],
        *numbers,
        strings[8],
        flags[fields[9].lower()],
        strings[10],
    )


@few_examples
@given(st.randoms(use_true_random=True))
def test_export_validation_matches_reference_parser(spark, rng):
    templates = [
        make_export_line(),
        make_export_line(
            "2024-02-29 23:00:00", '"a, ""b"""', "", "X", '"-1.5"', "TRUE"
        ),
    ]
    lines = [
        corrupt_line(rng, rng.choice(templates), '",,.-039 e') for _ in range(3000)
    ]
    lines_df = make_dataframe(spark, "id int, line_text string", enumerate(lines))
    expected = list(enumerate(map(check_export_line, lines)))
    assert_rows_equal(
        parse_valid_readings(lines_df, ["id"]),
        [(i, *row) for i, row in expected if isinstance(row, tuple)],
    )
    assert_rows_equal(
        get_rejected_lines(lines_df, ["id"]),
        [(i, reason, lines[i]) for i, reason in expected if isinstance(reason, str)],
    )


def split_on_unescaped(text: str, separator: str) -> list[str]:
    tokens = [""]
    for char in text:
        if char == separator and not tokens[-1].endswith("\\"):
            tokens.append("")
        else:
            tokens[-1] += char
    return tokens


def unescape(text: str) -> str:
    return re.sub(r"\\([, =])", r"\1", text)


def parse_point_line(line: str) -> list[tuple]:
    parts = split_on_unescaped(line, " ")
    if len(parts) != 3 or len(parts[2]) != 19 or not parts[2].isdigit():
        return []
    measurement, *tags = (
        split_on_unescaped(token, "=") for token in split_on_unescaped(parts[0], ",")
    )
    fields = [
        split_on_unescaped(token, "=") for token in split_on_unescaped(parts[1], ",")
    ]
    if (
        len(measurement) != 1
        or measurement[0][:1] in ("", "#")
        or any(len(pair) != 2 or "" in pair for pair in tags + fields)
    ):
        return []
    if (
        len(dict(tags)) < len(tags)
        or len(dict(fields)) < len(fields)
        or not all(is_decimal(v) for _, v in fields)
    ):
        return []
    timestamp = datetime(1970, 1, 1) + timedelta(microseconds=int(parts[2]) // 1000)
    tag_map = {key: unescape(value) for key, value in tags}
    return [
        (
            timestamp,
            unescape(measurement[0]),
            tag_map.get("mode"),
            tag_map.get("api"),
            unescape(k),
            float(v),
        )
        for k, v in fields
    ]


@few_examples
@given(st.randoms(use_true_random=True))
def test_decode_points_matches_reference_parser(spark, rng):
    templates = [
        r"m,api=a\ b\,mode\=c,mode=d,aapi=e a=1.5,aa=-2,b\ =3 1700000000123456789",
        r"t\ q a=1 1700000000000000000",
    ]
    lines = [
        corrupt_line(rng, rng.choice(templates), "\\\\ ,=#a1") for _ in range(3000)
    ]
    decoded_df = decode_points(
        make_dataframe(spark, "id int, line_text string", enumerate(lines)),
        ["tag_mode", "tag_api"],
    )
    assert_rows_equal(
        decoded_df,
        [(i, *row) for i, line in enumerate(lines) for row in parse_point_line(line)],
    )


def test_long_tags_are_decoded_without_truncation(spark):
    tag_value = "a b,c=d " * 20_000
    points_df = make_dataframe(
        spark,
        POINT_SCHEMA,
        [(parse_time("2024-01-01"), "m", None, tag_value, "f", 1.0)],
    )
    assert (
        decode_points(encode_points(points_df), ["tag_api"]).first().tag_api
        == tag_value
    )


names = st.text('ab ,=é"', min_size=1, max_size=6)
measurements = st.text('ab ,é"', min_size=1, max_size=6)
point_keys = st.tuples(
    st.datetimes(parse_time("2002-01-01"), parse_time("2280-01-01")),
    measurements,
    st.none() | names,
    names,
    names,
)


@few_examples
@given(
    st.dictionaries(
        point_keys, st.floats(allow_nan=False, allow_infinity=False), min_size=30
    )
)
def test_encode_decode_round_trip_preserves_points(spark, values_by_key):
    rows = [(*key, value) for key, value in values_by_key.items()]
    decoded_df = decode_points(
        encode_points(make_dataframe(spark, POINT_SCHEMA, rows)),
        ["tag_mode", "tag_api"],
    )
    assert set(map(tuple, decoded_df.collect())) == set(rows)


def test_equals_sign_in_measurement_is_encoded_unescaped_but_decoded_only_if_escaped(
    spark,
):
    encoded_line = (
        encode_points(
            make_dataframe(
                spark,
                POINT_SCHEMA,
                [(parse_time("2024-01-01"), "a=b", None, None, "f", 1.0)],
            )
        )
        .first()
        .line_text
    )
    assert encoded_line == "a=b f=1 1704067200000000000"
    lines_df = make_dataframe(
        spark,
        "id int, line_text string",
        enumerate([encoded_line, encoded_line.replace("=", "\\=", 1)]),
    )
    assert_rows_equal(
        decode_points(lines_df, []).select("id", "measurement"), [(1, "a=b")]
    )


def test_encode_points_sorts_tags_and_drops_unsupported_values(spark):
    timestamp = parse_time("2021-03-28 02:00")
    rows = [
        (timestamp, "t q,1=", "local", "a b,c=d", "z", 12.0),
        (timestamp, "t q,1=", "local", "a b,c=d", "a", 0.5),
        (timestamp, "bare", "", None, "a", 1.0),
        (timestamp, "bare", "", None, "b", math.nan),
        (timestamp, "gone", None, None, "a", None),
    ]
    expected = [
        r"t\ q\,1=,api=a\ b\,c\=d,mode=local a=0.5,z=12 1616896800000000000",
        "bare a=1 1616896800000000000",
    ]
    assert_rows_equal(
        encode_points(make_dataframe(spark, POINT_SCHEMA, rows)),
        [(line,) for line in expected],
    )
