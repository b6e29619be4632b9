"""Builders for small test inputs. All names and values in the tests are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridtally.schema import INPUT_TABLES

HEADER = "Hour,Country,Zone,Code,Direct,Life cycle,Carbon-free,Renewable,Sources,Estimate,Method"


def parse_time(text: str, hours: float = 0) -> datetime:
    """Parse an ISO timestamp and offset it by ``hours``."""
    return datetime.fromisoformat(text) + timedelta(hours=hours)


def make_reading(
    time: datetime | str, carbon=300.0, cfe=40.0, zone="IT", country="Italy", **columns
) -> dict:
    return {
        "datetime_utc": parse_time(str(time)),
        "country": country,
        "zone_name": f"Zone {zone}",
        "zone_id": zone,
        "co2_intensity_direct": carbon,
        "co2_intensity_lifecycle": None if carbon is None else carbon + 50,
        "carbon_free_energy_percent": cfe,
        "renewable_energy_percent": None if cfe is None else cfe / 2,
        "data_source": "grid.example",
        "data_estimated": False,
        "data_estimation_method": None,
        **columns,
    }


def make_message(
    update_id: int,
    published: datetime | str,
    time: datetime | str,
    carbon=300.0,
    **columns,
) -> dict:
    return {
        "update_id": update_id,
        "published_at": parse_time(str(published)),
        **make_reading(time, carbon, **columns),
    }


def make_run_point(
    time: datetime | str,
    seconds: float,
    field="query_duration",
    measurement="t_q1",
    **tags,
) -> dict:
    default_tags = dict(
        mode="composed",
        api="df",
        format="csv",
        cache="False",
        coalesce="False",
        custom="country",
    )
    return {
        "point_time": parse_time(str(time)),
        "measurement": measurement,
        **{f"tag_{name}": value for name, value in (default_tags | tags).items()},
        "field_name": field,
        "field_value": seconds,
    }


def make_run_record(
    run_id: int, time: datetime | str, seconds: float | None, **columns
) -> dict:
    return {
        "run_id": run_id,
        "finished_at": parse_time(str(time)),
        "measurement": "t_q1",
        "tag_mode": "composed",
        "tag_api": "df",
        "tag_format": "csv",
        "tag_cache": False,
        "tag_coalesce": False,
        "tag_custom": "country",
        "query_duration": seconds,
        **columns,
    }


def make_export_line(
    time="2021-01-01 00:00:00",
    country="Italy",
    name="Italy",
    zone="IT",
    carbon="300",
    flag="false",
) -> str:
    return f"{time},{country},{name},{zone},{carbon},350.5,40,30,grid.example,{flag},"


def make_archive_rows(
    lines_by_file: Mapping[str, Iterable[str]], fetched_at="2025-02-10"
) -> list[dict]:
    """Build ``export_lines`` rows from each file's lines, including its header."""
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "fetched_at": parse_time(fetched_at),
            "line_text": text,
        }
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
    ]


def write_exports(folder: Path, lines_by_file: Mapping[str, Iterable[str]]) -> str:
    """Write export files, each with a header before the given lines."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in lines_by_file.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in [HEADER, *lines]), encoding="utf-8"
        )
    return str(folder)


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of the input table ``name``."""
    return spark.createDataFrame(
        _to_arrow_table(rows, INPUT_TABLES[name]), INPUT_TABLES[name]
    )


def make_dataframe(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        _to_arrow_table((dict(zip(schema.names, row)) for row in rows), schema), schema
    )


def write_rows(path: Path, name: str, rows: Iterable[dict]) -> None:
    """Write one Parquet file with the schema of the input table ``name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, INPUT_TABLES[name]), path)


def make_data_folder(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_csv_lines(folder: Path) -> list[list[str]]:
    """Return the lines of each part file in ``folder``, ordered by file name."""
    return [
        path.read_text(encoding="utf-8").splitlines()
        for path in sorted(folder.glob("part-*"))
    ]


def count_rows_on_disk(folder: Path) -> int:
    """Count the rows in all Parquet part files under ``folder``, including unreferenced files."""
    return sum(
        pq.read_metadata(path).num_rows for path in folder.rglob("part-*.parquet")
    )
