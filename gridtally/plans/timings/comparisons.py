"""The six standard run-time comparisons and their underlying dashboard queries.

Each comparison holds some tags fixed, varies one, and ranks that tag's values from fastest to slowest.
The ``custom`` tag is the experiment label, usually the dataset size: ``country`` or ``region``. A job's
``field`` selects the timed phase: computing, saving (``fs_duration``) or publishing (``influx_duration``).
``None`` aggregates across all fields.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.numbers import round_for_ranking
from gridtally.functions.periods import TimestampLike, year_start
from gridtally.functions.tags import tag_is, tag_is_not
from gridtally.operators.aggregates import spread_stats
from gridtally.operators.joins import join_with_suffixes
from gridtally.operators.ordering import with_group_positions
from gridtally.operators.points import filter_points
from gridtally.schema import TIMING_MEASUREMENTS
from gridtally.sources.tables import read_table


class Comparison(NamedTuple):
    """A run filter (``chosen``), the tag to compare (``varied``) and the tags to partition by (``within``)."""

    chosen: Callable[[], Column]
    varied: str
    within: tuple[str, ...] = ()


def _is_csv_run() -> Column:
    # The single-process baseline always reads CSV and has no format tag.
    return tag_is("format", "csv") | tag_is("api", "baseline")


def _is_uncached_country_run() -> Column:
    return tag_is_not("cache", "True") & tag_is("custom", "country")


COMPARISONS = {
    "api": Comparison(lambda: _is_csv_run() & _is_uncached_country_run(), "tag_api"),
    "cache": Comparison(
        lambda: tag_is("api", "rdd", "df")
        & tag_is("format", "csv")
        & tag_is("custom", "region"),
        "tag_cache",
        ("tag_api",),
    ),
    "format": Comparison(
        lambda: tag_is("api", "df", "sql") & _is_uncached_country_run(),
        "tag_format",
        ("tag_api",),
    ),
    "size_api": Comparison(
        lambda: _is_csv_run()
        & (tag_is("cache", "True") | tag_is("api", "sql", "baseline")),
        "tag_custom",
        ("tag_api",),
    ),
    "size_cache": Comparison(
        lambda: tag_is("api", "rdd"), "tag_custom", ("tag_cache",)
    ),
    "size_format": Comparison(
        lambda: tag_is("api", "sql"), "tag_custom", ("tag_format",)
    ),
}

QUERY_DURATION_FIELD = "query_duration"

_COMPARED_TAGS = ["tag_api", "tag_format", "tag_cache", "tag_custom"]

TimeBound = TimestampLike | None


def read_run_times(
    spark: SparkSession,
    data_dir: str,
    start: TimeBound = None,
    stop: TimeBound = None,
    field: str | None = QUERY_DURATION_FIELD,
) -> DataFrame:
    """Read the timing points in ``[start, stop)`` for ``field``, or for all fields if it is ``None``."""
    return filter_points(
        read_table(spark, data_dir, "run_points"), start=start, stop=stop, field=field
    )


def yearly_series(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean, standard deviation and count per key and calendar year, omitting empty years."""
    return points.groupBy(*keys, year_start("point_time").alias("window_start")).agg(
        *spread_stats("field_value")
    )


def compare_runs(points: DataFrame, comparison: Comparison) -> DataFrame:
    """Compute ``yearly_series`` by the varied tag and rank by mean per measurement and ``within`` tags."""
    group_keys = ["measurement", *comparison.within]
    series = yearly_series(
        points.filter(comparison.chosen()), [*group_keys, comparison.varied]
    )
    return with_group_positions(
        series,
        group_keys,
        [round_for_ranking("mean"), comparison.varied, "window_start"],
    )


def compare_all(points: DataFrame, reports: Sequence[str]) -> DataFrame:
    """Compute the selected ``COMPARISONS`` per ``field_name`` in one scan. Tags a report doesn't group by are null."""

    def build_comparison_struct(name: str) -> Column:
        predicate, varied_tag, group_tags = COMPARISONS[name]
        tag_columns = (
            F.when(F.lit(tag in (varied_tag, *group_tags)), F.col(tag)).alias(tag)
            for tag in _COMPARED_TAGS
        )
        ranking_columns = [
            F.array(*group_tags).cast("array<string>").alias("within"),
            F.col(varied_tag).alias("varied"),
        ]
        return F.when(
            predicate(),
            F.struct(F.lit(name).alias("report"), *ranking_columns, *tag_columns),
        )

    group_keys = ["report", "field_name", "measurement", "within"]
    comparison_struct = F.explode(
        F.array(*map(build_comparison_struct, dict.fromkeys(reports)))
    ).alias("member")
    matched_points = (
        points.select("*", comparison_struct)
        .filter(F.col("member").isNotNull())
        .drop(*_COMPARED_TAGS)
    )
    series = yearly_series(
        matched_points.select("*", "member.*"), [*group_keys, "varied", *_COMPARED_TAGS]
    )
    return with_group_positions(
        series, group_keys, [round_for_ranking("mean"), "varied", "window_start"]
    ).drop("within", "varied")


def join_yearly_series(
    left: DataFrame, right: DataFrame, tags: Sequence[str]
) -> DataFrame:
    """Join two ``yearly_series`` results on tags and year, suffixing their statistics with ``_t1`` and ``_t2``."""
    return join_with_suffixes({"t1": left, "t2": right}, [*tags, "window_start"])


def runs_by_api(
    spark: SparkSession,
    data_dir: str,
    start: TimeBound = None,
    stop: TimeBound = None,
    field: str | None = QUERY_DURATION_FIELD,
) -> DataFrame:
    """Rank APIs by mean run time for uncached runs on country-level CSV input.

    Returns one row per report, API and year, ranked within each report.
    """
    return compare_runs(
        read_run_times(spark, data_dir, start, stop, field), COMPARISONS["api"]
    )


def runs_by_cache(
    spark: SparkSession,
    data_dir: str,
    start: TimeBound = None,
    stop: TimeBound = None,
    field: str | None = QUERY_DURATION_FIELD,
) -> DataFrame:
    """Rank cache settings by mean run time for ``rdd`` and ``df`` runs on region-level CSV input.

    Returns one row per report, API, cache setting and year, ranked within each report and API.
    """
    return compare_runs(
        read_run_times(spark, data_dir, start, stop, field), COMPARISONS["cache"]
    )


def runs_by_format(
    spark: SparkSession,
    data_dir: str,
    start: TimeBound = None,
    stop: TimeBound = None,
    field: str | None = QUERY_DURATION_FIELD,
) -> DataFrame:
    """Rank input formats by mean run time for uncached ``df`` and ``sql`` runs on country-level input.

    Returns one row per report, API, format and year, ranked within each report and API.
    """
    return compare_runs(
        read_run_times(spark, data_dir, start, stop, field), COMPARISONS["format"]
    )


def runs_by_size_api(
    spark: SparkSession,
    data_dir: str,
    start: TimeBound = None,
    stop: TimeBound = None,
    field: str | None = QUERY_DURATION_FIELD,
) -> DataFrame:
    """Rank dataset sizes by mean run time for each API on CSV input, with caching where applicable.

    Returns one row per report, API, label and year, ranked within each report and API.
    """
    return compare_runs(
        read_run_times(spark, data_dir, start, stop, field), COMPARISONS["size_api"]
    )


def runs_by_size_cache(
    spark: SparkSession,
    data_dir: str,
    start: TimeBound = None,
    stop: TimeBound = None,
    field: str | None = QUERY_DURATION_FIELD,
) -> DataFrame:
    """Rank dataset sizes by mean run time for ``rdd`` runs with and without caching.

    Returns one row per report, cache setting, label and year, ranked within each report and cache setting.
    """
    return compare_runs(
        read_run_times(spark, data_dir, start, stop, field), COMPARISONS["size_cache"]
    )


def runs_by_size_format(
    spark: SparkSession,
    data_dir: str,
    start: TimeBound = None,
    stop: TimeBound = None,
    field: str | None = QUERY_DURATION_FIELD,
) -> DataFrame:
    """Rank dataset sizes by mean run time for ``sql`` runs on each input format.

    Returns one row per report, format, label and year, ranked within each report and format.
    """
    return compare_runs(
        read_run_times(spark, data_dir, start, stop, field), COMPARISONS["size_format"]
    )


def experiment_report(
    spark: SparkSession,
    data_dir: str,
    start: TimeBound = None,
    stop: TimeBound = None,
    field: str | None = "each",
    reports: Sequence[str] = tuple(COMPARISONS),
) -> DataFrame:
    """Run the selected comparisons (all six by default) on compute, save or publish durations.

    ``field="each"`` reports every field separately, plus a rollup of all fields under a null ``field_name``.
    """
    if not reports or not set(reports) <= set(COMPARISONS):
        raise ValueError(f"Choose reports from {', '.join(COMPARISONS)}")
    field_key = F.col("field_name")
    rollup_key = F.lit(None).cast("string")
    group_keys = {"each": [field_key, rollup_key], None: [rollup_key]}.get(
        field, [field_key]
    )
    points = read_run_times(
        spark, data_dir, start, stop, None if field == "each" else field
    )
    return compare_all(
        points.withColumn("field_name", F.explode(F.array(*group_keys))), reports
    )


def scan_points_range(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike | None = "2024-01-01",
    stop: TimestampLike | None = "2025-01-01",
    filters: Sequence[Column] | None = None,
) -> DataFrame:
    """Fetch the raw timing points for a dashboard panel; by default, the uncached CSV runs of 2024.

    Returns all fields of the points in ``[start, stop)`` that match all ``filters``. Build the filters with
    ``tag_is`` and ``tag_is_not``.
    """
    if filters is None:
        filters = [_is_csv_run(), tag_is_not("cache", "True")]
    return filter_points(
        read_table(spark, data_dir, "run_points"), *filters, start=start, stop=stop
    )


def join_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the run-time statistics of the yearly and monthly reports on matching tags and year.

    Returns one row per API, format, label and year; ``_t1`` is the yearly report and ``_t2`` the monthly one.
    Runs with a null join key are excluded.
    """
    runs = read_run_times(spark, data_dir)
    tags = ["tag_api", "tag_format", "tag_custom"]
    series = (
        yearly_series(runs.filter(F.col("measurement") == name), tags)
        for name in TIMING_MEASUREMENTS.values()
    )
    return join_yearly_series(*series, tags)
