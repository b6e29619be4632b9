"""Registry of the jobs available to the CLI, grouped by subject. Each takes ``(spark, data_dir)``."""

from gridtally.learning.clustering import cluster_daily_shapes, cluster_zones
from gridtally.learning.decomposition import seasonal_decomposition
from gridtally.learning.faults import detect_faulty_series
from gridtally.learning.forecast import forecast_day_ahead_carbon
from gridtally.learning.imputation import impute_missing_carbon
from gridtally.learning.run_time import predict_run_duration
from gridtally.plans.analysis.countries import (
    compare_two_countries,
    hour_of_day_profile,
    national_vs_zonal,
)
from gridtally.plans.analysis.coupling import (
    coupled_zone_groups,
    stand_in_zones,
    zone_correlations,
)
from gridtally.plans.analysis.distributions import (
    carbon_duration_curve,
    yearly_quartiles,
)
from gridtally.plans.analysis.hourly import (
    cleanest_daily_window,
    load_shift_savings,
    rolling_carbon_mean,
)
from gridtally.plans.analysis.zones import (
    carbon_cfe_fit,
    monthly_extremes_by_zone,
    year_over_year,
    yearly_mean_bias,
    zone_country_rollup,
)
from gridtally.plans.estimates.distinct_hours import approx_distinct_zone_hours
from gridtally.plans.estimates.percentiles import (
    approx_carbon_percentiles,
    approx_run_percentiles,
)
from gridtally.plans.estimates.preview import sampled_yearly_means
from gridtally.plans.ingest.chain import raw_to_reports
from gridtally.plans.ingest.combine import combine_raw_exports
from gridtally.plans.ingest.convert import (
    convert_to_avro,
    convert_to_parquet,
    scan_by_suffix,
)
from gridtally.plans.ingest.incremental import ingest_new_exports
from gridtally.plans.ingest.inventory import infer_export_types, missing_exports
from gridtally.plans.ingest.layout import store_by_country
from gridtally.plans.ingest.reconcile import reconcile_exports
from gridtally.plans.ingest.validate import validate_exports
from gridtally.plans.points.compaction import compact_point_store
from gridtally.plans.points.results import (
    publish_daily_points,
    publish_monthly_points,
    publish_yearly_points,
    results_line_protocol,
)
from gridtally.plans.points.runs import (
    load_line_protocol,
    merge_run_points,
    runs_line_protocol,
    store_run_points,
)
from gridtally.plans.quality.cleaning import dedupe_readings, reading_range_checks
from gridtally.plans.quality.gaps import (
    fill_short_gaps,
    missing_hour_gaps,
    monthly_coverage,
)
from gridtally.plans.quality.labels import repair_zone_labels
from gridtally.plans.quality.outliers import carbon_outliers
from gridtally.plans.quality.provenance import estimated_share, source_usage
from gridtally.plans.reports.extracts import project_readings, sort_readings
from gridtally.plans.reports.from_text import yearly_stats_from_text
from gridtally.plans.reports.monthly import (
    monthly_rankings,
    monthly_report,
    monthly_report_sql,
)
from gridtally.plans.reports.runner import report_entry_point, timed_report_run
from gridtally.plans.reports.yearly import (
    join_stats,
    yearly_country_stats,
    yearly_country_stats_sql,
)
from gridtally.plans.revisions.history import revision_history, revision_impact
from gridtally.plans.revisions.merge import merge_reading_updates, refresh_monthly_stats
from gridtally.plans.timings.comparisons import (
    experiment_report,
    join_series,
    runs_by_api,
    runs_by_cache,
    runs_by_format,
    runs_by_size_api,
    runs_by_size_cache,
    runs_by_size_format,
    scan_points_range,
)
from gridtally.plans.timings.experiments import (
    experiment_coverage,
    run_gaps_to_fastest,
    run_phase_shares,
    run_speedup_vs_baseline,
)
from gridtally.plans.timings.robust import clipped_run_stats, run_slowdowns
from gridtally.streaming.corrections import stream_estimate_corrections
from gridtally.streaming.exports import stream_ingest_exports
from gridtally.streaming.revisions import (
    stream_latest_readings,
    stream_monthly_rankings,
)
from gridtally.streaming.spells import stream_high_carbon_spells
from gridtally.streaming.statistics import (
    stream_run_report,
    stream_sliding_carbon,
    stream_yearly_stats,
)

JOBS_BY_SUBJECT = {
    "Ingest": (
        combine_raw_exports,
        convert_to_parquet,
        convert_to_avro,
        store_by_country,
        validate_exports,
        ingest_new_exports,
        raw_to_reports,
        missing_exports,
        scan_by_suffix,
        infer_export_types,
        reconcile_exports,
    ),
    "Reports": (
        yearly_country_stats,
        yearly_country_stats_sql,
        yearly_stats_from_text,
        monthly_report,
        monthly_report_sql,
        monthly_rankings,
        report_entry_point,
        timed_report_run,
        project_readings,
        join_stats,
        sort_readings,
    ),
    "Revisions": (
        merge_reading_updates,
        refresh_monthly_stats,
        revision_history,
        revision_impact,
    ),
    "Time-series points": (
        publish_yearly_points,
        publish_monthly_points,
        results_line_protocol,
        store_run_points,
        merge_run_points,
        runs_line_protocol,
        load_line_protocol,
        publish_daily_points,
        compact_point_store,
    ),
    "Run timings": (
        runs_by_api,
        runs_by_cache,
        runs_by_format,
        runs_by_size_api,
        runs_by_size_cache,
        runs_by_size_format,
        experiment_report,
        run_speedup_vs_baseline,
        run_gaps_to_fastest,
        run_phase_shares,
        experiment_coverage,
        run_slowdowns,
        scan_points_range,
        join_series,
        clipped_run_stats,
    ),
    "Data quality": (
        monthly_coverage,
        dedupe_readings,
        repair_zone_labels,
        reading_range_checks,
        missing_hour_gaps,
        fill_short_gaps,
        carbon_outliers,
        estimated_share,
        source_usage,
    ),
    "Analysis": (
        carbon_duration_curve,
        zone_country_rollup,
        monthly_extremes_by_zone,
        hour_of_day_profile,
        yearly_quartiles,
        year_over_year,
        yearly_mean_bias,
        compare_two_countries,
        national_vs_zonal,
        rolling_carbon_mean,
        cleanest_daily_window,
        load_shift_savings,
        zone_correlations,
        coupled_zone_groups,
        stand_in_zones,
        carbon_cfe_fit,
    ),
    "Estimates": (
        approx_carbon_percentiles,
        approx_run_percentiles,
        approx_distinct_zone_hours,
        sampled_yearly_means,
    ),
    "Streams": (
        stream_ingest_exports,
        stream_yearly_stats,
        stream_monthly_rankings,
        stream_latest_readings,
        stream_sliding_carbon,
        stream_high_carbon_spells,
        stream_estimate_corrections,
        stream_run_report,
    ),
    "Models": (
        seasonal_decomposition,
        cluster_zones,
        cluster_daily_shapes,
        forecast_day_ahead_carbon,
        impute_missing_carbon,
        predict_run_duration,
        detect_faulty_series,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs}
