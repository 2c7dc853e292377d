"""Every job by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import benchmarks, checks, incremental, ml, pipeline, reports

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # pipeline
    "land_raw_tables": pipeline.land_raw_tables,
    "enrich_weekly_sales": pipeline.enrich_weekly_sales,
    "verify_enriched_table": pipeline.verify_enriched_table,
    "run_business_queries": pipeline.run_business_queries,
    # business questions and reports
    "store_segments": reports.store_segments,
    "store_volatility": reports.store_volatility,
    "markdown_lift": reports.markdown_lift,
    "economic_conditions": reports.economic_conditions,
    "promo_dependency": reports.promo_dependency,
    "leading_departments": reports.leading_departments,
    "holiday_lift": reports.holiday_lift,
    "peak_weeks": reports.peak_weeks,
    "department_contribution": reports.department_contribution,
    "department_outliers": reports.department_outliers,
    "monthly_trend": reports.monthly_trend,
    "sales_cube": reports.sales_cube,
    "yearly_store_rank": reports.yearly_store_rank,
    "monthly_revenue_share": reports.monthly_revenue_share,
    "store_holiday_cube": reports.store_holiday_cube,
    "store_sales_stats": reports.store_sales_stats,
    "store_month_rank": reports.store_month_rank,
    "type_holiday_stats": reports.type_holiday_stats,
    "store_week_totals": reports.store_week_totals,
    "department_trend": reports.department_trend,
    "store_opening_profile": reports.store_opening_profile,
    # data quality
    "profile_raw_tables": checks.profile_raw_tables,
    "enriched_null_counts": checks.enriched_null_counts,
    "catalog_summary": checks.catalog_summary,
    "require_columns": checks.require_columns,
    "repeated_sales_lines": checks.repeated_sales_lines,
    "quarantine_invalid_sales": checks.quarantine_invalid_sales,
    "context_match_report": checks.context_match_report,
    "holiday_flag_mismatches": checks.holiday_flag_mismatches,
    "late_arrival_profile": checks.late_arrival_profile,
    # sales forest
    "regression_dataset": ml.regression_dataset,
    "split_train_test": ml.split_train_test,
    "impute_median_values": ml.impute_median_values,
    "index_store_type": ml.index_store_type,
    "forest_feature_vectors": ml.forest_feature_vectors,
    "fit_sales_forest": ml.fit_sales_forest,
    "predict_sales": ml.predict_sales,
    "regression_metrics": ml.regression_metrics,
    "train_sales_forest": ml.train_sales_forest,
    "score_unlabelled_weeks": ml.score_unlabelled_weeks,
    "model_round_trip": ml.model_round_trip,
    "backtest_sales_forecast": ml.backtest_sales_forecast,
    "sales_outlook": ml.sales_outlook,
    "actual_vs_predicted_sample": ml.actual_vs_predicted_sample,
    "weekly_forecast_accuracy": ml.weekly_forecast_accuracy,
    "prediction_range": ml.prediction_range,
    "sales_residuals": ml.sales_residuals,
    "residual_histogram": ml.residual_histogram,
    "residual_density": ml.residual_density,
    # store segmentation
    "store_features": ml.store_features,
    "prepare_store_features": ml.prepare_store_features,
    "cluster_stores": ml.cluster_stores,
    "silhouette_score": ml.silhouette_score,
    "cluster_summary": ml.cluster_summary,
    "segment_stores": ml.segment_stores,
    # layout and caching
    "cached_query_reuse": benchmarks.cached_query_reuse,
    "cache_benchmark": benchmarks.cache_benchmark,
    "colocated_store_aggregates": benchmarks.colocated_store_aggregates,
    "partition_benchmark": benchmarks.partition_benchmark,
    "partition_profile": benchmarks.enriched_partition_profile,
    "compare_benchmark_runs": benchmarks.compare_benchmark_runs,
    "prediction_cache_benchmark": benchmarks.prediction_cache_benchmark,
    # incremental
    "incremental_enrich_restart": incremental.incremental_enrich_restart,
    "streaming_store_week_totals": incremental.streaming_store_week_totals,
}
