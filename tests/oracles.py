"""Queries that have reference SQL, paired with it (for DuckDB over the raw tables)."""

from attriflow.plans import (
    feature_table,
    modeling,
    profiles,
    quality_checks,
    run_evaluation,
    serving,
    streaming_jobs,
    survey_analysis,
)

PAIRS = {
    "feature_table_build": (feature_table.feature_table_build, feature_table.FEATURE_TABLE_BUILD_SQL),
    "confusion_by_run": (run_evaluation.confusion_by_run, run_evaluation.CONFUSION_BY_RUN_SQL),
    "point_metrics_by_run": (run_evaluation.point_metrics_by_run, run_evaluation.POINT_METRICS_BY_RUN_SQL),
    "roc_curve_by_run": (run_evaluation.roc_curve_by_run, run_evaluation.ROC_CURVE_BY_RUN_SQL),
    "roc_auc_by_run": (run_evaluation.roc_auc_by_run, run_evaluation.ROC_AUC_BY_RUN_SQL),
    "pr_curve_by_run": (run_evaluation.pr_curve_by_run, run_evaluation.PR_CURVE_BY_RUN_SQL),
    "average_precision_by_run": (run_evaluation.average_precision_by_run, run_evaluation.AVERAGE_PRECISION_BY_RUN_SQL),
    "best_f1_threshold_by_run": (run_evaluation.best_f1_threshold_by_run, run_evaluation.BEST_F1_THRESHOLD_BY_RUN_SQL),
    "score_summary_by_run": (run_evaluation.score_summary_by_run, run_evaluation.SCORE_SUMMARY_BY_RUN_SQL),
    "threshold_for_recall": (run_evaluation.threshold_for_recall, run_evaluation.THRESHOLD_FOR_RECALL_SQL),
    "cost_thresholds": (run_evaluation.cost_thresholds, run_evaluation.COST_THRESHOLDS_SQL),
    "retention_curves": (profiles.retention_curves, profiles.RETENTION_CURVES_SQL),
    "kpi_tables": (profiles.kpi_tables, profiles.KPI_TABLES_SQL),
    "class_balance": (profiles.class_balance, profiles.CLASS_BALANCE_SQL),
    "top_roles_by_rate": (profiles.top_roles_by_rate, profiles.TOP_ROLES_BY_RATE_SQL),
    "attrition_rate_cube": (profiles.attrition_rate_cube, profiles.ATTRITION_RATE_CUBE_SQL),
    "survey_answer_attrition": (profiles.survey_answer_attrition, profiles.SURVEY_ANSWER_ATTRITION_SQL),
    "correlation_matrix": (profiles.correlation_matrix, profiles.CORRELATION_MATRIX_SQL),
    "feature_preview": (profiles.feature_preview, profiles.FEATURE_PREVIEW_SQL),
    "describe_numeric": (profiles.describe_numeric, profiles.DESCRIBE_NUMERIC_SQL),
    "null_ranking": (profiles.null_ranking, profiles.NULL_RANKING_SQL),
    "income_box_stats": (profiles.income_box_stats, profiles.INCOME_BOX_STATS_SQL),
    "raw_quality_gate": (quality_checks.raw_quality_gate, quality_checks.RAW_QUALITY_GATE_SQL),
    "duplicate_key_detail": (quality_checks.duplicate_key_detail, quality_checks.DUPLICATE_KEY_DETAIL_SQL),
    "hr_version_conflicts": (quality_checks.hr_version_conflicts, quality_checks.HR_VERSION_CONFLICTS_SQL),
    "attrition_value_audit": (quality_checks.attrition_value_audit, quality_checks.ATTRITION_VALUE_AUDIT_SQL),
    "survey_coverage_gaps": (quality_checks.survey_coverage_gaps, quality_checks.SURVEY_COVERAGE_GAPS_SQL),
    "survey_wave_summary": (survey_analysis.survey_wave_summary, survey_analysis.SURVEY_WAVE_SUMMARY_SQL),
    "engagement_trend": (survey_analysis.engagement_trend, survey_analysis.ENGAGEMENT_TREND_SQL),
    "answers_known_at_scoring": (survey_analysis.answers_known_at_scoring, survey_analysis.ANSWERS_KNOWN_AT_SCORING_SQL),
    "balanced_class_weights": (modeling.balanced_class_weights, modeling.BALANCED_CLASS_WEIGHTS_SQL),
    "cv_fold_summary": (modeling.cv_fold_summary, modeling.CV_FOLD_SUMMARY_SQL),
    "scaler_statistics": (modeling.scaler_statistics, modeling.SCALER_STATISTICS_SQL),
    "one_hot_vocabulary": (modeling.one_hot_vocabulary, modeling.ONE_HOT_VOCABULARY_SQL),
    "survey_stream_ingest": (streaming_jobs.survey_stream_ingest, streaming_jobs.SURVEY_STREAM_INGEST_SQL),
    "survey_stream_quarantine": (streaming_jobs.survey_stream_quarantine, streaming_jobs.SURVEY_STREAM_QUARANTINE_SQL),
    "daily_response_counts_stream": (
        streaming_jobs.daily_response_counts_stream,
        streaming_jobs.DAILY_RESPONSE_COUNTS_STREAM_SQL,
    ),
    "feature_dimension_reload": (serving.feature_dimension_reload, serving.FEATURE_DIMENSION_RELOAD_SQL),
}

TABLES = ("hr_records", "climate_survey", "score_log", "model_metrics")


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
