"""Pairs of (job, reference SQL) compared on the stored tables."""

from __future__ import annotations

from branchwise.plans import branches, compare, complaints, compliance, corrections, feeds, follow_up, general, resends, scores, selections, store, upkeep

CASES = {
    "analysis_view": (general.analysis_view, general.ANALYSIS_VIEW_SQL),
    "general_scope_rows": (general.general_scope_rows, general.GENERAL_SCOPE_ROWS_SQL),
    "selection_summary": (general.selection_summary, general.SELECTION_SUMMARY_SQL),
    "filter_issues": (general.filter_issues, general.FILTER_ISSUES_SQL),
    "filter_options": (general.filter_options, general.FILTER_OPTIONS_SQL),
    "null_like_profile": (general.null_like_profile, general.NULL_LIKE_PROFILE_SQL),
    "general_detail": (general.general_detail, general.GENERAL_DETAIL_SQL),
    "issue_counts_by_dimension": (general.issue_counts_by_dimension, general.ISSUE_COUNTS_BY_DIMENSION_SQL),
    "manager_issue_share": (general.manager_issue_share, general.MANAGER_ISSUE_SHARE_SQL),
    "daily_issue_counts": (general.daily_issue_counts, general.DAILY_ISSUE_COUNTS_SQL),
    "daily_moving_average": (general.daily_moving_average, general.DAILY_MOVING_AVERAGE_SQL),
    "top_issue_texts": (general.top_issue_texts, general.TOP_ISSUE_TEXTS_SQL),
    "general_branch_ranking": (general.general_branch_ranking, general.GENERAL_BRANCH_RANKING_SQL),
    "monthly_branch_trend": (general.monthly_branch_trend, general.MONTHLY_BRANCH_TREND_SQL),
    "classify_selection": (general.classify_selection, general.CLASSIFY_SELECTION_SQL),
    "parse_complaints": (complaints.parse_complaints, complaints.PARSE_COMPLAINTS_SQL),
    "complaint_type_counts": (complaints.complaint_type_counts, complaints.COMPLAINT_TYPE_COUNTS_SQL),
    "complaint_product_counts": (complaints.complaint_product_counts, complaints.COMPLAINT_PRODUCT_COUNTS_SQL),
    "complaint_quality_details": (complaints.complaint_quality_details, complaints.COMPLAINT_QUALITY_DETAILS_SQL),
    "complaint_order_errors": (complaints.complaint_order_errors, complaints.COMPLAINT_ORDER_ERRORS_SQL),
    "daily_complaint_counts": (complaints.daily_complaint_counts, complaints.DAILY_COMPLAINT_COUNTS_SQL),
    "complaint_branch_ranking": (complaints.complaint_branch_ranking, complaints.COMPLAINT_BRANCH_RANKING_SQL),
    "complaint_detail": (complaints.complaint_detail, complaints.COMPLAINT_DETAIL_SQL),
    "weekly_complaint_type_trend": (complaints.weekly_complaint_type_trend, complaints.WEEKLY_COMPLAINT_TYPE_TREND_SQL),
    "normalized_task_schedule": (compliance.normalized_task_schedule, compliance.NORMALIZED_TASK_SCHEDULE_SQL),
    "expected_task_counts": (compliance.expected_task_counts, compliance.EXPECTED_TASK_COUNTS_SQL),
    "task_compliance": (compliance.task_compliance, compliance.TASK_COMPLIANCE_SQL),
    "compliance_bands": (compliance.compliance_bands, compliance.COMPLIANCE_BANDS_SQL),
    "compliance_ranking": (compliance.compliance_ranking, compliance.COMPLIANCE_RANKING_SQL),
    "best_and_worst_branches": (compliance.best_and_worst_branches, compliance.BEST_AND_WORST_BRANCHES_SQL),
    "order_by_text_rate": (compliance.order_by_text_rate, compliance.ORDER_BY_TEXT_RATE_SQL),
    "monthly_task_compliance": (compliance.monthly_task_compliance, compliance.MONTHLY_TASK_COMPLIANCE_SQL),
    "missed_counts_by_task": (compliance.missed_counts_by_task, compliance.MISSED_COUNTS_BY_TASK_SQL),
    "compare_compliance": (compliance.compare_compliance, compliance.COMPARE_COMPLIANCE_SQL),
    "label_periods": (compare.label_periods, compare.LABEL_PERIODS_SQL),
    "period_totals": (compare.period_totals, compare.PERIOD_TOTALS_SQL),
    "count_by_period": (compare.count_by_period, compare.COUNT_BY_PERIOD_SQL),
    "compare_top_issues": (compare.compare_top_issues, compare.COMPARE_TOP_ISSUES_SQL),
    "compare_complaint_types": (compare.compare_complaint_types, compare.COMPARE_COMPLAINT_TYPES_SQL),
    "missed_task_streaks": (follow_up.missed_task_streaks, follow_up.MISSED_TASK_STREAKS_SQL),
    "missed_tasks_before_complaints": (follow_up.missed_tasks_before_complaints, follow_up.MISSED_TASKS_BEFORE_COMPLAINTS_SQL),
    "purge_orphan_rows": (upkeep.purge_orphan_rows, upkeep.PURGE_ORPHAN_ROWS_SQL),
    "retire_resent_batches": (upkeep.retire_resent_batches, upkeep.RETIRE_RESENT_BATCHES_SQL),
    "correct_branch_mappings": (upkeep.correct_branch_mappings, upkeep.CORRECT_BRANCH_MAPPINGS_SQL),
    "selection_report": (selections.selection_report, selections.SELECTION_REPORT_SQL),
    "list_batches": (store.list_batches, store.LIST_BATCHES_SQL),
    "duplicate_stored_batches": (store.duplicate_stored_batches, store.DUPLICATE_STORED_BATCHES_SQL),
    "batch_arrival_lag": (store.batch_arrival_lag, store.BATCH_ARRIVAL_LAG_SQL),
    "orphan_issue_rows": (store.orphan_issue_rows, store.ORPHAN_ISSUE_ROWS_SQL),
    "delete_batches": (store.delete_batches, store.DELETE_BATCHES_SQL),
    "merge_monthly_branch_counts": (store.merge_monthly_branch_counts, store.MERGE_MONTHLY_BRANCH_COUNTS_SQL),
    "export_selection_csv": (store.export_selection_csv, store.EXPORT_SELECTION_CSV_SQL),
    "trailing_score_window": (scores.trailing_score_window, scores.TRAILING_SCORE_WINDOW_SQL),
    "mean_score_by_time": (scores.mean_score_by_time, scores.MEAN_SCORE_BY_TIME_SQL),
    "score_sheet_report": (scores.score_sheet_report, scores.SCORE_SHEET_REPORT_SQL),
    "normalize_feed_headers": (feeds.normalize_feed_headers, feeds.NORMALIZE_FEED_HEADERS_SQL),
    "validate_feed_files": (feeds.validate_feed_files, feeds.VALIDATE_FEED_FILES_SQL),
    "parse_feed_dates": (feeds.parse_feed_dates, feeds.PARSE_FEED_DATES_SQL),
    "ingest_audit": (feeds.ingest_audit, feeds.INGEST_AUDIT_SQL),
    "conform_standard_feed": (feeds.conform_standard_feed, feeds.CONFORM_STANDARD_FEED_SQL),
    "conform_cctv_feed": (feeds.conform_cctv_feed, feeds.CONFORM_CCTV_FEED_SQL),
    "conform_complaint_feed": (feeds.conform_complaint_feed, feeds.CONFORM_COMPLAINT_FEED_SQL),
    "conform_closure_feed": (feeds.conform_closure_feed, feeds.CONFORM_CLOSURE_FEED_SQL),
    "conform_missed_task_feed": (feeds.conform_missed_task_feed, feeds.CONFORM_MISSED_TASK_FEED_SQL),
    "branch_lookup_keys": (feeds.branch_lookup_keys, feeds.BRANCH_LOOKUP_KEYS_SQL),
    "resolve_feed_branches": (feeds.resolve_feed_branches, feeds.RESOLVE_FEED_BRANCHES_SQL),
    "unmapped_feed_branches": (feeds.unmapped_feed_branches, feeds.UNMAPPED_FEED_BRANCHES_SQL),
    "find_duplicate_batches": (feeds.find_duplicate_batches, feeds.FIND_DUPLICATE_BATCHES_SQL),
    "repeated_feed_rows": (feeds.repeated_feed_rows, feeds.REPEATED_FEED_ROWS_SQL),
    "ingest_rows": (feeds.ingest_rows, feeds.INGEST_ROWS_SQL),
    "ingest_feed_batches": (store.ingest_feed_batches, feeds.INGEST_ROWS_SQL),
    "branch_scorecard": (branches.branch_scorecard, branches.BRANCH_SCORECARD_SQL),
    "manager_in_charge": (general.manager_in_charge, general.MANAGER_IN_CHARGE_SQL),
    "issue_counts_rollup": (general.issue_counts_rollup, general.ISSUE_COUNTS_ROLLUP_SQL),
    "complaint_bursts": (complaints.complaint_bursts, complaints.COMPLAINT_BURSTS_SQL),
    "arrival_lag_quantiles": (store.arrival_lag_quantiles, store.ARRIVAL_LAG_QUANTILES_SQL),
    "replace_resent_workbooks": (resends.replace_resent_workbooks, resends.REPLACE_RESENT_WORKBOOKS_SQL),
    "report_restatements": (store.report_restatements, store.REPORT_RESTATEMENTS_SQL),
    "feed_correction_sheets": (corrections.feed_correction_sheets, corrections.FEED_CORRECTION_SHEETS_SQL),
}
