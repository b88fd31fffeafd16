"""Every query with a DuckDB statement of its result matches it, at sf0.01 and on odd data."""

from __future__ import annotations

import pytest

from lapsewise.plans import evaluation_jobs as ev
from lapsewise.plans import model_jobs as md
from lapsewise.plans import snapshot_jobs as sn
from lapsewise.plans.checks import all_checks

JOBS = {
    "time_anchors": sn.time_anchors,
    "history_filter": sn.history_filter,
    "lookahead_orders": sn.lookahead_orders,
    "purchase_aggregates": sn.purchase_aggregates,
    "customer_profile": sn.customer_profile,
    "customer_recency": sn.customer_recency,
    "churn_labels": sn.churn_labels,
    "churn_labels_cutoff_anchor": sn.churn_labels_cutoff_anchor,
    "customer_snapshot": sn.customer_snapshot,
    "class_balance": sn.class_balance,
    "segment_support": sn.segment_support,
    "churn_rate_by_device": sn.churn_rate_by_device,
    "churn_rate_by_city": sn.churn_rate_by_city,
    "rfm_scores": sn.rfm_scores,
    "inter_order_gaps": sn.inter_order_gaps,
    "monthly_snapshots": sn.monthly_snapshots,
    "churn_rate_trend": sn.churn_rate_trend,
    "cohort_retention": sn.cohort_retention,
    "column_profile": sn.column_profile,
    "transactions_dedup": sn.transactions_dedup,
    "score_dedup": ev.score_dedup,
    "pr_curve": ev.pr_curve,
    "average_precision": ev.average_precision,
    "best_threshold": ev.best_threshold,
    "threshold_decisions": ev.threshold_decisions,
    "threshold_metrics": ev.threshold_metrics,
    "classification_report": ev.classification_report,
    "confusion_matrix": ev.confusion_matrix,
    "roc_curve": ev.roc_curve,
    "roc_auc": ev.roc_auc,
    "metrics_by_device": ev.metrics_by_device,
    "metrics_by_city": ev.metrics_by_city,
    "top_cities": ev.top_cities,
    "bottom_cities": ev.bottom_cities,
    "pr_curve_series": ev.pr_curve_series,
    "at_risk_customers": ev.at_risk_customers,
    "score_backtest": ev.score_backtest,
    "threshold_at_recall": ev.threshold_at_recall,
}


def test_every_check_has_a_job():
    assert set(all_checks()) <= set(JOBS)


PREP_JOBS = {
    "impute_median": md.impute_median,
    "impute_mode": md.impute_mode,
    "standardize": md.standardize,
    "one_hot": md.one_hot,
    "design_matrix": md.design_matrix,
    "class_weights": md.class_weights,
}
JOBS.update(PREP_JOBS)
