"""Run one job from the command line and write its result as Parquet.

    python -m riskfold <job> <base_dir> <output_dir>

``base_dir`` holds one Parquet file per raw extract (``<table>.parquet``);
``job`` is any job name listed by ``python -m riskfold --list``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from riskfold.plans import audit_jobs, explain_jobs, feature_jobs, model_jobs, profile_jobs, request_jobs, risk_jobs

MODULES = (feature_jobs, profile_jobs, explain_jobs, model_jobs, request_jobs, audit_jobs, risk_jobs)

# Job names accepted on the command line, each a function of (spark, base_dir).
JOBS = [
    "application_features", "factorize_flags", "one_hot_vocabulary", "installment_payment_deltas",
    "installment_features", "pos_features", "bureau_balance_per_loan", "bureau_balance_status_shares",
    "bureau_features", "previous_features", "card_features", "card_status_indicator_stats",
    "history_category_shares", "history_coverage", "load_raw_tables", "build_feature_table",
    "export_features_csv", "row_cap", "binary_features", "class_frequencies", "class_box_stats",
    "approx_class_box_stats", "class_means", "class_weights", "value_counts", "histogram",
    "bivariate_profile", "radar_profile", "missing_report", "fill_rate_select", "standardize_features",
    "stratified_sample", "lookup_applicants", "split_importance", "importance_cumulative_share",
    "score_applicants", "score_report", "explain_applicants", "top_attributions", "attribution_waterfall",
    "attribution_global", "client_vs_population", "known_applicant_dossier", "validate_requests",
    "score_requests_stream", "scoring_monitor_hourly", "train_default_model", "l1_svm_select",
    "prepare_model_dataset", "publish_model_tables", "load_csv_extracts",
    "applicant_drift", "threshold_evaluation", "train_score_from_histories", "request_new_applicants",
    "explain_history_scores", "audit_history_links", "held_out_default_risk",
]


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown job {name!r}; use --list")


def parameters(job, settings: list[str]) -> dict[str, int | float | str]:
    """Keyword arguments of a job from ``name=value`` texts; unknown names are refused."""
    known = list(inspect.signature(job).parameters)[2:]
    out = {}
    for setting in settings:
        name, _, text = setting.partition("=")
        if name not in known:
            raise SystemExit(f"{job.__name__} has no parameter {name!r}; it takes {', '.join(known) or 'none'}")
        for kind in (int, float, str):
            try:
                out[name] = kind(text)
                break
            except ValueError:
                continue
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="riskfold", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the job names")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="set a parameter of the job, such as c=0.1")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(JOBS))
        return 0
    if not (args.job and args.base_dir and args.output_dir):
        parser.error("job, base_dir and output_dir are required")
    job = find_job(args.job)
    settings = parameters(job, args.set)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"riskfold-{args.job}").getOrCreate()
    job(spark, args.base_dir, **settings).write.parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
