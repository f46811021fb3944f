"""Command line: run the batch report, or any job over a folder of tables.

    python -m trafficlens.cli report --src SNAPSHOTS --dest OUT [--mode unicode] [--drop-malformed]
    python -m trafficlens.cli query NAME --tables TABLES --out OUT

``query`` writes the job's result as Parquet into ``OUT`` (which must not exist).
"""

from __future__ import annotations

import argparse

from trafficlens.functions.text import default_stop_words, load_stop_words
from trafficlens.plans import access, analytics, exports, ingest, leaderboards, lines, models, pages, text
from trafficlens.plans.report import top_pages_report
from trafficlens.session import build_session

JOBS = {
    "parse_lines": lines.parse_lines,
    "quarantine_malformed_lines": lines.quarantine_malformed_lines,
    "dedupe_redelivered_lines": lines.dedupe_redelivered_lines,
    "periods_from_file_name": lines.periods_from_file_name,
    "clean_titles": lines.clean_titles,
    "clean_titles_unicode": lines.clean_titles_unicode,
    "period_start": lines.period_start,
    "rollup_hour": leaderboards.rollup_hour,
    "rollup_day": leaderboards.rollup_day,
    "rollup_month": leaderboards.rollup_month,
    "rollup_year": leaderboards.rollup_year,
    "rollup_all_grains": leaderboards.rollup_all_grains,
    "rank_hour": leaderboards.rank_hour,
    "rank_day": leaderboards.rank_day,
    "rank_month": leaderboards.rank_month,
    "rank_year": leaderboards.rank_year,
    "top_pages_hour": leaderboards.top_pages_hour,
    "top_pages_day": leaderboards.top_pages_day,
    "top_pages_month": leaderboards.top_pages_month,
    "top_pages_year": leaderboards.top_pages_year,
    "narrow_leaderboard": leaderboards.narrow_leaderboard,
    "top_pages_by_project_month": leaderboards.top_pages_by_project_month,
    "rollup_consistency_check": leaderboards.rollup_consistency_check,
    "tokenize_titles": text.tokenize_titles,
    "stem_tokens": text.stem_tokens,
    "remove_stop_words": text.remove_stop_words,
    "term_frequency": text.term_frequency,
    "inverse_doc_frequency": text.inverse_doc_frequency,
    "tf_idf": text.tf_idf,
    "top_terms_month": text.top_terms_month,
    "label_blank_titles": exports.label_blank_titles,
    "series_key": exports.series_key,
    "chart_series": exports.chart_series,
    "match_titles_to_pages": pages.match_titles_to_pages,
    "unmatched_titles": pages.unmatched_titles,
    "views_per_page_month": pages.views_per_page_month,
    "redirect_page_views": pages.redirect_page_views,
    "page_coverage_by_project": pages.page_coverage_by_project,
    "dedupe_access_log": access.dedupe_access_log,
    "access_log_hourly_counts": access.access_log_hourly_counts,
    "heavy_clients_hourly": access.heavy_clients_hourly,
    "approx_distinct_clients_hourly": access.approx_distinct_clients_hourly,
    "page_view_sessions": access.page_view_sessions,
    "page_transitions": access.page_transitions,
    "compare_requests_with_snapshots": access.compare_requests_with_snapshots,
    "hourly_totals_by_project": analytics.hourly_totals_by_project,
    "project_share_by_day": analytics.project_share_by_day,
    "distinct_pages_by_month": analytics.distinct_pages_by_month,
    "blank_title_share_month": analytics.blank_title_share_month,
    "traffic_spike_hours": analytics.traffic_spike_hours,
    "missing_hours": analytics.missing_hours,
    "trending_pages_daily": analytics.trending_pages_daily,
    "page_view_surges": analytics.page_view_surges,
    "rank_changes_month": analytics.rank_changes_month,
    "new_entries_month": analytics.new_entries_month,
    "page_daily_series_filled": analytics.page_daily_series_filled,
    "approx_distinct_titles_per_day": analytics.approx_distinct_titles_per_day,
    "approx_view_quantiles": analytics.approx_view_quantiles,
    "approx_top_pages_month": analytics.approx_top_pages_month,
    "file_audit": analytics.file_audit,
    "ingest_hourly_files": ingest.ingest_hourly_files,
    "merge_late_files": ingest.merge_late_files,
    "archive_hourly_files": ingest.archive_hourly_files,
    "leaderboard_corrections_day": ingest.leaderboard_corrections_day,
    "forecast_page_views": models.forecast_page_views,
    "title_clusters": models.title_clusters,
    "title_topics": models.title_topics,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trafficlens")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="snapshot files in, four CSV leaderboards out")
    rep.add_argument("--src", required=True)
    rep.add_argument("--dest", required=True)
    rep.add_argument("--stop-words", help="Parquet table with a 'word' column (default: built-in list)")
    rep.add_argument("--mode", choices=["ascii", "unicode"], default="ascii")
    rep.add_argument("--drop-malformed", action="store_true", help="leave bad lines out instead of failing")
    qry = sub.add_parser("query", help="run a named job over a folder of tables")
    qry.add_argument("name", choices=sorted(JOBS))
    qry.add_argument("--tables", required=True)
    qry.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "report":
        stop = (load_stop_words(spark.read.parquet(args.stop_words)) if args.stop_words
                else default_stop_words())
        top_pages_report(spark, args.src, args.dest, stop_words=stop, mode=args.mode,
                         on_malformed="drop" if args.drop_malformed else "fail")
    else:
        JOBS[args.name](spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
