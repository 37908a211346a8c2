"""Every job by name, for the command line and the tests."""

from __future__ import annotations

from inkstone.plans import deletes as _d
from inkstone.plans import feed as _f
from inkstone.plans import learning as _m
from inkstone.plans import loads as _l
from inkstone.plans import readership as _r
from inkstone.streaming import articles as _sa
from inkstone.streaming import feed as _sf
from inkstone.streaming import reads as _sr

JOBS = {
    "article_snapshot_merge": _r.article_snapshot_merge,
    "int_articles": _r.int_articles,
    "int_impressions": _r.int_impressions,
    "dim_date": _r.dim_date,
    "dim_author": _r.dim_author,
    "dim_reader": _r.dim_reader,
    "dim_article": _r.dim_article,
    "fact_activity": _r.fact_activity,
    "fact_impression": _r.fact_impression,
    "rejected_impressions": _r.rejected_impressions,
    "mart_article": _r.mart_article,
    "daily_category_reads": _r.daily_category_reads,
    "article_performance": _r.article_performance,
    "author_readership_daily": _r.author_readership_daily,
    "reader_engagement": _r.reader_engagement,
    "device_platform_mix": _r.device_platform_mix,
    "hourly_read_profile": _r.hourly_read_profile,
    "length_vs_completion": _r.length_vs_completion,
    "province_flow": _r.province_flow,
    "membership_reads": _r.membership_reads,
    "follower_tier_reads": _r.follower_tier_reads,
    "deleted_article_reads": _r.deleted_article_reads,
    "new_vs_returning_readers": _r.new_vs_returning_readers,
    "reader_retention_cohorts": _r.reader_retention_cohorts,
    "category_share_weekly": _r.category_share_weekly,
    "article_age_at_read": _r.article_age_at_read,
    "reader_device_mismatch": _r.reader_device_mismatch,
    "publish_delay_by_category": _r.publish_delay_by_category,
    "articles_per_year": _r.articles_per_year,
    "top_authors": _r.top_authors,
    "table_counts": _r.table_counts,
    "active_articles": _r.active_articles,
    "duplicate_landings": _r.duplicate_landings,
    "late_reads": _r.late_reads,
    "article_edit_history": _r.article_edit_history,
    "approx_daily_unique_readers": _r.approx_daily_unique_readers,
    "approx_duration_quantiles": _r.approx_duration_quantiles,
    "approx_heavy_articles": _r.approx_heavy_articles,
    "author_flow_rank": _r.author_flow_rank,
    "near_duplicate_articles": _r.near_duplicate_articles,
    "article_keywords": _r.article_keywords,
    "completion_model": _m.completion_model,
    "category_classifier": _m.category_classifier,
    "daily_reads_forecast": _m.daily_reads_forecast,
    "reader_segments": _m.reader_segments,
    "article_recommendations": _m.article_recommendations,
    "feed_stories": _f.feed_stories_job,
    "feed_dedup": _f.feed_dedup,
    "feed_cutoff": _f.feed_cutoff,
    "story_quality_flags": _f.story_quality_flags,
    "quality_split": _f.quality_split,
    "dq_report": _f.dq_report,
    "dq_run_summary": _f.dq_run_summary,
    "dq_gate": _f.dq_gate,
    "dq_daily_report": _f.dq_daily_report,
    "mart_dq_daily": _f.mart_dq_daily,
    "feed_authors": _f.feed_authors,
    "feed_author_upsert": _f.feed_author_upsert,
    "feed_article_upsert": _f.feed_article_upsert,
    "feed_run_history": _f.feed_run_history,
    "feed_ingest": _f.feed_ingest,
    "extract_article_changes": _l.extract_article_changes,
    "stage_article_batch": _l.stage_article_batch,
    "extract_impressions": _l.extract_impressions,
    "backfill_batches": _l.backfill_batches,
    "raw_article_log": _l.raw_article_log,
    "raw_impression_log": _l.raw_impression_log,
    "batch_members": _l.batch_members,
    "affected_dates": _l.affected_dates,
    "mart_refresh": _l.mart_refresh,
    "warehouse_backfill": _l.warehouse_backfill,
    "warehouse_increment": _l.warehouse_increment,
    "hard_delete_sync": _l.hard_delete_sync,
    "daily_warehouse_cycle": _l.daily_warehouse_cycle,
    "backfill_month_rerun": _l.backfill_month_rerun,
    "hourly_increments": _l.hourly_increments,
    "watermark_state": _l.watermark_state,
    "surrogate_keys": _l.surrogate_keys,
    "detect_hard_deletes": _d.detect_hard_deletes,
    "tombstone_dim_article": _d.tombstone_dim_article,
    "tombstone_fact_activity": _d.tombstone_fact_activity,
    "capture_deletes": _d.capture_deletes,
    "cascade_deletes": _d.cascade_deletes,
    "constraint_audit": _d.constraint_audit,
    "impression_stream": _sr.impression_stream,
    "trending_articles": _sr.trending_articles,
    "category_reads_5min": _sr.category_reads_5min,
    "reading_sessions": _sr.reading_sessions,
    "change_log_stream_merge": _sa.change_log_stream_merge,
    "feed_stream_quality": _sf.feed_stream_quality,
    "readership_cube": _r.readership_cube,
    "co_read_articles": _r.co_read_articles,
    "dim_article_history": _r.dim_article_history,
    "mart_attribute_refresh": _l.mart_attribute_refresh,
    "source_load": _l.source_load,
    "feed_ingest_outcome": _f.feed_ingest_outcome,
    "active_readers": _r.active_readers,
    "ordered_read_export": _r.ordered_read_export,
    "rejected_read_retry": _l.rejected_read_retry,
    "warehouse_reconciliation": _l.warehouse_reconciliation,
}
