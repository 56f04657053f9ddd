"""Catalogue of the library's queries: name to ``(spark, tables_root) -> DataFrame``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quai.plans import archive, disruptions, feed, geo, graph, history, ingest, lines, stations, streams, text, topics

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "station_zones_by_line": stations.station_zones_by_line,
    "station_summary_by_mode_key": stations.station_summary_by_mode_key,
    "distinct_stations_per_line": stations.distinct_stations_per_line,
    "mode_summary": stations.mode_summary,
    "lines_per_zone": stations.lines_per_zone,
    "top_transfer_hubs": stations.top_transfer_hubs,
    "duplicate_station_lines": stations.duplicate_station_lines,
    "station_file_quality": stations.station_file_quality,
    "line_code_variants": stations.line_code_variants,
    "station_name_unicode_variants": stations.station_name_unicode_variants,
    "line_bounding_boxes": stations.line_bounding_boxes,
    "station_grid_density": stations.station_grid_density,
    "line_report_requests": stations.line_report_requests,
    "stage_station_file": stations.stage_station_file,
    "scan_station_csv": stations.scan_station_csv,
    "feed_to_topics": feed.feed_to_topics,
    "rejected_feed_pages": feed.rejected_feed_pages,
    "traffic_snapshot": feed.traffic_snapshot,
    "paged_feed_plan": feed.paged_feed_plan,
    "missing_feed_pages": feed.missing_feed_pages,
    "pagination_checks": feed.pagination_checks,
    "duplicate_landings": feed.duplicate_landings,
    "fetch_status_summary": feed.fetch_status_summary,
    "feed_run_summary": feed.feed_run_summary,
    "feed_link_consistency": feed.feed_link_consistency,
    "disruption_versions": disruptions.disruption_versions,
    "disruption_upsert": disruptions.disruption_upsert,
    "disruptions_updated_since": disruptions.disruptions_updated_since,
    "active_disruptions_at": disruptions.active_disruptions_at,
    "line_disruption_rank": disruptions.line_disruption_rank,
    "disruptions_per_hour": disruptions.disruptions_per_hour,
    "latest_report_per_line": disruptions.latest_report_per_line,
    "effect_cause_matrix": disruptions.effect_cause_matrix,
    "disruption_durations_by_effect": disruptions.disruption_durations_by_effect,
    "line_incident_episodes": disruptions.line_incident_episodes,
    "line_disrupted_hours": disruptions.line_disrupted_hours,
    "max_concurrent_disruptions": disruptions.max_concurrent_disruptions,
    "rolling_7d_disruptions": disruptions.rolling_7d_disruptions,
    "disruption_spikes": disruptions.disruption_spikes,
    "disruption_first_seen_lag": disruptions.disruption_first_seen_lag,
    "disruption_status_transitions": disruptions.disruption_status_transitions,
    "operator_disruption_share": disruptions.operator_disruption_share,
    "approx_distinct_disruptions_per_day": disruptions.approx_distinct_disruptions_per_day,
    "approx_duration_quantiles": disruptions.approx_duration_quantiles,
    "approx_heavy_lines": disruptions.approx_heavy_lines,
    "sample_disruptions_by_effect": disruptions.sample_disruptions_by_effect,
    "disruptions_per_line": lines.disruptions_per_line,
    "zone_disruption_exposure": lines.zone_disruption_exposure,
    "stop_area_disruptions": lines.stop_area_disruptions,
    "orphan_line_refs": lines.orphan_line_refs,
    "line_code_collisions": lines.line_code_collisions,
    "topic_message_counts": topics.topic_message_counts,
    "topic_items": topics.topic_items,
    "duplicate_topic_messages": topics.duplicate_topic_messages,
    "late_topic_records": topics.late_topic_records,
    "archive_readback": archive.archive_readback,
    "archive_manifest": archive.archive_manifest,
    "archive_disruptions_daily": archive.archive_disruptions_daily,
    "archive_topic_reconciliation": archive.archive_topic_reconciliation,
    "archive_compaction": archive.archive_compaction,
    "line_zone_edges": graph.line_zone_edges,
    "line_degrees": graph.line_degrees,
    "line_components": graph.line_components,
    "fewest_transfers": graph.fewest_transfers,
    "reachable_zones": graph.reachable_zones,
    "line_pagerank": graph.line_pagerank,
    "title_word_counts": text.title_word_counts,
    "disruption_text_search": text.disruption_text_search,
    "similar_disruption_titles": text.similar_disruption_titles,
    "effect_classifier": text.effect_classifier,
    "walking_transfers": geo.walking_transfers,
    "station_clusters": geo.station_clusters,
    "topics_to_archive": streams.topics_to_archive,
    "stream_archive_restart": streams.stream_archive_restart,
    "stream_station_summary": streams.stream_station_summary,
    "stream_feed_to_topics": streams.stream_feed_to_topics,
    "stream_disruption_versions": streams.stream_disruption_versions,
    "stream_topic_window_counts": streams.stream_topic_window_counts,
    "stream_latest_report_per_line": streams.stream_latest_report_per_line,
    "stream_disruption_upsert": streams.stream_disruption_upsert,
    "stream_landing_delay": streams.stream_landing_delay,
    "station_line_counts": stations.station_line_counts,
    "station_directory": stations.station_directory,
    "feed_ingest_run": ingest.feed_ingest_run,
    "paced_refetch_plan": ingest.paced_refetch_plan,
    "archive_gap_report": archive.archive_gap_report,
    "zones_cut_off_at": graph.zones_cut_off_at,
    "line_availability": lines.line_availability,
    "line_report_payload_changes": lines.line_report_payload_changes,
    "disruption_history": history.disruption_history,
    "topic_restore": archive.topic_restore,
    "journeys_around_disruptions": graph.journeys_around_disruptions,
    "stream_line_status": streams.stream_line_status,
}

#: Queries that write outputs of their own (staging, archive, stream state) besides returning a result.
WRITING = {"feed_ingest_run", "stage_station_file", "topics_to_archive", "stream_archive_restart", "archive_compaction",
           "stream_station_summary", "stream_feed_to_topics", "stream_disruption_versions",
           "stream_topic_window_counts", "stream_latest_report_per_line", "stream_disruption_upsert",
           "stream_landing_delay", "stream_line_status", "topic_restore"}
