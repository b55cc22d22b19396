"""Each report equals its DuckDB reference statement on the sf0.01 and odd tables."""

import os

import pytest

from eventide.plans import books, cameras, chat, gauges, machines, retail, ticks, topics, tracks

from .reference import assert_same, duck

CASES = {
    "machine_time_normalize": (machines.machine_time_normalize, machines.TIME_NORMALIZE_SQL),
    "machine_readings_dedup": (machines.machine_readings_dedup, machines.READINGS_DEDUP_SQL),
    "machine_minute_stats": (machines.machine_minute_stats, machines.MINUTE_STATS_SQL),
    "machine_downsample_job": (machines.machine_downsample_job, machines.DOWNSAMPLE_SQL),
    "machine_downsample_interim": (machines.machine_downsample_interim, machines.DOWNSAMPLE_INTERIM_SQL),
    "machine_late_readings": (machines.machine_late_readings, machines.LATE_READINGS_SQL),
    "machine_incremental_poll": (machines.machine_incremental_poll, machines.INCREMENTAL_POLL_SQL),
    "cpu_alert_job": (gauges.cpu_alert_job, gauges.CPU_ALERTS_SQL),
    "cpu_alert_outbox": (gauges.cpu_alert_outbox, gauges.CPU_OUTBOX_SQL),
    "cpu_alert_counts_hourly": (gauges.cpu_alert_counts_hourly, gauges.CPU_HOURLY_SQL),
    "cpu_first_in_batch": (gauges.cpu_first_in_batch, gauges.CPU_FIRST_IN_BATCH_SQL),
    "pressure_episode_job": (gauges.pressure_episode_job, gauges.EPISODES_SQL),
    "pressure_episode_stats": (gauges.pressure_episode_stats, gauges.EPISODE_STATS_SQL),
    "pressure_event_routes": (gauges.pressure_event_routes, gauges.EVENT_ROUTES_SQL),
    "track_points_typed": (tracks.track_points_typed, tracks.POINTS_TYPED_SQL),
    "track_point_batches": (tracks.track_point_batches, tracks.POINT_BATCHES_SQL),
    "camera_trailing_max": (cameras.camera_trailing_max, cameras.TRAILING_MAX_SQL),
    "vehicle_peak_job": (cameras.vehicle_peak_job, cameras.VEHICLE_PEAKS_SQL),
    "camera_high_water": (cameras.camera_high_water, cameras.HIGH_WATER_SQL),
    "fleet_totals": (cameras.camera_fleet_totals, cameras.FLEET_TOTALS_SQL),
    "camera_peak_history": (cameras.camera_peak_history, cameras.PEAK_HISTORY_SQL),
    "camera_unusual_traffic_job": (cameras.camera_unusual_traffic_job, cameras.HOURLY_TRAFFIC_SQL),
    "signed_scores": (chat.signed_scores, chat.SIGNED_SCORES_SQL),
    "message_sentiment": (chat.message_sentiment, chat.MESSAGE_SENTIMENT_SQL),
    "chat_history": (chat.chat_history, chat.CHAT_HISTORY_SQL),
    "room_running_sentiment": (chat.room_running_sentiment, chat.RUNNING_SENTIMENT_SQL),
    "room_sentiment_buckets": (chat.room_sentiment_buckets, chat.SENTIMENT_BUCKETS_SQL),
    "room_bucket_first": (chat.room_bucket_first, chat.BUCKET_FIRST_SQL),
    "room_ordered_history": (chat.room_ordered_history, chat.ORDERED_HISTORY_SQL),
    "room_recent_messages": (chat.room_recent_messages, chat.RECENT_MESSAGES_SQL),
    "channel_scored_messages": (chat.channel_scored_messages, chat.CHANNEL_SCORED_SQL),
    "room_daily_summary": (chat.room_daily_summary, chat.DAILY_SUMMARY_SQL),
    "chat_time_batches": (chat.chat_time_batches, chat.TIME_BATCHES_SQL),
    "chat_packet_unpack": (chat.chat_packet_unpack, chat.PACKET_ROUND_TRIP_SQL),
    "typing_sessions": (chat.typing_sessions, chat.TYPING_SESSIONS_SQL),
    "typing_user_sentiment": (chat.typing_user_sentiment, chat.TYPING_SENTIMENT_SQL),
    "mood_buckets": (chat.mood_buckets, chat.MOOD_BUCKETS_SQL),
    "draft_mood_mean": (chat.draft_mood_mean, chat.DRAFT_MOOD_SQL),
    "room_typing_summary": (chat.room_typing_summary, chat.TYPING_SUMMARY_SQL),
    "distinct_typers": (chat.distinct_typers, chat.DISTINCT_TYPERS_SQL),
    "draft_debounce": (chat.draft_debounce, chat.DEBOUNCE_SQL),
    "draft_edit_ids": (chat.draft_edit_ids, chat.EDIT_GROUPS_SQL),
    "retail_lines_typed": (retail.retail_lines_typed, retail.LINES_TYPED_SQL),
    "stock_revenue_totals": (retail.stock_revenue_totals, retail.STOCK_TOTALS_SQL),
    "retail_daily_revenue": (retail.retail_daily_revenue, retail.DAILY_REVENUE_SQL),
    "retail_revenue_job": (retail.retail_revenue_job, retail.CHUNK_REVENUE_SQL),
    "retail_bought_together_job": (retail.retail_bought_together_job, retail.BOUGHT_TOGETHER_SQL),
    "retail_chunk_unpack": (retail.retail_chunk_unpack, retail.CHUNK_UNPACK_SQL),
    "game_ticks_quarantine": (ticks.game_ticks_quarantine, ticks.QUARANTINE_SQL),
    "tick_chunk_audit": (ticks.tick_chunk_audit, ticks.CHUNK_AUDIT_SQL),
    "log_shipping_job": (topics.log_shipping_job, topics.LOG_SHIPPING_SQL),
    "host_request_counts": (topics.host_request_counts, topics.HOST_COUNTS_SQL),
    "feed_decode": (topics.feed_decode, topics.FEED_DECODE_SQL),
    "feed_notify_job": (topics.feed_notify_job, topics.FEED_NOTIFY_SQL),
    "topic_processed_counts": (topics.topic_processed_counts, topics.PROCESSED_COUNTS_SQL),
    "topic_read_until": (topics.topic_read_until, topics.READ_UNTIL_SQL),
    "topic_offset_gaps": (topics.topic_offset_gaps, topics.OFFSET_GAPS_SQL),
    "vector_incremental_ingest": (books.vector_incremental_ingest, books.INCREMENTAL_INGEST_SQL),
    "semantic_search_top10": (books.semantic_search_top10, books.SEARCH_TOP10_SQL),
    "book_neighbors_top10": (books.book_neighbors_top10, books.NEIGHBOURS_TOP10_SQL),
    "book_doc_envelope": (books.book_doc_envelope, books.ENVELOPE_SQL),
    "book_catalog_csv_export": (books.book_catalog_csv_export, books.CATALOG_SQL),
}

DIRS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def cons(data_root):
    return {d: duck(os.path.join(data_root, d)) for d in DIRS}


@pytest.mark.parametrize("folder", DIRS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, data_root, cons, name, folder):
    query, sql = CASES[name]
    assert_same(query(spark, os.path.join(data_root, folder)), cons[folder], sql)
