"""Every job with a stated answer, compared with its DuckDB statement at sf0.01
and on the odd tables (repeated rows and keys)."""

import pytest

from tests.compare import assert_same, data_dir
from viewpulse.plans import audience_jobs as AJ
from viewpulse.plans import load_jobs as LD
from viewpulse.plans import log_jobs as LJ
from viewpulse.plans import search_jobs as SE
from viewpulse.plans import sketch_jobs as SK
from viewpulse.plans import text_jobs as TJ
from viewpulse.plans import viewing_jobs as VJ
from viewpulse.streaming import jobs as ST

CASES = [
    (LJ.parse_logs, LJ.PARSE_LOGS_SQL), (LJ.total_count, LJ.TOTAL_COUNT_SQL),
    (LJ.count_by_channel, LJ.BUSIEST_CHANNELS_SQL), (LJ.count_by_hour, LJ.BUSIEST_HOURS_SQL),
    (LJ.top_channels, LJ.TOP_TEN_CHANNELS_SQL), (LJ.top_hours, LJ.TOP_TEN_HOURS_SQL),
    (LJ.to_day_with_hour, LJ.CREATED_WITH_HOUR_SQL), (LJ.log_view_sql, LJ.HOUR_COUNTS_SQL),
    (LJ.log_report, LJ.LOG_REPORT_SQL), (LJ.channel_report, LJ.CHANNEL_REPORT_SQL),
    (LJ.hour_report, LJ.HOUR_REPORT_SQL), (LJ.count_by_provider, LJ.PROVIDER_COUNTS_SQL),
    (LJ.count_by_category, LJ.CATEGORY_COUNTS_SQL), (LJ.channel_hour_counts, LJ.CHANNEL_HOUR_COUNTS_SQL),
    (LJ.daily_channel_counts, LJ.DAILY_CHANNEL_COUNTS_SQL), (LJ.top_channels_per_hour, LJ.TOP_CHANNELS_PER_HOUR_SQL),
    (LJ.channel_share_by_hour, LJ.CHANNEL_SHARE_BY_HOUR_SQL), (LJ.hourly_active_devices, LJ.HOURLY_ACTIVE_DEVICES_SQL),
    (LJ.device_channel_views, LJ.DEVICE_CHANNEL_VIEWS_SQL), (LJ.log_audience_pairs, LJ.LOG_AUDIENCE_PAIRS_SQL),
    (LJ.channel_reach, LJ.CHANNEL_REACH_SQL), (LJ.hour_of_day_counts, LJ.HOUR_OF_DAY_COUNTS_SQL),
    (LJ.top_devices, LJ.TOP_DEVICES_SQL), (LJ.device_activity, LJ.DEVICE_ACTIVITY_SQL),
    (LJ.dedup_log_lines, LJ.DEDUP_LOG_LINES_SQL), (LJ.dedup_channel_counts, LJ.DEDUP_CHANNEL_COUNTS_SQL),
    (LJ.late_log_lines, LJ.LATE_LOG_LINES_SQL), (LJ.log_line_validation, LJ.LOG_LINE_STATUS_SQL),
    (LD.dataset_copy, LD.DATASET_COPY_SQL), (LD.log_table_load, LD.LOG_TABLE_SQL),
    (LD.export_log_quarantine, LD.EXPORT_QUARANTINE_SQL), (LD.all_sources_channel_report, LD.ALL_SOURCES_CHANNELS_SQL),
    (LD.incremental_daily_counts, LD.DAILY_COUNTS_SQL), (LD.channel_audiences, LD.CHANNEL_AUDIENCES_SQL),
    (AJ.common_pairs, AJ.COMMON_PAIRS_SQL), (AJ.pair_job, AJ.PAIR_LINES_SQL),
    (AJ.audience_edges, AJ.AUDIENCE_EDGES_SQL), (AJ.client_listings, AJ.CLIENT_LISTINGS_SQL),
    (AJ.client_pairs, AJ.CLIENT_PAIRS_SQL), (AJ.distinct_audience_pairs, AJ.DISTINCT_PAIRS_SQL),
    (AJ.jaccard_pairs, AJ.JACCARD_PAIRS_SQL), (AJ.top_similar_ids, AJ.TOP_SIMILAR_IDS_SQL),
    (AJ.audience_sizes, AJ.AUDIENCE_SIZES_SQL), (AJ.client_pair_load, AJ.CLIENT_PAIR_LOAD_SQL),
    (AJ.audience_line_validation, AJ.MALFORMED_AUDIENCE_LINES_SQL), (AJ.audience_table_load, AJ.AUDIENCE_TABLE_SQL),
    (TJ.word_job, TJ.WORD_LINES_SQL), (TJ.word_count, TJ.WORD_COUNT_SQL), (TJ.tokenize, TJ.TOKENS_SQL),
    (TJ.filter_words, TJ.WORDS_SQL), (TJ.top_words, TJ.TOP_WORDS_SQL),
    (TJ.daily_word_counts, TJ.DAILY_WORD_COUNTS_SQL), (TJ.word_document_frequency, TJ.WORD_DOCUMENT_FREQUENCY_SQL),
    (TJ.vocabulary_stats, TJ.VOCABULARY_STATS_SQL), (TJ.dropped_tokens, TJ.DROPPED_TOKENS_SQL),
    (TJ.word_bigrams, TJ.WORD_BIGRAMS_SQL), (SK.approx_channel_heavy_hitters, SK.HEAVY_CHANNELS_SQL),
    (ST.streaming_channel_counts, LJ.CHANNEL_COUNTS_SQL), (ST.streaming_hour_window_counts, ST.HOUR_WINDOW_COUNTS_SQL),
    (ST.streaming_common_pairs, AJ.COMMON_PAIRS_SQL), (ST.streaming_log_quarantine, LD.EXPORT_LOADED_LOGS_SQL),
    (ST.streaming_dedup_logs, LJ.DEDUP_LOG_LINES_SQL), (ST.streaming_word_count, TJ.WORD_COUNT_SQL),
    (LJ.collector_lateness, LJ.COLLECTOR_LATENESS_SQL), (LD.export_partner_quality, LD.EXPORT_PARTNER_QUALITY_SQL),
    (AJ.audience_growth, AJ.AUDIENCE_GROWTH_SQL), (LJ.channel_provider_mix, LJ.CHANNEL_PROVIDER_MIX_SQL),
    (AJ.audience_viewing_reach, AJ.AUDIENCE_VIEWING_REACH_SQL), (LJ.device_sessions, LJ.DEVICE_SESSIONS_SQL),
    (LJ.device_daily_minutes, LJ.DEVICE_DAILY_MINUTES_SQL), (LJ.channel_session_starts, LJ.CHANNEL_SESSION_STARTS_SQL),
    (LJ.provider_name_variants, LJ.PROVIDER_NAME_VARIANTS_SQL), (LJ.category_tag_counts, LJ.CATEGORY_TAG_COUNTS_SQL),
    (LJ.page_path_counts, LJ.PAGE_PATH_COUNTS_SQL), (LJ.search_terms, LJ.SEARCH_TERMS_SQL),
    (SE.search_term_channels, SE.SEARCH_TERM_CHANNELS_SQL), (VJ.channel_transitions, VJ.CHANNEL_TRANSITIONS_SQL),
    (VJ.device_retention, VJ.DEVICE_RETENTION_SQL), (VJ.audience_channel_profile, VJ.AUDIENCE_CHANNEL_PROFILE_SQL),
    (TJ.synopsis_keywords, TJ.SYNOPSIS_KEYWORDS_SQL), (VJ.channel_peak_audience, VJ.CHANNEL_PEAK_AUDIENCE_SQL),
    (LJ.log_delivery_gaps, LJ.LOG_DELIVERY_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.rsplit('.', 1)[-1]}.{j.__name__}" for j, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, scale, job, sql):
    tables = data_dir(scale)
    assert_same(job(spark, tables), tables, sql)
