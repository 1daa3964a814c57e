"""Every job with an exact answer agrees with its DuckDB reference statement."""

import pytest

from plinth.plans import (airport_jobs, blog_jobs, device_jobs, event_jobs, flight_jobs, layout_jobs, market_jobs, route_jobs,
                          shop_jobs, tally_jobs, text_jobs, topic_jobs)
from plinth.streaming import sensor_jobs
from tests.oracle import compare, duckdb_connection

CASES = [
    (text_jobs.word_frequencies, text_jobs.WORD_FREQUENCIES_SQL),
    (text_jobs.token_substring_count, text_jobs.TOKEN_SUBSTRING_COUNT_SQL),
    (text_jobs.lines_containing_substring, text_jobs.LINES_CONTAINING_SUBSTRING_SQL),
    (text_jobs.scan_text_lines, text_jobs.SCAN_TEXT_LINES_SQL),
    (text_jobs.word_frequencies_top_k, text_jobs.WORD_FREQUENCIES_TOP_K_SQL),
    (tally_jobs.color_counts_by_state, tally_jobs.COLOR_COUNTS_BY_STATE_SQL),
    (tally_jobs.color_counts_for_state, tally_jobs.COLOR_COUNTS_FOR_STATE_SQL),
    (tally_jobs.color_state_pivot, tally_jobs.COLOR_STATE_PIVOT_SQL),
    (blog_jobs.blog_posts_derived, blog_jobs.BLOG_POSTS_DERIVED_SQL),
    (blog_jobs.blog_campaign_hits, blog_jobs.BLOG_CAMPAIGN_HITS_SQL),
    (blog_jobs.blog_top_authors, blog_jobs.BLOG_TOP_AUTHORS_SQL),
    (blog_jobs.published_posts_by_year, blog_jobs.PUBLISHED_POSTS_BY_YEAR_SQL),
    (device_jobs.device_hot_readings, device_jobs.DEVICE_HOT_READINGS_SQL),
    (device_jobs.iot_devices_conformed, device_jobs.IOT_DEVICES_CONFORMED_SQL),
    (device_jobs.hot_device_country_averages, device_jobs.HOT_DEVICE_COUNTRY_AVERAGES_SQL),
    (device_jobs.device_low_battery_by_country, device_jobs.DEVICE_LOW_BATTERY_BY_COUNTRY_SQL),
    (device_jobs.device_status_by_country, device_jobs.DEVICE_STATUS_BY_COUNTRY_SQL),
    (flight_jobs.long_distance_flights, flight_jobs.LONG_DISTANCE_FLIGHTS_SQL),
    (flight_jobs.route_late_flights, flight_jobs.ROUTE_LATE_FLIGHTS_SQL),
    (flight_jobs.flight_delay_bands, flight_jobs.FLIGHT_DELAY_BANDS_SQL),
    (flight_jobs.origin_delay_pivot, flight_jobs.ORIGIN_DELAY_PIVOT_SQL),
    (flight_jobs.flights_status_enriched, flight_jobs.FLIGHTS_STATUS_ENRICHED_SQL),
    (flight_jobs.flights_union_subset, flight_jobs.FLIGHTS_UNION_SUBSET_SQL),
    (flight_jobs.flight_delays_typed, flight_jobs.FLIGHT_DELAYS_TYPED_SQL),
    (flight_jobs.flight_delays_quarantine, flight_jobs.FLIGHT_DELAYS_QUARANTINE_SQL),
    (flight_jobs.longest_flights_top_k, flight_jobs.LONGEST_FLIGHTS_TOP_K_SQL),
    (flight_jobs.flights_airports_broadcast_join, flight_jobs.FLIGHTS_WITH_ORIGIN_AIRPORT_SQL),
    (flight_jobs.delay_status_counts, flight_jobs.DELAY_STATUS_COUNTS_SQL),
    (flight_jobs.flights_by_departure_hour, flight_jobs.FLIGHTS_BY_DEPARTURE_HOUR_SQL),
    (flight_jobs.monthly_delay_bands, flight_jobs.MONTHLY_DELAY_BANDS_SQL),
    (flight_jobs.airport_delay_summary, flight_jobs.AIRPORT_DELAY_SUMMARY_SQL),
    (flight_jobs.route_delay_stats, flight_jobs.ROUTE_DELAY_STATS_SQL),
    (flight_jobs.route_hops_from_hub, flight_jobs.ROUTE_HOPS_FROM_HUB_SQL),
    (flight_jobs.flight_duplicate_rows, flight_jobs.FLIGHT_DUPLICATE_ROWS_SQL),
    (flight_jobs.flight_route_daily_profile, flight_jobs.FLIGHT_ROUTE_DAILY_PROFILE_SQL),
    (shop_jobs.items_bought_together, shop_jobs.ITEMS_BOUGHT_TOGETHER_SQL),
    (route_jobs.route_summary_export, route_jobs.BUSIEST_DESTINATION_ROWS_SQL),
    (route_jobs.route_summary_orc_copy, route_jobs.ROUTE_SUMMARY_ROWS_SQL),
    (route_jobs.country_route_totals, route_jobs.COUNTRY_ROUTE_TOTALS_SQL),
    (route_jobs.route_summaries_merged, route_jobs.ROUTE_SUMMARIES_MERGED_SQL),
    (route_jobs.route_pair_balance, route_jobs.ROUTE_PAIR_BALANCE_SQL),
    (shop_jobs.cube_udf_sql, shop_jobs.CUBED_ORDER_IDS_SQL),
    (shop_jobs.users_orders_sort_merge_join, shop_jobs.ORDERS_WITH_USERS_SQL),
    (shop_jobs.users_orders_bucketed_join, shop_jobs.ORDERS_WITH_USERS_SQL),
    (shop_jobs.users_missing_email, shop_jobs.USERS_MISSING_EMAIL_SQL),
    (shop_jobs.state_order_totals, shop_jobs.STATE_ORDER_TOTALS_SQL),
    (shop_jobs.top_spending_users, shop_jobs.TOP_SPENDING_USERS_SQL),
    (shop_jobs.orphan_orders, shop_jobs.ORPHAN_ORDERS_SQL),
    (shop_jobs.item_counts_by_state, shop_jobs.ITEM_COUNTS_BY_STATE_SQL),
    (layout_jobs.cached_squares_counts, layout_jobs.SQUARES_COUNTS_SQL),
    (layout_jobs.table_row_counts, layout_jobs.TABLE_ROW_COUNTS_SQL),
    (topic_jobs.sensor_topic_snapshot, topic_jobs.DECODED_MESSAGES_SQL),
    (sensor_jobs.sensor_stream_flatten, sensor_jobs.FLAT_READINGS_SQL),
    (sensor_jobs.sensor_quarantined_messages, sensor_jobs.QUARANTINED_MESSAGES_SQL),
    (sensor_jobs.sensor_stream_to_database, sensor_jobs.FLAT_READINGS_SQL),
    (sensor_jobs.sensor_readings_dedup, sensor_jobs.FIRST_DELIVERIES_SQL),
    (sensor_jobs.sensor_device_latest, sensor_jobs.LATEST_DEVICE_READINGS_SQL),
    (sensor_jobs.sensor_window_averages, sensor_jobs.WINDOW_AVERAGES_SQL),
    (sensor_jobs.sensor_device_hourly_rollup, sensor_jobs.HOURLY_ROLLUP_SQL),
    (sensor_jobs.sensor_bad_messages, sensor_jobs.BAD_MESSAGE_COUNTS_SQL),
    (sensor_jobs.sensor_late_arrivals, sensor_jobs.LATE_ARRIVALS_SQL),
    (sensor_jobs.sensor_hot_readings, sensor_jobs.HOT_READINGS_SQL),
    (sensor_jobs.sensor_device_gaps, sensor_jobs.DEVICE_GAPS_SQL),
    (sensor_jobs.device_stream_by_country, sensor_jobs.COUNTRY_TEMPERATURES_SQL),
    (text_jobs.document_key_terms, text_jobs.DOCUMENT_KEY_TERMS_SQL),
    (airport_jobs.airport_punctuality_report, airport_jobs.AIRPORT_PUNCTUALITY_SQL),
    (event_jobs.event_sessions, event_jobs.EVENT_SESSIONS_SQL),
    (event_jobs.event_previous_other_type, event_jobs.PREVIOUS_OTHER_TYPE_SQL),
    (market_jobs.revenue_by_market, market_jobs.REVENUE_BY_MARKET_SQL),
    (market_jobs.supplier_peak_backlog, market_jobs.SUPPLIER_PEAK_BACKLOG_SQL),
    (airport_jobs.airport_return_groups, airport_jobs.RETURN_GROUPS_SQL),
    (device_jobs.device_temperature_check, device_jobs.TEMPERATURE_CHECK_SQL),
    (shop_jobs.user_address_history, shop_jobs.ADDRESS_HISTORY_SQL),
    (sensor_jobs.sensor_silence_alerts, sensor_jobs.SILENCE_ALERTS_SQL),
]


@pytest.fixture(scope="module")
def connections(sf001, odd):
    return {"sf0.01": (sf001, duckdb_connection(sf001)), "odd": (odd, duckdb_connection(odd))}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, connections, dataset, job, sql):
    data_dir, con = connections[dataset]
    assert compare(job(spark, data_dir), con, sql) == []
