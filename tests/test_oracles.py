"""Every job that SQL can state is compared with its DuckDB check on two data sets:
the regular small folder and the odd one (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from bidscope.plans import (audiences, behaviour, dictionary, geo, identity, profiles, quality, raw,
                            reports, streams)
from tests.conftest import duck_rows, normalize, rows_of, sort_key

CASES = {
    "region_kpis": (reports.region_kpis, reports.REGION_KPIS_SQL),
    "region_kpis_first_match": (reports.region_kpis_first_match, reports.REGION_KPIS_FIRST_MATCH_SQL),
    "province_kpis": (reports.province_kpis, reports.PROVINCE_KPIS_SQL),
    "app_kpis": (reports.app_kpis, reports.APP_KPIS_SQL),
    "channel_kpis": (reports.channel_kpis, reports.CHANNEL_KPIS_SQL),
    "os_kpis": (reports.os_kpis, reports.OS_KPIS_SQL),
    "network_kpis": (reports.network_kpis, reports.NETWORK_KPIS_SQL),
    "carrier_kpis": (reports.carrier_kpis, reports.CARRIER_KPIS_SQL),
    "device_type_kpis": (reports.device_type_kpis, reports.DEVICE_TYPE_KPIS_SQL),
    "ad_slot_kpis": (reports.ad_slot_kpis, reports.AD_SLOT_KPIS_SQL),
    "daily_region_kpis": (reports.daily_region_kpis, reports.DAILY_REGION_KPIS_SQL),
    "hourly_kpis": (reports.hourly_kpis, reports.HOURLY_KPIS_SQL),
    "city_counts": (reports.city_counts, reports.CITY_COUNTS_SQL),
    "province_counts": (reports.province_counts, reports.PROVINCE_COUNTS_SQL),
    "region_rates": (reports.region_rates, reports.REGION_RATES_SQL),
    "top_spend_cities": (reports.top_spend_cities_per_province, reports.TOP_SPEND_CITIES_SQL),
    "top_apps": (reports.top_apps_by_impressions, reports.TOP_APPS_BY_IMPRESSIONS_SQL),
    "app_request_funnel": (raw.app_request_funnel, raw.APP_REQUEST_FUNNEL_SQL),
    "app_request_funnel_from_store": (raw.app_request_funnel_from_store,
                                      raw.APP_REQUEST_FUNNEL_FROM_STORE_SQL),
    "raw_city_counts": (raw.raw_city_counts, raw.RAW_CITY_COUNTS_SQL),
    "distinct_province_count": (raw.distinct_province_count, raw.DISTINCT_PROVINCE_COUNT_SQL),
    "rejected_raw_lines": (raw.rejected_raw_lines, raw.REJECTED_RAW_LINES_SQL),
    "app_dictionary_entries": (dictionary.app_dictionary_entries,
                               dictionary.APP_DICTIONARY_ENTRIES_SQL),
    "publish_app_dictionary": (dictionary.publish_app_dictionary,
                               dictionary.PUBLISH_APP_DICTIONARY_SQL),
    "stop_word_set": (dictionary.stop_word_set, dictionary.STOP_WORD_SET_SQL),
    "unknown_app_ids": (dictionary.unknown_app_ids, dictionary.UNKNOWN_APP_IDS_SQL),
    "app_name_conflicts": (dictionary.app_name_conflicts, dictionary.APP_NAME_CONFLICTS_SQL),
    "event_device_ids": (identity.event_device_ids, identity.EVENT_DEVICE_IDS_SQL),
    "event_user_keys": (identity.event_user_keys, identity.EVENT_USER_KEYS_SQL),
    "region_unique_devices": (identity.region_unique_devices, identity.REGION_UNIQUE_DEVICES_SQL),
    "app_unique_devices": (identity.app_unique_devices, identity.APP_UNIQUE_DEVICES_SQL),
    "device_id_links": (identity.device_id_links, identity.DEVICE_ID_LINKS_SQL),
    "device_id_groups": (identity.device_id_groups, identity.DEVICE_ID_GROUPS_SQL),
    "business_districts": (geo.business_districts, geo.BUSINESS_DISTRICTS_SQL),
    "coordinates_without_reply": (geo.coordinates_without_reply, geo.COORDINATES_WITHOUT_REPLY_SQL),
    "slot_tag_counts": (profiles.ad_slot_tag_counts, profiles.SLOT_TAG_COUNTS_SQL),
    "app_tag_counts": (profiles.app_tag_counts, profiles.APP_TAG_COUNTS_SQL),
    "channel_tag_counts": (profiles.channel_tag_counts, profiles.CHANNEL_TAG_COUNTS_SQL),
    "os_tag_counts": (profiles.os_tag_counts, profiles.OS_TAG_COUNTS_SQL),
    "network_tag_counts": (profiles.network_tag_counts, profiles.NETWORK_TAG_COUNTS_SQL),
    "carrier_tag_counts": (profiles.carrier_tag_counts, profiles.CARRIER_TAG_COUNTS_SQL),
    "keyword_tag_counts": (profiles.keyword_tag_counts, profiles.KEYWORD_TAG_COUNTS_SQL),
    "region_tag_counts": (profiles.region_tag_counts, profiles.REGION_TAG_COUNTS_SQL),
    "district_tag_counts": (profiles.district_tag_counts, profiles.DISTRICT_TAG_COUNTS_SQL),
    "event_tags": (profiles.event_tags, profiles.EVENT_TAGS_SQL),
    "user_tag_profiles": (profiles.user_tag_profiles, profiles.USER_TAG_PROFILES_SQL),
    "user_tag_profile_maps": (profiles.user_tag_profile_maps, profiles.USER_TAG_PROFILE_MAPS_SQL),
    "audience_sizes": (profiles.audience_sizes, profiles.AUDIENCE_SIZES_SQL),
    "audience_members": (profiles.audience_members, profiles.AUDIENCE_MEMBERS_SQL),
    "top_keywords": (profiles.top_keywords, profiles.TOP_KEYWORDS_SQL),
    "linked_user_profiles": (profiles.linked_user_profiles, profiles.LINKED_USER_PROFILES_SQL),
    "arrival_delay_profile": (quality.arrival_delay_profile, quality.ARRIVAL_DELAY_PROFILE_SQL),
    "session_funnel": (quality.session_funnel, quality.SESSION_FUNNEL_SQL),
    "duplicate_event_rows": (quality.duplicate_event_rows, quality.DUPLICATE_EVENT_ROWS_SQL),
    "kpi_cube": (reports.kpi_cube, reports.KPI_CUBE_SQL),
    "bid_win_curve": (reports.bid_win_curve, reports.BID_WIN_CURVE_SQL),
    "app_request_funnel_first_match": (raw.app_request_funnel_first_match,
                                       raw.APP_REQUEST_FUNNEL_FIRST_MATCH_SQL),
    "ingest_round_trip_counts": (raw.ingest_round_trip_counts, raw.INGEST_ROUND_TRIP_SQL),
    "click_attribution": (behaviour.click_attribution, behaviour.CLICK_ATTRIBUTION_SQL),
    "user_visits": (behaviour.user_visits, behaviour.USER_VISITS_SQL),
    "click_bursts": (behaviour.click_bursts, behaviour.CLICK_BURSTS_SQL),
    "reach_frequency": (behaviour.advertiser_reach_frequency, behaviour.REACH_FREQUENCY_SQL),
    "lookalike_users": (audiences.lookalike_users, audiences.LOOKALIKE_USERS_SQL),
    "nearest_districts": (geo.nearest_districts, geo.NEAREST_DISTRICTS_SQL),
    "stream_click_matches": (streams.stream_click_matches, streams.CLICK_MATCHES_SQL),
}

ORDERED = {"city_counts", "province_counts"}


@pytest.mark.parametrize("dataset", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, request, dataset, name):
    folder = request.getfixturevalue(dataset)
    job, sql = CASES[name]
    df = job(spark, folder)
    got = rows_of(df)
    cols, expected = duck_rows(folder, sql)
    expected = [tuple(normalize(x) for x in r) for r in expected]
    assert df.columns == cols
    if name in ORDERED:
        assert got == expected
    else:
        assert sorted(got, key=sort_key) == sorted(expected, key=sort_key)
