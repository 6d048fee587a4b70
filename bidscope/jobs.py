"""Catalogue of the named jobs that read a data folder, for the command line."""

from __future__ import annotations

from bidscope.plans import (audiences, behaviour, dictionary, geo, identity, model, profiles, quality,
                            raw, reports, streams)

JOBS = {
    "region_kpis": reports.region_kpis,
    "region_kpis_first_match": reports.region_kpis_first_match,
    "province_kpis": reports.province_kpis,
    "app_kpis": reports.app_kpis,
    "channel_kpis": reports.channel_kpis,
    "os_kpis": reports.os_kpis,
    "network_kpis": reports.network_kpis,
    "carrier_kpis": reports.carrier_kpis,
    "device_type_kpis": reports.device_type_kpis,
    "ad_slot_kpis": reports.ad_slot_kpis,
    "daily_region_kpis": reports.daily_region_kpis,
    "hourly_kpis": reports.hourly_kpis,
    "district_kpis": geo.district_kpis,
    "city_counts": reports.city_counts,
    "province_counts": reports.province_counts,
    "region_rates": reports.region_rates,
    "top_spend_cities_per_province": reports.top_spend_cities_per_province,
    "top_apps_by_impressions": reports.top_apps_by_impressions,
    "approx_win_price_quantiles": reports.approx_win_price_quantiles,
    "ingested_ad_log": raw.ingested_ad_log,
    "app_request_funnel": raw.app_request_funnel,
    "app_request_funnel_from_store": raw.app_request_funnel_from_store,
    "raw_city_counts": raw.raw_city_counts,
    "distinct_province_count": raw.distinct_province_count,
    "rejected_raw_lines": raw.rejected_raw_lines,
    "numeric_parse_failures": raw.numeric_parse_failures,
    "app_dictionary_entries": dictionary.app_dictionary_entries,
    "publish_app_dictionary": dictionary.publish_app_dictionary,
    "stop_word_set": dictionary.stop_word_set,
    "unknown_app_ids": dictionary.unknown_app_ids,
    "app_name_conflicts": dictionary.app_name_conflicts,
    "event_device_ids": identity.event_device_ids,
    "event_user_keys": identity.event_user_keys,
    "region_unique_devices": identity.region_unique_devices,
    "app_unique_devices": identity.app_unique_devices,
    "approx_region_unique_devices": identity.approx_region_unique_devices,
    "approx_app_unique_devices": identity.approx_app_unique_devices,
    "device_id_links": identity.device_id_links,
    "device_id_groups": identity.device_id_groups,
    "geocode_requests": geo.geocode_requests,
    "business_districts": geo.business_districts,
    "coordinates_without_reply": geo.coordinates_without_reply,
    "ad_slot_tag_counts": profiles.ad_slot_tag_counts,
    "app_tag_counts": profiles.app_tag_counts,
    "channel_tag_counts": profiles.channel_tag_counts,
    "os_tag_counts": profiles.os_tag_counts,
    "network_tag_counts": profiles.network_tag_counts,
    "carrier_tag_counts": profiles.carrier_tag_counts,
    "keyword_tag_counts": profiles.keyword_tag_counts,
    "region_tag_counts": profiles.region_tag_counts,
    "district_tag_counts": profiles.district_tag_counts,
    "event_tags": profiles.event_tags,
    "user_tag_profiles": profiles.user_tag_profiles,
    "user_tag_profile_maps": profiles.user_tag_profile_maps,
    "audience_sizes": profiles.audience_sizes,
    "audience_members": profiles.audience_members,
    "top_keywords": profiles.top_keywords,
    "approx_top_keywords": profiles.approx_top_keywords,
    "linked_user_profiles": profiles.linked_user_profiles,
    "custom_tag_profiles": profiles.custom_tag_profiles,
    "click_probability_model": model.click_probability_model,
    "arrival_delay_profile": quality.arrival_delay_profile,
    "session_funnel": quality.session_funnel,
    "duplicate_event_rows": quality.duplicate_event_rows,
    "kpi_cube": reports.kpi_cube,
    "bid_win_curve": reports.bid_win_curve,
    "app_request_funnel_first_match": raw.app_request_funnel_first_match,
    "ingest_round_trip_counts": raw.ingest_round_trip_counts,
    "click_attribution": behaviour.click_attribution,
    "user_visits": behaviour.user_visits,
    "click_bursts": behaviour.click_bursts,
    "advertiser_reach_frequency": behaviour.advertiser_reach_frequency,
    "channel_credits": behaviour.channel_credits,
    "lookalike_users": audiences.lookalike_users,
    "audience_overlap": audiences.audience_overlap,
    "user_segments": audiences.user_segments,
    "nearest_districts": geo.nearest_districts,
    "stream_click_matches": streams.stream_click_matches,
    "stream_region_kpis": streams.stream_region_kpis,
    "stream_app_dictionary_updates": streams.stream_app_dictionary_updates,
    "stream_user_tag_profiles": streams.stream_user_tag_profiles,
    "stream_hourly_kpis_watermarked": streams.stream_hourly_kpis_watermarked,
}
