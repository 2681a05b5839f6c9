"""Each job equals its reference SQL, run by DuckDB over the same tables."""

import pytest
from conftest import data_dir
from oracle import compare

from recordflow.plans import ingest, messages, persons, subscribers, topic_health, words

CASES = {
    "uppercase_text_topic": (words.uppercase_text_topic, words.UPPERCASE_TEXT_TOPIC_SQL),
    "anagram_count_topic": (words.anagram_count_topic, words.ANAGRAM_COUNT_TOPIC_SQL),
    "count_topic_decode": (words.count_topic_decode, words.COUNT_TOPIC_DECODE_SQL),
    "subscriber_current_table": (subscribers.subscriber_current_table, subscribers.SUBSCRIBER_CURRENT_TABLE_SQL),
    "message_delivery_past_conflicts": (
        messages.message_delivery_past_conflicts, messages.MESSAGE_DELIVERY_PAST_CONFLICTS_SQL),
    "anagram_count_totals": (words.anagram_count_totals, words.ANAGRAM_COUNT_TOTALS_SQL),
    "anagram_group_members": (words.anagram_group_members, words.ANAGRAM_GROUP_MEMBERS_SQL),
    "convert_primitive_records": (words.convert_primitive_records, words.CONVERT_PRIMITIVE_RECORDS_SQL),
    "encode_count_records": (words.encode_count_records, words.ENCODE_COUNT_RECORDS_SQL),
    "find_first_record": (words.find_first_record, words.FIND_FIRST_RECORD_SQL),
    "delivery_receipts": (words.delivery_receipts, words.DELIVERY_RECEIPTS_SQL),
    "person_schema_resolution": (persons.person_schema_resolution, persons.PERSON_SCHEMA_RESOLUTION_SQL),
    "dedup_person_topic": (persons.dedup_person_topic, persons.DEDUP_PERSON_TOPIC_SQL),
    "dedup_drop_audit": (persons.dedup_drop_audit, persons.DEDUP_DROP_AUDIT_SQL),
    "person_name_variants": (persons.person_name_variants, persons.PERSON_NAME_VARIANTS_SQL),
    "person_state_lookup": (persons.person_state_lookup, persons.PERSON_STATE_LOOKUP_SQL),
    "person_state_size": (persons.person_state_size, persons.PERSON_STATE_SIZE_SQL),
    "person_change_feed": (persons.person_change_feed, persons.PERSON_CHANGE_FEED_SQL),
    "person_trace": (persons.person_trace, persons.PERSON_TRACE_SQL),
    "uppercase_person_topic": (persons.uppercase_person_topic, persons.UPPERCASE_PERSON_TOPIC_SQL),
    "uppercase_dedup_person": (persons.uppercase_dedup_person, persons.UPPERCASE_DEDUP_PERSON_SQL),
    "name_count_topic": (persons.name_count_topic, persons.NAME_COUNT_TOPIC_SQL),
    "name_count_totals": (persons.name_count_totals, persons.NAME_COUNT_TOTALS_SQL),
    "count_state_lookup": (persons.count_state_lookup, persons.COUNT_STATE_LOOKUP_SQL),
    "subscriber_avro_consume": (subscribers.subscriber_avro_consume, subscribers.SUBSCRIBER_AVRO_CONSUME_SQL),
    "subscriber_avro_produce": (subscribers.subscriber_avro_produce, subscribers.SUBSCRIBER_AVRO_PRODUCE_SQL),
    "message_materialize_table": (messages.message_materialize_table, messages.MESSAGE_MATERIALIZE_TABLE_SQL),
    "message_json_render": (messages.message_json_render, messages.MESSAGE_JSON_RENDER_SQL),
    "message_id_conflicts": (messages.message_id_conflicts, messages.MESSAGE_ID_CONFLICTS_SQL),
    "message_pair_counts": (messages.message_pair_counts, messages.MESSAGE_PAIR_COUNTS_SQL),
    "sender_activity": (messages.sender_activity, messages.SENDER_ACTIVITY_SQL),
    "message_volume_by_hour": (messages.message_volume_by_hour, messages.MESSAGE_VOLUME_BY_HOUR_SQL),
    "store_seed_load": (messages.store_seed_load, messages.STORE_SEED_LOAD_SQL),
    "message_lookup_by_id": (messages.message_lookup_by_id, messages.MESSAGE_LOOKUP_BY_ID_SQL),
    "message_store_upsert": (messages.message_store_upsert, messages.MESSAGE_STORE_UPSERT_SQL),
    "message_store_reconcile": (messages.message_store_reconcile, messages.MESSAGE_STORE_RECONCILE_SQL),
    "message_materialize_until_conflict": (
        messages.message_materialize_until_conflict, messages.MESSAGE_MATERIALIZE_UNTIL_CONFLICT_SQL),
    "user_message_components": (messages.user_message_components, messages.USER_MESSAGE_COMPONENTS_SQL),
    "message_ingest": (ingest.message_ingest, ingest.MESSAGE_INGEST_SQL),
    "ingest_reject_summary": (ingest.ingest_reject_summary, ingest.INGEST_REJECT_SUMMARY_SQL),
    "post_field_profile": (ingest.post_field_profile, ingest.POST_FIELD_PROFILE_SQL),
    "duplicate_message_ids": (ingest.duplicate_message_ids, ingest.DUPLICATE_MESSAGE_IDS_SQL),
    "message_avro_encode": (ingest.message_avro_encode, ingest.MESSAGE_AVRO_ENCODE_SQL),
    "message_end_to_end": (ingest.message_end_to_end, ingest.MESSAGE_END_TO_END_SQL),
    "topic_partition_summary": (topic_health.topic_partition_summary, topic_health.TOPIC_PARTITION_SUMMARY_SQL),
    "offset_gap_report": (topic_health.offset_gap_report, topic_health.OFFSET_GAP_REPORT_SQL),
    "late_record_report": (topic_health.late_record_report, topic_health.LATE_RECORD_REPORT_SQL),
    "redelivery_report": (topic_health.redelivery_report, topic_health.REDELIVERY_REPORT_SQL),
    "hot_key_report": (topic_health.hot_key_report, topic_health.HOT_KEY_REPORT_SQL),
    "schema_id_usage": (topic_health.schema_id_usage, topic_health.SCHEMA_ID_USAGE_SQL),
    "bad_frame_quarantine": (topic_health.bad_frame_quarantine, topic_health.BAD_FRAME_QUARANTINE_SQL),
}


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, name, tables):
    job, sql = CASES[name]
    ok, msg = compare(job(spark, data_dir(tables)), data_dir(tables), sql)
    assert ok, msg
