"""Each job against an independent DuckDB statement of its result."""

import pytest

from offerkit.operators import offers_sql, registrations_sql, training_sql
from offerkit.plans import offers, registrations, streams, training
from support import assert_same

CASES = [
    ("decode_envelopes", registrations.decode_envelopes, registrations_sql.DECODE_ENVELOPES),
    ("decode_registration_payloads", registrations.decode_registration_payloads, registrations_sql.DECODE_REGISTRATION_PAYLOADS),
    ("coerce_user_ids", registrations.coerce_user_ids, registrations_sql.COERCE_USER_IDS),
    ("validate_registrations", registrations.validate_registrations, registrations_sql.VALIDATE_REGISTRATIONS),
    ("quarantine_invalid_registrations", registrations.quarantine_invalid_registrations, registrations_sql.QUARANTINE_INVALID_REGISTRATIONS),
    ("registration_drop_counts", registrations.registration_drop_counts, registrations_sql.REGISTRATION_DROP_COUNTS),
    ("latest_registration_per_user", registrations.latest_registration_per_user, registrations_sql.LATEST_REGISTRATION_PER_USER),
    ("top_registering_users", registrations.top_registering_users, registrations_sql.TOP_REGISTERING_USERS),
    ("partition_offset_gaps", registrations.partition_offset_gaps, registrations_sql.PARTITION_OFFSET_GAPS),
    ("registration_attribute_changes", registrations.registration_attribute_changes, registrations_sql.REGISTRATION_ATTRIBUTE_CHANGES),
    ("late_registration_report", registrations.late_registration_report, registrations_sql.LATE_REGISTRATION_REPORT),
    ("redelivered_message_report", registrations.redelivered_message_report, registrations_sql.REDELIVERED_MESSAGE_REPORT),
    ("unseen_category_rates", registrations.unseen_category_rates, registrations_sql.UNSEEN_CATEGORY_RATES),
    ("category_drift_psi", registrations.category_drift_psi, registrations_sql.CATEGORY_DRIFT_PSI),
    ("payload_type_errors", registrations.payload_type_errors, registrations_sql.PAYLOAD_TYPE_ERRORS),
    ("signups_per_hour_stream", streams.signups_per_hour_stream, registrations_sql.SIGNUPS_PER_HOUR),
    ("first_registration_per_user_stream", streams.first_registration_per_user_stream, registrations_sql.FIRST_REGISTRATION_PER_USER),
    ("land_registration_log", streams.land_registration_log, registrations_sql.LAND_REGISTRATION_LOG),
    ("profile_nulls", training.profile_nulls, training_sql.PROFILE_NULLS),
    ("profile_summary", training.profile_summary, training_sql.PROFILE_SUMMARY),
    ("impute_numeric_means", training.impute_numeric_means, training_sql.IMPUTE_NUMERIC_MEANS),
    ("fill_unknown_categories", training.fill_unknown_categories, training_sql.FILL_UNKNOWN_CATEGORIES),
    ("derive_function_labels", training.derive_function_labels, training_sql.DERIVE_FUNCTION_LABELS),
    ("training_label_balance", training.training_label_balance, training_sql.TRAINING_LABEL_BALANCE),
    ("split_train_test_keyed", training.split_train_test_keyed, training_sql.SPLIT_TRAIN_TEST_KEYED),
    ("index_categories", training.index_categories, training_sql.INDEX_CATEGORIES),
    ("offer_mix_daily", offers.offer_mix_daily, offers_sql.OFFER_MIX_DAILY),
    ("offer_mix_by_segment", offers.offer_mix_by_segment, offers_sql.OFFER_MIX_BY_SEGMENT),
    ("dedupe_offer_history", offers.dedupe_offer_history, offers_sql.DEDUPE_OFFER_HISTORY),
    ("rebuild_current_offers_from_history", offers.rebuild_current_offers_from_history, offers_sql.REBUILD_CURRENT_OFFERS_FROM_HISTORY),
    ("reconcile_store_with_history", offers.reconcile_store_with_history, offers_sql.RECONCILE_STORE_WITH_HISTORY),
    ("preview_offer_history", offers.preview_offer_history, offers_sql.PREVIEW_OFFER_HISTORY),
    ("lookup_offers", offers.lookup_offers, offers_sql.LOOKUP_OFFERS),
    ("encode_offer_key_values", offers.encode_offer_key_values, offers_sql.ENCODE_OFFER_KEY_VALUES),
    ("migrate_offer_store_values", offers.migrate_offer_store_values, offers_sql.MIGRATE_OFFER_STORE_VALUES),
    ("label_selected_functions", offers.label_selected_functions, offers_sql.LABEL_SELECTED_FUNCTIONS),
    ("describe_offers", offers.describe_offers, offers_sql.DESCRIBE_OFFERS),
    ("describe_offers_stream", streams.describe_offers_stream, offers_sql.DESCRIBE_OFFERS_STREAM),
    ("batch_delivery_audit", offers.batch_delivery_audit, offers_sql.BATCH_DELIVERY_AUDIT),
    ("evaluate_offer_rmse", offers.evaluate_offer_rmse, offers_sql.EVALUATE_OFFER_RMSE),
    ("evaluate_function_auc", offers.evaluate_function_auc, offers_sql.EVALUATE_FUNCTION_AUC),
    ("sink_offer_batches", streams.sink_offer_batches, offers_sql.SINK_OFFER_BATCHES),
    ("lookup_coverage_by_channel", offers.lookup_coverage_by_channel, offers_sql.LOOKUP_COVERAGE_BY_CHANNEL),
    ("store_key_audit", offers.store_key_audit, offers_sql.STORE_KEY_AUDIT),
    ("lookup_latency_by_channel", offers.lookup_latency_by_channel, offers_sql.LOOKUP_LATENCY_BY_CHANNEL),
    ("offer_history_retention", offers.offer_history_retention, offers_sql.OFFER_HISTORY_RETENTION),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_small_tables(spark, small_dir, name, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_approx_distinct_within_bound(spark, small_dir):
    from support import duck

    got = {r["day"]: r for r in registrations.approx_distinct_registrants_daily(spark, small_dir).collect()}
    _, exact = duck(small_dir, registrations_sql.APPROX_DISTINCT_REGISTRANTS_DAILY)
    assert len(got) == len(exact)
    for day, n, users in exact:
        assert got[day]["registrations"] == n
        assert abs(got[day]["approx_users"] - users) <= 0.15 * users


def test_offer_quantiles_rank_error(spark, small_dir):
    import os

    hist = spark.read.parquet(os.path.join(small_dir, "offer_history.parquet"))
    costs = sorted(r[0] for r in hist.select("predicted_cost").collect())
    n = len(costs)
    for r in offers.approx_offer_cost_quantiles(spark, small_dir).collect():
        lo = sum(1 for c in costs if c < r["cost"])
        hi = sum(1 for c in costs if c <= r["cost"])
        assert lo - 0.01 * n <= r["p"] * n <= hi + 0.01 * n
