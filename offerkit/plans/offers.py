"""Jobs over scored offers, the offer history and the current-offer store,
and the jobs that score sign-ups with the saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from offerkit.functions import text
from offerkit.functions.ids import clean_user_key
from offerkit.functions.store_values import parse_store
from offerkit.operators import offers as O
from offerkit.operators.messages import valid_registrations_fast, validate_registrations
from offerkit.operators.registrations import latest_incomplete_registration_per_user, latest_registration_per_user
from offerkit.plans.registrations import saved_with_drops
from offerkit.plans.training import offer_model, train_offer_model
from offerkit.session import fresh_dir, saved
from offerkit.sinks.history import OfferHistory
from offerkit.sinks.store import MESSAGE_ORDER, OfferStore, store_offers
from offerkit.sources.tables import read_table
from offerkit.spec import PREDICTION_COLUMNS


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def offer_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume, users, mean price and length and feature shares of offers written."""
    return O.offer_mix_daily(_t(spark, data_dir, "offer_history"))


def offer_mix_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served offers per platform and device country of each user's latest registration."""
    latest = latest_registration_per_user(valid_registrations_fast(_t(spark, data_dir, "registration_log")))
    return O.offer_mix_by_segment(_t(spark, data_dir, "scored_batches"), latest)


def approx_offer_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of offered price and length over the whole history."""
    return O.offer_quantiles(_t(spark, data_dir, "offer_history"))


def dedupe_offer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers written more than once collapsed, with first and last insert and copies."""
    return O.dedupe_offer_history(_t(spark, data_dir, "offer_history"))


def rebuild_current_offers_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest history offer, written as a fresh current-offer store."""
    latest = O.latest_history_offer(_t(spark, data_dir, "offer_history"))
    store = OfferStore(spark, fresh_dir(spark, "rebuilt_offer_store"))
    store.replace_values(O.store_entries_from_offers(latest))
    return latest


def reconcile_store_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each user's stored current offer matches the latest history offer."""
    return O.reconcile_store_with_history(_t(spark, data_dir, "offer_store"), _t(spark, data_dir, "offer_history"))


def preview_offer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten history rows in a stable order."""
    return O.preview_offer_history(_t(spark, data_dir, "offer_history"), 10)


def lookup_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current offer for each lookup request."""
    return O.lookup_offers(_t(spark, data_dir, "offer_lookups"), _t(spark, data_dir, "offer_store"))


def lookup_coverage_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lookups per channel name a user and find a current offer."""
    return O.lookup_coverage_by_channel(_t(spark, data_dir, "offer_lookups"), _t(spark, data_dir, "offer_store"))


def lookup_latency_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, found offers and their age at request time, per lookup channel."""
    return O.lookup_latency_by_channel(_t(spark, data_dir, "offer_lookups"), _t(spark, data_dir, "offer_history"))


def offer_history_retention(spark: SparkSession, data_dir: str, at: str = "2026-04-01T00:00:00Z", days: int = 14) -> DataFrame:
    """Users whose current offer is older than ``days`` days, for re-scoring."""
    return O.offer_history_retention(_t(spark, data_dir, "offer_history"), F.lit(at).cast("timestamp"), days)


def offer_timeline_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which offer each user had at any time."""
    return O.offer_timeline_per_user(_t(spark, data_dir, "offer_history"))


def store_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-offer store entries per key class and stored value format."""
    return O.store_key_audit(_t(spark, data_dir, "offer_store"))


def encode_offer_key_values(spark: SparkSession, data_dir: str, at: int = 1775001600) -> DataFrame:
    """Store key and JSON value of each user's latest scored offer."""
    return O.encode_offer_key_values(_t(spark, data_dir, "scored_batches"), F.lit(at).cast("bigint"))


def migrate_offer_store_values(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Stored offers of both forms as typed columns; a store under ``store_root``
    gets them as JSON. Values that cannot be read as an offer
    stay in the store as they are; in the result their columns are null."""
    dump = _t(spark, data_dir, "offer_store")
    parsed = parse_store(dump)
    rewritten = parsed.where(F.col("user_id").isNotNull()).select(
        "key",
        F.to_json(F.struct("user_id", *PREDICTION_COLUMNS, "inserted_datetime")).alias("value"),
    )
    store = OfferStore(spark, store_root or fresh_dir(spark, "migrated_offer_store"))
    store.seed(dump)
    store.replace_values(rewritten)
    return parsed


def label_selected_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words for the optional features of each scored message (English labels)."""
    scored = O.distinct_scored_messages(_t(spark, data_dir, "scored_batches"))
    return text.label_selected_functions(
        scored, _t(spark, data_dir, "feature_catalog"), "en", keep=["msg_partition", "msg_offset", "user_id"]
    )


def describe_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored message's offer described in every catalogue language."""
    scored = O.distinct_scored_messages(_t(spark, data_dir, "scored_batches"))
    return text.describe_offers(
        scored, _t(spark, data_dir, "feature_catalog"), None, keep=["msg_partition", "msg_offset"]
    )


def batch_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated deliveries and re-scored messages per scored micro-batch."""
    return O.batch_delivery_audit(_t(spark, data_dir, "scored_batches"))


def evaluate_offer_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of served price and length against returning users' outcomes."""
    return O.evaluate_offer_rmse(_t(spark, data_dir, "scored_batches"), _t(spark, data_dir, "user_experience"))


def evaluate_function_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of served optional-feature offers against returning users' use."""
    return O.evaluate_function_auc(_t(spark, data_dir, "scored_batches"), _t(spark, data_dir, "user_experience"))


def upsert_current_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge scored offers into the store; the latest message per user wins."""
    store = OfferStore(spark, fresh_dir(spark, "offer_store"))
    store.seed(_t(spark, data_dir, "offer_store"))
    store.upsert(_t(spark, data_dir, "scored_batches"))
    return store_offers(store.read())


def append_offer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offer history after appending every scored micro-batch once."""
    history = OfferHistory(spark, fresh_dir(spark, "offer_history"))
    history.create(_t(spark, data_dir, "offer_history"))
    history.append_batches(_t(spark, data_dir, "scored_batches"))
    return history.read()


# ------------------------------------------------------------- scoring jobs

SCORED_COLUMNS = ["msg_partition", "msg_offset", "user_id", *PREDICTION_COLUMNS]


def score_valid(model, valid: DataFrame) -> DataFrame:
    """Scored offers of valid registrations, named by their message."""
    scored = model.transform(valid)
    return scored.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        "user_id",
        *PREDICTION_COLUMNS,
    )


def score_registrations_batch(spark: SparkSession, data_dir: str, observation: Observation | None = None) -> DataFrame:
    """Every distinct valid sign-up scored with the saved model, as a table of its own.

    The numbers of messages read and dropped are logged and left in ``observation``."""
    model = offer_model(spark, data_dir)
    drops = observation or Observation()
    valid = validate_registrations(_t(spark, data_dir, "registration_log"), drops)
    return saved_with_drops(spark, score_valid(model, valid), drops, "scored_registrations")


def describe_requested_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored and described offer for each lookup whose user has a valid registration."""
    model = offer_model(spark, data_dir)
    latest = latest_registration_per_user(valid_registrations_fast(_t(spark, data_dir, "registration_log")))
    req = _t(spark, data_dir, "offer_lookups").select(
        "request_id", clean_user_key(F.col("user_key")).alias("uid")
    )
    # Users are scored and described once each, however often they are asked for.
    wanted = latest.join(req, latest["user_id"] == req["uid"], "left_semi")
    scored = model.transform(wanted).select("user_id", *PREDICTION_COLUMNS)
    described = text.describe_offers(scored, _t(spark, data_dir, "feature_catalog"), ["en"],
                                     keep=["user_id", *PREDICTION_COLUMNS]).drop("lang")
    return req.join(described, req["uid"] == described["user_id"]).select("request_id", *described.columns)


def rescore_current_offers(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Retrain the offer model, rescore every user's latest valid registration with it and
    replace their current offer, in the store under ``store_root``."""
    train_offer_model(spark, data_dir)
    model = offer_model(spark, data_dir)
    latest = latest_registration_per_user(valid_registrations_fast(_t(spark, data_dir, "registration_log")))
    message = [F.col(c.removeprefix("msg_")).alias(c) for c in MESSAGE_ORDER]
    scored = saved(spark, model.transform(latest).select("user_id", *message, *PREDICTION_COLUMNS), "rescored_offers")
    store = OfferStore(spark, store_root or fresh_dir(spark, "offer_store"))
    store.seed(_t(spark, data_dir, "offer_store"))
    store.upsert(scored, replaces=True)
    return scored.select("user_id", *PREDICTION_COLUMNS)


def score_incomplete_registrations(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """An offer for every user whose sign-ups all lacked something, set in the store under ``store_root``.

    The user's latest message is scored; the model fills what is missing as it did in
    training. ``filled`` counts those fields."""
    model = offer_model(spark, data_dir)
    latest = latest_incomplete_registration_per_user(_t(spark, data_dir, "registration_log"))
    message = [F.col(c.removeprefix("msg_")).alias(c) for c in MESSAGE_ORDER]
    scored = model.transform(latest).select("user_id", *message, F.col("missing").alias("filled"), *PREDICTION_COLUMNS)
    scored = saved(spark, scored, "incomplete_registrations")
    store = OfferStore(spark, store_root or fresh_dir(spark, "offer_store"))
    store.seed(_t(spark, data_dir, "offer_store"))
    store.upsert(scored)
    return scored.drop("msg_timestamp")


#: Batch id under which the history keeps offers made up for later; streams count from 0.
BACKFILL_BATCH = -1


def backfill_missed_signups(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Offers for valid sign-ups that no micro-batch scored, added to the history and the
    store under ``run_dir``.

    Only the offer of a user's latest sign-up becomes their current one. Both stores know
    offers by message, so a run repeated after a failure adds nothing twice."""
    root = run_dir or fresh_dir(spark, "backfill")
    valid = saved(spark, valid_registrations_fast(_t(spark, data_dir, "registration_log")), "valid_registrations")
    delivered = _t(spark, data_dir, "scored_batches").select(
        F.col("msg_partition").alias("partition"), F.col("msg_offset").alias("offset")
    )
    missed = valid.join(delivered, ["partition", "offset"], "left_anti")
    message = [F.col(c.removeprefix("msg_")).alias(c) for c in MESSAGE_ORDER]
    scored = offer_model(spark, data_dir).transform(missed).select("user_id", *message, *PREDICTION_COLUMNS)
    latest = latest_registration_per_user(valid).select(
        F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"), F.lit(True).alias("latest")
    )
    offers = scored.join(latest, ["msg_partition", "msg_offset"], "left").withColumn("is_current", F.col("latest").isNotNull())
    offers = saved(spark, offers.drop("latest"), "backfilled_offers")

    history = OfferHistory(spark, f"{root}/offer_history")
    history.create(_t(spark, data_dir, "offer_history"))
    history.append_batch(offers, BACKFILL_BATCH)
    store = OfferStore(spark, f"{root}/offer_store")
    store.seed(_t(spark, data_dir, "offer_store"))
    store.upsert(offers.where("is_current"))
    return offers.select(*SCORED_COLUMNS, "is_current")
