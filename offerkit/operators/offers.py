"""Operators over scored offers, the offer history and the current-offer store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerkit.functions.ids import clean_user_key
from offerkit.functions.store_values import digit_key, offer_value_json, parse_offer_value, parse_store, value_format
from offerkit.spec import FUNCTION_LABELS, FUNCTION_PREDICTIONS, PREDICTION_COLUMNS

HISTORY_COLUMNS = ["user_id", *PREDICTION_COLUMNS, "_inserted_datetime"]
SCORED_KEY = ["msg_partition", "msg_offset"]


def epoch_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def latest_scored_per_user(scored: DataFrame) -> DataFrame:
    """Each user's scored row of their latest message (msg_timestamp, msg_partition, msg_offset)."""
    order = F.struct("msg_timestamp", "msg_partition", "msg_offset", *PREDICTION_COLUMNS)
    agg = scored.groupBy("user_id").agg(F.max(order).alias("r"))
    return agg.select(
        "user_id",
        F.col("r.msg_timestamp").alias("msg_timestamp"),
        F.col("r.msg_partition").alias("msg_partition"),
        F.col("r.msg_offset").alias("msg_offset"),
        *[F.col(f"r.{c}").alias(c) for c in PREDICTION_COLUMNS],
    )


def distinct_scored_messages(scored: DataFrame) -> DataFrame:
    """One scored row per message; re-scored messages carry equal predictions."""
    return scored.dropDuplicates(SCORED_KEY)


def narrow_for_history(df: DataFrame, keep=()) -> DataFrame:
    """Narrow an offer to the history's types: unsigned 32-bit id, single-precision
    predictions. A user_id outside 0..4294967295 fails the job rather than wrap."""
    bad = F.col("user_id").isNull() | (F.col("user_id") < 0) | (F.col("user_id") > 4294967295)
    message = F.concat(F.lit("user_id outside UInt32: "), F.coalesce(F.col("user_id").cast("string"), F.lit("null")))
    checked = F.when(bad, F.raise_error(message)).otherwise(F.col("user_id")).cast("bigint")
    return df.select(
        checked.alias("user_id"),
        *[F.col(c).cast("float").alias(c) for c in PREDICTION_COLUMNS],
        *keep,
    )


def offer_mix_daily(history: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per UTC date of insert: offers, users, mean price and length, feature shares."""
    shares = [
        F.avg(F.when(F.col(c) > threshold, 1.0).otherwise(0.0)).alias("share_" + c[len("predicted_function_"):])
        for c in FUNCTION_PREDICTIONS
    ]
    return history.groupBy(epoch_day(F.col("_inserted_datetime")).alias("day")).agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_distinct("user_id").alias("users"),
        F.avg(F.col("predicted_cost").cast("double")).alias("mean_cost"),
        F.avg(F.col("predicted_subscription").cast("double")).alias("mean_subscription"),
        *shares,
    )


def offer_mix_by_segment(scored: DataFrame, latest_registrations: DataFrame) -> DataFrame:
    """Served offers per (platform, device_country) of each user's latest registration."""
    offers = latest_scored_per_user(scored).select("user_id", "predicted_cost", "predicted_subscription")
    seg = latest_registrations.select(F.col("user_id").cast("bigint").alias("user_id"), "platform", "device_country")
    joined = offers.join(seg, "user_id")
    return joined.groupBy("platform", "device_country").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("predicted_cost").alias("mean_cost"),
        F.avg("predicted_subscription").alias("mean_subscription"),
    )


def offer_quantiles(history: DataFrame, probabilities=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                    accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of offered price and length (rank error at most n / accuracy)."""
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    agg = history.agg(
        F.percentile_approx("predicted_cost", probs, accuracy).alias("c"),
        F.percentile_approx("predicted_subscription", probs, accuracy).alias("s"),
    )
    parts = [
        F.struct(F.lit(float(p)).alias("p"), F.col("c")[i].alias("cost"), F.col("s")[i].alias("subscription"))
        for i, p in enumerate(probabilities)
    ]
    return agg.select(F.inline(F.array(*parts)))


def dedupe_offer_history(history: DataFrame) -> DataFrame:
    """One row per distinct (user, eight predictions) with first and last insert and copies."""
    return history.groupBy("user_id", *PREDICTION_COLUMNS).agg(
        F.min("_inserted_datetime").alias("first_inserted"),
        F.max("_inserted_datetime").alias("last_inserted"),
        F.count(F.lit(1)).alias("copies"),
    )


def latest_history_offer(history: DataFrame) -> DataFrame:
    """Each user's offer with the greatest insert time (ties by the predictions in table order)."""
    order = F.struct("_inserted_datetime", *PREDICTION_COLUMNS)
    agg = history.groupBy("user_id").agg(F.max(order).alias("r"))
    return agg.select(
        "user_id",
        *[F.col(f"r.{c}").alias(c) for c in PREDICTION_COLUMNS],
        F.unix_seconds(F.col("r._inserted_datetime")).alias("inserted_datetime"),
    )


def store_entries_from_offers(offers: DataFrame) -> DataFrame:
    """Current-offer store rows (key, value) from offers with inserted_datetime."""
    preds = {c: F.col(c) for c in PREDICTION_COLUMNS}
    return offers.select(
        F.col("user_id").cast("string").alias("key"),
        offer_value_json(F.col("user_id"), preds, F.col("inserted_datetime")).alias("value"),
    )


def reconcile_store_with_history(store: DataFrame, history: DataFrame) -> DataFrame:
    """Per user: whether the stored current offer matches the history's latest offer."""
    s = parse_store(store).select(
        F.col("key").try_cast("bigint").alias("user_id"),
        *[F.col(c).cast("float").alias(f"s_{c}") for c in PREDICTION_COLUMNS],
        F.lit(True).alias("in_store"),
    )
    h = latest_history_offer(history).select(
        "user_id", *[F.col(c).alias(f"h_{c}") for c in PREDICTION_COLUMNS], F.lit(True).alias("in_history")
    )
    j = s.join(h, "user_id", "full")
    diffs = sum(
        (F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"h_{c}")), 1).otherwise(0) for c in PREDICTION_COLUMNS),
        F.lit(0),
    )
    both = F.col("in_store").isNotNull() & F.col("in_history").isNotNull()
    status = (
        F.when(F.col("in_history").isNull(), F.lit("store_only"))
        .when(F.col("in_store").isNull(), F.lit("history_only"))
        .when(diffs == 0, F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return j.select("user_id", status.alias("status"), F.when(both, diffs).cast("int").alias("differing"))


def preview_offer_history(history: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows by user_id, insert time and predictions, ranked 1..n."""

    order = [F.col("user_id"), F.col("_inserted_datetime"), *[F.col(c) for c in PREDICTION_COLUMNS]]
    top = history.select(*HISTORY_COLUMNS).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *HISTORY_COLUMNS)


def lookup_offers(lookups: DataFrame, store: DataFrame) -> DataFrame:
    """The current offer for each lookup request, after cleaning the typed key."""
    req = lookups.select("request_id", clean_user_key(F.col("user_key")).alias("user_id"))
    entries = parse_store(store).select(
        F.col("key"), *PREDICTION_COLUMNS, "inserted_datetime", F.lit(True).alias("found")
    )
    joined = req.join(entries, req["user_id"].cast("string") == entries["key"], "left")
    return joined.select(
        "request_id",
        "user_id",
        F.coalesce("found", F.lit(False)).alias("found"),
        *PREDICTION_COLUMNS,
        "inserted_datetime",
    )


def encode_offer_key_values(scored: DataFrame, at: Column) -> DataFrame:
    """Key (decimal user id) and JSON value of each user's latest scored offer."""
    latest = latest_scored_per_user(scored).withColumn("inserted_datetime", at)
    return store_entries_from_offers(latest)


def batch_delivery_audit(scored: DataFrame) -> DataFrame:
    """Per batch: rows, distinct messages and users, repeated delivery, and
    messages already scored in an earlier batch."""
    per_batch = scored.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("msg_partition", "msg_offset").alias("messages"),
        F.count_distinct("user_id").alias("users"),
    )
    pairs = scored.select("batch_id", *SCORED_KEY).distinct()
    first = pairs.groupBy(*SCORED_KEY).agg(F.min("batch_id").alias("first_batch"))
    replayed = (
        pairs.join(first, SCORED_KEY)
        .groupBy("batch_id")
        .agg(F.count_if(F.col("batch_id") > F.col("first_batch")).alias("replayed"))
    )
    return per_batch.join(replayed, "batch_id", "left").select(
        "batch_id",
        "rows",
        "messages",
        "users",
        (F.col("rows") > F.col("messages")).alias("redelivered"),
        F.coalesce("replayed", F.lit(0)).cast("bigint").alias("replayed"),
    )


def _served_pairs(scored: DataFrame, users: DataFrame) -> DataFrame:
    latest = latest_scored_per_user(scored)
    return latest.join(users.distinct(), "user_id")


def evaluate_offer_rmse(scored: DataFrame, users: DataFrame) -> DataFrame:
    """RMSE of served price and length against what returning users paid and kept."""
    pairs = _served_pairs(scored, users)
    specs = [("total_payments_usd", "predicted_cost"), ("subscription_days_amount", "predicted_subscription")]
    aggs = []
    for target, pred in specs:
        y = F.col(target).cast("double")
        ok = y.isNotNull() & ~F.isnan(y)
        aggs += [
            F.count_if(ok).alias(f"{target}__n"),
            F.sqrt(F.avg(F.when(ok, F.pow(y - F.col(pred), 2)))).alias(f"{target}__rmse"),
        ]
    parts = [
        F.struct(F.lit(t).alias("target"), F.col(f"{t}__n").alias("pairs"), F.col(f"{t}__rmse").alias("rmse"))
        for t, _ in specs
    ]
    return pairs.agg(*aggs).select(F.inline(F.array(*parts)))


def balanced_accuracy(label: Column, positive: Column, keep: Column):
    """(TPR + TNR) / 2 of hard predictions; null unless both classes occur.

    Equal to the area under the ROC curve of a 0/1 score.
    """
    tp = F.count_if(keep & (label == 1) & positive)
    pos = F.count_if(keep & (label == 1))
    tn = F.count_if(keep & (label == 0) & ~positive)
    neg = F.count_if(keep & (label == 0))
    return F.when((pos > 0) & (neg > 0), (tp / pos + tn / neg) / 2), pos


def evaluate_function_auc(scored: DataFrame, users: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per optional feature: pairs, positives and AUC of the served 0/1 offer against actual use."""
    pairs = _served_pairs(scored, users)
    aggs, parts = [], []
    for label, counter in FUNCTION_LABELS.items():
        keep = F.col(counter).isNotNull()
        y = F.when(F.col(counter) > 0, 1).otherwise(0)
        auc, pos = balanced_accuracy(y, F.col(f"predicted_{label}") > threshold, keep)
        aggs += [F.count_if(keep).alias(f"{label}__n"), pos.alias(f"{label}__pos"), auc.alias(f"{label}__auc")]
        parts.append(
            F.struct(
                F.lit(label).alias("label_name"),
                F.col(f"{label}__n").alias("pairs"),
                F.col(f"{label}__pos").alias("positives"),
                F.col(f"{label}__auc").alias("auc"),
            )
        )
    return pairs.agg(*aggs).select(F.inline(F.array(*parts)))


def lookup_coverage_by_channel(lookups: DataFrame, store: DataFrame) -> DataFrame:
    """Per lookup channel: requests, requests whose typed key names a user, and
    requests that found a current offer, with the found share."""
    found = lookup_offers(lookups, store).select("request_id", "user_id", "found")
    per = lookups.select("request_id", "channel").join(found, "request_id")
    out = per.groupBy("channel").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("user_id").alias("with_user"),
        F.count_if("found").alias("found"),
    )
    return out.withColumn("found_share", F.when(F.col("requests") > 0, F.col("found") / F.col("requests")))


def lookup_latency_by_channel(lookups: DataFrame, history: DataFrame) -> DataFrame:
    """Per lookup channel: requests, how many found an offer, and how old that offer was.

    A request finds the offer its user had at request time. The latest earlier
    offer is sought within each day and carried over from day to day, so a user
    with very many offers and requests is dealt out by day.
    """
    asked = lookups.select(
        clean_user_key(F.col("user_key")).alias("user_id"), F.col("requested_at").alias("at"), F.lit(None).cast("timestamp").alias("offered"), "channel"
    )
    offered = history.select("user_id", F.col("_inserted_datetime").alias("at")).distinct()
    offered = offered.select("user_id", "at", F.col("at").alias("offered"), F.lit(None).cast("string").alias("channel"))
    events = asked.where("user_id is not null").unionByName(offered).withColumn("day", F.to_date("at"))
    same_day = Window.partitionBy("user_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier_days = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("user_id", "day").agg(F.max("offered").alias("last"))
    carried = carried.select("user_id", "day", F.max("last").over(earlier_days).alias("carried"))
    found = events.withColumn("own", F.max("offered").over(same_day)).where("channel is not null").join(carried, ["user_id", "day"])
    age = (F.unix_micros("at") - F.unix_micros(F.coalesce("own", "carried"))) / 1e6
    ages = found.groupBy("channel").agg(F.count(age).alias("found"), F.avg(age).alias("mean_age_seconds"), F.max(age).alias("max_age_seconds"))
    requests = lookups.groupBy("channel").agg(F.count(F.lit(1)).alias("requests"))
    n = F.coalesce("found", F.lit(0))
    return requests.join(ages, "channel", "left").select(
        "channel", "requests", n.alias("found"), (n / F.col("requests")).alias("found_share"), "mean_age_seconds", "max_age_seconds"
    )


def offer_history_retention(history: DataFrame, at: Column, days: int) -> DataFrame:
    """Users whose current offer was written more than ``days`` days before ``at``, and its age in whole days."""
    last = history.groupBy("user_id").agg(F.max("_inserted_datetime").alias("last_inserted"))
    age = F.unix_micros(at) - F.unix_micros("last_inserted")
    day = 86_400_000_000
    return last.where(age > days * day).select("user_id", "last_inserted", F.floor(age / day).cast("int").alias("age_days"))


def offer_timeline_per_user(history: DataFrame) -> DataFrame:
    """The periods during which each user had one and the same offer, without gaps.

    Of offers written at the same moment the greatest counts. An offer that comes
    back after a different one starts a new period.
    """
    moments = history.groupBy("user_id", "_inserted_datetime").agg(F.max(F.struct(*PREDICTION_COLUMNS)).alias("offer"))
    in_time = Window.partitionBy("user_id").orderBy("_inserted_datetime")
    changes = moments.withColumn("before", F.lag("offer").over(in_time)).where(~F.col("before").eqNullSafe(F.col("offer")))
    return changes.select(
        "user_id",
        F.col("_inserted_datetime").alias("valid_from"),
        F.lead("_inserted_datetime").over(in_time).alias("valid_to"),
        "offer.*",
    )


def store_key_audit(store: DataFrame) -> DataFrame:
    """Entries of the current-offer store per key class and value format.

    Offer entries (digit-only keys) are split into 'json', 'legacy' and
    'unparsable' values; other applications' keys are classed by the prefix
    before their first ':' ('other' when there is none).
    """
    key = F.col("key")
    klass = (
        F.when(digit_key(key), F.lit("offer"))
        .when(key.contains(":"), F.substring_index(key, ":", 1))
        .otherwise(F.lit("other"))
    )
    parsed_id = parse_offer_value(F.col("value")).getField("user_id")
    fmt = F.when(
        digit_key(key), F.when(parsed_id.isNull(), F.lit("unparsable")).otherwise(value_format(F.col("value")))
    )
    return store.groupBy(klass.alias("key_class"), fmt.alias("value_format")).agg(F.count(F.lit(1)).alias("entries"))


def preview(df: DataFrame, n: int = 1, order_by=None) -> DataFrame:
    """The first ``n`` rows; in ``order_by`` order when given (a stable answer),
    else any ``n`` rows. Runs as a per-partition top-n and a small final merge."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def stamp_ingest_time(df: DataFrame, at=None) -> DataFrame:
    """Add the write time in whole seconds: ``_inserted_datetime`` (timestamp, as
    the history stores it) and ``inserted_datetime`` (epoch seconds, as the
    current-offer store stores it). ``at`` fixes the time (e.g. for replays)."""
    if at is None:
        at = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    ts = F.date_trunc("second", F.lit(at).cast("timestamp"))
    return df.withColumns({"_inserted_datetime": ts, "inserted_datetime": F.unix_seconds(ts)})
