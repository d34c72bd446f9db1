"""Command line: train the offer model, score a topic export, or serve a stream.

    python -m offerkit train  --input users.csv --model /models/offer
    python -m offerkit score  --log /tables/registration_log.parquet --model /models/offer --output /out/offers
    python -m offerkit serve  --brokers host:9092 --topic signups --model /models/offer \\
                              --history /tables/offer_history --store /tables/offer_store --checkpoint /chk/offers
"""

from __future__ import annotations

import argparse

from pyspark.sql import Observation, SparkSession


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="offerkit")
    sub = parser.add_subparsers(dest="command", required=True)
    t = sub.add_parser("train", help="fit, evaluate and save the offer model")
    t.add_argument("--input", required=True, help="training table: CSV with a header, or Parquet")
    t.add_argument("--model", required=True, help="where to save the model (replaced if present)")
    s = sub.add_parser("score", help="score every valid message of a topic export")
    s.add_argument("--log", required=True)
    s.add_argument("--model", required=True)
    s.add_argument("--output", required=True)
    v = sub.add_parser("serve", help="score the sign-up topic into the history and the store")
    v.add_argument("--brokers", required=True)
    v.add_argument("--topic", required=True)
    v.add_argument("--model", required=True)
    v.add_argument("--history", required=True)
    v.add_argument("--store", required=True)
    v.add_argument("--checkpoint", required=True)
    v.add_argument("--max-offsets-per-trigger", type=int, default=None)
    v.add_argument("--dedupe-watermark", default=None)
    v.add_argument("--redis", metavar="HOST:PORT", help="also set current offers in Redis")
    v.add_argument("--jdbc-url", help="also append offers to a database (see --jdbc-table)")
    v.add_argument("--jdbc-table", default="offer_history")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"offerkit-{args.command}").getOrCreate()
    if args.command == "train":
        from offerkit.plans.training import train_offer_model_job

        result = train_offer_model_job(spark, args.input, args.model)
        result.metrics.show(truncate=False)
    elif args.command == "score":
        from offerkit.operators.messages import validate_registrations
        from offerkit.plans.model import load_model
        from offerkit.plans.offers import score_valid

        model = load_model(args.model)
        drops = Observation("drops")
        log = spark.read.parquet(args.log)
        score_valid(model, validate_registrations(log, drops)).write.parquet(args.output)
        print(f"messages: {drops.get['messages']}, dropped: {drops.get['dropped']}")
    else:
        from offerkit.streaming.offers import jdbc_sink, redis_sink, serve_offers
        from offerkit.streaming.sources import read_topic

        messages = read_topic(spark, args.brokers, args.topic, "earliest", args.max_offsets_per_trigger)
        live = []
        if args.redis:
            host, _, port = args.redis.partition(":")
            live.append(redis_sink(host, int(port or 6379)))
        if args.jdbc_url:
            live.append(jdbc_sink(args.jdbc_url, args.jdbc_table))
        query = serve_offers(spark, args.model, messages, args.history, args.store, args.checkpoint,
                             dedupe_watermark=args.dedupe_watermark, live_sinks=live)
        query.awaitTermination()


if __name__ == "__main__":
    main()
