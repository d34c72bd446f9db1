"""offerkit: personalised subscription offers for new sign-ups, on Spark.

The package trains offer models on past users, decodes and validates sign-up
messages from a keyed topic, scores them (in batch or as a Structured
Streaming query), describes offers in words and keeps two stores up to date:
an append-only offer history and a current-offer-per-user key/value store.

Every public function takes and returns Spark DataFrames; the work runs on
executors and only statistics or fitted parameters reach the driver.
"""

__version__ = "0.1.0"
