"""Dropping repeated topic messages with a bit of state per offset."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Offsets that share one bitmap.
BLOCK = 4096


def first_copies(messages: DataFrame) -> DataFrame:
    """Each message of a stream once, however often and whenever its copies arrive.

    The state holds a bitmap of seen offsets per block of `BLOCK` offsets of a topic
    partition: 512 bytes, where a key for each message takes a hundred times as much.
    No watermark is needed, so no message is ever too late.

    The stream has the columns of a Kafka source; those other than ``key`` and ``value``
    are never null. Spark allows no streaming aggregation after this step.
    """
    columns = messages.columns

    def unseen(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        stored = np.frombuffer(state.get[0], np.uint8) if state.exists else np.zeros(BLOCK // 8, np.uint8)
        seen = np.unpackbits(stored).astype(bool)
        for rows in batches:
            bits = (rows["offset"] % BLOCK).astype("int64")
            fresh = ~seen[bits] & ~bits.duplicated().to_numpy()
            seen[bits] = True
            yield rows.loc[fresh, columns]
        state.update((np.packbits(seen).tobytes(),))

    return (
        messages.withColumn("block", F.expr(f"offset div {BLOCK}"))
        .groupBy("topic", "partition", "block")
        .applyInPandasWithState(unseen, messages.schema, "seen binary", "append", GroupStateTimeout.NoTimeout)
    )
