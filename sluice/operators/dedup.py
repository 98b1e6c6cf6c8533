"""Message de-duplication.

A redelivered message repeats its id and every other column, so keeping any
one row per id is exact.  ``dropDuplicates`` is planned as a hash aggregate
that is combined map-side, so copies inside one task never reach the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def dedup_messages(messages: DataFrame, key: str = "msg_id") -> DataFrame:
    """One row per message id, columns unchanged; applying it twice changes nothing."""
    return messages.dropDuplicates([key])
