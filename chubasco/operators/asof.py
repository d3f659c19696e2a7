"""As-of join: match each event to the latest observation at or before its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    sequence,
    spark_partition_id,
    struct,
    to_date,
    unix_date,
)

from chubasco.functions.dates import epoch_seconds, seconds, seconds_between
from chubasco.runtime import materialize_lookup, materialize

_SPANS_PER_SLOT = 4


def _validity_spans(
    observations: DataFrame, key: str, time_col: str, values: Sequence[str], ttl: int
) -> DataFrame:
    """Deduplicate observations by key and timestamp, and add the inclusive validity interval `_from` to `_until`.

    Intervals are split at midnight so a window partition holds one day of distinct timestamps, not a key's history.
    """
    deduplicated = observations.groupBy(key, time_col).agg(
        F.max(struct(*values)).alias("_winner")
    )
    expiry = col(time_col) + seconds(ttl)
    days = explode(
        sequence(unix_date(to_date(time_col)), unix_date(to_date(expiry)))
    ).alias("_day")
    day_start, day_end = (
        expr(f"cast(date_from_unix_date({day}) AS timestamp_ntz)")
        for day in ("_day", "_day + 1")
    )
    next_start = least(
        lead(time_col).over(Window.partitionBy(key, "_day").orderBy(time_col)), day_end
    )
    valid_until = least(expiry, next_start - expr("INTERVAL 1 MICROSECOND"))
    bounds = {"_from": greatest(time_col, day_start), "_until": valid_until}
    return (
        deduplicated.select(key, time_col, "_winner.*", days)
        .withColumns(bounds)
        .drop("_day")
    )


def _slot(time_col: str) -> Column:
    return floor(epoch_seconds(col(time_col)) / col("_width"))


class Timeline:
    """An index of observations by key and time bucket, used for as-of joins.

    An observation is valid until the next one, for at most `ttl` seconds. Observations with the same key and
    timestamp are deduplicated by keeping the greatest `values`, compared in column order.

    Events are never sorted per key. They are equi-joined to observations on a time bucket sized to the key's
    reporting rate, so each event is compared with only a few observations, whether they arrive hourly or every second.
    """

    def __init__(
        self,
        observations: DataFrame,
        key: str,
        time_col: str,
        values: Sequence[str],
        ttl: int,
    ):
        self._key, self._added = key, [time_col, *values]
        spans = materialize(_validity_spans(observations, key, time_col, values, ttl))
        duration = seconds_between(col("_from"), col("_until")) + 1
        self._widths = materialize_lookup(
            spans.groupBy(key).agg(
                ceil(avg(duration) * _SPANS_PER_SLOT).alias("_width")
            )
        )
        self._slots = spans.join(self._widths, key).select(
            col(key).alias("_key"),
            explode(sequence(_slot("_from"), _slot("_until"))).alias("_slot"),
            "_from",
            "_until",
            *self._added,
        )

    def join(
        self,
        events: DataFrame,
        event_time_col: str,
        key_lookup: DataFrame | None = None,
    ) -> DataFrame:
        """Return each event exactly once with the timestamp and values of its as-of observation, or nulls.

        If `events` has no key column, it comes from `key_lookup`, which must be unique on the columns it shares
        with `events`. This requires no additional join on `events`.
        """
        widths = (
            self._widths
            if key_lookup is None
            else materialize_lookup(key_lookup.join(self._widths, self._key, "left"))
        )
        with_widths = events.join(
            widths, [name for name in widths.columns if name in events.columns], "left"
        )
        # Events with a null timestamp or unknown key never match. Salt them to avoid skew on a null join key.
        bucket = coalesce(
            _slot(event_time_col), F.hash(*events.columns, spark_partition_id())
        )
        condition = expr(
            f"{self._key} = _key AND _event_slot = _slot AND {event_time_col} BETWEEN _from AND _until"
        )
        joined = with_widths.withColumn("_event_slot", bucket).join(
            self._slots.hint("merge"), condition, "left"
        )
        return joined.select(*dict.fromkeys([*events.columns, self._key, *self._added]))
