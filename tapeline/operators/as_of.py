"""As-of join implemented with a union and a running aggregate.

A time-range join produces one row per matching pair, which is quadratic in the input size. Unioning both sides into
one series and reading the latest event from a running aggregate keeps the work linear.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tapeline.operators.ordered import Measure, with_running_aggregates

# Events sort before probe rows with the same timestamp, so the match is inclusive.
EVENT, PROBE = 0, 1


def as_of_join(
    probes: DataFrame,
    probe_id: str,
    events: DataFrame,
    event_id: str,
    by: Sequence[str],
    **measures: Measure
) -> DataFrame:
    """Add ``latest``, a struct of the most recent event at or before each probe row, or null if there is none.

    Both inputs need the join keys ``by``, ``ts_event`` and a tie-breaking id. The struct excludes the join keys.
    Any ``measures`` over the probe columns are computed in the same pass.
    """
    value_cols = [
        name for name in events.columns if name not in (*by, "ts_event", event_id)
    ]
    events = events.select(
        *by,
        "ts_event",
        lit(EVENT).alias("_kind"),
        col(event_id).alias(probe_id),
        struct("ts_event", event_id, *value_cols).alias("_event"),
    )
    combined = probes.withColumn("_kind", lit(PROBE)).unionByName(
        events, allowMissingColumns=True
    )
    is_probe = col("_kind") == PROBE
    order_by = ["ts_event", "_kind", probe_id]
    matched = with_running_aggregates(
        combined,
        by,
        order_by,
        None if measures else is_probe,
        latest=Measure(F.max, "_event"),
        **measures,
    )
    return matched.filter(is_probe).drop("_kind", "_event")
