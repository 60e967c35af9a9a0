"""What a write wrote: rows and distinct days, measured while the rows stream past.

An ``Observation`` collects the counts inside the write job itself, so the
caller learns which partitions it replaced without reading the table again.
The day sets are bounded by the calendar, not by the data.

The metrics are taken before the write's exchange, in a stage Spark re-runs
if it loses an executor holding that stage's output, so a row may then be
counted twice. Only the day sets, which a repeat cannot change, decide what
a job does next; row counts are reported, and only compared with zero.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


@dataclass
class Written:
    rows: int = 0
    days: list = field(default_factory=list)
    trade_days: list = field(default_factory=list)


def observed(rows: DataFrame, label: str, day_col: str, trade_col: str | None = None):
    """``rows`` with metrics attached, and a function returning ``Written`` after the write."""
    seen = Observation(label)
    metrics = [F.count(F.lit(1)).alias("rows"), F.collect_set(day_col).alias("days")]
    if trade_col:
        metrics.append(F.collect_set(trade_col).alias("trade_days"))
    out = rows.observe(seen, *metrics)

    def result() -> Written:
        try:
            got = seen.get
        except Py4JJavaError as error:
            if error.java_exception.getClass().getName() != "java.lang.AssertionError":
                raise
            # Adaptive execution removes the plan of an input it finds empty, metrics
            # node included, which leaves nothing to convert. Counting the rows confirms it.
            got = rows.agg(*metrics).first().asDict()
        return Written(
            rows=int(got.get("rows", 0) or 0),
            days=sorted(got.get("days") or []),
            trade_days=sorted(got.get("trade_days") or []),
        )

    return out, result
