"""Order handlers: the fallible business logic each delivery is attempted with.

A handler turns a DataFrame of deliveries into the same rows plus ``error``:
null on success, the error text on failure (an error with empty text is still a
failure, so success is ``error IS NULL``).

* :class:`ExpressionHandler` wraps a rule written as a Spark ``Column``; it runs
  on the JVM inside whole-stage code generation.
* :class:`PythonHandler` wraps arbitrary Python that raises on failure.  It runs
  in ``mapInPandas`` over Arrow batches; each row's exception is captured into
  that row's ``error`` and processing carries on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marker that makes an order id fail validation wherever it appears (case-sensitive).
FAIL_MARKER = "FAIL"
# Error texts of the built-in handlers.
TRANSIENT_ERROR = "no confirmation received for this order"
INVALID_ID_PREFIX = "failure marker in order id "


class ExpressionHandler:
    """A handler whose error is a Spark expression over the delivery's columns."""

    def __init__(self, error: Callable[[], Column]):
        self._error = error

    def apply(self, deliveries: DataFrame) -> DataFrame:
        return deliveries.withColumn("error", self._error())


class PythonHandler:
    """A handler running arbitrary Python once per delivery.

    ``fn`` receives the delivery as a ``dict`` of its columns; returning means
    success, raising means failure with ``str(exception)`` as the error text.
    Calls are at-least-once (Spark may rerun a task), so ``fn`` should be
    idempotent per ``(kafka_partition, kafka_offset, attempt)``.
    """

    def __init__(self, fn: Callable[[dict[str, Any]], Any]):
        self.fn = fn

    def apply(self, deliveries: DataFrame) -> DataFrame:
        fn = self.fn
        schema = T.StructType(
            [f for f in deliveries.schema.fields if f.name != "error"]
            + [T.StructField("error", T.StringType())]
        )
        columns = [f.name for f in schema.fields if f.name != "error"]

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                batch = batch[columns]
                errors = []
                for record in batch.to_dict("records"):
                    try:
                        fn(record)
                        errors.append(None)
                    except Exception as exc:
                        errors.append(str(exc))
                yield batch.assign(error=pd.Series(errors, index=batch.index, dtype=object))

        return deliveries.drop("error").mapInPandas(run, schema)


def validation_error(marker: str = FAIL_MARKER) -> Column:
    """Error for an order id containing ``marker`` (case-sensitive), naming the id."""
    return F.when(
        F.col("order_id").contains(marker),
        F.concat(F.lit(INVALID_ID_PREFIX), F.col("order_id")),
    )


def attempt_draw() -> Column:
    """Deterministic draw in 0..99 from the MD5 of ``order_id:retry_count``.

    The first 8 hex digits of the digest, read as an unsigned integer, mod 100.
    """
    key = F.concat(F.col("order_id"), F.lit(":"), F.col("retry_count").cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint") % 100


def deterministic_handler(marker: str = FAIL_MARKER, fail_below: int = 40) -> ExpressionHandler:
    """Stand-in for a flaky downstream service, reproducible run to run.

    Fails orders whose id contains ``marker``; otherwise fails when the draw for
    the current retry count is below ``fail_below`` (40% of attempts).
    """
    def error() -> Column:
        return F.coalesce(
            validation_error(marker),
            F.when(attempt_draw() < fail_below, F.lit(TRANSIENT_ERROR)),
        )

    return ExpressionHandler(error)
