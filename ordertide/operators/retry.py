"""Retry with exponential backoff and a dead-letter route.

One attempt of a delivery goes through four steps, each a projection that works
on batch and streaming DataFrames alike:

1. :func:`apply_handler`  run the handler; ``error`` is null on success;
2. :func:`annotate_failures`  on failure raise ``retry_count`` and keep the error text;
3. :func:`route_outcomes`  success, retry while the raised count is within the
   limit, dead letter beyond it;
4. :func:`backoff_schedule`  retries wait ``base ** retry_count`` seconds.

:func:`process_with_retries` runs the cycle on a batch of deliveries in rounds.
Each round's attempts are written to storage before branching, so counters,
logs, the retry topic and the dead-letter topic all read the same stored
attempts and the handler never runs twice for one attempt.  Rounds are narrow
(no shuffle) and shrink geometrically.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators.handlers import (
    ExpressionHandler,
    PythonHandler,
    deterministic_handler,
    validation_error,
)
from ordertide.schema import (
    BACKOFF_BASE,
    MAX_RETRIES,
    ORDER_FIELDS,
    ROUTE_DLQ,
    ROUTE_RETRY,
    ROUTE_SUCCESS,
)
from ordertide.session import new_work_dir

Handler = ExpressionHandler | PythonHandler

# Columns stored for every attempt.
ATTEMPT_STORE_COLUMNS = (
    ["kafka_partition", "kafka_offset", "event_ts", "attempt"]
    + ORDER_FIELDS
    + ["failed", "error", "route", "delay_s", "attempt_ts", "due_ts"]
)


def validate_orders(orders: DataFrame, marker: str = "FAIL") -> DataFrame:
    """Add ``valid`` and ``error``: an order id containing ``marker`` is invalid."""
    error = validation_error(marker)
    return orders.withColumns({"valid": error.isNull(), "error": error})


def apply_handler(deliveries: DataFrame, handler: Handler | None = None) -> DataFrame:
    """Attempt every delivery once; add ``error`` (null on success) and ``failed``."""
    handler = handler or deterministic_handler()
    attempted = handler.apply(deliveries)
    return attempted.withColumn("failed", F.col("error").isNotNull())


def annotate_failures(results: DataFrame) -> DataFrame:
    """After a failed attempt: ``retry_count + 1`` and the attempt's error text.

    A success leaves both fields as they were, so an earlier error text is kept.
    """
    failed = F.col("failed")
    return results.withColumns({
        "retry_count": F.when(failed, F.col("retry_count") + 1).otherwise(F.col("retry_count")),
        "error_message": F.when(failed, F.col("error")).otherwise(F.col("error_message")),
    })


def route_outcomes(annotated: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """Route by the raised retry count: success, retry (count <= limit) or dlq."""
    route = (F.when(~F.col("failed"), F.lit(ROUTE_SUCCESS))
             .when(F.col("retry_count") <= max_retries, F.lit(ROUTE_RETRY))
             .otherwise(F.lit(ROUTE_DLQ)))
    return annotated.withColumn("route", route)


def backoff_schedule(routed: DataFrame, base: int = BACKOFF_BASE, clock: str = "attempt_ts") -> DataFrame:
    """Give retries ``delay_s = base ** retry_count`` and ``due_ts = clock + delay_s``.

    Both are null on other routes.  ``clock`` names the column holding the time
    the attempt ran.
    """
    is_retry = F.col("route") == ROUTE_RETRY
    delay = F.when(is_retry, F.pow(F.lit(base), F.col("retry_count")).cast("bigint"))
    return routed.withColumns({
        "delay_s": delay,
        "due_ts": F.when(is_retry, F.timestamp_add("SECOND", delay, F.col(clock))),
    })


def attempt_once(
    deliveries: DataFrame,
    handler: Handler | None = None,
    max_retries: int = MAX_RETRIES,
    base: int = BACKOFF_BASE,
) -> DataFrame:
    """One full attempt: handler, annotation, routing and backoff."""
    routed = route_outcomes(annotate_failures(apply_handler(deliveries, handler)), max_retries)
    # A negative retry count on arrival does not buy further attempts.
    spent = (F.col("route") == ROUTE_RETRY) & (F.col("attempt") > max_retries)
    return backoff_schedule(routed.withColumn("route", F.when(spent, F.lit(ROUTE_DLQ)).otherwise(F.col("route"))), base)


def first_deliveries(orders: DataFrame) -> DataFrame:
    """Decoded orders as first-pass deliveries: attempt 1, run at arrival time."""
    return orders.withColumns({"attempt": F.lit(1).cast("bigint"), "attempt_ts": F.col("event_ts")})


def process_with_retries(
    spark: SparkSession,
    deliveries: DataFrame,
    handler: Handler | None = None,
    max_retries: int = MAX_RETRIES,
    base: int = BACKOFF_BASE,
    work_dir: str | None = None,
) -> DataFrame:
    """Attempt every delivery until it succeeds or is dead-lettered; one row per attempt.

    ``deliveries`` are decoded orders with ``attempt`` and ``attempt_ts`` (see
    :func:`first_deliveries`).  In batch the clock is simulated: a retry runs
    exactly when it falls due.  Round ``r`` is written under
    ``work_dir/round=r`` before its retries feed round ``r + 1``; a
    delivery gets at most ``max_retries + 1`` attempts.
    """
    work_dir = work_dir or new_work_dir(spark, "retry-rounds")
    pending = deliveries
    round_no = 1
    while True:
        attempted = attempt_once(pending, handler, max_retries, base)
        path = posixpath.join(work_dir, f"round={round_no}")
        attempted.select(*ATTEMPT_STORE_COLUMNS).write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
        retries = stored.filter(F.col("route") == ROUTE_RETRY)
        if retries.isEmpty():
            break
        pending = retries.select(
            "kafka_partition", "kafka_offset", "event_ts",
            (F.col("attempt") + 1).alias("attempt"),
            *ORDER_FIELDS,
            F.col("due_ts").alias("attempt_ts"),
        )
        round_no += 1
    return spark.read.option("basePath", work_dir).parquet(work_dir).drop("round")


def attempt_rows(attempts: DataFrame) -> DataFrame:
    """Attempts in their published columns."""
    return attempts.select(
        "kafka_partition", "kafka_offset", "attempt", *ORDER_FIELDS, "route", "delay_s")


def retry_messages(attempts: DataFrame) -> DataFrame:
    """Retry-topic messages: attempts routed to retry, as JSON orders with their delay and due time."""
    from ordertide.sources.publish import order_payload

    return attempts.filter(F.col("route") == ROUTE_RETRY).select(
        "kafka_partition", "kafka_offset", "attempt", "order_id", "retry_count", "delay_s",
        order_payload().alias("payload"), "due_ts",
    )


def dead_letters(attempts: DataFrame) -> DataFrame:
    """Orders given up after their last failed attempt, with the last error."""
    return attempts.filter(F.col("route") == ROUTE_DLQ).select(
        "kafka_partition", "kafka_offset", "attempt", *ORDER_FIELDS)


# Note on every alert: dead letters are never replayed automatically.
MANUAL_ACTION = "manual handling required: order was not processed"


def dlq_alerts(dead: DataFrame, alert_ts=None) -> DataFrame:
    """One alert per dead letter with its details and a manual-handling note."""
    stamp = F.current_timestamp() if alert_ts is None else alert_ts
    keys = [c for c in ["kafka_partition", "kafka_offset", "attempt"] if c in dead.columns]
    return dead.select(
        *keys, "order_id", "user_id", "product", "quantity", "error_message", "retry_count",
        stamp.alias("alert_ts"), F.lit(MANUAL_ACTION).alias("action"),
    )


def attempt_log(attempts: DataFrame) -> DataFrame:
    """Audit trail: ``kind`` is phase (first/retry) and outcome, with a readable line."""
    phase = F.when(F.col("attempt") == 1, F.lit("first")).otherwise(F.lit("retry"))
    outcome = (F.when(F.col("route") == ROUTE_SUCCESS, F.lit("success"))
               .when(F.col("route") == ROUTE_RETRY, F.lit("retry_scheduled"))
               .otherwise(F.lit("dead_lettered")))
    message = (
        F.when(F.col("route") == ROUTE_SUCCESS, F.format_string(
            "attempt %d of %s succeeded (retry count %d)",
            F.col("attempt"), F.col("order_id"), F.col("retry_count")))
        .when(F.col("route") == ROUTE_RETRY, F.format_string(
            "attempt %d of %s failed (retry %d of %d), next try in %d s",
            F.col("attempt"), F.col("order_id"), F.col("retry_count"), F.lit(MAX_RETRIES),
            F.col("delay_s")))
        .otherwise(F.format_string(
            "attempt %d of %s failed, retries exhausted: sent to dead-letter topic",
            F.col("attempt"), F.col("order_id")))
    )
    return attempts.select(
        "kafka_partition", "kafka_offset", "attempt", "order_id",
        F.concat(phase, F.lit("_"), outcome).alias("kind"),
        "retry_count", "delay_s", message.alias("message"),
    )


def dlq_stats(attempts: DataFrame) -> DataFrame:
    """Four counters: first passes, successes, retries sent and dead letters."""
    return attempts.agg(
        F.count_if(F.col("attempt") == 1).alias("total"),
        F.count_if(F.col("route") == ROUTE_SUCCESS).alias("success"),
        F.count_if(F.col("route") == ROUTE_RETRY).alias("retry_sent"),
        F.count_if(F.col("route") == ROUTE_DLQ).alias("dlq"),
    )


def success_rate(stats: DataFrame) -> DataFrame:
    """``total``, ``success`` and ``success_pct`` (half up, one decimal; 0 for no input)."""
    from ordertide.functions.money import percent_half_up

    return stats.select("total", "success", percent_half_up("success", "total").alias("success_pct"))


def dlq_report(stats: DataFrame) -> DataFrame:
    """The four counters and the success rate in one row."""
    from ordertide.functions.money import percent_half_up

    return stats.select(
        "total", "success", "retry_sent", "dlq",
        percent_half_up("success", "total").alias("success_pct"))


def success_by_attempt(attempts: DataFrame) -> DataFrame:
    """Per attempt number: attempts, successes, retries and dead letters."""
    return attempts.groupBy("attempt").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("route") == ROUTE_SUCCESS).alias("successes"),
        F.count_if(F.col("route") == ROUTE_RETRY).alias("retries"),
        F.count_if(F.col("route") == ROUTE_DLQ).alias("dead_lettered"),
    )


def merge_deliveries(first_pass: DataFrame, retried: DataFrame) -> DataFrame:
    """First-pass and retried orders as one delivery stream, marked by ``source``."""
    cols = ["kafka_partition", "kafka_offset", "event_ts"] + ORDER_FIELDS
    return (first_pass.select(F.lit("orders").alias("source"), *cols)
            .unionByName(retried.select(F.lit("retry").alias("source"), *cols)))
