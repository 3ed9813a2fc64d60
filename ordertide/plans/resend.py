"""Jobs that an operator starts by hand to send orders back to a topic."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators import resend
from ordertide.plans.inputs import DEAD_LETTER_FEED, RETRY_FEED, load_orders
from ordertide.session import new_work_dir


def _sent_once(spark: SparkSession, name: str, work_dir: str | None) -> resend.SentOnce:
    work_dir = work_dir or new_work_dir(spark, name)
    return resend.SentOnce(spark, posixpath.join(work_dir, "ledger"), posixpath.join(work_dir, "topic"))


def redrive_dead_letters_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Dead-lettered orders sent back to the orders topic for a fresh set of attempts, each once.

    Keep ``work_dir`` from run to run: its ledger names the dead letters dealt with.
    """
    orders = resend.orders_to_redrive(load_orders(spark, tables_dir, DEAD_LETTER_FEED))
    return _sent_once(spark, "redrive", work_dir).send(orders).drop("topic")


def recover_lost_retries_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Orders that vanished while waiting for a retry, put back on the retry topic, each once."""
    feeds = [load_orders(spark, tables_dir, feed) for feed in ("order_feed", RETRY_FEED, DEAD_LETTER_FEED)]
    return _sent_once(spark, "recover", work_dir).send(resend.lost_retries(*feeds))
