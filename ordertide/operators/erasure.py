"""Finding all records that belong to users who ask for erasure."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ordertide.operators.state import changelog_table, json_key
from ordertide.sources.decode import parse_orders

# State tables that are keyed by user id.
USER_TABLES = ("order_count_by_user", "m_by_user")


def _names_user(text: str, user_ids: list[str]) -> Column:
    """Whether the text holds one of the ids as a word of its own."""
    ids = "|".join(re.sub(r"([\\^$.|?*+()\[\]{}])", r"\\\1", user) for user in user_ids)
    return F.col(text).rlike(f"(?<![A-Za-z0-9_])(?:{ids})(?![A-Za-z0-9_])")


def mark_messages(raw: DataFrame, user_ids: list[str]) -> DataFrame:
    """``record, erase``: each message of a landed topic as it is, and whether it belongs to one of the users.

    It does if its key is the id, if it is an order of the user, or if it cannot be decoded
    and its text names the user.
    """
    parsed = parse_orders(raw.select(F.struct("*").alias("record"), "msg_key", "payload"))
    theirs = F.when(F.col("reason").isNull(), F.col("user_id").isin(user_ids)).otherwise(_names_user("payload", user_ids))
    marked = parsed.select("record", (F.coalesce(F.col("msg_key").isin(user_ids), F.lit(False)) | F.coalesce(theirs, F.lit(False))).alias("erase"))
    # The optimizer moves no filter below an observed metric.  Below the decoding, a filter
    # on ``erase`` would repeat it many times for each message.
    return marked.observe(Observation(), F.count_if("erase").alias("erased"))


def mark_state(changelog: DataFrame, user_ids: list[str]) -> DataFrame:
    """``record, erase``: each changelog record, and whether it is one of the users' entries in a table keyed by user."""
    theirs = changelog_table("topic").isin(*USER_TABLES) & json_key("state_key").isin(user_ids)
    return changelog.select(F.struct("*").alias("record"), F.coalesce(theirs, F.lit(False)).alias("erase"))
