"""Chat formatting as a prefix tree: turns that conversations share are written once.

Conversations that begin with the same turns share the nodes of a tree.  The nodes'
texts form one sequence in depth-first order.  Each node carries the position ids it
has in its own conversation and the intervals of its ancestors in the sequence, which
are all that its text may attend to besides itself.

Each node belongs to the conversation with the smallest id that has it.  What a conversation
owns is therefore one run of turns at its end, and a run follows on a place inside another
run.  The sequence is built from runs: a run first, then those that leave it, the one that
leaves last in front.  Rows grow with the number of runs that a conversation passes through,
not with its turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Control strings of the template.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
KEY_BYTES = 16
# A join splits keys with more than this many rows and more than a thousandth of all rows.
HOT_ROWS = 10_000


def escape(text: str) -> str:
    """Put a backslash into everything that looks like the start of a control string."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """One turn in the template, and where its text starts and ends."""
    name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    head, body = f"{TURN_START}{name}\n", escape(text)
    return f"{head}{body}{TURN_END}\n", len(head), len(head) + len(body)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    turns = []
    for part in formatted.split(TURN_START)[1:]:
        head, _, body = part.partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(head))
        turns.append((role, unescape(body[:-len(TURN_END) - 1])))
    return turns


def _turns(rows: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``conv_id, key, position, text, loss_start, loss_end`` of every turn, in the template.

    ``key`` is the hash of the conversation up to and including the turn, and
    ``position`` the number of characters before it.
    """

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv_id, rows in zip(batch.column(0).to_pylist(), batch.column(1)):
                position, chain = 0, hashlib.sha256()
                for turn in rows.as_py():
                    text, start, end = format_turn(turn["role"], turn["text"])
                    chain.update(text.encode(errors="surrogatepass"))
                    mask = (start, end) if turn["role"] == "assistant" else (0, 0)
                    out.append((conv_id, chain.digest()[:KEY_BYTES], position, text, *mask))
                    position += len(text)
            if out:
                types = (batch.schema.field(0).type, pa.binary(), pa.int64(), pa.string(), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), types)],
                    names=["conv_id", "key", "position", "text", "loss_start", "loss_end"],
                )

    convs = (
        rows.select(F.col(conv_col).alias("conv_id"), F.struct(
            F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
            F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        ).alias("row"))
        .where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("turns"))
    )
    return convs.mapInArrow(
        turns, f"conv_id {dict(convs.dtypes)['conv_id']}, key binary, position bigint, text string, loss_start int, loss_end int"
    )


def _join_shared(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Join rows with the one fact of their key; ``facts.shared`` is the number of rows that have the key.

    A key with many rows, as the first turn that most conversations begin with, is split into
    shares of a thousandth of all rows, each with its copy of the fact.  There are at most
    1,000 such keys and 2,000 copies.
    """
    share = max(rows.count() / 1000, HOT_ROWS)
    hot = F.broadcast(facts.where(F.col("shared") > share).select(key, F.ceil(F.col("shared") / share).cast("int").alias("shares")))
    shares = F.coalesce("shares", F.lit(1))
    dealt = rows.join(hot, key, "left").withColumn("share", F.pmod(F.xxhash64("conv_id"), shares).cast("int")).drop("shares")
    copies = facts.join(hot, key, "left").withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1))).drop("shares")
    return dealt.join(copies, [key, "share"]).drop("share")


def _run_starts(runs: DataFrame) -> DataFrame:
    """``run, shared, start``: where each run begins in the sequence.

    Runs have their ``path`` and ``size``.  They are sorted in ranges; the driver sees one size for each range.
    """
    ranges = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = runs.repartitionByRange(ranges, "path").withColumn("range", F.spark_partition_id()).checkpoint()
    sizes = ordered.groupBy("range").agg(F.sum("size").alias("size")).orderBy("range").collect()
    before = accumulate((r["size"] for r in sizes), initial=0)
    offsets = runs.sparkSession.createDataFrame([(r["range"], at) for r, at in zip(sizes, before)], "range int, offset bigint")
    upto = F.sum("size").over(Window.partitionBy("range").orderBy("path").rowsBetween(Window.unboundedPreceding, 0))
    return ordered.withColumn("upto", upto).join(F.broadcast(offsets), "range").select(
        "run", "shared", (F.col("offset") + F.col("upto") - F.col("size")).alias("start"))


def format_conversations(
    rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The formatted tree, and the tree rows that make up every conversation.

    The tree has one row per distinct beginning of a conversation:

    * ``start, end``: the turn's place in the depth-first sequence, in characters
    * ``position``: position id of its first character; the others follow
    * ``attends``: what it attends to in the sequence, from the root down; one interval
      covers all ancestors that follow one another there
    * ``text`` and its part under the loss mask, ``loss_start`` to ``loss_end``
    * ``shared``: the number of conversations that have it

    The second table has ``conv_id, start`` for every turn of every conversation.

    Turns are ordered by ``turn``, then role and text; a null turn comes first, a null
    role or text counts as empty, and repeated rows stay repeated turns.  Rows without
    a conversation id are left out.  A single conversation must fit into memory.
    """
    turns = _turns(rows, conv_col, turn_col, role_col, text_col).checkpoint()
    owners = turns.groupBy("key").agg(F.min("conv_id").alias("run"), F.count(F.lit(1)).alias("shared")).checkpoint()
    owned = _join_shared(turns.select("conv_id", "key", "position", F.char_length("text").alias("size")), owners, "key")
    # The parts of a conversation that lie in one run each.  A conversation enters a run at its first turn.
    parts = owned.groupBy("conv_id", "run").agg(
        F.min("position").alias("base"), F.max(F.col("position") + F.col("size")).alias("upto"),
        F.max("shared").alias("shared"), F.collect_list("position").alias("positions")).checkpoint()

    # Runs that leave their parent late come first, as depth-first order asks.
    path = F.transform(F.array_sort(F.collect_list(F.struct("base", "run"))), lambda p: F.struct(-p["base"], p["run"]))
    own = F.col("run") == F.col("conv_id")
    runs = parts.groupBy("conv_id").agg(
        path.alias("path"), F.max(F.when(own, F.col("upto") - F.col("base"))).alias("size"), F.max(F.when(own, F.col("shared"))).alias("shared"))
    starts = _run_starts(runs.where("size is not null").withColumnRenamed("conv_id", "run")).checkpoint()
    placed = _join_shared(parts.drop("shared"), starts, "run").checkpoint()

    # A run's own turns attend to the parts of other runs above it, and to the run up to themselves.
    above = F.array_sort(F.collect_list(F.when(~own, F.struct(
        "base", "start", (F.col("start") + F.col("upto") - F.col("base")).alias("end")))))
    places = placed.groupBy("conv_id").agg(
        F.transform(above, lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"))).alias("above"),
        F.max(F.when(own, F.col("base"))).alias("base"), F.max(F.when(own, F.col("start"))).alias("run_start"))
    start = F.col("run_start") + F.col("position") - F.col("base")
    before = F.when(F.col("position") > F.col("base"), F.array(F.struct(F.col("run_start").alias("start"), start.alias("end"))))
    tree = (
        turns.join(places.where("base is not null"), "conv_id").where("position >= base").join(owners.select("key", "shared"), "key")
        .select(
            start.alias("start"), (start + F.char_length("text")).alias("end"), "position",
            F.when(before.isNull(), F.col("above")).otherwise(F.concat("above", before)).alias("attends"),
            "text", "loss_start", "loss_end", "shared")
    )
    members = placed.select("conv_id", "base", F.col("start").alias("run_start"), F.explode("positions").alias("position"))
    return tree, members.select("conv_id", start.alias("start"))


def read_conversations(tree: DataFrame, members: DataFrame) -> DataFrame:
    """Put conversations together again from the rows of the tree.

    Returns ``conv_id, formatted, turns, loss_text``: the whole formatted text, its
    roles and texts, and all text under the loss mask, unescaped.
    """
    nodes = tree.select("start", "position", "text", "loss_start", "loss_end", "shared").checkpoint()
    parts = (
        _join_shared(members, nodes, "start")
        .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("position", "text", "loss_start", "loss_end"))).alias("parts"))
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formatted, turns, loss = [], [], []
            for parts in batch.column(1):
                parts = parts.as_py()
                formatted.append("".join(p["text"] for p in parts))
                turns.append([{"role": role, "text": text} for role, text in parse_turns(formatted[-1])])
                loss.append("".join(unescape(p["text"][p["loss_start"]:p["loss_end"]]) for p in parts))
            turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(formatted, pa.string()), pa.array(turns, turn), pa.array(loss, pa.string())],
                names=["conv_id", "formatted", "turns", "loss_text"],
            )

    return parts.mapInArrow(
        read, f"conv_id {dict(parts.dtypes)['conv_id']}, formatted string, turns array<struct<role:string,text:string>>, loss_text string"
    )
