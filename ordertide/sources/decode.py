"""Strict decoding of JSON order messages.

A payload is parsed once into Spark's ``VARIANT`` type, which keeps the JSON
type of every value (integer, decimal, double, string, null), and cast once to
a struct of the seven fields.  That lets the decoder apply the order schema
exactly, on the JVM, without a Python UDF:

* the payload must be a JSON object;
* ``order_id``, ``user_id`` and ``product`` are strings or integers (an integer
  becomes its decimal text);
* ``quantity`` is a JSON integer; ``price`` is any JSON number;
* none of these five is missing or null;
* ``retry_count``, when present and not null, is an integer (default 0);
* ``error_message``, when present and not null, is a string (default '');
* unknown fields are ignored, strings are kept exactly as written.

Every message lands in exactly one of the accepted orders and the rejects; a
reject carries a short reason naming the first broken rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.schema import ORDER_COLUMNS

REQUIRED_TEXT = ["order_id", "user_id", "product"]

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

FIELDS = REQUIRED_TEXT + ["quantity", "price", "retry_count", "error_message"]


def _absent(t: Column) -> Column:
    # 'VOID' is an explicit JSON null; 'NULL' or SQL null means the key is missing.
    return t.isNull() | t.isin("VOID", "NULL")


def _is_integer(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES)


def _is_whole_number(t: Column) -> Column:
    # Integers beyond bigint are decimals; a shorter decimal was written with a fraction, as 5.0.
    return _is_integer(t) | t.rlike(r"^DECIMAL\((19|[23]\d),0\)$")


def _long_integer(name: str) -> Column:
    """The digits of an integer too long for a decimal, which the parser reads as a double; else null."""
    text = F.get_json_object("payload", f"$.{name}")
    return F.when((F.col(f"_t_{name}") == "DOUBLE") & text.rlike(r"^-?\d+$"), text)


def _is_number(t: Column) -> Column:
    return _is_integer(t) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")


# The order fields as one struct of JSON values: casting a parsed payload to it
# reads every field in one pass and gives null for anything but a JSON object.
ORDER_VALUES = "struct<" + ",".join(f"{name}:variant" for name in FIELDS) + ">"


def parse_orders(messages: DataFrame) -> DataFrame:
    """Parse payloads and attach the typed order fields plus a ``reason`` column.

    ``reason`` is null for an accepted message.  Input columns are kept.

    The payload is parsed once and cast once to a struct of the seven fields'
    JSON values (null unless the payload is an object); each field's JSON type
    is taken once, in its own projection, so every later check reads a column.
    The checks are gathered with ``coalesce`` and the first failing rule names
    the reason.

    A filter on ``reason`` placed directly on this result is pushed below these
    projections by the optimizer and recomputes them; batch loaders therefore
    de-duplicate positions first (a shuffle the filter cannot cross) and filter
    afterwards.
    """
    doc = F.col("_doc")
    values = F.col("_values")
    # The parser stops after the first value.  As the first of two array members, the
    # payload is followed by the second one only if it holds a single value.  The second
    # one is the payload's own hash, which no payload can contain by accident or design.
    end = F.xxhash64("payload").cast("string")
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit(',"'), end, F.lit('"]')))
    with_doc = messages.withColumn("_doc", listed)
    with_values = with_doc.withColumn("_values", F.try_variant_get(doc, "$[0]", ORDER_VALUES))
    with_types = with_values.withColumns(
        {f"_t_{name}": F.schema_of_variant(values[name]) for name in FIELDS})
    t = {name: F.col(f"_t_{name}") for name in FIELDS}
    v = {name: values[name] for name in FIELDS}

    checks = [
        F.when(F.col("payload").isNull(), F.lit("null payload")),
        F.when(F.trim(F.col("payload")) == "", F.lit("empty payload")),
        F.when(doc.isNull() | ~F.try_variant_get(doc, "$[1]", "string").eqNullSafe(end), F.lit("malformed JSON")),
        F.when(values.isNull(), F.lit("payload is not a JSON object")),
    ]
    for name in REQUIRED_TEXT + ["quantity", "price"]:
        checks.append(F.when(_absent(t[name]), F.lit(f"missing or null field: {name}")))
    for name in REQUIRED_TEXT:
        checks.append(F.when(
            ~((t[name] == "STRING") | _is_whole_number(t[name])) & _long_integer(name).isNull(),
            F.lit(f"{name} is not a string or integer")))
    checks.append(F.when(~_is_integer(t["quantity"]), F.lit("quantity is not a JSON integer")))
    checks.append(F.when(~_is_number(t["price"]), F.lit("price is not a JSON number")))
    checks.append(F.when(
        ~(_absent(t["retry_count"]) | _is_integer(t["retry_count"])),
        F.lit("retry_count is not a JSON integer")))
    checks.append(F.when(
        ~(_absent(t["error_message"]) | (t["error_message"] == "STRING")),
        F.lit("error_message is not a JSON string")))

    typed = {
        "order_id": F.coalesce(_long_integer("order_id"), F.try_variant_get(v["order_id"], "$", "string")),
        "user_id": F.coalesce(_long_integer("user_id"), F.try_variant_get(v["user_id"], "$", "string")),
        "product": F.coalesce(_long_integer("product"), F.try_variant_get(v["product"], "$", "string")),
        "quantity": F.try_variant_get(v["quantity"], "$", "bigint"),
        "price": F.try_variant_get(v["price"], "$", "double"),
        "retry_count": F.coalesce(
            F.try_variant_get(v["retry_count"], "$", "bigint"), F.lit(0).cast("bigint")),
        "error_message": F.coalesce(
            F.try_variant_get(v["error_message"], "$", "string"), F.lit("")),
    }
    helpers = ["_doc", "_values"] + [f"_t_{n}" for n in FIELDS]
    return with_types.withColumns({**typed, "reason": F.coalesce(*checks)}).drop(*helpers)


ACCEPTED_COLUMNS = ORDER_COLUMNS

REJECT_COLUMNS = ["kafka_partition", "kafka_offset", "event_ts", "payload", "reason"]


def accepted(parsed: DataFrame) -> DataFrame:
    """Accepted rows of :func:`parse_orders` output, in the decoded order columns."""
    return parsed.filter(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected rows of :func:`parse_orders` output: position, time, raw payload, reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def reject_candidates(parsed: DataFrame) -> DataFrame:
    """Parsed rows slimmed for a shuffle that precedes :func:`rejected`.

    The raw payload is kept only where decoding failed, so de-duplicating all
    positions before filtering does not move every accepted payload.
    """
    return parsed.select(
        "kafka_partition", "kafka_offset", "event_ts",
        F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"), "reason")


def decode_orders(messages: DataFrame) -> DataFrame:
    """Accepted order rows: position, ``event_ts`` and the seven typed fields.

    ``messages`` has ``kafka_partition``, ``kafka_offset``, ``event_ts`` and
    ``payload`` (see :func:`ordertide.sources.topics.topic_messages`).  Works on
    batch and streaming DataFrames; it is a per-row projection and filter.
    """
    return accepted(parse_orders(messages))


def order_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, with the raw payload and the reason."""
    return rejected(parse_orders(messages))
