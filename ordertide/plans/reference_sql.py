"""Reference SQL for checking the batch plans against an independent engine.

Each ``<query>.sql`` file in ``sql/`` states, in DuckDB's dialect over the
landed tables registered as views under their own names, what the plan of the
same name returns.  ``{decoded_orders}`` expands to the shared decoding CTE for
the orders topic; ``{decoded:<table>}`` to the same CTE over another topic;
``{sql:<query>}`` to another reference query as a parenthesised subquery.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL = resources.files("ordertide.plans") / "sql"


# CTE fragments shared by several reference queries.
_FRAGMENTS = ("decoded_orders.sql", "attempts.sql", "restored_state.sql")


def _read(name: str) -> str:
    return (_SQL / f"{name}.sql").read_text()


def decoded_cte(feed: str = "order_feed", orders: str = "orders", priced: str = "priced") -> str:
    """The decoding CTE over ``feed``, naming its two relations ``orders`` and ``priced``."""
    text = _read("decoded_orders").replace("{feed}", feed)
    text = re.sub(r"^orders AS", f"{orders} AS", text, flags=re.M)
    text = re.sub(r"^priced AS", f"{priced} AS", text, flags=re.M)
    text = text.replace("FROM orders\n", f"FROM {orders}\n")
    return text.strip()


def reference_sql(name: str) -> str:
    """Complete SQL text of the reference query ``name``."""
    text = _read(name)
    text = text.replace("{decoded_orders}", decoded_cte())
    text = text.replace("{attempts}", _read("attempts").strip())
    text = text.replace("{restored_state}", _read("restored_state").strip())
    for feed, alias in re.findall(r"\{decoded:(\w+):(\w+)\}", text):
        text = text.replace(
            f"{{decoded:{feed}:{alias}}}",
            decoded_cte(feed, f"{alias}_orders", f"{alias}_priced"),
        )
    for other in re.findall(r"\{sql:(\w+)\}", text):
        text = text.replace(f"{{sql:{other}}}", f"({reference_sql(other)})")
    return text


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(
        p.name[:-4] for p in _SQL.iterdir()
        if p.name.endswith(".sql") and p.name not in _FRAGMENTS
    )
