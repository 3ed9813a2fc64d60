"""ordertide: order-stream analytics on Spark DataFrames and Structured Streaming.

The library ingests JSON order messages landed from message topics, decodes them
strictly, and computes running totals, live metrics, retry/dead-letter outcomes
and state-table restores.  Every operator is a ``DataFrame -> DataFrame``
function that works on batch tables and, where noted, on streaming DataFrames.

Layout:

* ``sources``    reading landed topics and changelogs, strict JSON decoding, publishing
* ``functions``  column expressions: money in exact cents, UTC minute labels, JSON
* ``operators``  the order metrics, running windows, retry cycle, sketches and audits
* ``plans``      ready-made jobs that read a folder of tables and return a result
* ``streaming``  continuous jobs: ingest, totals, live metrics, retry cycle, alerts
"""

__version__ = "0.1.0"
