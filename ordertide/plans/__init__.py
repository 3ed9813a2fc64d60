"""Ready-made jobs: each reads a folder of landed tables and returns a DataFrame.

Every function here takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``order_feed.parquet``, ``retry_feed.parquet``, ``dead_letter_feed.parquet`` and
``state_changelog.parquet``, and composes the operators over the whole tables.
"""
