"""Runnable jobs of ``(spark, root)``: ``jobs`` for each report, ``refresh``
for the nightly refresh and the exports."""
