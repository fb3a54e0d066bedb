"""Jobs over a data folder: each function takes ``(spark, folder)`` and returns a DataFrame.

A folder holds one Parquet table per input: ``log_messages`` (the topic dump),
``log_file_lines`` (JSON Lines files as lines), ``province_lines`` (the
dimension file as lines), ``offset_hash`` (stored stream positions) and
``counter_store`` (the key-value store of running totals).
"""
