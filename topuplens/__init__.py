"""topuplens: recharge (account top-up) log analytics on Spark.

The library turns the JSON service logs of a recharge platform into a validated
fact table and five reports (daily overview, per-minute order trend, hourly
failures per province, province success rates and hourly totals), in batch
over Parquet dumps and JSON Lines files, and continuously with Structured
Streaming. Every step is a DataFrame transformation, so Catalyst plans it and
the same code serves batch jobs and micro-batches.
"""

__version__ = "0.1.0"
