"""staysight: short-term rental analytics on Spark.

Raw host, listing and booking tables are staged, joined into one enriched
booking table and turned into reporting tables, dashboard panels and data
checks.  Everything is an ordinary Spark DataFrame job: operators are pure
functions ``DataFrame -> DataFrame`` (``staysight.operators``), column rules
live in ``staysight.functions``, table I/O in ``staysight.sources`` and
``staysight.plans.storage``, multi-step jobs (builds, incremental refreshes)
in ``staysight.plans`` and continuous jobs in ``staysight.streaming``.
"""

__version__ = "0.1.0"
