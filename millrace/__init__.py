"""millrace: batch and streaming analytics that turn messy shop and factory data into reports.

The library is a set of ``DataFrame -> DataFrame`` building blocks written with Spark's
native column expressions, plus ready-made jobs that read the shop's tables and
produce reports:

* ``millrace.sources``   declared schemas, readers for text/JSON/TSV/Parquet, report and table sinks
* ``millrace.functions`` column expressions: field splitting, packed item maps, ``K=V`` records, percentages
* ``millrace.operators`` explodes, share-of-total, running averages, shortest cover, run collapsing
* ``millrace.plans``     jobs per domain (factory quality, access logs, ratings, orders, purchases, site traffic, text)
* ``millrace.streaming`` the same jobs over arriving files, with checkpoints so a restart neither loses nor repeats input
"""

__version__ = "0.1.0"
