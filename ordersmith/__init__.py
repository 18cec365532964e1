"""ordersmith: order-cleaning ETL, all-or-nothing warehouse loads and analytics on Spark.

Jobs are in :mod:`ordersmith.plans.queries`; building blocks in :mod:`ordersmith.operators`,
:mod:`ordersmith.functions`, :mod:`ordersmith.sources` and :mod:`ordersmith.streaming`.
"""

__version__ = "0.1.0"
