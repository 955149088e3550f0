"""skymart: airline route economics and punctuality on Spark.

Turns flight schedules, status updates, ticket segments and boarding passes
into enriched and wide tables, an additive route-economics mart and reports
(seat-km, passenger-km, revenue, yield, load factor, revenue per seat-km,
route health, delays and cancellations), in batch or incrementally.
"""

__version__ = "0.1.0"
