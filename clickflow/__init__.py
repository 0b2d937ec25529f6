"""Clickstream data-quality, attribution and monitoring jobs on Spark.

The package turns raw e-commerce tracking data into validated, enriched and
aggregated tables:

* ``functions``  - column builders shared by every job (time parsing, strict
  JSON payload reading, numeric text tests, URL and user-agent classifiers,
  exact half-up percentages).
* ``sources``    - readers and writers for event exports and stored tables.
* ``operators``  - lazy ``DataFrame -> DataFrame`` building blocks: quality
  checks, enrichment, sessions, transactions, attribution, revenue
  completeness, load monitoring and delivery profiling.
* ``plans``      - end-to-end jobs that read the stored tables from a folder
  and return the result of one named query.
* ``streaming``  - Structured Streaming jobs that process deliveries as they
  land and keep stored tables exact across restarts.
"""

from clickflow.session import prepare_session

__all__ = ["prepare_session"]
