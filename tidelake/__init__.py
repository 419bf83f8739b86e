"""tidelake: customer-activity lakehouse jobs on Spark.

Raw broker messages carry one JSON event each (a purchase, a server log entry
and a social post in one flat object).  The jobs decode them into three
date-partitioned *bronze* tables, keep per-customer 30-minute window
aggregates (*silver*) current with keyed upserts, join the three aggregates
into one enriched *gold* view, and serve lookups, customer rollups and JSON
exports on top.  The same DataFrame transformations run in batch and in
Structured Streaming.

Sub-packages:

* ``functions`` - column-level helpers: body decoding, event encoding,
  derived fields, money rounding and window columns.
* ``operators`` - DataFrame -> DataFrame building blocks: layer projections,
  window aggregates, the gold join, rollups and the keyed upsert.
* ``sources``   - reading messages, writing and maintaining tables, the
  catalog, JSON export and publishing.
* ``plans``     - complete batch jobs over a folder of input tables.
* ``streaming`` - the incremental bronze -> silver -> gold chain.
"""

from tidelake.session import build_session, work_root

__all__ = ["build_session", "work_root"]
