"""The incremental bronze -> silver -> gold chain on Structured Streaming.

* bronze: three file-sink queries append decoded messages, each partitioned
  by its own business date, each with its own checkpoint;
* silver: three update-mode window aggregates without watermark (late events
  update their old window) whose micro-batches are upserted by key, each
  also recording the customer-windows it changed in a change feed;
* gold: a query over the change feeds that recomputes the changed
  customer-windows from current silver and replaces their gold rows.

Also here: a stream-stream gold join for append-only inputs (``gold``),
late-arrival totals (``late``), an outbox publisher that feeds the message
landing folder (``publish``), and the runners that drain the layers in order
or keep all seven writers running (``pipeline``).
"""

from tidelake.streaming.triggers import AVAILABLE_NOW

__all__ = ["AVAILABLE_NOW"]
