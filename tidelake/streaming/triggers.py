"""Trigger settings and the locks shared by the lake's writers."""

from __future__ import annotations

import threading

from tidelake.schema import SILVER_TABLES

# Drain everything available, then stop.
AVAILABLE_NOW = {"availableNow": True}

# A silver upsert rewrites whole partitions, which is not atomic.  It holds its
# table's lock while it does, and a gold refresh, which reads silver, holds all
# three.  So gold never reads a silver partition halfway through its rewrite
# when the layers run concurrently in one application.
SILVER_LOCKS = {spec.name: threading.RLock() for spec in SILVER_TABLES}
