"""Folder layout of a lake: one root with bronze, silver, gold and checkpoints."""

from __future__ import annotations

from dataclasses import dataclass, replace
from urllib.parse import urlsplit

from tidelake.schema import WINDOW_HOUR_PARTITION, WINDOW_PARTITION, WINDOW_PARTITIONS, TableSpec


def _join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


@dataclass(frozen=True)
class Lake:
    """All paths of one lake derive from its root."""

    root: str
    namespace: str = "tidelake"
    # "day" or "hour": how finely silver and gold are partitioned by window.
    window_granularity: str = "day"

    def spec(self, spec: TableSpec) -> TableSpec:
        """The spec as stored in this lake (its window partition granularity)."""
        if spec.partition_column not in WINDOW_PARTITIONS:
            return spec
        column = WINDOW_HOUR_PARTITION if self.window_granularity == "hour" else WINDOW_PARTITION
        return replace(spec, partition_column=column)

    def table_path(self, spec: TableSpec | str, layer: str | None = None) -> str:
        if isinstance(spec, TableSpec):
            return _join(self.root, spec.layer, spec.name)
        return _join(self.root, layer or "", spec)

    def checkpoint(self, name: str) -> str:
        return _join(self.root, "checkpoints", name)

    def change_feed(self, spec: TableSpec) -> str:
        """Folder of the rows each silver upsert changed, per micro-batch."""
        return _join(self.root, spec.layer, "_changes", spec.name)

    def commits(self, spec: TableSpec) -> str:
        """Folder that names the micro-batches a bronze table holds in full."""
        return _join(self.root, spec.layer, "_commits", spec.name)

    def change_archive(self) -> str:
        """Where a file stream moves change records once gold has taken them in."""
        return _join(self.root, "archive", "changes")

    def processed_changes(self, spec: TableSpec) -> str:
        """The archived part of a change feed; a file keeps its whole path inside the archive."""
        return _join(self.change_archive(), urlsplit(self.change_feed(spec)).path)

    def withdrawn(self, spec: TableSpec) -> str:
        """Folder that names the versions of a table that no longer count."""
        return _join(self.root, spec.layer, "_withdrawn", spec.name)

    def archive(self, spec: TableSpec) -> str:
        """Where rows go that a table no longer needs at hand."""
        return _join(self.root, "archive", spec.name)

    def quarantine(self) -> str:
        return _join(self.root, "bronze", "quarantine")

    def export(self, name: str) -> str:
        return _join(self.root, "exports", name)

    def outbox(self, name: str = "messages") -> str:
        return _join(self.root, "outbox", name)

    def scratch(self, name: str) -> str:
        return _join(self.root, "_scratch", name)

    def schema_name(self, layer: str) -> str:
        """Catalog schema of a layer, e.g. ``tidelake_bronze``."""
        return f"{self.namespace}_{layer}"

    def schema_location(self, layer: str) -> str:
        return _join(self.root, layer)
