"""Where a trip lakehouse keeps its layers, and where the input tables of a data folder are."""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Lakehouse:
    """Folders of one lakehouse under a root: bronze, silver, quarantine, gold, serving, streams."""

    root: str

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze(self) -> str:
        return self._p("bronze")

    @property
    def silver(self) -> str:
        return self._p("silver")

    @property
    def quarantine(self) -> str:
        return self._p("quarantine")

    def gold(self, table: str) -> str:
        return self._p("gold", table)

    @property
    def serving(self) -> str:
        return self._p("serving")

    @property
    def serving_database(self) -> str:
        """Catalog database of this lakehouse's serving tables (derived from the root)."""
        return "serving_" + re.sub(r"[^0-9a-zA-Z]", "_", self.root.rstrip("/").rsplit("/", 1)[-1]).lower()

    def table(self, name: str) -> str:
        return self._p("tables", name)

    def staging(self, name: str) -> str:
        return self._p("_staging", name)

    def stream(self, name: str) -> str:
        return self._p("streams", name)

    def checkpoint(self, name: str) -> str:
        return self._p("_checkpoints", name)


@dataclass(frozen=True)
class TripTables:
    """Input tables of a data folder, one Parquet data set per table name."""

    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    @property
    def trip_records(self) -> str:
        return self.path("trip_records")

    @property
    def taxi_zones(self) -> str:
        return self.path("taxi_zones")

    @property
    def trip_messages(self) -> str:
        return self.path("trip_messages")

    @property
    def flow_updates(self) -> str:
        return self.path("flow_updates")

    def topic_files(self, name: str) -> str:
        """Glob matching a topic's landed Parquet data, usable as a streaming file source."""
        return f"{self.folder.rstrip('/')}/{name}.parquet*"
