"""Unified read access to warehouse tables maintained by batch or streaming jobs."""

from functools import cached_property

from pyspark.sql import DataFrame

from reachline.model import tables
from reachline.sources.warehouse import Snapshot
from reachline.streaming.funnel import read_live_star
from reachline.streaming.logs import read_current_rows
from reachline.transforms.star import Star

_STAR_FIELDS_BY_TABLE = {
    tables.FACT: "fact",
    tables.FACT_COUNTS: "counts",
    tables.DIM_SUBSCRIBER: "subscribers",
}


class Catalog:
    """Read-only view of all tables in a single warehouse snapshot."""

    def __init__(self, snapshot: Snapshot):
        self._snapshot = snapshot
        self._is_live = tables.LIVE_FUNNEL in snapshot

    @cached_property
    def star(self) -> Star:
        return (
            read_live_star(self._snapshot)
            if self._is_live
            else Star.stored(self._snapshot)
        )

    @property
    def tables(self) -> list[str]:
        return sorted(
            {*self._snapshot, *(_STAR_FIELDS_BY_TABLE if self._is_live else ())}
        )

    def read(self, table: str) -> DataFrame:
        if self._is_live and table in _STAR_FIELDS_BY_TABLE:
            return getattr(self.star, _STAR_FIELDS_BY_TABLE[table])
        return read_current_rows(self._snapshot, table)
