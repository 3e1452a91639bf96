"""Erasing records from stored components, and splitting only what they held together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.operators.components import splittable_join
from idweave.operators.incremental import STATE_KEYS, ComponentState, empty_state, state_changes


def expired_records(rows: DataFrame, before) -> DataFrame:
    """record_id of the records whose latest acceptance date lies ``before`` a date; undated ones stay."""
    return rows.groupBy("record_id").agg(F.max("accepted_on").alias("latest")).where(F.col("latest") < F.lit(before)).select("record_id")


def erase(state: ComponentState, links: DataFrame, erased: DataFrame) -> ComponentState:
    """The components without the ``erased`` records (record_id, distinct).

    ``links`` are the distinct links of all records. Only those of components that
    lose a record are clustered again; all other components stay as they are. A record
    that isn't in the state changes nothing, so erasing twice is erasing once.
    """
    hit = splittable_join(state.records.join(erased, "record_id", "left_semi"), state.components, "component_id", "left_semi")
    hit = hit.select("component_id").distinct().checkpoint()
    orphans = splittable_join(state.records, hit, "component_id", "left_semi").join(erased, "record_id", "left_anti")
    rest = links.join(orphans.select("record_id"), "record_id", "left_semi").checkpoint()
    parts = state_changes(empty_state(rest), rest)

    def merged(name: str) -> DataFrame:
        table, new = getattr(state, name), getattr(parts, name)
        return splittable_join(table, hit, "component_id", "left_anti").select(*new.columns).unionByName(new)

    return ComponentState(**{name: merged(name) for name in STATE_KEYS})
