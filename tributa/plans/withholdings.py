"""Withholding snapshots: the taxpayer ids withheld from, repeats kept."""

from __future__ import annotations

from pyspark.sql import DataFrame


def withholding_ids(snapshot: DataFrame) -> DataFrame:
    """The taxpayer of every certificate in a withholdings snapshot, one row per snapshot row."""
    return snapshot.select("cuit_a")


WITHHOLDING_IDS_SQL = "SELECT cuit_a FROM snap_detalle_retenciones"
