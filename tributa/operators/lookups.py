"""Lookups: code dictionaries, guarded single-value lookups and party resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributa.functions.expressions import display_name
from tributa.operators.joins import join_null_safe


def code_descriptions(codes: DataFrame, domain: str, key_name: str, value_name: str) -> DataFrame:
    """``(key_name, value_name)`` of one domain of the code table, one row per code.

    Rows equal in domain and code are copies, so one is kept.
    """
    return (
        codes.filter(F.col("dominio") == domain)
        .groupBy(F.col("codigo").alias(key_name))
        .agg(F.max("descripcion").alias(value_name))
    )


def dictionary_lookup(facts: DataFrame, dictionary: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left-join descriptions; unknown codes get NULL. Spark picks the join by the dictionary's size."""
    return facts.join(dictionary, on, "left")


def scalar_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    value: str,
    *,
    value_name: str | None = None,
    matches_name: str = "coincidencias",
    count_distinct: bool = False,
) -> DataFrame:
    """Attach the single value of ``lookup`` per key, with the number of matches.

    No match gives NULL and 0, one match gives the value, several give NULL and
    the count so that the caller can reject the row. With ``count_distinct`` the
    matches are distinct values, a NULL value counting as one. The lookup is
    aggregated to one row per key before the join, so the join never multiplies
    rows.
    """
    value_name = value_name or value
    if count_distinct:
        grouped = lookup.select(*keys, value).distinct()
    else:
        grouped = lookup.select(*keys, value)
    summary = grouped.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(matches_name),
        F.max(F.col(value)).alias("__v"),
    )
    summary = summary.select(
        *keys,
        matches_name,
        F.when(F.col(matches_name) == 1, F.col("__v")).alias(value_name),
    )
    out = join_null_safe(df, summary, keys)
    return out.withColumn(matches_name, F.coalesce(F.col(matches_name), F.lit(0)).cast("bigint"))


def resolve_party(df: DataFrame, personas: DataFrame, cuit_column: str = "cuit") -> DataFrame:
    """Attach person id, display name and match count for the tax id in ``cuit_column``.

    Exactly one person row gives its id and ``razon_social`` + space + ``nombre``
    (a NULL part read as empty); none or several give NULLs, with the count in
    ``coincidencias``. The registry is aggregated per tax id and joined, not
    broadcast, since it grows with the number of taxpayers.
    """
    summary = personas.groupBy(F.col("cuit").alias(cuit_column)).agg(
        F.count(F.lit(1)).alias("coincidencias"),
        F.max("sujeto_id").alias("__id"),
        F.max(display_name("razon_social", "nombre")).alias("__name"),
    )
    summary = summary.select(
        cuit_column,
        "coincidencias",
        F.when(F.col("coincidencias") == 1, F.col("__id")).alias("sujeto_id"),
        F.when(F.col("coincidencias") == 1, F.col("__name")).alias("razon_social"),
    )
    out = df.join(summary, cuit_column, "left")
    return out.withColumn("coincidencias", F.coalesce(F.col("coincidencias"), F.lit(0)).cast("bigint"))
