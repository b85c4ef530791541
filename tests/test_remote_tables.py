"""Reads from another database, with a stand-in for Spark's reader, as no database runs here."""

from __future__ import annotations

import pytest

from tributa.sources.schemas import schema_of
from tributa.sources.tables import read_jdbc


class Session:
    """Takes the place of a session: remembers the reader's options and returns ``rows`` as the remote table."""

    def __init__(self, rows):
        self.rows, self.options = rows, {}
        self.read = self

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self.rows


@pytest.mark.parametrize("name,schema", [("personas", None), ("PADRON.PERSONAS", None), ('"padron"."personas"', None), ("padron.v_tbl_personas", "personas")])
def test_remote_columns_take_the_declared_types(spark, name, schema):
    # Other databases give upper-case names, their own number types, and columns of no interest.
    remote = spark.sql("SELECT cast(7 AS decimal(38,0)) AS SUJETO_ID, 'x' AS NOTA, '20000000001' AS CUIT, 'Ñandú' AS RAZON_SOCIAL, cast(NULL AS string) AS NOMBRE")
    session = Session(remote)
    found = read_jdbc(session, "jdbc:stand-in", name, schema=schema, properties={"fetchsize": "1000"})
    assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in schema_of("personas")]
    assert found.first()["sujeto_id"] == 7
    assert session.options == {"format": "jdbc", "url": "jdbc:stand-in", "dbtable": name, "fetchsize": "1000"}


def test_a_bounded_read_is_split(spark):
    session = Session(spark.sql("SELECT 1L AS sujeto_id, 'c' AS cuit, 'r' AS razon_social, 'n' AS nombre"))
    read_jdbc(session, "jdbc:stand-in", "personas", partition_column="sujeto_id", lower_bound=1, upper_bound=900, num_partitions=9)
    assert {k: session.options[k] for k in ("partitionColumn", "lowerBound", "upperBound", "numPartitions")} == {
        "partitionColumn": "sujeto_id", "lowerBound": "1", "upperBound": "900", "numPartitions": "9",
    }
