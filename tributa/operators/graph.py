"""Connected components of a bipartite membership graph, as iterated joins.

Members (say taxpayers) are linked through the groups (say payment plans) they
share. Labels start as each member's own id; every round a group takes the
smallest label of its members and a member the smallest label of its groups,
then every member also takes the label of the member its label names (pointer
jumping: a label is always a member of the same component, so this is safe,
and it halves label chains, so a chain of n members needs about log2(n) rounds
instead of n). When no label changes, every member carries the smallest id of
its connected component. Each round is three joins and two partial
aggregations. Every round's labels are written as a table under the session's
shared work folder and read back: a lost executor recomputes at most one round,
and each round plans against a plain file scan. (A checkpointed DataFrame
carries the constraints of the plan that built it; with the self-join below
they compound from round to round and planning time grows exponentially.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributa.session import new_run_dir


def connected_components(edges: DataFrame, member: str, group: str) -> DataFrame:
    """``(member, component)`` where component is the smallest member id of its component.

    ``edges`` holds ``(member, group)`` pairs; repeats and row order do not
    matter. There is no cap on the number of rounds: it ends when labels stop
    changing, after at most the component diameter plus one rounds.
    """
    spark = edges.sparkSession
    folder = new_run_dir(spark, "connected_components")
    step = iter(range(1 << 62))

    def written(df: DataFrame) -> DataFrame:
        path = f"{folder}/step-{next(step):05d}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    pairs = written(
        edges.select(member, group).where(F.col(member).isNotNull() & F.col(group).isNotNull()).distinct()
    )
    labels = written(pairs.select(member).distinct().withColumn("component", F.col(member)))
    while True:
        group_min = pairs.join(labels, member).groupBy(group).agg(F.min("component").alias("gmin"))
        proposed = pairs.join(group_min, group).groupBy(member).agg(F.min("gmin").alias("proposed"))
        stepped = labels.join(proposed, member, "left").select(
            member,
            F.col("component").alias("__before"),
            F.least(F.col("component"), F.coalesce(F.col("proposed"), F.col("component"))).alias("__step"),
        )
        # Many members share one label (a large component), so the label side of
        # this join is hot; the other side has one row per member, and adaptive
        # execution splits the hot partition.
        pointed = stepped.select(F.col(member).alias("__step"), F.col("__step").alias("__jump"))
        updated = (
            stepped.join(pointed, "__step", "left")
            .select(
                member,
                F.least(F.col("__step"), F.coalesce(F.col("__jump"), F.col("__step"))).alias("component"),
                "__before",
            )
            .withColumn("__changed", F.col("component") < F.col("__before"))
            .drop("__before")
        )
        updated = written(updated)
        changed = updated.filter(F.col("__changed")).limit(1).count()
        labels = updated.drop("__changed")
        if changed == 0:
            return labels
