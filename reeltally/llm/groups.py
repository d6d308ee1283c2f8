"""Group distinct contents into connected components, each identified by its lowest row id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from reeltally.operators.components import connected_components
from reeltally.operators.skew import salted_left_join
from reeltally.sources.workspace import materialize, replace


def with_component_id(
    contents: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add ``component_id``, the lowest ``first_id`` reachable via edges (a, b) on ``node_col``."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    members = materialize(
        contents.select(node_col, "first_id").join(components, node_col)
    )
    component_ids = materialize(
        members.groupBy("component").agg(
            F.min("first_id").alias("component_id"), count("*").alias("size")
        )
    )
    assignments = salted_left_join(
        members, component_ids, "component", "size", node_col
    ).select(node_col, "component_id")
    return contents.join(
        replace(assignments, members, component_ids), node_col, "left"
    ).withColumn("component_id", coalesce("component_id", "first_id"))
