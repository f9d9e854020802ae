"""Station codes that alias one another through shared coordinates.

Codes and coordinate pairs form a bipartite graph: a code is linked to every
(latitude, longitude) text pair any of its registry records carries.  Codes
sharing a pair are aliases, transitively.  Groups are the connected
components, over any number of links.
Edges stay linear in the number of records; no pairs of codes are formed,
so a location shared by many codes costs no more than its records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrostream.operators.components import connected_components
from hydrostream.operators.records import parse_registry


def location_edges(registry_log: DataFrame) -> DataFrame:
    """Distinct (code, place) edges; place is the exact coordinate text pair."""
    decoded = parse_registry(registry_log).where(
        F.col("decodable") & F.col("code").isNotNull() & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull())
    return decoded.select("code", F.struct("latitude", "longitude").alias("place")).distinct()


def connected_codes(edges: DataFrame) -> DataFrame:
    """(code, group_code) for every code, group_code the least code of its component.

    Codes and places are told apart by their first letter.
    """
    found = connected_components(edges.select(
        F.concat(F.lit("c"), "code").alias("a"), F.concat(F.lit("p"), F.to_json("place")).alias("b")))
    codes = found.where(F.col("node").startswith("c")).select(
        F.substring("node", 2, 2**31 - 1).alias("code"), "component")
    least = codes.groupBy("component").agg(F.min("code").alias("group_code"))
    return codes.join(least, "component").select("code", "group_code")


def shared_location_groups(registry_log: DataFrame) -> DataFrame:
    """Codes in alias groups of two or more, with the least code of their group."""
    labels = connected_codes(location_edges(registry_log))
    sizes = labels.groupBy("group_code").agg(F.count(F.lit(1)).alias("_size"))
    return labels.join(sizes.where(F.col("_size") > 1), "group_code").select(
        "code", "group_code")
