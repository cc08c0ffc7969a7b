"""Table dependencies within a collection: views, cascading deletes and co-access by the same statement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowfleet.functions.definitions import cascade_parents, is_view
from slowfleet.functions.statements import mask_literals, extract_tables
from slowfleet.operators.events import TABLE_KEYS, referenced_tables, get_valid_events
from slowfleet.scaling.expressions import explode_non_null
from slowfleet.scaling.graphs import connected_components, compute_shortest_path_lengths
from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.staging import materialize, repartition_if_small


def resolve_view_base_tables(definitions: DataFrame) -> DataFrame:
    """Resolve each view through nested views to its base tables, with the minimum depth of each."""
    table_ref = F.struct("db", "table_name")
    view_edges = repartition_if_small(
        definitions.filter(is_view(F.col("ddl"))), *TABLE_KEYS
    ).select(
        "collection_id",
        table_ref.alias("source"),
        F.explode(extract_tables(mask_literals(F.col("ddl")), F.col("db"))).alias(
            "target"
        ),
    )
    defined_objects = definitions.filter("ddl IS NOT NULL").select(
        "collection_id",
        table_ref.alias("target"),
        is_view(F.col("ddl")).alias("is_view"),
    )
    return (
        lookup_join(
            compute_shortest_path_lengths(view_edges, ["collection_id"]),
            defined_objects.distinct(),
            ["collection_id", "target"],
            "left",
        )
        .filter("is_view IS NOT TRUE")
        .selectExpr(
            "collection_id",
            "source.db",
            "source.table_name AS view_name",
            "target.db AS base_db",
            "target.table_name AS base_table",
            "depth",
            "is_view IS NOT NULL AS has_definition",
        )
    )


def find_delete_cascades(definitions: DataFrame) -> DataFrame:
    """Return the tables reachable from each table through ON DELETE CASCADE foreign keys, with the minimum depth."""
    cascade_edges = repartition_if_small(
        definitions.filter(F.col("ddl").contains(" ON DELETE CASCADE")), *TABLE_KEYS
    ).select(
        "collection_id",
        F.explode(cascade_parents(F.col("ddl"), F.col("db"))).alias("source"),
        F.struct("db", "table_name").alias("target"),
    )
    return compute_shortest_path_lengths(cascade_edges, ["collection_id"]).selectExpr(
        "collection_id",
        "source.*",
        "target.db AS reached_db",
        "target.table_name AS reached_table",
        "depth",
    )


def group_co_accessed_tables(events: DataFrame) -> DataFrame:
    """Group each collection's co-accessed tables into connected components, named after the table that sorts first."""
    qualified_tables = F.sort_array(
        F.filter(referenced_tables(), lambda table: table["db"].isNotNull())
    )
    table_sets = (
        get_valid_events(events)
        .select("collection_id", qualified_tables.alias("tables"))
        .distinct()
    )
    # An edge from each table to its statement's first table yields the same components as all pairwise edges.
    edges = materialize(
        explode_non_null(table_sets, "tables", "member").selectExpr(
            "collection_id",
            "member",
            "to_json(struct(collection_id, member)) AS a",
            "to_json(struct(collection_id, tables[0] AS member)) AS b",
        )
    )
    members = materialize(
        edges.selectExpr("collection_id", "member", "a AS node")
        .distinct()
        .join(connected_components(edges.filter("a != b")), "node", "left")
        .selectExpr("collection_id", "member", "coalesce(component, node) AS component")
    )
    groups = members.groupBy("component").agg(
        F.min("member").alias("first_member"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"]).selectExpr(
        "collection_id",
        "member.*",
        "first_member.db AS group_db",
        "first_member.table_name AS group_table",
        "group_size",
    )
