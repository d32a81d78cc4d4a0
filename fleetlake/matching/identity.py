"""Identity resolution through shared identifiers: group members into households and plates into vehicles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.components import (
    find_component_roots,
    link_by_shared_attribute,
)
from fleetlake.operators.joins import lookup_join
from fleetlake.sources.extracts import Contracts

MIN_PHONE_DIGITS = 10
# Exactly 17 characters, not all identical.
CHASSIS_PATTERN = r"\A(?!(.)\1{16}).{17}\z"


def _label_linked_nodes(
    edges_df: DataFrame, node_col: str, group_col: str
) -> DataFrame:
    """Label each node that has an edge with the smallest node in its connected component."""
    labels_df = find_component_roots(edges_df).withColumnsRenamed(
        {"child": node_col, "parent": group_col}
    )
    return labels_df.unionByName(
        labels_df.select(group_col).distinct().withColumn(node_col, F.col(group_col))
    )


def member_contact_groups(
    spark: SparkSession, bronze_dir: str, max_holders: int = 20
) -> DataFrame:
    """Group members who share a phone number or email address, directly or transitively.

    Contacts shared by more than ``max_holders`` members are treated as placeholders, such as a dealer's number.
    """
    members_df = (
        Contracts.read(spark, bronze_dir)
        .having("cpf")
        .select("cpf", "telefone", "email")
    )
    phone, email = F.col("telefone"), F.col("email")
    contacts = F.array(
        F.when(F.length(phone) >= MIN_PHONE_DIGITS, phone),
        F.when(email.contains("@"), email),
    )
    edges_df = link_by_shared_attribute(
        members_df.select("cpf", F.explode(contacts).alias("contact")),
        "cpf",
        "contact",
        max_holders,
    )
    components_df = _label_linked_nodes(edges_df, "cpf", "group_id")
    groups_df = lookup_join(
        components_df, components_df.groupBy("group_id").count(), "group_id", "inner"
    )
    return (
        members_df.select("cpf")
        .distinct()
        .join(groups_df, "cpf", "left")
        .select(
            "cpf",
            F.coalesce("group_id", "cpf").alias("group_id"),
            F.coalesce("count", F.lit(1)).alias("group_size"),
        )
    )


def vehicle_identity_groups(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Group plates that share a chassis number, directly or transitively, and identify the current plate.

    A plate change or typo gives one vehicle several plates, which the warehouse counts separately. Each group
    uses its smallest plate as its ID, and the current plate comes from its latest row.
    """
    contracts_df = (
        Contracts.read(spark, bronze_dir)
        .having("placa")
        .rows.select(
            Contracts.field("placa").alias("placa"),
            F.regexp_substr(Contracts.field("chassi"), F.lit(CHASSIS_PATTERN)).alias(
                "chassis"
            ),
            F.struct(*Contracts.order("placa")).alias("row"),
        )
    )
    components_df = _label_linked_nodes(
        link_by_shared_attribute(contracts_df, "placa", "chassis"),
        "placa",
        "vehicle_id",
    )
    vehicles_df = (
        contracts_df.groupBy("placa")
        .agg(F.max("row").alias("row"))
        .join(components_df, "placa")
        .groupBy("vehicle_id")
        .agg(
            F.count("*").alias("plates"),
            F.max_by("placa", "row").alias("current_placa"),
        )
    )
    return (
        contracts_df.select("placa")
        .distinct()
        .join(
            lookup_join(components_df, vehicles_df, "vehicle_id", "inner"),
            "placa",
            "left",
        )
        .select(
            "placa",
            F.coalesce("vehicle_id", "placa").alias("vehicle_id"),
            F.coalesce("plates", F.lit(1)).alias("plates"),
            F.coalesce("current_placa", "placa").alias("current_placa"),
        )
    )
