"""Cluster related customer codes so that case history can be analysed per household."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, substring, when

from casedesk.functions.names import CODE_LENGTH, customer_key
from casedesk.operators.components import with_component
from casedesk.operators.lookups import join_skewed
from casedesk.plans.cases import deduplicate_cases
from casedesk.plans.forms import patient_codes
from casedesk.sources.desk import Desk
from casedesk.sources.scratch import materialize


def household_clusters(desk: Desk) -> DataFrame:
    """Return each customer key with its household's minimum key and size.

    Households are the connected components of a graph linking each case's customer to its
    patients. Cards of one account need no edges, as their shared first nine digits are the node ID.
    """
    customers = deduplicate_cases(
        desk.cases, _numeric_key("customer_code").alias("customer")
    )
    patients = patient_codes(desk).select(
        "case_id", _numeric_key("member_code").alias("patient")
    )
    pairs = join_skewed(
        patients.dropna().distinct(),
        customers,
        "case_id",
        "inner",
        source=desk.cases,
        spread_by=["patient"],
        census=patients,
    )
    pairs = materialize(pairs.select("customer", "patient"), "patients")
    keys = desk.cases.select(_numeric_key("customer_code")).union(
        pairs.select("patient")
    )
    nodes = (
        keys.toDF("customer_key")
        .dropna()
        .distinct()
        .withColumn("node", _node_id("customer_key"))
    )
    edges = pairs.dropna().select(
        _node_id("customer").alias("a"), _node_id("patient").alias("b")
    )
    members = materialize(with_component(nodes, edges).drop("node"), "households")
    households = members.groupBy("component").agg(
        F.min("customer_key").alias("cluster_key"), count("*").alias("cluster_size")
    )
    return join_skewed(
        members,
        households,
        "component",
        "inner",
        source=members,
        spread_by=["customer_key"],
    ).drop("component")


def _numeric_key(code_col: str) -> Column:
    """Return the customer key for an all-digit, non-anonymous code, otherwise null."""
    return when(col(code_col).rlike(r"\A0*+[0-9]+\z"), customer_key(code_col))


def _node_id(key_col: str) -> Column:
    return substring(key_col, 1, CODE_LENGTH)
