"""Test the physical plan properties required to run at scale."""

import re
from datetime import UTC, datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.gold.marts import build_operations, build_partners, build_portfolio
from fleetlake.matching.names import duplicate_member_candidates
from fleetlake.operators.joins import lookup_join
from fleetlake.silver.dimensions import build_installers, build_vehicles
from fleetlake.silver.facts import fct_installations
from fleetlake.silver.star import StarSchema
from fleetlake.sources.extracts import BrandKeywords, Contracts, FleetLog, Installers
from fleetlake.sources.scratch import materialize
from tests.compare import largest_task_share, collect_rows
from tests.made_up import contract, installer_row, log_row, write_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_core_plans_avoid_python_udfs_nested_loops_and_broadcasts(
    unusual_spark, small_dir, plan_of
):
    star = StarSchema(unusual_spark, small_dir)
    dfs = (
        build_vehicles(
            Contracts.read(unusual_spark, small_dir),
            BrandKeywords.read(unusual_spark, small_dir),
        ),
        build_portfolio(star),
        build_operations(star),
        build_partners(star),
    )
    for df in dfs:
        assert not re.search(
            "Python|Arrow|Cartesian|Broadcast|SinglePartition", plan_of(df)
        )


def test_deduplication_partially_aggregates_before_single_shuffle(
    spark, small_dir, plan_of
):
    log_plan = plan_of(FleetLog.read(spark, small_dir).current("uf"))
    assert log_plan.count("hashpartitioning") == 1 and log_plan.index(
        "partial_max"
    ) < log_plan.index("hashpartitioning")
    installers_plan = plan_of(build_installers(Installers.read(spark, small_dir)))
    assert installers_plan.index("1, Partial") < installers_plan.index(
        "hashpartitioning"
    )


def test_scans_prune_columns_and_push_down_load_filter(spark, small_dir, plan_of):
    plan = plan_of(
        FleetLog.read(spark, small_dir)
        .loaded(since=datetime(2025, 1, 1, tzinfo=UTC))
        .current("imei")
    )
    assert (
        "ReadSchema: struct<placa:string,imei_aparelho:string,ingested_at:timestamp>"
        in plan
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ingested_at", plan)


def test_marts_push_down_filters_to_fact_scan(spark, empty_dir, tmp_path, plan_of):
    fct_installations(spark, empty_dir, str(tmp_path))
    star = StarSchema(spark, empty_dir, str(tmp_path))
    assert re.search(
        r"PushedFilters: .*EqualTo\(status_contrato,ATIVO\)",
        plan_of(build_operations(star)),
    )
    assert re.search(
        r"PushedFilters: .*Not\(EqualTo\(status_envio,PENDENTE\)",
        plan_of(build_partners(star)),
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_join_splits_skewed_key(spark, hot_key):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    join_key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    fact_df = session.range(0, 60_000, numPartitions=16).withColumn("key", join_key)
    joined_df = lookup_join(
        fact_df, fact_df.groupBy("key").agg(F.max("id").alias("last")), "key"
    )
    partition_sizes = (
        joined_df.withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .value_counts()
    )
    assert max(partition_sizes.field("counts").to_pylist()) < 60_000 / 8


def test_lookup_join_distributes_null_keys_by_given_column(unusual_spark):
    fact_df = unusual_spark.range(3_000).select(
        F.lit(None).cast("long").alias("key"), F.lit("same").alias("kind"), "id"
    )
    materialized_df = materialize(fact_df)
    joined_df = lookup_join(
        materialized_df, unusual_spark.range(10).toDF("key"), "key", spread_by="id"
    )
    partition_sizes = (
        joined_df.withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .value_counts()
    )
    assert max(partition_sizes.field("counts").to_pylist()) < 3_000 / 2


def test_plate_with_many_owners_is_counted_without_join_fanout(spark, tmp_path):
    num_owners = 20_000
    star = StarSchema(
        spark,
        write_tables(
            tmp_path,
            [contract("AAA0001", cpf=str(number)) for number in range(num_owners)],
        ),
    )
    assert collect_rows(star.facts()) == [(num_owners,)]
    assert collect_rows(build_portfolio(star)) == [
        ("2025-01", "PR", "LEVES", 1, num_owners**2, 0, 10_000 * num_owners**2)
    ]


def test_installer_with_many_branches_is_counted_without_join_fanout(spark, tmp_path):
    plates = [f"P{number}" for number in range(10_000)]
    num_branches = 10_000
    branches = [
        installer_row(cidade=f"Cidade {number}") for number in range(num_branches)
    ]
    star = StarSchema(
        spark,
        write_tables(
            tmp_path, list(map(contract, plates)), list(map(log_row, plates)), branches
        ),
    )
    num_facts = len(plates) * num_branches
    assert star.facts("uf_entrega", "amount").count() == len(plates)
    assert collect_rows(build_operations(star)) == [
        ("PR", 0, 0, num_facts, 0, num_facts)
    ]
    metrics_df = (
        build_partners(star)
        .groupBy("total_ordens_servico", "qtd_instalados", "valor_total_repassado")
        .count()
    )
    assert collect_rows(metrics_df) == [
        (len(plates), num_facts, 100 * num_facts, num_branches)
    ]


@pytest.fixture(params=["-1", "10m"], ids=["shuffled", "broadcast"])
def sixteen_tasks(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    return session


def test_installer_branch_fanout_is_balanced_across_tasks(sixteen_tasks, tmp_path):
    plates = [f"P{number}" for number in range(1_000)]
    branches = [installer_row(cidade=f"C{number}") for number in range(300)]
    log = [
        *map(log_row, plates),
        log_row("P0", "2025-03-01", auto_eletrica_compativel=None),
    ]
    log.append(log_row("P1", "2025-03-01", auto_eletrica_compativel="SOZINHA"))
    bronze = write_tables(
        tmp_path,
        list(map(contract, plates)),
        log,
        [*branches, installer_row("SOZINHA", valor_leves="7")],
    )
    fact_df = StarSchema(sixteen_tasks, bronze).facts(
        "id_veiculo", "cidade_entrega", "valor_instalacao"
    )
    assert largest_task_share(fact_df) < 0.25
    assert dict(
        collect_rows(fact_df.distinct().groupBy("valor_instalacao").count())
    ) == {100: 998 * 300, 7: 1, None: 1}


def test_same_name_candidate_pairs_are_balanced_across_tasks(sixteen_tasks, tmp_path):
    bronze = write_tables(
        tmp_path, [contract("A", cpf=str(number)) for number in range(1_500)]
    )
    pairs_df = duplicate_member_candidates(sixteen_tasks, bronze)
    assert (
        largest_task_share(pairs_df) < 0.25 and pairs_df.count() == 1_500 * 1_499 // 2
    )
