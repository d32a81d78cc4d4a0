"""Test the portfolio mart's shuffle size per contract."""

from fleetlake.gold.marts import build_portfolio
from fleetlake.silver.facts import FACT
from fleetlake.silver.star import StarSchema
from fleetlake.sources.tables import Table
from tests.compare import bytes_shuffled


def test_portfolio_shuffles_ids_as_binary(unusual_spark, tmp_path):
    id_exprs = (
        f"md5('{name}' || id) AS {name}"
        for name in ("id_instalacao", "id_veiculo", "id_associado")
    )
    attribute_exprs = (
        "DATE '2025-01-02' AS data_contrato",
        "'ATIVO' AS status_contrato",
        "'LEVES' AS linha_veiculo",
    )
    amount_exprs = (
        f"5::decimal(38,9) AS {name}" for name in ("valor_fipe", "valor_instalacao")
    )
    df = unusual_spark.range(1_000).selectExpr(
        *id_exprs, *attribute_exprs, *amount_exprs, "'PR' AS uf"
    )
    for name in (FACT, "dim_vehicles", "dim_members"):
        Table(unusual_spark, str(tmp_path), name).replace(df)
    mart_df = build_portfolio(StarSchema(unusual_spark, None, str(tmp_path)))
    assert bytes_shuffled(mart_df) < 1_000 * 750
    assert list(map(tuple, mart_df.collect())) == [
        ("2025-01", "PR", "LEVES", 1_000, 1_000, 0, 5_000)
    ]
