"""Test the models for holdout accuracy, data leakage, and handling of edge-case and empty input."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fleetlake.jobs import JOBS
from fleetlake.models import spec_sql
from fleetlake.models.segments import FEATURES, assign_segments
from fleetlake.sources.tables import Versions, read_table
from tests.compare import assert_matches_sql, collect_by_key, collect_rows
from tests.made_up import contract, installer_row, log_row, write_tables

pytestmark = pytest.mark.usefixtures("side_by_side")

# Each model's prediction column and the reference SQL for its remaining columns.
MODELS = {
    "brand_classifier": ("predicted_brand", spec_sql.BRAND_EXAMPLES),
    "fipe_value_imputation": ("predicted_value", spec_sql.BOOK_VALUE_EXAMPLES),
    "cancellation_risk": ("risk", spec_sql.CANCELLATION_EXAMPLES),
    "installation_time_model": ("predicted_days", spec_sql.LEAD_TIME_EXAMPLES),
    "contract_demand_forecast": ("forecast", spec_sql.WEEKLY_CONTRACTS),
    "partner_segments": ("segment", spec_sql.PARTNER_FEATURES),
}
APPLICATIONS = (
    "brand_suggestions",
    "portfolio_value_gaps",
    "retention_worklist",
    "open_order_due_dates",
)
# Plates that hash into the holdout set and the training set, respectively.
HELD_OUT = ("C", "X", "Z")
LEARNED = ("A", "B", "D", "E")


def run_and_check_model(spark, job: str, folder: str, model_dir) -> pd.DataFrame:
    """Run a model, check its non-prediction columns against the reference SQL, and return the result."""
    prediction_col, reference_sql = MODELS[job]
    result_df = JOBS[job](spark, folder, model_dir=str(model_dir))
    assert result_df.columns[-1] == prediction_col
    assert_matches_sql(result_df.drop(prediction_col), reference_sql, folder)
    return result_df.toArrow().to_pandas()


def read_metrics(spark, job: str, model_dir) -> dict:
    return read_table(spark, str(model_dir), f"{job}_metrics").first().asDict()


def test_brand_classifier_holdout_accuracy(spark, medium_dir, tmp_path):
    holdout = (
        run_and_check_model(spark, "brand_classifier", medium_dir, tmp_path)
        .query("holdout")
        .dropna(subset="known_brand")
    )
    accuracy = (holdout.known_brand == holdout.predicted_brand).mean()
    assert accuracy >= 0.9
    assert read_metrics(spark, "brand_classifier", tmp_path)[
        "accuracy"
    ] == pytest.approx(accuracy)


def test_book_value_imputation_holdout_error(spark, medium_dir, tmp_path):
    holdout = (
        run_and_check_model(spark, "fipe_value_imputation", medium_dir, tmp_path)
        .query("holdout")
        .dropna(subset="known_value")
    )
    error = (
        (holdout.predicted_value / holdout.known_value.astype(float) - 1).abs().median()
    )
    assert error <= 0.15
    assert read_metrics(spark, "fipe_value_imputation", tmp_path)[
        "median_relative_error"
    ] == pytest.approx(error, abs=0.01)
    assert PipelineModel.load(
        *Versions(spark, str(tmp_path), "fipe_value_imputation").live_folders()
    ).stages


def test_book_value_imputation_converges_with_low_error_on_large_tables(
    spark, large_dir, tmp_path
):
    JOBS["fipe_value_imputation"](spark, large_dir, str(tmp_path))
    metrics = read_metrics(spark, "fipe_value_imputation", tmp_path)
    assert metrics["median_relative_error"] <= 0.15 and metrics["converged"]


def test_book_value_imputation_handles_high_cardinality_vehicle_models(spark, tmp_path):
    vehicles = [
        (f"Modelo {number}", str(5_000 + number * 7_919 % 400_000))
        for number in range(5_000)
    ] * 4
    contracts = [
        contract(f"P{number}", modelo=model, valor_fipe=value)
        for number, (model, value) in enumerate(vehicles)
    ]
    JOBS["fipe_value_imputation"](
        spark, write_tables(tmp_path / "raw", contracts), str(tmp_path)
    )
    assert (
        read_metrics(spark, "fipe_value_imputation", tmp_path)["median_relative_error"]
        <= 0.02
    )


def test_cancellation_risk_holdout_auc(spark, medium_dir, tmp_path):
    holdout = run_and_check_model(
        spark, "cancellation_risk", medium_dir, tmp_path
    ).query("holdout")
    cancelled_risk, retained_risk = (
        holdout.risk[holdout.cancelled == label].to_numpy() for label in (True, False)
    )
    auc = (np.sign(cancelled_risk[:, None] - retained_risk).mean() + 1) / 2
    assert auc >= 0.65
    assert read_metrics(spark, "cancellation_risk", tmp_path)[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.005)


def test_lead_time_model_beats_median_baseline(spark, medium_dir, tmp_path):
    orders = run_and_check_model(
        spark, "installation_time_model", medium_dir, tmp_path
    ).dropna(subset="actual_days")
    holdout = orders.query("holdout")
    train_median = orders.query("not holdout").actual_days.median()
    mae = (holdout.predicted_days - holdout.actual_days).abs().mean()
    assert mae <= 0.9 * (train_median - holdout.actual_days).abs().mean()
    assert read_metrics(spark, "installation_time_model", tmp_path)[
        "mean_absolute_error"
    ] == pytest.approx(mae)


def test_forecast_error_is_within_tolerance_of_recent_mean_baseline(
    spark, large_dir, tmp_path
):
    forecasts = run_and_check_model(
        spark, "contract_demand_forecast", large_dir, tmp_path
    )
    metrics = read_metrics(spark, "contract_demand_forecast", tmp_path)
    assert metrics["forecast_error"] == pytest.approx(
        (forecasts.forecast - forecasts.actual).abs().sum()
    )
    assert metrics["forecast_error"] <= 1.05 * metrics["baseline_error"]


def test_forecast_weeks_do_not_leak_into_training(spark, tmp_path):
    mondays = [
        date(2025, 9, 1) + timedelta(weeks=week) for week in (*range(-70, 0), *50 * [0])
    ]
    contracts = [
        contract(f"P{n}", dt_contrato=f"{day:%d/%m/%Y}")
        for n, day in enumerate(2 * mondays)
    ]
    forecasts = run_and_check_model(
        spark, "contract_demand_forecast", write_tables(tmp_path, contracts), tmp_path
    )
    assert forecasts.forecast.tolist() == pytest.approx(8 * [2])


@pytest.mark.parametrize("size", ["medium", "large"])
def test_partner_segments_are_compact_and_converged(
    spark, medium_dir, large_dir, tmp_path, size
):
    partners = run_and_check_model(
        spark,
        "partner_segments",
        {"medium": medium_dir, "large": large_dir}[size],
        tmp_path,
    )
    features = partners[list(FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(partners.segment).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        centroids.index.tolist() == [0, 1, 2, 3]
        and centroids.install_rate.is_monotonic_decreasing
    )
    assert (squared_distances.argmin(axis=1) == partners.segment).mean() >= 0.98
    assert (
        squared_distances[partners.index, partners.segment].sum() <= 0.7 * scaled.size
    )
    assert read_table(spark, str(tmp_path), "partner_segment_centres").count() == 4


@pytest.mark.parametrize("partners", [1, 3])
def test_identical_partners_form_one_segment(spark, partners):
    identical_df = spark.range(partners).withColumns(
        dict.fromkeys(FEATURES, F.lit(1.0))
    )
    assert collect_rows(
        assign_segments(identical_df, 4).select("segment")
    ) == partners * [(0,)]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        ("brand_classifier", "ALFA"),
        ("fipe_value_imputation", pytest.approx(10_000)),
        ("cancellation_risk", pytest.approx(0, abs=0.01)),
        ("installation_time_model", pytest.approx(5, abs=0.01)),
    ],
)
def test_holdout_labels_do_not_leak_into_training(spark, tmp_path, job, expected):
    holdout_fields = {
        "marca": "SECRETA",
        "modelo": "Outro Modelo",
        "valor_fipe": "900.000",
    }
    contracts = [contract(plate, "2024-06-01") for plate in LEARNED]
    contracts += [contract(plate, "2024-06-01", **holdout_fields) for plate in HELD_OUT]
    contracts += [
        contract(plate, "2025-06-01", situacao="INATIVO", **holdout_fields)
        for plate in HELD_OUT
    ]
    log = [
        *map(log_row, LEARNED),
        *(log_row(plate, dt_instalacao="01/12/2025", uf="AM") for plate in HELD_OUT),
    ]
    predictions = collect_by_key(
        JOBS[job](spark, write_tables(tmp_path, contracts, log)),
        "placa",
        "holdout",
        MODELS[job][0],
    )
    assert predictions == {
        plate: (plate in HELD_OUT, expected) for plate in (*LEARNED, *HELD_OUT)
    }


@pytest.mark.parametrize("job", MODELS)
def test_edge_case_rows_get_valid_predictions(spark, odd_dir, tmp_path, job):
    predictions = run_and_check_model(spark, job, odd_dir, tmp_path)[MODELS[job][0]]
    assert len(predictions) and predictions.notna().all()
    assert (
        job == "brand_classifier"
        or predictions.between(0, 1 if job == "cancellation_risk" else 1e30).all()
    )


@pytest.mark.parametrize("job", MODELS)
def test_predictions_are_null_without_training_rows(spark, tmp_path, job):
    bronze = write_tables(
        tmp_path,
        [contract(HELD_OUT[0], "2024-06-01", dt_contrato=None)],
        [log_row(HELD_OUT[0])],
    )
    assert (
        run_and_check_model(spark, job, bronze, tmp_path)[MODELS[job][0]].isna().all()
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            "brand_suggestions",
            ("NEW", "NOVO BETA 1 0", "ALFA", pytest.approx(4 * 0.8**6)),
        ),
        ("portfolio_value_gaps", ("PR", "LEVES", 1, 1, 0, 10_000)),
        (
            "retention_worklist",
            ("NEW", "11111111111", None, None, pytest.approx(0, abs=0.01)),
        ),
        (
            "open_order_due_dates",
            ("NEW", "SC", "OFICINA UM", date(2025, 1, 10), date(2025, 1, 15), 17),
        ),
    ],
)
def test_saved_model_scores_unlabelled_rows(spark, tmp_path, job, expected):
    history = [
        contract(plate, load_date)
        for plate in LEARNED
        for load_date in ("2023-06-01", "2025-01-10")
    ]
    training_dir = write_tables(
        tmp_path / "past", history, [log_row(plate) for plate in LEARNED]
    )
    JOBS[job](spark, training_dir, f"{tmp_path}/models")
    new_contract = contract("NEW", marca=None, modelo="Novo Beta 1.0", valor_fipe=None)
    open_order = log_row("NEW", status_instalacao="PENDENTE", dt_instalacao=None)
    scoring_dir = write_tables(tmp_path / "present", [new_contract], [open_order])
    assert collect_rows(JOBS[job](spark, scoring_dir, f"{tmp_path}/models")) == [
        expected
    ]


@pytest.mark.parametrize("job", APPLICATIONS)
def test_scoring_jobs_handle_edge_case_and_empty_input(spark, odd_dir, empty_dir, job):
    edge_case_df = JOBS[job](spark, odd_dir)
    empty_df = JOBS[job](spark, empty_dir)
    assert all(
        math.isfinite(value)
        for row in collect_rows(edge_case_df)
        for value in row
        if isinstance(value, float)
    )
    assert empty_df.dtypes == edge_case_df.dtypes and empty_df.isEmpty()


def test_due_date_is_capped_at_max_date(spark, tmp_path):
    log = [
        *map(log_row, LEARNED),
        log_row("LATE", dt_envio="31/12/9999", status_instalacao="PENDENTE"),
    ]
    due_dates_df = JOBS["open_order_due_dates"](spark, write_tables(tmp_path, log=log))
    assert collect_by_key(due_dates_df, "placa", "expected_on") == {"LATE": date.max}


def test_injected_anomalies_rank_first_with_correct_main_signal(spark, tmp_path):
    defaults = {"valor_instalacao": "100", "uf": "PR"}
    log = [log_row(f"P{n}", **defaults) for n in range(50)]
    log += [
        log_row("DEAR", uf="PR", valor_instalacao="900"),
        log_row("SLOW", dt_instalacao="01/12/2025", **defaults),
    ]
    bronze = write_tables(
        tmp_path, [contract(row["placa"]) for row in log], log, [installer_row()]
    )
    scores = collect_by_key(
        JOBS["installation_anomaly_scores"](spark, bronze),
        "placa",
        "anomaly_rank",
        "main_signal",
    )
    assert (scores["DEAR"], scores["SLOW"], scores["P0"]) == (
        (1, "price_for_line"),
        (2, "days_to_install"),
        (3, None),
    )


def test_each_signal_detects_its_injected_anomaly(spark, tmp_path):
    def make_order(plate: str, **overrides) -> dict:
        return log_row(plate, **{"valor_instalacao": "100", "uf": "PR", **overrides})

    anomalies = {
        "price_against_list": {"auto_eletrica_compativel": "CARA"},
        "price_for_line": {
            "auto_eletrica_compativel": "CARA",
            "valor_instalacao": "900",
        },
        "days_in_transit": {"dt_envio": "01/06/2024"},
        "days_to_install": {"dt_instalacao": "01/12/2025"},
        "installer_in_other_state": {"uf": "AC"},
        "value_for_line": {},
        "heavy_vehicle_not_served": {},
    }
    vehicles = {
        "value_for_line": {"valor_fipe": "900.000"},
        "heavy_vehicle_not_served": {"linha": "CAMINHÃO"},
    }
    log = [
        *(make_order(f"P{n}") for n in range(50)),
        *(make_order(signal, **overrides) for signal, overrides in anomalies.items()),
    ]
    contracts = [
        contract(row["placa"], **vehicles.get(row["placa"], {})) for row in log
    ]
    installers = [
        installer_row(atende_pesados="NÃO", valor_pesados="100"),
        installer_row("CARA", valor_leves="900"),
    ]
    scores_df = JOBS["installation_anomaly_scores"](
        spark, write_tables(tmp_path, contracts, log, installers)
    )
    assert collect_by_key(scores_df.where("score > 0"), "placa", "main_signal") == {
        signal.upper(): signal for signal in anomalies
    }


def test_anomaly_scores_handle_edge_case_and_empty_input(spark, odd_dir, empty_dir):
    scores = collect_rows(
        JOBS["installation_anomaly_scores"](spark, odd_dir).select("score")
    )
    assert scores and all(math.isfinite(score) and score >= 0 for (score,) in scores)
    assert JOBS["installation_anomaly_scores"](spark, empty_dir).isEmpty()
