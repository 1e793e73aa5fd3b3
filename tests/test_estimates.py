"""Test sketches against exact counts and evaluate models on holdout transactions."""

import math

import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.awkward_data import generate_edge_case_tables, write_tables
from tests.compare import assert_same_rows
from tests.rows import at, make_cash_out, column, make_event, make_df, message
from txnwatch.jobs import training
from txnwatch.models.anomaly import anomaly_scores
from txnwatch.models.forest import FraudModel
from txnwatch.plans import estimates, ingest, streams
from txnwatch.sources.tables import EVENTS

HOLDOUT_START = at(3 * 86_400)


@pytest.fixture(scope="module", params=["made up", "sf0.1"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    """Provide realistic data, or synthetic edge cases where only amounts above 1e6 are labeled fraud."""
    if request.param != "made up":
        return f"{data_root}/{request.param}"
    rows = [
        {
            **row,
            "is_fraud": (
                None if row["is_fraud"] is None else int((row["amount"] or 0) > 1e6)
            ),
        }
        for row in generate_edge_case_tables(seed=2)["txn_events"]
    ]
    messages = [*map(message, rows), {"payload": "cut off on purpose {"}]
    tables = {"txn_events": rows, "txn_messages": messages}
    return write_tables(str(tmp_path_factory.mktemp("learnable")), tables)


@pytest.fixture(scope="module")
def events(data_dir) -> pd.DataFrame:
    return pd.read_parquet(EVENTS.path(data_dir))


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def auc(scored_pdf: pd.DataFrame, score_col: str) -> float:
    labeled_pdf = scored_pdf[scored_pdf["is_fraud"].isin([0, 1])]
    is_fraud = labeled_pdf["is_fraud"] == 1
    return (
        labeled_pdf[score_col].rank()[is_fraud].mean() - (is_fraud.sum() + 1) / 2
    ) / (~is_fraud).sum()


def test_approx_active_accounts_are_within_five_percent(spark, data_dir, events):
    timestamped_pdf = events.dropna(subset="event_time")
    events_by_period = {("total", None): timestamped_pdf}
    for grain, freq in (("hour", "h"), ("day", "D")):
        starts = timestamped_pdf["event_time"].dt.floor(freq)
        events_by_period |= {
            (grain, start.to_pydatetime()): pdf
            for start, pdf in timestamped_pdf.groupby(starts)
        }
    for row in estimates.approx_active_accounts(spark, data_dir).collect():
        period_pdf = events_by_period.pop((row["grain"], row["period_start"]))
        assert row["txn_count"] == len(period_pdf)
        assert row["senders"] == pytest.approx(
            period_pdf["name_orig"].nunique(), rel=0.05, abs=2
        )
        assert row["receivers"] == pytest.approx(
            period_pdf["name_dest"].nunique(), rel=0.05, abs=2
        )
    assert not events_by_period


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir, events):
    txn_types = events["txn_type"]
    quantiles = estimates.approx_amount_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 5 * txn_types[events["amount"].notna()].nunique(
        dropna=False
    )
    for row in quantiles:
        type_mask = (
            txn_types.isna()
            if row["txn_type"] is None
            else txn_types == row["txn_type"]
        )
        amounts = events["amount"][type_mask].dropna()
        target_rank = row["per_mille"] / 1000
        assert (row["txn_count"], row["above_threshold"]) == (
            len(amounts),
            (amounts > 2e5).sum(),
        )
        assert (amounts < row["amount"]).mean() <= target_rank + 0.001
        assert (amounts <= row["amount"]).mean() >= target_rank - 0.001


def test_reports_all_heavy_hitters_and_no_low_frequency_accounts(
    spark, data_dir, events
):
    heavy_hitters = streams.stream_heavy_accounts(spark, data_dir).collect()
    for role, account_col in (("sender", "name_orig"), ("receiver", "name_dest")):
        counts = events[account_col].value_counts()
        total = events[account_col].count()
        rows_by_account = {
            row["account"]: row for row in heavy_hitters if row["role"] == role
        }
        assert rows_by_account.keys() >= set(counts[counts >= 0.005 * total].index)
        for account, row in rows_by_account.items():
            assert row["role_rows"] == total and counts[account] >= 0.004 * total
            assert abs(row["estimated_rows"] - counts[account]) <= 0.001 * total


def test_classifier_achieves_and_reports_high_holdout_auc(spark, data_dir, folder):
    events_df = EVENTS.read(spark, data_dir)
    scored_pdf = to_pandas(training.train_and_score(events_df, HOLDOUT_START, folder))
    probability = scored_pdf["fraud_probability"]
    assert scored_pdf["transaction_id"].is_unique and probability.between(0, 1).all()
    assert auc(scored_pdf, "fraud_probability") > 0.85
    assert 0.5 < probability.mean() / scored_pdf["is_fraud"].mean() < 2
    reported_auc = training.read_model_metrics(spark, folder).first()["auc"]
    assert reported_auc == pytest.approx(
        auc(scored_pdf, "fraud_probability"), abs=0.005
    )


def test_triage_queue_ranks_fraud_first(spark, data_dir):
    queue_pdf = to_pandas(estimates.alert_triage_model(spark, data_dir))
    sorted_pdf = queue_pdf.sort_values(
        ["priority", "transaction_id"], ascending=[False, True]
    )
    assert list(sorted_pdf["queue_place"]) == list(range(1, len(queue_pdf) + 1))
    assert auc(queue_pdf, "priority") > 0.85


def test_saved_model_scores_every_decodable_message(spark, data_dir):
    scored_pdf = to_pandas(streams.stream_fraud_scoring(spark, data_dir))
    assert len(scored_pdf) == ingest.json_decode(spark, data_dir).count()
    assert scored_pdf["fraud_probability"].between(0, 1).all()
    assert auc(scored_pdf, "fraud_probability") > 0.85


def test_outliers_are_top_one_percent_and_scores_correlate_with_fraud(
    spark, data_dir, events
):
    scored_pdf = to_pandas(estimates.anomaly_scores(spark, data_dir))
    assert scored_pdf["anomaly_score"].count() == events["transaction_id"].nunique()
    sorted_pdf = scored_pdf.sort_values(
        ["anomaly_score", "transaction_id"], ascending=[False, True]
    )
    num_outliers = math.ceil(len(scored_pdf) / 100)
    assert (
        sorted_pdf["is_outlier"].head(num_outliers).all()
        and scored_pdf["is_outlier"].sum() == num_outliers
    )
    assert auc(scored_pdf, "anomaly_score") > 0.7


@pytest.mark.parametrize(
    "score",
    [
        training.train_and_score,
        training.build_triage_queue,
        lambda df, *_: anomaly_scores(df),
    ],
    ids=["classifier", "triage", "anomaly"],
)
def test_scores_are_independent_of_row_order_and_holdout_labels(
    spark, awkward_dir, folder, score
):
    events_df = EVENTS.read(spark, awkward_dir)
    label = col("is_fraud")
    is_holdout = col("event_time").cast("date") >= HOLDOUT_START.date()
    shuffled_df = events_df.repartition(5)
    flipped_df = shuffled_df.withColumn(
        "is_fraud", when(is_holdout, 1 - label).otherwise(label)
    )
    assert_same_rows(
        *(
            score(df, HOLDOUT_START, folder).drop("is_fraud")
            for df in (events_df, flipped_df)
        )
    )


def test_model_trained_without_labels_predicts_probability_of_one_half(spark):
    unlabeled_df = make_df(
        spark, [make_event("A", is_fraud=None), make_cash_out("B", is_fraud=None)]
    )
    assert column(
        FraudModel.train(unlabeled_df).score(unlabeled_df), "fraud_probability"
    ) == [0.5, 0.5]
