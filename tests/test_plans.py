"""Check that every deterministic plan matches its reference SQL query."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from txnwatch.plans import PLAN_MODULES, build_catalog

PLANS = build_catalog()
REFERENCE_SQL = {
    name: sql
    for module_name in PLAN_MODULES
    if module_name != "estimates"
    for name, sql in vars(
        importlib.import_module(f"txnwatch.plans.{module_name}_sql")
    ).items()
    if name.endswith("_SQL")
}

# Plans with generated columns, mapped to the reference query name and the columns to exclude.
PARTIAL_SQL_PLANS = {
    "csv_ingest": ("LEDGER_RECORDS_SQL", "transaction_id"),
    "account_ordered_archive": ("ACCOUNT_POSITIONS_SQL", "bucket"),
    "publish_alerts": ("ALL_ALERTS_SQL", "payload"),
    "stable_alert_ids": ("ALERT_IDENTITIES_SQL", "alert_id"),
    "append_alerts": ("APPENDED_ALERT_TABLE_SQL", "id"),
    "merge_alert_topic": ("MERGED_ALERT_TABLE_SQL", "id"),
}

# Plans without reference SQL, covered elsewhere by brute-force, round-trip or quality checks.
PLANS_WITHOUT_SQL = {
    "publish_transactions",
    "json_encode",
    "detect_fraud_live",
    "trace_stolen_funds",
    "approx_active_accounts",
    "approx_amount_quantiles",
    "stream_heavy_accounts",
    "fraud_classifier",
    "stream_fraud_scoring",
    "alert_triage_model",
    "anomaly_scores",
}


def compare(spark, name: str, data_dir: str) -> None:
    sql_name, *excluded_columns = PARTIAL_SQL_PLANS.get(name, [f"{name.upper()}_SQL"])
    result_df = PLANS[name](spark, data_dir).drop(*excluded_columns)
    assert_matches_sql(result_df, REFERENCE_SQL[sql_name], data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected test cases concurrently, since small queries leave most cores idle."""
    cases = [
        (item.callspec.params["data"], item.callspec.params["name"])
        for item in request.session.items
        if getattr(item, "function", None) is test_plan_matches_its_sql
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (data, name): pool.submit(compare, spark, name, request.getfixturevalue(data))
        for data, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in PLANS if name not in PLANS_WITHOUT_SQL]
)
@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir", "empty_dir"])
def test_plan_matches_its_sql(comparisons, data, name):
    comparisons[data, name].result()
