"""Plans for graph analysis of mule accounts, mule rings, layering chains and stolen funds."""

from pyspark.sql import DataFrame, SparkSession

from txnwatch.operators import funds, networks
from txnwatch.sources.tables import EVENTS


def mule_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each account that cashes out incoming transfers."""
    return networks.profile_mule_accounts(EVENTS.read(spark, data_dir))


def mule_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by transfer and cash-out alerts into connected components for review."""
    return networks.find_mule_rings(EVENTS.read(spark, data_dir))


def layering_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers that end in a cash-out after any number of intermediaries."""
    return networks.find_layering_chains(EVENTS.read(spark, data_dir))


def fraud_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account reachable by transfers from a known mule, with its minimum hop count."""
    return networks.fraud_distance(EVENTS.read(spark, data_dir))


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk scores from known mules to each account, weighted by transfer amount."""
    return networks.propagate_risk(EVENTS.read(spark, data_dir))


def trace_stolen_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace how much of each fraud was cashed out or spent, and where the rest can be frozen."""
    return funds.trace_stolen_funds(EVENTS.read(spark, data_dir))
