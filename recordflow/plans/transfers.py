"""Jobs over accounts and transfers: serial settlement with exact statuses and balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import graphs
from recordflow.operators.transfers import account_statements as statements_of
from recordflow.operators.transfers import OK, settle, settlement_rounds
from recordflow.sources.sinks import write_and_read
from recordflow.sources.tables import read_table


def _settle(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return settle(read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "transfers"))


def transfer_settlement_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status of every transfer after settling all of them in seq order."""
    status, _ = _settle(spark, data_dir)
    return status.select("seq", "status")


def account_balances_after_transfers(spark: SparkSession, data_dir: str,
                                     output: str | None = None) -> DataFrame:
    """Every account's balance after settlement, written as a new balances table."""
    _, balances = _settle(spark, data_dir)
    return write_and_read(spark, balances, "account_balances", output)


def account_statements(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every account's settled payments with the balance after each, written as a table."""
    status, _ = _settle(spark, data_dir)
    lines = statements_of(read_table(spark, data_dir, "accounts"),
                          read_table(spark, data_dir, "transfers"), status)
    return write_and_read(spark, lines, "account_statements", output)


def transfer_settlement_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per settlement round: transfers decided, to watch chains of onward payments grow."""
    status, _ = _settle(spark, data_dir)
    return settlement_rounds(status)


def circular_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts among which money can travel in a circle, to look for laundering and sham turnover."""
    status, _ = _settle(spark, data_dir)
    return graphs.circular_payments(status.filter((F.col("status") == OK) & (F.col("amount") > 0)))
