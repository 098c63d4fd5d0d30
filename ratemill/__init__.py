"""Prepare, rebalance, classify and tune tabular data of any size with Apache Spark."""

from ratemill.roles import Roles

__all__ = ["Roles"]
