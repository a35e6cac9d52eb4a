"""Hospital quality analytics on Spark: load raw source data into a star schema and build reports."""

from wardstar.functions.dates import Calendar
from wardstar.plans.star import Star
from wardstar.session import build_session
from wardstar.sources.warehouse import Warehouse

__all__ = ["Calendar", "Star", "Warehouse", "build_session"]
