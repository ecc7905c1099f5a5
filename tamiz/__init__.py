"""Tamiz turns messy sales feeds into clean, auditable tables and reports on Apache Spark."""

from tamiz.errors import FeedError, LimitError, TamizError, VerificationError
from tamiz.plans.cleaning import CleanedFeed, clean
from tamiz.plans.steps import CleaningOptions
from tamiz.session import build_session
from tamiz.sources.deliveries import Deliveries
from tamiz.sources.jdbc import SalesDatabase
from tamiz.warehouse.catalog import Warehouse
from tamiz.warehouse.run_log import Run

__all__ = [
    "CleanedFeed",
    "CleaningOptions",
    "Deliveries",
    "FeedError",
    "LimitError",
    "Run",
    "SalesDatabase",
    "TamizError",
    "VerificationError",
    "Warehouse",
    "build_session",
    "clean",
]
