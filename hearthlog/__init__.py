"""Home-care workforce analytics on Spark: CSV exports to staging tables, model, marts and reports."""

from hearthlog.plans.warehouse import Warehouse
from hearthlog.policy import STANDARD, Policy
from hearthlog.schemas import CAREGIVERS, CARELOGS, Feed, Notation

__all__ = [
    "CAREGIVERS",
    "CARELOGS",
    "STANDARD",
    "Feed",
    "Notation",
    "Policy",
    "Warehouse",
]
