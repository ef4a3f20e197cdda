"""Quayside: ingest text, JSON and CSV file feeds into a SQL-queryable Parquet data lake."""

from quayside.products import PRODUCTS, STRICT_PRODUCTS
from quayside.records import RecordSpec
from quayside.sources.landing import Folder, Landing
from quayside.storage.catalog import LakeDatabase
from quayside.streaming.ingest import ingest
from quayside.streaming.sinks import DRAIN

__all__ = [
    "DRAIN",
    "PRODUCTS",
    "STRICT_PRODUCTS",
    "Folder",
    "LakeDatabase",
    "Landing",
    "RecordSpec",
    "ingest",
]
