"""Onboarding and spending analytics on Apache Spark.

Transforms five raw feeds (users, KYC checks, cards, transactions and funnel events) into a star
schema and a semantic layer, with reports, streaming jobs and ML models built on top.
"""

__version__ = "0.1.0"
