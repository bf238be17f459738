"""Shared column expressions: casts, bands, means, rounding and scores."""

from patronage.functions import columns
from patronage.functions.columns import (
    CLV_TIERS,
    CLV_WEIGHTS,
    FREQUENCY_BANDS,
    MONETARY_BANDS,
    ORDER_SIZE_BANDS,
    PURCHASE_FREQUENCY_BANDS,
    RELIABILITY_BANDS,
    SEGMENT_BANDS,
    as_of_date,
    band,
    clv_score,
    clv_tier,
    clv_weighted_sum,
    days_between,
    email_domain,
    frequency_score,
    mean_as_double,
    money,
    monetary_score,
    reliability_score,
    completion_rate,
    purchase_frequency,
    round_half_away,
    segment,
    to_local_timestamp,
)

__all__ = [
    "CLV_TIERS", "CLV_WEIGHTS", "FREQUENCY_BANDS", "MONETARY_BANDS", "ORDER_SIZE_BANDS",
    "PURCHASE_FREQUENCY_BANDS", "RELIABILITY_BANDS", "SEGMENT_BANDS", "as_of_date", "band",
    "clv_score", "clv_tier", "clv_weighted_sum", "columns", "completion_rate", "days_between",
    "email_domain", "frequency_score", "mean_as_double", "money", "monetary_score",
    "purchase_frequency", "reliability_score", "round_half_away", "segment",
    "to_local_timestamp",
]
