"""Column expressions shared by the jobs."""

from loanlens.functions.scalar import (
    REGION_CODES,
    numeric_token,
    packed_date_year,
    region_code,
    uniform_draw,
)

__all__ = ["REGION_CODES", "numeric_token", "packed_date_year", "region_code", "uniform_draw"]
