"""Meter domain logic as DataFrame transformations, and the pipeline that orchestrates them."""
