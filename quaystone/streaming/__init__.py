"""Structured Streaming jobs: landing (``landing``), booking-payment
matching (``matching``) and query running (``runner``)."""
