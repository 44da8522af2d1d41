"""Conversion funnel analysis across the view, search, cart and purchase steps."""
