"""Batch jobs that persist their results: building, refreshing, compacting and exporting layers."""
