"""Rule-based purchase alerts, and reports for reviewing, tuning and investigating them."""
