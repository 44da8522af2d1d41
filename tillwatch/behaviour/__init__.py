"""User behaviour analytics: sessions, journeys, product conversion and cohorts."""
