"""Transformation of raw messages (bronze) into clean events (silver), and audits of both layers."""
