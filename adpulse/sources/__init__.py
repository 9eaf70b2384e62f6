"""Readers: message tables and broker streams, text replays, JDBC tables."""
