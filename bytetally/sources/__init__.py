"""Readers: message streams, the event archive, tables and the user dimension."""
