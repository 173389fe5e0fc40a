"""Listening activity and service usage reports built on the star schema and the event log."""
