"""Reusable DataFrame operators: snapshot joins, the reporting window, ranking, aggregates."""
