"""Vitrine: Spark jobs that transform raw museum catalogues into records, documents and schedules."""
