"""Batch jobs that load source data into warehouse tables and maintain those tables.

A source can be any DataFrame. For sources from ``Database.read``, filters are pushed down to the database.
"""
