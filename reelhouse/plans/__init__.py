"""Catalogue jobs: each reads named tables, computes with the operators and writes its outputs.

Every job is a function ``job(spark, root, ...)``: ``root`` is the folder holding the
landed tables (``<root>/<name>.parquet``). Jobs that publish tables write them under a
``warehouse`` folder (a fresh run folder in the shared checkpoint folder when not given);
tables already published there take the place of the landed copies on the next run.
"""
