"""Batch jobs, organized into one subpackage per category.

Every job takes a SparkSession and a directory of tables and returns a DataFrame. Jobs that write
also take ``out_dir``. They publish there, and tables already published there take precedence over
those in ``data_dir``, so jobs can be chained on one warehouse directory. Input is never modified.
"""
