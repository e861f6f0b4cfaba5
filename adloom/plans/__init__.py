"""Batch jobs, grouped by domain. Each ``jobs`` module defines entry points of the form ``job(spark, source)``.

Jobs that can be expressed in SQL have a reference ``.sql`` file alongside them, which the tests compare against.
"""
