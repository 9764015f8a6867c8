"""Runnable jobs, grouped by domain.

A job takes ``(spark, source)``, where ``source`` is the directory of the input tables, and returns a
DataFrame. Jobs that write tables also take ``target``, the warehouse directory, which defaults to a new
directory under ``spark.checkpoint.dir``. Pass the same ``target`` again to resume or refresh.

Jobs that can be expressed in SQL have an equivalent ``.sql`` file of the same name in the same directory.
"""
