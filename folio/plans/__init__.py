"""Runnable jobs: each reads a database snapshot, runs operators and writes
its outputs as a new snapshot.

Every job takes ``(spark, root)``, where ``root`` is the folder of the
snapshot (one Parquet table per name), plus keyword parameters. Outputs go to
``store`` (default: a fresh folder under the cluster's shared folder), never
to ``root``, so a job can be re-run against the same snapshot.
"""
