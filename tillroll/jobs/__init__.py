"""Batch jobs that write data: exports, topic runs, loads, merges and audits.

Each job takes an ``output`` directory on storage accessible to the whole cluster. If omitted, the
job writes to scratch space, which is deleted when the application exits. Jobs never delete or
overwrite anything in ``output``, and never write to the source tables.
"""
