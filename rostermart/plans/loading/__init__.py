"""Jobs that write to a warehouse and return its resulting state.

Each takes an optional `warehouse_dir`. If omitted, the job uses a scratch warehouse in a new
directory under `spark.checkpoint.dir`.
"""
