"""Dashboard tile queries, each returning the data for one chart of a single measure.

`data_dir` can be an extract directory or a warehouse. For a different breakdown of the same measure,
call `evaluate_measures` with other grouping columns and slicers.
"""
