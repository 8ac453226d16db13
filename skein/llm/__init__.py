"""Jobs that prepare text for training language models: filtering, de-duplication, scoring,
archiving and packing.

Every operator takes and returns DataFrames. Python code runs inside tasks, on Arrow batches; ship
this package to the executors (``--py-files`` or an installed wheel).
"""
