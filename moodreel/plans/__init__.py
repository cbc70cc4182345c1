"""Named queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

The queries show how to compose the operators and jobs. Any data they write goes to a scratch directory that exists
for the lifetime of the application; to persist it, call the job directly with your own output directory.
"""
