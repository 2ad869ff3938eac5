"""Built-in queries. Each takes a SparkSession and a directory of tables and feeds, and returns a DataFrame.

Queries never modify that directory: those that run a job use a sandbox in scratch space and return
the job's output from there. Queries that can be expressed in plain SQL have a ``.sql`` file of the
same name alongside them (see ``payladder.queries.statements``).
"""
