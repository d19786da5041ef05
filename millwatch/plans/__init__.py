"""Predefined queries. Each takes a Spark session and a capture directory, and returns a DataFrame.

A query backed by a job runs that job over the entire capture, in a new warehouse under
`spark.checkpoint.dir`, and returns the job's stored output. Nothing is posted to a real webhook.

Most queries have a matching `*_SQL` constant: a reference implementation in DuckDB SQL, written
for clarity rather than scale. The tests compare the two results.
"""
