"""Jobs: compositions of the transforms that read inputs, store tables and report.

Each job takes the Spark session and the folder holding the input tables and
returns a DataFrame: the rows of the table it builds, or one row per table it
wrote with the rows written.
"""
