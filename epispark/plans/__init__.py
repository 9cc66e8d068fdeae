"""Jobs: functions that take a SparkSession and an input directory and return a DataFrame.

Jobs that write output also take ``output_dir``. If it is omitted, they write to a new folder under the cluster's
shared folder and log the path. ``sql`` contains equivalent SQL queries, which the tests compare with the jobs.
"""
