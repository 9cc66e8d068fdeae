"""Structured Streaming consumers that update their results incrementally as feeds arrive.

Each consumer stores its tables and checkpoint in one folder. ``writers`` takes streaming DataFrames from
any source and returns the queries to start, and ``result`` reads the current state. A consumer restarted on the
same folder resumes without data loss or duplicates.
"""
