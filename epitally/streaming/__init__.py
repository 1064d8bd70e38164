"""Structured Streaming jobs that incrementally update the stored tables as input arrives.

A ``follow_*`` function takes a stream, processes all available data and stops; the next call resumes from its
checkpoint. The matching ``stream_*`` function runs the same job on the rows newly appended to a stored table.
"""
