"""Structured Streaming jobs: trips and weather processed as they arrive.

Every job keeps its progress (and any state) in a checkpoint under the
shared workspace, so a stopped job resumes where it left off without losing
or repeating output.  Each ``run_*`` function drains what is available
(``availableNow``) and returns the sink table as a batch DataFrame; a
production deployment would run the same query with a processing-time
trigger instead.
"""
