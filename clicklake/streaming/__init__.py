"""Structured Streaming jobs.

Each job is a function from a streaming DataFrame to one or more started
queries.  Sources are anything with the right columns (a broker topic, a
sharded stream, or files landing in a folder); sinks are checkpointed, so a
restarted query resumes from its saved positions and a file sink commits
each micro-batch exactly once.  The transforms are the batch ones.
"""
