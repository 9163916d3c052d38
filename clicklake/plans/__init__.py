"""Jobs: each takes a session and the folder holding the lake tables, reads
what it needs, runs the operators and returns (or writes) the result."""
