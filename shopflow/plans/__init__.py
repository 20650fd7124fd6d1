"""Jobs and query entry points: sources, operators and sinks wired together."""
