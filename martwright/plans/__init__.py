"""End-to-end pipelines that compose sources, operators and sinks."""
