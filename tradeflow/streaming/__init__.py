"""Live jobs on Structured Streaming: rankings, totals tables, windows, sketches and the streaming feed."""
