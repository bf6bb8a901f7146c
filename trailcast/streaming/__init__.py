"""Tables maintained incrementally with Structured Streaming.

Late-arriving rows are always processed, so there are no watermarks. Offsets and state are checkpointed
alongside each table, and replaying a micro-batch is idempotent.
"""
