"""Collection, compaction and monitoring as Structured Streaming jobs.

Files can arrive days late or be delivered twice, and neither may cause data loss, so a watermark on
poll time cannot be used to bound the state. The output tables are therefore the source of truth.
The state store only tracks recently read rows, which lets most micro-batches avoid reading those tables.
"""
