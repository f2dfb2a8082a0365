"""Output sinks. All persistent sinks are idempotent when a micro-batch is replayed."""
