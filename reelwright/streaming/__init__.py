"""Streaming jobs that keep lists and indexes up to date between nightly batch runs.

Messages can arrive hours late. Jobs that must include late data, which a watermark cannot guarantee, merge each
micro-batch into keyed tables in event order. The result is independent of batch boundaries, and replays are
idempotent.

Jobs that must finalize their results (``window_closing``, ``document_removal`` and ``source_switch``) use Spark's
state store instead and evict state as the watermark advances. See ``event_time``.

In addition to the batch job settings, each job accepts ``source``, ``interval`` and ``checkpoint``; see ``Feed``.
"""
