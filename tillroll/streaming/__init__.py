"""Structured Streaming jobs that incrementally update tables as files arrive.

Every job takes an ``output`` directory for its tables and checkpoint, and a :class:`Pace`. By
default it processes all available files, stops, and returns its table. Calling it again with the
same ``output`` resumes from the checkpoint. Late data is always accepted, so there are no
watermarks, and results do not depend on batch boundaries, arrival order or restarts.

Jobs that aggregate by a column of the stream keep that state in Spark's state store. Jobs that
must first join a static table do so per micro-batch, after pre-aggregating by the join key, since
a stream cannot be aggregated both before and after a join. They prune reads of the static table,
and of their own tables, to the key or time ranges around the batch.
"""

from tillroll.streaming.runner import Pace

__all__ = ["Pace"]
