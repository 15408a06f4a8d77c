"""Streaming jobs that update tables incrementally as extract files arrive in a landing folder.

Each job takes a :class:`Feed`, processes all available files and stops. The next run, for example from
a scheduler, resumes from the checkpoint. Late data is never dropped, so results do not depend on
batching or arrival order, and replaying a micro-batch after a failure is idempotent.
"""

from martwright.streaming.feed import Feed

__all__ = ["Feed"]
