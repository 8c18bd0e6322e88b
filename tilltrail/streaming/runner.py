"""Start streaming jobs and await their termination."""

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tilltrail.session import temporary_settings
from tilltrail.sources.store import Store
from tilltrail.streaming.sinks import Sink

# A streaming job takes a stream of raw lines and a store, and returns the sinks that write to the store.
StreamJob = Callable[[DataFrame, Store], Sequence[Sink]]

_POLL_SECONDS = 0.05


def run_stream(
    job: StreamJob, lines: DataFrame, store: Store, interval: str | None = None
) -> None:
    """Process all available lines and return, or keep running if given a trigger ``interval`` such as "1 minute".

    The job resumes from its last checkpoint in this store. If one of its sinks fails, the others are stopped
    and the error is raised.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    active_queries = []
    try:
        for sink in job(lines, store):
            # Each query copies the session configuration when it starts.
            with temporary_settings(lines.sparkSession, sink.settings):
                active_queries.append(sink.writer.trigger(**trigger).start())
        while active_queries:
            time.sleep(_POLL_SECONDS)
            for terminated_query in [
                query for query in active_queries if not query.isActive
            ]:
                terminated_query.awaitTermination()
                active_queries.remove(terminated_query)
    finally:
        for query in active_queries:
            query.stop()
