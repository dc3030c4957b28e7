"""The deployed service, which runs the producer and consumer concurrently."""

from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rosterflow.streaming.consumer import Consumer
from rosterflow.streaming.producer import Producer
from rosterflow.streaming.run import ConcurrentSchedule, Drain, Run, Schedule, Timed


def run_service(
    producer: Producer,
    requests: DataFrame,
    consumer: Consumer,
    checkpoint_dir: str,
    polling_schedule: Schedule = Timed(),
    interval_seconds: float = Timed.interval_seconds,
) -> None:
    """Consume every ``interval_seconds`` while the producer polls, then drain the remaining messages.

    If either stream fails, both stop and the error is raised. Each resumes from its own checkpoint.
    """
    run_producer = inheritable_thread_target(requests.sparkSession)(producer.run)
    producer_schedule = _StoppableSchedule(polling_schedule)
    messages = producer.topic.stream()
    with ThreadPoolExecutor(max_workers=1) as pool:
        producer_future = pool.submit(
            run_producer, requests, Run(f"{checkpoint_dir}/producer", producer_schedule)
        )
        try:
            for schedule in (
                ConcurrentSchedule(producer_future, interval_seconds),
                Drain(),
            ):
                consumer.run(messages, Run(f"{checkpoint_dir}/consumer", schedule))
        finally:
            producer_schedule.stop()
        producer_future.result()


class _StoppableSchedule:
    """A schedule that another thread can stop early, even before its stream has started."""

    def __init__(self, schedule: Schedule):
        self._schedule = schedule
        self._query: Future[StreamingQuery] = Future()

    def trigger(self, writer: DataStreamWriter) -> DataStreamWriter:
        return self._schedule.trigger(writer)

    def wait(self, query: StreamingQuery) -> None:
        self._query.set_result(query)
        self._schedule.wait(query)

    def stop(self) -> None:
        self._query.add_done_callback(lambda future: future.result().stop())
