"""Run an order-dependent operator (count, trigger or event-time windows) on a stream."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tidehouse.operators.ordered import OrderedOperator, BatchResult
from tidehouse.operators.skew import split_by_keys
from tidehouse.session import Materializer, run_concurrently
from tidehouse.sources.streams import read_parquet_stream, write_replay_files
from tidehouse.streaming.runs import BatchOutput, Run, EventFilter, TableOutput
from tidehouse.warehouse.folders import Folder, VersionedStore

# A replayed batch restarts from the previous batch's state.
_RETAINED_STATE_VERSIONS = 2
_ENDED = "_ENDED"
_EVENTS_PER_FILE = 4_000_000


@dataclass(frozen=True)
class OrderedJob:
    """Applies the operator to each micro-batch and appends the results to a folder or table.

    Operator state is stored in the checkpoint, keyed by batch ID.
    Events may be unordered within a batch, but a batch must not contain an event that arrived
    before any event of an earlier batch; with ``check_order``, that fails the job. Disable the check
    for sources where batch order should take precedence, such as multi-partition topics.
    Each batch is read several times; disable ``cache_batches`` if the stream only scans a few columns.
    """

    operator: OrderedOperator
    output: BatchOutput | TableOutput
    run: Run
    screen: EventFilter | None = None
    check_order: bool = True
    cache_batches: bool = True

    def consume(self, stream: DataFrame) -> None:
        """Process the stream. Windows that are still open stay open for the next call."""
        self._consume(stream, VersionedStore(_RETAINED_STATE_VERSIONS))

    def _consume(self, stream: DataFrame, state_versions: VersionedStore) -> None:
        def process_batch(batch: DataFrame, batch_id: int, cache: Materializer) -> None:
            state = self._states.of_batch(batch_id)
            is_new = not state.exists()
            self._process(
                cache(batch) if self.cache_batches else batch, batch_id, cache
            )
            if is_new:
                state_versions.add(state)

        self.output.claim(self.run)
        if self.screen:
            self.screen.set_aside.claim(self.run)
        self.run.for_each_batch(stream, process_batch)

    def consume_sorted(self, stream: DataFrame, files_per_batch: int | None) -> None:
        """Like ``consume``, but for files that are not in arrival order, using batches of bounded size.

        Each batch of ``stream``, which should read all available input, is first sorted into files of bounded size
        inside the checkpoint. A checkpoint must not be shared between ``consume`` and ``consume_sorted``.
        """
        sort_dir = self.run.checkpoint / "sorting"
        replay_versions = VersionedStore(_RETAINED_STATE_VERSIONS)
        inner_job = replace(self, run=Run(self.run.checkpoint), cache_batches=False)
        state_versions = VersionedStore(_RETAINED_STATE_VERSIONS)
        sorted_stream = read_parquet_stream(
            stream.sparkSession,
            f"{sort_dir.path}/files-*",
            stream.schema,
            files_per_batch,
        )

        def process_batch(
            backlog: DataFrame, batch_id: int, cache: Materializer
        ) -> None:
            replay_dir = sort_dir / f"files-{batch_id}"
            if write_replay_files(
                backlog,
                self.operator.order,
                replay_dir,
                files=2 + backlog.count() // _EVENTS_PER_FILE,
            ):
                replay_versions.add(replay_dir)
            inner_job._consume(sorted_stream, state_versions)

        Run(sort_dir / "checkpoint", self.run.interval).for_each_batch(
            stream, process_batch
        )

    def has_sorted(self) -> bool | None:
        """Return whether the checkpoint was created by ``consume_sorted``, or None if it is new."""
        names = self.run.checkpoint.children()
        return "sorting" in names if names else None

    def end_input(self) -> None:
        """Mark the stream as complete and flush pending results. No further events are accepted."""
        if not (self.run.checkpoint / _ENDED).exists():
            self.run.checkpoint.mark(_ENDED)
        if batch_ids := self._states.batch_ids():
            final_results = self.operator.flush(
                (self._states.of_batch(batch_ids[-1]) / "carry").read()
            )
            if final_results is not None:
                self.output.write(self.run, "end", final_results)

    @property
    def _states(self) -> BatchOutput:
        return BatchOutput(self.run.checkpoint / "carried")

    def _process(self, batch: DataFrame, batch_id: int, cache: Materializer) -> None:
        if (self.run.checkpoint / _ENDED).exists():
            raise RuntimeError(
                "the stream was declared complete, but more events have come"
            )
        state = self._states.of_batch(batch_id)
        previous_state = self._states.of_batch(batch_id - 1) if batch_id else None
        events, checks = batch, []
        if self.screen:
            events = batch.filter(self.screen.usable)
            checks.append(
                lambda: self.screen.set_aside.write(
                    self.run, batch_id, self.screen.unusable(batch)
                )
            )
        if self.check_order:
            checks.append(
                lambda: (state / "position").publish(
                    self._checked_position(events, previous_state)
                )
            )
        # Run the checks on idle cores while the step is being planned. Results are written only after they pass.
        batch_result, *_ = run_concurrently(
            partial(self._step, events, previous_state, cache), *checks
        )
        run_concurrently(
            partial(self.output.write, self.run, batch_id, batch_result.results),
            partial((state / "carry").publish, batch_result.carry),
        )

    def _checked_position(
        self, events: DataFrame, previous_state: Folder | None
    ) -> DataFrame:
        """Validate that the events follow those of all earlier batches, and return the latest arrival position."""
        order_columns = self.operator.order
        arrivals = events.select(*order_columns)
        if previous_state:
            last_position = (previous_state / "position").read(arrivals.schema)
            if not arrivals.filter(
                struct(*order_columns)
                <= last_position.select(struct(*order_columns)).scalar()
            ).isEmpty():
                raise RuntimeError(
                    "a batch holds events that arrived before those of an earlier batch"
                )
            arrivals = arrivals.union(last_position)
        return arrivals.orderBy(*order_columns, ascending=False).limit(1)

    def _step(
        self, events: DataFrame, previous_state: Folder | None, cache: Materializer
    ) -> BatchResult:
        """Run the operator on one batch. State for keys with no new events is copied forward unchanged."""
        state_df = (previous_state / "carry").read() if previous_state else None
        keys = self.operator.independent_keys
        if state_df is None or not keys:
            return self.operator.step(events, state_df, cache)
        active_state, idle_state = split_by_keys(
            state_df, events.select(*keys).distinct(), keys
        )
        batch_result = self.operator.step(events, cache(active_state), cache)
        return BatchResult(
            batch_result.results, batch_result.carry.unionByName(idle_state)
        )
