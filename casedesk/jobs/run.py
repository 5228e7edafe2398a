"""State of a single job run: its inputs, output tables and merges into the anchors table."""

import json
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame

from casedesk.operators.merging import apply_updates, rows_to_insert
from casedesk.plans.facts import all_facts, handling
from casedesk.plans.routing import with_route_from_facts
from casedesk.sources.desk import Desk
from casedesk.sources.files import create_marker, exists, read_marker, stored_bytes
from casedesk.sources.stored import StoredTable

INITIAL_VERSION = "initial"


class Run:
    """Job context for an input desk and an output folder, identified by the desk's timestamp."""

    def __init__(self, inputs: Desk, output_folder: str):
        self.inputs = inputs
        self.output_folder = output_folder
        self.moment = f"{inputs.settings.utc_now:%Y%m%dT%H%M%S}"
        self.marker = f"{output_folder}/_runs/{self.moment}"
        self.anchors = self.table("anchors")
        self.moves = self.table("moves")
        self.refined = self.table("refined_cases")
        self.classification = self.table("classification")

    def table(self, name: str) -> StoredTable:
        """Return the named table in the output folder."""
        return StoredTable(self.inputs.spark, f"{self.output_folder}/{name}")

    def step(self, name: str) -> str:
        """Return the step name prefixed with the run timestamp."""
        return f"{self.moment}-{name}"

    def is_superseded(self) -> bool:
        """Return whether a run with a later timestamp has modified the anchors."""
        run_times = [
            step.partition("-")[0]
            for step in self.anchors.steps()
            if step != INITIAL_VERSION
        ]
        return any(run_time > self.moment for run_time in run_times)

    def has_begun(self) -> bool:
        """Return whether a run with this timestamp has already been started."""
        return exists(self.inputs.spark, self.marker)

    def begin(self, tables: Iterable[str]) -> None:
        """Record the settings and the sizes of the input `tables`, or validate them on resume.

        A resumed run skips committed steps, so changed inputs would silently give stale results.
        """
        if self.is_superseded():
            raise ValueError(
                f"Run of {self.moment}: a later run has already changed the anchors"
            )
        settings = asdict(self.inputs.settings) | {"now": self.moment}
        metadata = {name: str(value) for name, value in settings.items()}
        metadata["input"] = self.inputs.origin
        metadata |= {
            f"size of {name}": stored_bytes(self.inputs.table(name)) for name in tables
        }
        if not self.has_begun():
            create_marker(self.inputs.spark, self.marker, json.dumps(metadata))
        saved_metadata = json.loads(read_marker(self.inputs.spark, self.marker))
        if changed_keys := [
            name
            for name, value in metadata.items()
            if saved_metadata.get(name, value) != value
        ]:
            raise ValueError(
                f"Run of {self.moment}: it began with another {', '.join(changed_keys)}; "
                "repeat it as it was, or give it a later moment"
            )

    def desk(self) -> Desk:
        """Return the input desk with the latest stored anchors and the run's materialized facts."""
        return self._with_facts.with_tables(anchors=self.stored_anchors())

    @cached_property
    def handling(self) -> DataFrame:
        """The handlers of each open case, materialized on first access."""
        return self._once("case_handling", lambda: handling(self._with_facts))

    @cached_property
    def _with_facts(self) -> Desk:
        facts_df = self._once(
            "case_facts",
            lambda: with_route_from_facts(self.inputs, all_facts(self.inputs)),
        )
        return replace(self.inputs, facts=facts_df)

    def _once(self, table_name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        table = self.table(table_name)
        step = self.step("prepare")
        if not table.has(step):
            table.replace(build_df(), step)
        return table.read_step(step)

    def stored_anchors(self) -> DataFrame:
        """Read the stored anchors, initializing them from the input anchors on the first run."""
        if not self.anchors.exists():
            self.anchors.replace(self.inputs.anchors, INITIAL_VERSION)
        return self.anchors.read()

    def insert_anchors(self, step: str, candidates_df: DataFrame) -> None:
        """Insert the candidate anchors for cases that have none. Only new rows are written."""
        inserts_df = rows_to_insert(self.stored_anchors(), candidates_df, "case_id")
        self.anchors.append(inserts_df, self.step(step))

    def update_anchors(
        self,
        step: str,
        updates_df: DataFrame,
        update_exprs: Mapping[str, Column],
        condition: Column | None = None,
    ) -> None:
        """Update the anchors that match `updates_df` on `case_id`, leaving the rest unchanged."""
        if updates_df.isEmpty():
            return
        merged_df = apply_updates(
            self.stored_anchors(), updates_df, "case_id", update_exprs, condition
        )
        self.anchors.replace(merged_df, self.step(step))
