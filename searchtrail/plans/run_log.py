"""Per-model refresh outcomes, persisted in the warehouse for later processes to read."""

import json
from dataclasses import asdict, dataclass, field
from typing import Literal

from searchtrail.storage.warehouse import Warehouse


@dataclass(frozen=True)
class CheckOutcome:
    column_name: str
    check_name: str
    failures: int


@dataclass(frozen=True)
class ModelOutcome:
    model: str
    status: Literal["built", "kept", "failed", "skipped"]
    attempts: int = 0
    row_count: int | None = None
    checks: list[CheckOutcome] = field(default_factory=list)
    table_version: int | None = None
    error: str | None = None
    timeouts: int = 0
    """Number of attempts that timed out."""

    @property
    def is_stored(self) -> bool:
        return self.status in ("built", "kept")

    @property
    def failed_checks(self) -> list[CheckOutcome]:
        return [check for check in self.checks if check.failures]


class RunLog:
    """Logs each refresh to a numbered directory under ``_runs``, one JSON file per outcome."""

    def __init__(self, warehouse: Warehouse, resume: bool):
        """Start a new run. If ``resume`` is set, load prior outcomes to continue the latest run."""
        self._files = warehouse.files
        run_ids = [int(name) for name in self._files.names("_runs") if name.isdigit()]
        self._run = max(run_ids, default=0) + 1
        self.earlier = self._outcomes_up_to(self._run - 1) if resume else {}
        self._files.create_text(
            self._file(self._run, "_started"), json.dumps({"resume": resume})
        )

    def record(self, outcome: ModelOutcome) -> None:
        self._files.create_text(
            self._file(self._run, outcome.model), json.dumps(asdict(outcome))
        )

    def _outcomes_up_to(self, run_id: int) -> dict[str, ModelOutcome]:
        """Return each model's latest outcome from the last non-resumed run through ``run_id``."""
        if not self._files.exists(self._file(run_id, "_started")):
            return {}
        resumed = self._read(run_id, "_started")["resume"]
        outcomes = self._outcomes_up_to(run_id - 1) if resumed else {}
        for name in self._files.names(f"_runs/{run_id:08d}"):
            if name.endswith(".json") and not name.startswith("_"):
                fields = self._read(run_id, name.removesuffix(".json"))
                fields["checks"] = [CheckOutcome(**check) for check in fields["checks"]]
                outcomes[fields["model"]] = ModelOutcome(**fields)
        return outcomes

    def _read(self, run_id: int, name: str) -> dict:
        return json.loads(self._files.read_text(self._file(run_id, name)))

    @staticmethod
    def _file(run_id: int, name: str) -> str:
        return f"_runs/{run_id:08d}/{name}.json"
