"""Entry points for full loads.

Each overwrites its tables, logs every table and returns the load ID. The first failure raises
``LoadFailed``, and ``resume_load`` can run the remaining steps later.
"""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime

from starloom.errors import WarehouseError
from starloom.loads.bronze import build_bronze_steps
from starloom.loads.gold import gold_phases
from starloom.loads.silver import silver_steps
from starloom.loads.steps import ValidationHook, LoadAttempt, Step
from starloom.plans.stored import SILVER_LAYOUTS
from starloom.schemas import GOLD_SCHEMAS, RAW_SCHEMAS, SILVER_SCHEMAS
from starloom.sources.tables import TableFiles
from starloom.sources.warehouse import Warehouse

LAYER_SCHEMAS = {"bronze": RAW_SCHEMAS, "silver": SILVER_SCHEMAS, "gold": GOLD_SCHEMAS}

_OPEN_LOAD_MARKER = "open_load"


@dataclass(frozen=True)
class _LoadRequest:
    """The parameters of a load, persisted in the warehouse until the load completes."""

    layers: Sequence[str]
    as_of: str
    source_dir: str | None
    max_bad_lines: int | None
    strict: bool
    load_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    run_no: int = 1

    def phases(self) -> list[list[Step]]:
        phases_by_layer = {
            "bronze": [build_bronze_steps(self.source_dir, self.max_bad_lines)],
            "silver": [silver_steps(datetime.fromisoformat(self.as_of), self.strict)],
            "gold": gold_phases(),
        }
        return [phase for layer in self.layers for phase in phases_by_layer[layer]]


def load_bronze(
    warehouse: Warehouse, source_dir: str, max_bad_lines: int | None = None
) -> str:
    """Overwrite the six bronze tables from CSV files and quarantine invalid lines.

    If ``max_bad_lines`` is set, a table fails when any of its files exceeds that limit.
    """
    return load_layers(
        warehouse, ["bronze"], source_dir=source_dir, max_bad_lines=max_bad_lines
    )


def load_silver(
    warehouse: Warehouse, as_of: datetime | None = None, strict: bool = False
) -> str:
    """Overwrite the six silver tables from the bronze layer, timestamped with ``as_of`` (default: now).

    If ``strict``, an invalid date or an amount that overflows a 32-bit integer fails the sales table.
    """
    return load_layers(warehouse, ["silver"], as_of=as_of, strict=strict)


def load_gold(warehouse: Warehouse) -> str:
    """Atomically overwrite both dimensions and the fact table from the silver layer."""
    return load_layers(warehouse, ["gold"])


def refresh_warehouse(
    warehouse: Warehouse, source_dir: str, as_of: datetime | None = None
) -> str:
    """Load all three layers, from CSV files to the star schema."""
    return load_layers(
        warehouse, list(LAYER_SCHEMAS), source_dir=source_dir, as_of=as_of
    )


def load_layers(
    warehouse: Warehouse,
    layers: Sequence[str],
    source_dir: str | None = None,
    as_of: datetime | None = None,
    max_bad_lines: int | None = None,
    strict: bool = False,
    gate: ValidationHook | None = None,
) -> str:
    """Run a single load for the given layers. ``gate`` can validate and reject each table before its commit."""
    if not layers or set(layers) - set(LAYER_SCHEMAS):
        raise WarehouseError(
            "BAD_REQUEST", f"Choose layers from {', '.join(LAYER_SCHEMAS)}."
        )
    if "bronze" in layers and source_dir is None:
        raise WarehouseError("BAD_REQUEST", "The bronze layer needs a source folder.")
    request = _LoadRequest(
        layers=[layer for layer in LAYER_SCHEMAS if layer in layers],
        as_of=(as_of or datetime.now()).isoformat(),
        source_dir=source_dir and str(source_dir),
        max_bad_lines=max_bad_lines,
        strict=strict,
    )
    return _run_load(warehouse, request, gate)


def resume_load(warehouse: Warehouse, gate: ValidationHook | None = None) -> str:
    """Resume the last load with its original options and load time, skipping completed tables."""
    saved_request = warehouse.state().marks.get(_OPEN_LOAD_MARKER)
    if saved_request is None:
        raise WarehouseError(
            "NOTHING_TO_RESUME", "The warehouse has no unfinished load."
        )
    request = _LoadRequest(**saved_request)
    return _run_load(warehouse, replace(request, run_no=request.run_no + 1), gate)


def _run_load(
    warehouse: Warehouse, request: _LoadRequest, gate: ValidationHook | None
) -> str:
    setup_update = warehouse.update()
    setup_update.mark(_OPEN_LOAD_MARKER, asdict(request))
    for layer in request.layers:
        for table, schema in LAYER_SCHEMAS[layer].items():
            layout = SILVER_LAYOUTS[table] if layer == "silver" else TableFiles(schema)
            setup_update.create_if_missing(f"{layer}.{table}", layout)
    setup_update.commit()

    attempt = LoadAttempt(warehouse, request.load_id, request.run_no, gate)
    try:
        attempt.execute(request.phases())
    finally:
        declared_tables = (
            f"{layer}.{table}"
            for layer in request.layers
            for table in LAYER_SCHEMAS[layer]
        )
        warehouse.publish({*declared_tables, *attempt.visible_tables})

    with warehouse.update() as cleanup_update:
        cleanup_update.mark(_OPEN_LOAD_MARKER, None)
    return request.load_id
