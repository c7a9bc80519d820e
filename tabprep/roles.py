"""Column roles: which columns are identifiers, keys, measures, targets and groups."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Roles:
    """Names of the columns that play a part in cleaning, integration and reduction.

    Names that a table lacks are skipped by every operator, so one ``Roles`` value can
    serve the raw, cleaned and integrated forms of a table.
    """

    id_cols: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()
    measures: tuple[str, ...] = ()
    targets: tuple[str, ...] = ()
    group: str | None = None
    categories: tuple[str, ...] = ()
    counts: tuple[str, ...] = ()
    notes: tuple[str, ...] = ()
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def protected(self) -> tuple[str, ...]:
        """Keys plus measures: never dropped for being mostly null."""
        return tuple(dict.fromkeys(self.keys + self.measures))

    def present(self, columns, names) -> list[str]:
        have = set(columns)
        return [c for c in names if c in have]


#: Roles of the village case report tables (daily reports and monthly recaps).
COUNT_COLUMNS = (
    "watched", "watched_open", "watched_closed",
    "suspected", "suspected_treated", "suspected_discharged",
    "cases", "in_care", "recovered", "deaths", "isolated",
)

REPORT_ROLES = Roles(
    id_cols=("report_id",),
    keys=("period", "unit_id", "unit_name", "district"),
    measures=("cases", "recovered", "deaths"),
    targets=("cases", "recovered", "deaths"),
    group="district",
    categories=("province", "city"),
    counts=COUNT_COLUMNS,
    notes=("notes",),
)
