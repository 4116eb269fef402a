"""Study parameters shared by every job."""

from __future__ import annotations

from dataclasses import dataclass, replace

# The eight insurers of the contributory-regime studies.
STUDY_INSURERS = (
    "EPS002", "EPS005", "EPS008", "EPS010", "EPS012", "EPS017", "EPS018", "EPS037",
)
# Record types kept by every study.
STUDY_RECORD_TYPES = (2, 5)
# Contributory regime.
STUDY_REGIME = "C"
# Report years of the studies.
STUDY_YEARS = (2018, 2019, 2020, 2021, 2022)
# Label given to services that the crosswalk leaves without a rule
# ("drugs and other procedures").
DEFAULT_LABEL = "Medicamentos y otros procedimientos"
# Crosswalk code columns, one per catalogue version, oldest first.
CODE_VERSIONS = ("code_201802", "code_202001", "code_202101", "code_202202")
# Catalogue version in force for each calendar year of service.
VERSION_IN_FORCE = {
    2018: "code_201802",
    2019: "code_201802",
    2020: "code_202001",
    2021: "code_202101",
    2022: "code_202202",
}
# A person is the pair of document type and document number.
PERSON = ("id_type", "id_number")


@dataclass(frozen=True)
class Study:
    """Who is eligible and how people are drawn.

    ``years`` limits report years; ``None`` means every year.  The cohort
    predicates (record types, regime, insurers) are each optional so that a
    study can switch any of them off; a null value never passes a predicate.
    """

    years: tuple[int, ...] | None = STUDY_YEARS
    record_types: tuple[int, ...] | None = STUDY_RECORD_TYPES
    regime: str | None = STUDY_REGIME
    insurers: tuple[str, ...] | None = STUDY_INSURERS
    seed: str = "42"
    n: int = 1_000_000

    def with_(self, **changes) -> "Study":
        return replace(self, **changes)

    @classmethod
    def population(cls, **kw) -> "Study":
        """No cohort filter at all."""
        return cls(years=None, record_types=None, regime=None, insurers=None, **kw)
