"""The person index: every person and dimension combination seen in any role."""

from __future__ import annotations

from pyspark.sql import DataFrame

from effortlens.functions.dates import quote
from effortlens.operators.cleaning import fill_missing_keys
from effortlens.operators.lookups import project_types
from effortlens.schema import DIMENSIONS, PERSON_KEY, ROLES


# Issue rows that one task groups; each may add seven people.
ROWS_PER_TASK = 100_000


def gathered(issues: DataFrame, columns: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Issues with their keys filled, spread over small partitions by ``columns``.

    For groupings by person and ``columns``: nearly every issue adds keys of its own, so grouping before a
    shuffle merges little and holds the keys of all files that a task reads. Here the issues are
    shuffled first, once and before they are multiplied by their people, and the number of partitions
    follows from the number of issues, so a task's memory does not grow with the export.
    """
    partitions = max(issues.sparkSession.sparkContext.defaultParallelism, issues.count() // ROWS_PER_TASK + 1)
    return fill_missing_keys(issues).repartition(partitions, *columns)


def role_people(issues: DataFrame) -> DataFrame:
    """One row per issue row and role (seven per row): person plus the six dimensions.

    NULL roles and dimensions read as '[]'; '0' stays. Rows are not deduplicated.
    """
    filled = fill_missing_keys(issues)
    roles = ", ".join(quote(role) for role in ROLES)
    return filled.selectExpr(f"explode(array({roles})) AS person", *[quote(d) for d in DIMENSIONS])


def person_index(issues: DataFrame) -> DataFrame:
    """Distinct (person, dept, team, version, projName, projNo, appShortName) over all roles.

    Issues alike in their dimensions are gathered first, so duplicates are removed within
    small partitions.
    """
    return role_people(gathered(issues)).distinct()


def project_type_enrich(index: DataFrame, projects: DataFrame) -> DataFrame:
    """Add projType to person-index rows: the smallest type of the project, NULL if none."""
    types = project_types(projects)
    return index.join(types, "projNo", "left").select(*PERSON_KEY, "projType")


def role_attribution_join(issues: DataFrame, role: str = "designer") -> DataFrame:
    """Issue rows joined to the person index on ``role`` = person and the six dimensions.

    Output: issueId, person and the dimensions; the index is built from the same rows, so
    every row matches exactly once. A shuffle join on the seven-column key, whose many
    distinct values spread even a hot project or person.
    """
    if role not in ROLES:
        raise ValueError(f"unknown role {role!r}")
    filled = fill_missing_keys(issues).selectExpr("issueId", f"{quote(role)} AS person", *[quote(d) for d in DIMENSIONS])
    return filled.join(person_index(issues), list(PERSON_KEY), "inner").select("issueId", *PERSON_KEY)
