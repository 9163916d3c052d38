"""A/B experiment columns: arms of one experiment and assignment maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The experiment read out by the arm report, and its treatment and control groups.
DEFAULT_EXPERIMENT = 12
DEFAULT_TREATMENT_GROUP = 34
DEFAULT_CONTROL_GROUP = -1


def experiment_arm(
    exp_id: Column,
    group_id: Column,
    experiment: int = DEFAULT_EXPERIMENT,
    treatment: int = DEFAULT_TREATMENT_GROUP,
    control: int = DEFAULT_CONTROL_GROUP,
) -> Column:
    """'treatment' or 'control' for the two groups of ``experiment``, 'others'
    for any other experiment.  There is deliberately no ``otherwise``: other
    groups of ``experiment`` and a NULL experiment id get a NULL arm."""
    in_experiment = exp_id == F.lit(experiment)
    return (
        F.when(in_experiment & (group_id == F.lit(treatment)), F.lit("treatment"))
        .when(in_experiment & (group_id == F.lit(control)), F.lit("control"))
        .when(exp_id.isNotNull() & (exp_id != F.lit(experiment)), F.lit("others"))
    )


def experiments_to_map(experiments: Column) -> Column:
    """Map experiment id -> group id over an array of (group_id, experiment_id).

    Elements with a NULL experiment id are dropped and, for a repeated id, the
    last element wins (an element is kept only if no later element carries its
    id).  An empty list gives an empty map and a NULL list a NULL map.  The
    dedup is done in the array, so the map never sees a repeated key and the
    session's map-key policy does not matter.
    """
    named = F.filter(experiments, lambda e: e["experiment_id"].isNotNull())
    last_of_each = F.filter(
        named,
        lambda e, i: ~F.exists(
            F.slice(named, i + 2, F.greatest(F.size(named) - i - 1, F.lit(0))),
            lambda later: later["experiment_id"] == e["experiment_id"],
        ),
    )
    return F.map_from_entries(
        F.transform(
            last_of_each,
            lambda e: F.struct(e["experiment_id"].alias("key"), e["group_id"].alias("value")),
        )
    )
