"""A coarse copy of the model input whose size does not depend on the number of customers, and fits on it."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.models.histories import Histories
from patronlens.models.purchase import PurchaseModel
from patronlens.models.search import Objective, Search, likelihood_sums
from patronlens.models.spend import SpendModel

_MAX_STEPS = 200
_INITIAL_VALUES = (0.1, 1.0)
_GROUPS_PER_TASK = 6

# Where an exact fit can start: group, number of the objective, the group's longest age in weeks, parameters.
type Start = tuple[int, int, float, Sequence[float]]


def build_grid(rows: DataFrame, objectives: Sequence[Objective]) -> DataFrame:
    """Replace similar histories by their weighted mean: at most 48 * 1024 cells per ``group`` and family."""

    def band(value: str, per_e_fold: int, bands: int) -> str:
        return f"least(int(log1p(greatest({value}, 0)) * {per_e_fold}), {bands - 1})"

    orders = band("orders", 6, 48)
    cell_of = {
        PurchaseModel: f"({orders} * 32 + {band('active', 4, 32)}) * 32 + {band('age - active', 4, 32)}",
        SpendModel: f"{orders} * 1024 + {band('value * 100', 16, 1024)}",
    }
    families = dict.fromkeys(objective.family for objective in objectives)
    stacked = ", ".join(
        f"'{family.__name__}', {cell_of[family]}" for family in families
    )
    cells = rows.selectExpr("*", f"stack({len(families)}, {stacked}) as (family, cell)")
    means = [
        F.expr(f"sum({name} * weight) / sum(weight) as {name}")
        for name in Histories.COLUMNS[:-1]
    ]
    totals = [F.sum("weight").alias("weight"), F.max("age").alias("longest_age")]
    return cells.groupBy("group", "family", "cell").agg(*means, *totals)


def fit_grid(
    cells: DataFrame, objectives: Sequence[Objective], n_groups: int
) -> DataFrame:
    """Fit each objective to each group's grid, in the task that holds that grid. Each row is a ``Start``."""

    def fit_cells(key: tuple[pa.Scalar, ...], grid: pa.Table) -> pa.Table:
        group, family = (part.as_py() for part in key)
        histories = Histories(grid.sort_by("cell"))
        age = max(grid["longest_age"].to_pylist()) or 1.0
        return pa.Table.from_pylist(
            [
                {
                    "group": group,
                    "no": no,
                    "age": age,
                    "start": _fit_multistart(objective, histories, age),
                }
                for no, objective in enumerate(objectives)
                if objective.family.__name__ == family
            ]
        )

    spread = cells.repartition(
        1 + n_groups // _GROUPS_PER_TASK, "group", "family"
    ).groupBy("group", "family")
    group_type = dict(cells.dtypes)["group"]
    return spread.applyInArrow(
        fit_cells, f"group {group_type}, no long, age double, start array<double>"
    )


def _fit_multistart(
    objective: Objective, cells: Histories, longest_age: float
) -> list[float]:
    ranked = []
    for no, start in enumerate(_INITIAL_VALUES):
        search = Search(
            objective, longest_age, start * objective.family.units(longest_age)
        )
        for _ in range(_MAX_STEPS):
            search.advance(likelihood_sums(search.model, cells))
            if search.finished:
                break
        # A later start has to be clearly better, so that rounding noise never decides between equal optima.
        ranked.append(
            (
                not search.best.converged,
                search.best.objective + 1e-7 * no,
                list(search.best.model),
            )
        )
    return min(ranked)[-1]
